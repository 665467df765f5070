"""Declared schemas of the market tables and a reader that uses them.

Tables are Parquet files named ``<table>.parquet`` under one folder. Reading with a
declared schema skips inference, keeps column pruning and filter pushdown, and fails
loudly when a file drifts from its declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # polled snapshots of the forming 1-minute candle; volume is cumulative within it
    "quotes": _schema(("symbol", S), ("ts", TS), ("seq", L), ("price", D), ("volume", D), ("received_ts", TS)),
    # stored 5-minute exchange bars, ts is the bar start
    "candles": _schema(("symbol", S), ("ts", TS), ("open", D), ("high", D), ("low", D), ("close", D),
                       ("volume", D)),
    # raw candle responses as landed, one response per row
    "payloads": _schema(("symbol", S), ("seq", L), ("kind", S), ("received_ts", TS), ("body", S)),
    "instruments": _schema(("symbol", S), ("multiplier", T.DecimalType(20, 8)), ("fee_rate", D), ("stake", D),
                           ("grid_start", D), ("grid_step", D), ("sell_step", D), ("buy_step", D)),
    # two-leg lot ledger: direction 多 opens long on the buy leg, 空 opens short on the sell leg
    "lot_ledger": _schema(("lot_id", S), ("symbol", S), ("direction", S), ("buy_time", S), ("buy_price", D),
                          ("buy_amount", D), ("sell_time", S), ("sell_price", D), ("sell_amount", D)),
    "trade_orders": _schema(("order_id", L), ("account", S), ("symbol", S), ("ts", TS), ("size", D), ("price", D),
                            ("status", S), ("updated_ts", TS)),
    "fills": _schema(("fill_id", L), ("order_id", L), ("account", S), ("symbol", S), ("ts", TS), ("size", D),
                     ("price", D)),
    "positions": _schema(("position_id", L), ("pair_id", L), ("account", S), ("symbol", S), ("side", S),
                         ("is_open", B), ("entry_ts", TS), ("entry_price", D), ("qty", D), ("leverage", D),
                         ("margin", D), ("liquidation_price", D)),
    "accounts": _schema(("account", S), ("cash", D)),
    # tab-separated forecast log lines, one file per symbol and layout
    "forecast_log": _schema(("symbol", S), ("layout", S), ("line_no", L), ("line", S)),
    # landed spreadsheet files, one .xlsx file per row
    "workbooks": _schema(("path", S), ("received_ts", TS), ("content", T.BinaryType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one market table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the market tables of one folder: ``Tables(spark, dir).candles``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
