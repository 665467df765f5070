"""The MA-deviation grid on a stream of candles, with a ledger that late bars correct.

The ledger itself tells which lots were open at any time. When candles land, each symbol is
replayed from the earliest of them on, starting from the lots open then, so a late bar
counts as if it had come in time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.cleaning import clean_bars
from marketframe.operators.grid import with_settings
from marketframe.operators.grid_replay import ledger_machine
from marketframe.operators.indicators import with_ma
from marketframe.operators.ledger import return_pct, with_steps
from marketframe.operators.replay import replay
from marketframe.sources.tables import SCHEMAS
from marketframe.streaming.sources import run_until_drained, table_stream

LOTS = "symbol string, side string, entry_ts timestamp, entry_price double, qty double, entry_dev_pct double, exit_ts timestamp, exit_price double"
EVENT = ["symbol", "is_bar", "ts", "price", "ma", "side", "qty", "dev"]
SETTINGS = ["stake", "grid_start", "grid_step", "sell_step", "buy_step"]


def replayed_ledger(ledger: DataFrame, bars_ma: DataFrame, since: DataFrame, instruments: DataFrame) -> DataFrame:
    """The ledger after replaying the symbols of ``since`` from that time on."""
    x = ledger.join(since, "symbol", "left")
    before = F.col("entry_ts") < F.col("since")
    done = x.where(F.col("since").isNull() | before & (F.col("exit_ts") < F.col("since"))).select(ledger.columns)
    held = x.where(before & (F.col("exit_ts").isNull() | (F.col("exit_ts") >= F.col("since"))))
    held = held.select("symbol", F.lit(False).alias("is_bar"), F.col("entry_ts").alias("ts"), F.col("entry_price").alias("price"),
                       F.lit(None).cast("double").alias("ma"), "side", "qty", F.col("entry_dev_pct").alias("dev"))
    bars = bars_ma.join(since, "symbol").where((F.col("ts") >= F.col("since")) & F.col("ma").isNotNull())
    bars = bars.select("symbol", F.lit(True).alias("is_bar"), "ts", F.col("close").alias("price"), "ma", F.lit("").alias("side"), F.lit(0.0).alias("qty"), F.lit(0.0).alias("dev"))
    events = with_steps(with_settings(held.unionByName(bars), instruments), instruments).select(*EVENT, *SETTINGS)
    return done.unionByName(replay(events, ["symbol"], ["is_bar", "ts", "side"], ledger_machine, LOTS, ending=True))


def stream_grid(spark: SparkSession, landing: str, instruments: DataFrame, out: str, max_files: int | None = None) -> DataFrame:
    """Run the grid over what has landed; returns the ledger.

    Each micro-batch keeps its candles and writes a new ledger from the one before, both
    under its own number, so a batch that is run again after a failure opens and closes no
    lot twice.
    """
    candles, ledgers = os.path.join(out, "candles"), os.path.join(out, "ledger")
    schema = SCHEMAS["candles"]

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(candles, f"batch={batch_id}"))
        new = session.read.schema(schema).parquet(os.path.join(candles, f"batch={batch_id}"))
        since = new.groupBy("symbol").agg(F.min("ts").alias("since"))
        landed = session.read.schema(schema).parquet(*[os.path.join(candles, f"batch={i}") for i in range(batch_id + 1)])
        bars = with_ma(clean_bars(landed.join(since, "symbol", "left_semi")))
        ledger = session.read.schema(LOTS).parquet(os.path.join(ledgers, str(batch_id - 1))) if batch_id else session.createDataFrame([], LOTS)
        replayed_ledger(ledger, bars, since, instruments).write.mode("overwrite").parquet(os.path.join(ledgers, str(batch_id)))
        with_number.append(batch_id)

    with_number: list[int] = []
    run_until_drained(table_stream(spark, landing, "candles", max_files).writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(out, "checkpoint")))
    newest = with_number[-1] if with_number else _newest(spark, ledgers)
    lots = spark.read.schema(LOTS).parquet(os.path.join(ledgers, str(newest)))
    closed = F.col("exit_ts").isNotNull()
    return lots.withColumn("return_pct", F.when(closed, return_pct(F.col("side"), F.col("entry_price"), F.col("exit_price"))))


def _newest(spark: SparkSession, ledgers: str) -> int:
    """The number of the last ledger, when nothing new has landed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledgers)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return max(int(f.getPath().getName()) for f in found)
