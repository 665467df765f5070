"""Bars: resampling, merging quote bars into stored bars, daily candles, series positions.

All time buckets are aligned to UTC epoch multiples. Positions (``pos``, 1-based by
``ts`` within a symbol) come from ``sequence.number_rows``, which never puts a whole
symbol into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import FIVE_MINUTES_US, floor_time, utc_date
from marketframe.operators.cleaning import BAR_COLUMNS, minute_snapshots
from marketframe.operators.sequence import newest_rows, number_rows
from marketframe.session import materialize

DAILY_FIELDS = ("open", "high", "low", "close")


def resample_quotes(quotes: DataFrame, bucket_us: int = FIVE_MINUTES_US) -> DataFrame:
    """OHLCV bars from quote snapshots, using only the newest snapshot of each minute.

    Two aggregations: the first combines map-side (a hot symbol's polls shrink to one
    row per minute before the shuffle), the second only moves one row per minute.
    Columns: symbol, ts, open, high, low, close, volume, minutes.
    """
    snaps = minute_snapshots(quotes).withColumn("_bucket", floor_time("ts", bucket_us))
    return (snaps.groupBy("symbol", "_bucket")
            .agg(F.min_by("price", "ts").alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", "ts").alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).cast("int").alias("minutes"))
            .withColumnRenamed("_bucket", "ts")
            .select("symbol", "ts", "open", "high", "low", "close", "volume", "minutes"))


def upsert_bars(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh bars replace or add the stored bar of the same (symbol, ts).

    Adds ``source``: ``quote`` for fresh bars, ``stored`` for kept stored bars. The
    fresh bars are read twice (as rows, and as keys that stored bars must not have), so
    they are written once (``materialize``): a plan that builds them from raw quotes then
    scans and aggregates the quotes once, and the small key side can be broadcast.
    """
    fresh = materialize(fresh.select(*BAR_COLUMNS))
    kept = stored.select(*BAR_COLUMNS).join(fresh.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    return (fresh.withColumn("source", F.lit("quote"))
            .unionByName(kept.withColumn("source", F.lit("stored"))))


def with_positions(bars: DataFrame) -> DataFrame:
    """Add ``pos`` (1-based by ts within symbol) and ``n_rows`` (the symbol's bar count)."""
    return number_rows(bars, ["symbol"], ["ts"])


def latest_bars(bars: DataFrame) -> DataFrame:
    """The newest bar of each symbol, all columns unchanged (combines map-side)."""
    cols = [c for c in bars.columns if c != "symbol"]
    return (bars.groupBy("symbol").agg(F.max_by(F.struct(*cols), "ts").alias("_row"))
            .select("symbol", "_row.*"))


def tail_bars(bars: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` bars of each symbol with ``from_end`` (1 = newest), ``pos`` and ``n_rows``.

    Only the newest bars are numbered (``sequence.newest_rows``), not the whole history.
    """
    return newest_rows(bars, ["symbol"], ["ts"], n)


def daily_candles(bars: DataFrame) -> DataFrame:
    """Daily OHLC per symbol and UTC date from finer bars."""
    return (bars.withColumn("day", utc_date("ts"))
            .groupBy("symbol", "day")
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "ts").alias("close")))


def with_base_price(bars: DataFrame, field: str = "high") -> DataFrame:
    """Each bar's base price: ``field`` of the latest completed UTC day before its own.

    The window runs over the small daily table (one row per symbol and day).
    """
    if field not in DAILY_FIELDS:
        raise ValueError(f"field must be one of {DAILY_FIELDS}")
    days = daily_candles(bars)
    w = Window.partitionBy("symbol").orderBy("day")
    base = days.select("symbol", "day", F.lag("day").over(w).alias("base_day"),
                       F.lag(field).over(w).alias("base_price"))
    return bars.withColumn("day", utc_date("ts")).join(base, ["symbol", "day"], "left").drop("day")
