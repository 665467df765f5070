"""Refreshing stored indicators after new bars landed, without recomputing the history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import utc_date
from marketframe.operators.cleaning import BAR_COLUMNS, BAR_VALUES, clean_bars
from marketframe.operators.indicators import with_indicators
from marketframe.operators.sequence import number_rows
from marketframe.session import by_partition, job_dir, materialize, path_kind
from marketframe.sources import payloads as P
from marketframe.sources.tables import Tables

INDICATOR_COLUMNS = ["symbol", "ts", "close", "ma", "rsi", "upper", "lower", "tr", "atr"]
#: Bars whose indicators depend on a bar: itself and the 19 behind it.
REACH = 20


def merged_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored bars with landed ones in place of, or beside, them; ``changed`` tells new bars and new prices."""
    bar = F.struct(*BAR_VALUES)
    both = stored.select("symbol", "ts", bar.alias("old"), F.lit(None).cast(stored.select(bar.alias("b")).schema["b"].dataType).alias("new")).unionByName(
        landed.select("symbol", "ts", F.lit(None).cast(stored.select(bar.alias("b")).schema["b"].dataType).alias("old"), bar.alias("new")))
    one = both.groupBy("symbol", "ts").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    same = F.lit(True)
    for c in ("open", "high", "low", "close"):
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    now = F.coalesce("new", "old")
    return one.select("symbol", "ts", *[now[c].alias(c) for c in BAR_VALUES], (F.col("new").isNotNull() & (F.col("old").isNull() | ~same)).alias("changed"))


def touched_indicators(bars: DataFrame) -> DataFrame:
    """Indicators of the bars that are ``changed`` or have a changed bar among the 19 before them.

    Positions of the changed bars tell which others count; only those and the bars that
    their averages reach back to are enriched.
    """
    numbered = materialize(number_rows(bars, ["symbol"], ["ts"]))
    changed = numbered.where("changed")
    around = lambda back: changed.select("symbol", F.explode(F.sequence(F.col("pos") - back, F.col("pos") + REACH - 1)).alias("pos")).distinct()
    enriched = with_indicators(numbered.join(around(REACH), ["symbol", "pos"], "left_semi"), ma=20, rsi=14, bands=20, atr=14, keep_pos=True)
    return enriched.join(around(0), ["symbol", "pos"], "left_semi").select(*INDICATOR_COLUMNS, "changed")


def replace_rows(rows: DataFrame, path: str) -> None:
    """Put rows into a stored table by symbol and time; dates without any of them are not written."""
    spark = rows.sparkSession
    rows = rows.withColumn("date", utc_date("ts"))
    dates = [r.date for r in rows.select("date").distinct().collect()]  # the days that changed are few, and prune the table
    if dates:
        kept = spark.read.parquet(path).where(F.col("date").isin(dates)).join(rows.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
        now = materialize(kept.select(*rows.columns).unionByName(rows))  # read before its place is written
        by_partition(now, "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def indicator_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed candles merged into the stored bars, and the indicator rows they touch brought up to date.

    ``bars`` and ``indicators`` are the stored tables, partitioned by UTC date; a first run
    builds them from the stored candles. Returns the refreshed rows. The bars are written
    last, so a run that stopped halfway finds the same changes again, and a second run over
    the same payloads finds none.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "indicator_refresh")
    bars_path, indicators_path = os.path.join(out, "bars"), os.path.join(out, "indicators")
    if path_kind(spark, os.path.join(bars_path, "_SUCCESS")) is None:
        stored = materialize(clean_bars(t.candles).select(*BAR_COLUMNS))
        for rows, path in ((with_indicators(stored, ma=20, rsi=14, bands=20, atr=14).select(*INDICATOR_COLUMNS), indicators_path), (stored, bars_path)):
            by_partition(rows.withColumn("date", utc_date("ts")), "date").write.mode("overwrite").partitionBy("date").parquet(path)
    landed = P.current_bars(P.decoded_candles(t.payloads)).filter("closed")
    merged = materialize(merged_bars(spark.read.parquet(bars_path), landed))
    refreshed = materialize(touched_indicators(merged))
    replace_rows(refreshed.drop("changed"), indicators_path)
    replace_rows(merged.where("changed").select(*BAR_COLUMNS), bars_path)
    return refreshed
