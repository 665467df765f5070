"""Turning raw market tables into trustworthy rows.

Clean bars: exact repeated candle rows count once; a (symbol, ts) that still holds two
or more differing rows is a conflict and all its rows are dropped; rows whose close is
NULL or NaN are dropped. Everything downstream (indicators, signals, regressions,
exits) works on clean bars.

Conflicts are found in one aggregation per (symbol, ts): every row gets two
independent hashes of its values and NULL pattern, and a group is clean when both
hashes agree across its rows. The hashes and ``any_value`` have fixed-width buffers,
so the aggregation stays hash-based, code-generated and combines map-side.

Quotes are snapshots of the forming 1-minute candle: the same (symbol, ts) returns
with a newer price and a larger cumulative volume. The newest snapshot (highest
``seq``) of each minute is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import finite
from marketframe.operators.sequence import LOWEST_BUCKET

BAR_VALUES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["symbol", "ts", *BAR_VALUES]


def _row_hashes(values: list[str]) -> tuple[Column, Column]:
    mask = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(values)), F.lit(0))
    return F.xxhash64(*values, mask), F.hash(mask, *values)


def _group_versions(candles: DataFrame, keys: tuple[str, ...] = ("symbol", "ts")) -> DataFrame:
    h1, h2 = _row_hashes(BAR_VALUES)
    aggs = [F.min(h1).alias("_h1lo"), F.max(h1).alias("_h1hi"), F.min(h2).alias("_h2lo"), F.max(h2).alias("_h2hi"),
            F.count(F.lit(1)).alias("_rows")]
    aggs += [F.any_value(c).alias(c) for c in BAR_VALUES]
    g = candles.groupBy(*keys).agg(*aggs)
    return g.withColumn("_conflict", (F.col("_h1lo") != F.col("_h1hi")) | (F.col("_h2lo") != F.col("_h2hi")))


def clean_bars(candles: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """Clean bars: one row per (symbol, ts) with its values unchanged.

    With ``bucket_seconds`` the candles are first hash-partitioned by (symbol, time
    bucket) and the bucket is kept as ``_bkt``. Numbering rows by position
    (``sequence.number_rows``) then needs no further shuffle of the bars: its per-bucket
    windows and its join with the bucket offsets find the bars already partitioned, and
    the counting branch reuses the same exchange instead of cleaning a second time.
    """
    if bucket_seconds:
        # never NULL (a NULL time takes the lowest bucket, as it sorts first), so joins on
        # the bucket infer no extra filter and both branches of a numbering plan stay
        # identical and share one shuffle
        bkt = F.coalesce(F.floor(F.unix_seconds("ts") / bucket_seconds).cast("long"),
                         F.lit(LOWEST_BUCKET).cast("long"))
        parted = candles.withColumn("_bkt", bkt).repartition("symbol", "_bkt")
        g = _group_versions(parted, ("symbol", "_bkt", "ts"))
        return g.filter(~F.col("_conflict") & finite("close").isNotNull()).select(*BAR_COLUMNS, "_bkt")
    g = _group_versions(candles)
    return g.filter(~F.col("_conflict") & finite("close").isNotNull()).select(*BAR_COLUMNS)


def candle_versions(candles: DataFrame) -> DataFrame:
    """One row per distinct candle row: symbol, ts, the values and ``_rows`` (input rows).

    Exact repeats combine map-side. Clean bars, the cleaning report and the conflicting
    rows can all be derived from this table (``versions_*``), so a job that needs all
    three reads the raw candles once.
    """
    h1, h2 = _row_hashes(BAR_VALUES)
    return (candles.groupBy("symbol", "ts", h1.alias("_h1"), h2.alias("_h2"))
            .agg(F.count(F.lit(1)).alias("_rows"), *[F.any_value(c).alias(c) for c in BAR_VALUES])
            .drop("_h1", "_h2"))


def _versions_per_key(versions: DataFrame) -> DataFrame:
    return versions.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_rows").alias("_rows"),
        *[F.any_value(c).alias(c) for c in BAR_VALUES])


def versions_clean_bars(versions: DataFrame) -> DataFrame:
    """Clean bars from ``candle_versions``: keys with one version and a usable close."""
    return (_versions_per_key(versions)
            .filter((F.col("_versions") == 1) & finite("close").isNotNull()).select(*BAR_COLUMNS))


def versions_conflicts(versions: DataFrame) -> DataFrame:
    """The distinct rows of keys with two or more versions."""
    bad = versions.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return versions.join(bad.select("symbol", "ts"), ["symbol", "ts"], "left_semi").select(*BAR_COLUMNS)


def versions_report(versions: DataFrame) -> DataFrame:
    """Rows dropped by reason, from ``candle_versions``: ``exact_repeat``, ``conflict`` and ``bad_close``.

    Counts input rows. Repeats inside a conflicting group count as conflict rows.
    """
    per_key = _versions_per_key(versions)
    bad_close = finite("close").isNull()
    return per_key.agg(
        F.sum(F.when(F.col("_versions") == 1, F.col("_rows") - 1).otherwise(0)).alias("exact_repeat"),
        F.sum(F.when(F.col("_versions") > 1, F.col("_rows")).otherwise(0)).alias("conflict"),
        F.sum(F.when((F.col("_versions") == 1) & bad_close, 1).otherwise(0)).alias("bad_close"),
    ).select(F.inline(F.array(
        F.struct(F.lit("exact_repeat").alias("reason"), F.col("exact_repeat").alias("rows")),
        F.struct(F.lit("conflict").alias("reason"), F.col("conflict").alias("rows")),
        F.struct(F.lit("bad_close").alias("reason"), F.col("bad_close").alias("rows")),
    )))


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a usable price: not NULL, not NaN and above 0."""
    return quotes.filter(finite("price") > 0)


def minute_snapshots(quotes: DataFrame) -> DataFrame:
    """The newest valid snapshot of each (symbol, 1-minute ts): price, volume and seq.

    ``max_by`` combines map-side, so a hot symbol's many polls shrink before the shuffle.
    Repeated deliveries share their ``seq`` and values, so they need no separate pass.
    """
    return (valid_quotes(quotes)
            .groupBy("symbol", "ts")
            .agg(F.max_by("price", "seq").alias("price"), F.max_by("volume", "seq").alias("volume"),
                 F.max("seq").alias("seq")))
