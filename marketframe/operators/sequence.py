"""Ordered-series building blocks that never put a whole series into one task.

A plain ``Window.partitionBy('symbol').orderBy('ts')`` sends every row of a symbol to
one task. When one symbol holds a large share of the data, that task becomes the
job. The helpers here keep every shuffle key bounded:

* ``number_rows`` gives each row its 1-based position in its series. It counts rows
  per (key, time bucket), turns the counts into per-bucket offsets on that small table,
  and numbers rows within each (key, bucket). No task ever holds more than one bucket
  (an hour by default, a minute for busy keys) of one key.
* ``newest_rows`` and ``oldest_rows`` keep the rows at one end of each key the same
  way, numbering only the buckets that hold them.
* ``with_blocks`` cuts the numbered series into blocks of ``block_rows`` rows and
  copies the last ``back`` rows of each block into the next one (and the first
  ``ahead`` rows into the previous one), so bounded row frames (moving averages, lags,
  leads) can run per (key, block). Callers drop the copies afterwards.
* ``running_sums`` computes unbounded running sums as block totals, offsets over the
  small block table, and running sums inside each block.
* ``previous_row`` fetches the previous row's values with an equi-join on position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import DAY_SECONDS

BLOCK_ROWS = 200_000
BUCKET_SECONDS = 3600
# bucket for rows whose time is NULL: they sort first, so it lies below every real bucket
LOWEST_BUCKET = -(1 << 62)


def day_number(ts: str | Column) -> Column:
    """Whole UTC days since the epoch; a coarse, order-preserving bucket for numbering."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / DAY_SECONDS)


def _never_null(c: Column, fill: int) -> Column:
    """``c`` as a non-nullable long (NULL becomes ``fill``).

    Bucket keys that Spark knows cannot be NULL make an inner join on them infer no
    ``IS NOT NULL`` filter, so the counting branch and the row branch of a plan stay
    identical and share one scan and one shuffle.
    """
    return F.coalesce(c.cast("long"), F.lit(fill).cast("long"))


def _bucket_of(df: DataFrame, order: list[str], bucket: Column | None, bucket_seconds: int) -> Column:
    """``bucket`` if given, else an existing ``_bkt``, else epoch buckets of the first order column.

    A NULL order value sorts first, so it goes to ``LOWEST_BUCKET``.
    """
    if bucket is not None:
        return bucket
    if "_bkt" in df.columns:
        return F.col("_bkt")
    return _never_null(F.floor(F.unix_seconds(F.col(order[0])) / bucket_seconds), LOWEST_BUCKET)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], *, bucket: Column | None = None,
                bucket_seconds: int = BUCKET_SECONDS,
                pos: str = "pos", total: str | None = "n_rows") -> DataFrame:
    """Add ``pos`` (1-based position by ``order`` within ``keys``) and the series length.

    ``bucket`` must not decrease along ``order``; it defaults to an existing ``_bkt``
    column (see ``cleaning.clean_bars``), else to ``bucket_seconds``-wide epoch buckets
    of the first order column. Ties in ``order`` are broken arbitrarily,
    so pass a unique order.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_bkt", _bucket_of(df, order, bucket, bucket_seconds))
    counts = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bkt")
    cols = [*keys, "_bkt",
            F.coalesce(F.sum("_cnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("_off")]
    if total:
        cols.append(F.sum("_cnt").over(Window.partitionBy(*keys)).alias(total))
    offsets = counts.select(*cols)
    within = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    return (d.join(offsets, [*keys, "_bkt"])
            .withColumn(pos, F.col("_off") + F.row_number().over(within))
            .drop("_bkt", "_off"))


def _edge_rows(df: DataFrame, keys: list[str], order: list[str], n: int, newest: bool, bucket: Column | None,
               bucket_seconds: int, rank: str, total: str) -> DataFrame:
    def direction(c: str) -> Column:
        return F.col(c).desc() if newest else F.col(c).asc()

    d = df.withColumn("_bkt", _bucket_of(df, order, bucket, bucket_seconds))
    counts = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    outside = Window.partitionBy(*keys).orderBy(direction("_bkt")).rowsBetween(Window.unboundedPreceding, -1)
    needed = (counts.select(*keys, "_bkt", F.coalesce(F.sum("_cnt").over(outside), F.lit(0)).alias("_skip"),
                            F.sum("_cnt").over(Window.partitionBy(*keys)).alias(total))
              .filter(F.col("_skip") < n))
    within = Window.partitionBy(*keys, "_bkt").orderBy(*[direction(c) for c in order])
    return (d.join(needed, [*keys, "_bkt"])
            .withColumn(rank, F.col("_skip") + F.row_number().over(within))
            .filter(F.col(rank) <= n)
            .drop("_bkt", "_skip"))


def newest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, *,
                bucket: Column | None = None, bucket_seconds: int = BUCKET_SECONDS, pos: str = "pos",
                total: str = "n_rows", from_end: str = "from_end") -> DataFrame:
    """The newest ``n`` rows by ``order`` within ``keys``, with ``from_end`` (1 = newest), ``pos`` and the length.

    Row counts per (key, bucket) show which buckets hold the newest ``n`` rows; only
    the rows of those buckets are joined and numbered. A long history is counted (which
    combines map-side) but never sorted, so the work after counting is about ``n`` rows
    per key. Buckets follow ``number_rows``; ties in ``order`` are broken arbitrarily.
    """
    out = _edge_rows(df, list(keys), list(order), n, True, bucket, bucket_seconds, from_end, total)
    return (out.withColumn(from_end, F.col(from_end).cast("int"))
            .withColumn(pos, F.col(total) - F.col(from_end) + 1))


def oldest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, *,
                bucket: Column | None = None, bucket_seconds: int = BUCKET_SECONDS, pos: str = "pos",
                total: str = "n_rows") -> DataFrame:
    """The oldest ``n`` rows by ``order`` within ``keys``, with ``pos`` (1 = oldest) and the length.

    Numbers only the buckets that hold them, as ``newest_rows`` does.
    """
    return _edge_rows(df, list(keys), list(order), n, False, bucket, bucket_seconds, pos, total)


def with_blocks(df: DataFrame, keys: Sequence[str], back: int, ahead: int = 0, *, pos: str = "pos",
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``_blk`` and ``_copy``: window over ``partitionBy(*keys, '_blk').orderBy(pos)``.

    Rows whose frame reaches at most ``back`` rows behind and ``ahead`` rows ahead get
    exact results when ``_copy`` is false. Filter ``~_copy`` before using the output.
    """
    if back >= block_rows or ahead >= block_rows:
        raise ValueError("block_rows must exceed the frame reach")
    p = F.col(pos) - 1
    home = F.floor(p / block_rows)
    within = F.pmod(p, F.lit(block_rows))
    targets = F.array(
        home,
        F.when(within >= block_rows - back, home + 1),
        F.when((within < ahead) & (home > 0), home - 1),
    )
    return (df.withColumn("_home", home)
            .withColumn("_blk", F.explode(F.filter(targets, lambda x: x.isNotNull())))
            .withColumn("_copy", F.col("_blk") != F.col("_home"))
            .drop("_home"))


def block_window(keys: Sequence[str], pos: str = "pos"):
    return Window.partitionBy(*keys, "_blk").orderBy(pos)


def drop_copies(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_copy")).drop("_blk", "_copy")


def running_sums(df: DataFrame, keys: Sequence[str], values: dict[str, Column], *, pos: str = "pos",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add running sums (current row included) of ``values`` along ``pos`` within ``keys``.

    ``values`` maps output names to expressions; NULL terms count as 0.
    """
    keys = list(keys)
    d = df.withColumn("_rb", _never_null(F.floor((F.col(pos) - 1) / block_rows), -1))
    for name, expr in values.items():
        d = d.withColumn(f"_v_{name}", F.coalesce(expr.cast("double"), F.lit(0.0)))
    part = d.groupBy(*keys, "_rb").agg(*[F.sum(f"_v_{n}").alias(f"_p_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(*keys, "_rb", *[F.coalesce(F.sum(f"_p_{n}").over(before), F.lit(0.0)).alias(f"_o_{n}")
                                          for n in values])
    upto = Window.partitionBy(*keys, "_rb").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    out = d.join(offsets, [*keys, "_rb"])
    for n in values:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(upto))
    return out.drop("_rb", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def previous_row(df: DataFrame, keys: Sequence[str], cols: Sequence[str], *, pos: str = "pos",
                 prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` from the row at ``pos - 1`` of the same series (NULL on the first)."""
    keys = list(keys)
    prev = df.select(*keys, (F.col(pos) + 1).alias(pos), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(prev, [*keys, pos], "left")
