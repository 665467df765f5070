"""Backward as-of lookup: each event gets the latest reference row at or before its time.

The plain formulation (union, then ``last(..., ignorenulls)`` over a window per key)
sorts a whole key in one task. Here the running lookup is done per (key, time bucket);
events that find nothing in their own bucket take the last reference row of the
nearest earlier bucket that has one, which a small per-bucket summary table provides
(one row per key and bucket). Every window is bounded by one bucket of one key, or by
the number of buckets of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def _bucket(c: str, bucket_us: int):
    return F.floor(F.unix_micros(F.col(c)) / bucket_us)


def asof_backward(events: DataFrame, refs: DataFrame, keys: Sequence[str], event_time: str, ref_time: str,
                  values: Sequence[str], bucket_us: int = HOUR_US, prefix: str = "") -> DataFrame:
    """Add ``values`` (and ``ref_time``) of the latest ``refs`` row with ref_time <= event_time.

    A reference row at exactly the event's time matches. Columns are added with
    ``prefix``; they are NULL when no reference row qualifies. Event rows pass through
    whole (as a struct), so nothing has to be joined back by a row id.
    """
    keys = list(keys)
    carried = [ref_time, *values]
    ev_cols = events.columns
    ref = refs.select(*keys, F.col(ref_time).alias("_t"), F.struct(*[F.col(c) for c in carried]).alias("_ref"))
    ref_type = ref.schema["_ref"].dataType
    ev_type = events.select(F.struct(*ev_cols).alias("_ev")).schema["_ev"].dataType
    r = ref.select(*keys, "_t", "_ref", F.lit(0).alias("_tag"), F.lit(None).cast(ev_type).alias("_ev"))
    e = events.select(*keys, F.col(event_time).alias("_t"), F.lit(None).cast(ref_type).alias("_ref"),
                      F.lit(1).alias("_tag"), F.struct(*ev_cols).alias("_ev"))
    both = r.unionByName(e).withColumn("_b", _bucket("_t", bucket_us))
    within = Window.partitionBy(*keys, "_b").orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    near = (both.withColumn("_hit", F.last("_ref", ignorenulls=True).over(within))
            .filter(F.col("_tag") == 1).select(*keys, "_b", "_hit", "_ev"))
    last_in_bucket = (ref.withColumn("_b", _bucket("_t", bucket_us)).groupBy(*keys, "_b")
                      .agg(F.max_by("_ref", "_t").alias("_last")))
    buckets = near.select(*keys, "_b").unionByName(last_in_bucket.select(*keys, "_b")).distinct()
    carry = buckets.join(last_in_bucket, [*keys, "_b"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (carry.withColumn("_prev", F.last("_last", ignorenulls=True).over(earlier))
             .select(*keys, "_b", "_prev"))
    out = (near.join(carry, [*keys, "_b"], "left")
           .select("_ev.*", F.coalesce("_hit", "_prev").alias("_m")))
    for c in carried:
        out = out.withColumn(prefix + c, F.col(f"_m.{c}"))
    return out.drop("_m")
