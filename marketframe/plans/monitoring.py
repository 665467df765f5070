"""Data-quality and execution monitoring: quote feed health, daily candles, fill latency.

Each query takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same results
in SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import finite, utc_date
from marketframe.operators import orders
from marketframe.operators.cleaning import clean_bars
from marketframe.plans.sql_common import CLEAN_BARS_SQL
from marketframe.plans.trading import CURRENT_ORDERS_SQL, DISTINCT_FILLS_SQL
from marketframe.session import spread
from marketframe.sources.tables import Tables

LATE_SECONDS = 120


def quote_feed_health(spark: SparkSession, tables_dir: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per symbol: how the quote poller behaved.

    rows polled, repeated deliveries (rows beyond one per seq), rows with an unusable
    price, distinct 1-minute candles seen with a usable price, usable quotes that
    arrived more than ``late_seconds`` after their candle started, and the largest
    arrival lag in seconds. Nearly every seq is a group of its own, and so is every other
    minute: both are dealt to as many tasks as the number of quotes asks for.
    """
    q = Tables(spark, tables_dir).quotes
    rows = q.count()
    valid = finite("price") > 0
    per_seq = spread(q, rows, "symbol", "seq").groupBy("symbol", "seq").agg(
        F.count(F.lit(1)).alias("_n"), F.first("ts").alias("ts"), F.first("received_ts").alias("received_ts"),
        F.max(F.coalesce(valid, F.lit(False)).cast("int")).alias("_ok"))
    lag = F.unix_micros("received_ts") - F.unix_micros("ts")
    ok = F.col("_ok") == 1
    per_minute = spread(per_seq, rows, "symbol", "ts").groupBy("symbol", "ts").agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated"),
        F.sum(F.when(~ok, F.col("_n")).otherwise(0)).alias("invalid"), F.max("_ok").alias("_ok"),
        F.count_if(ok & (lag > late_seconds * 1_000_000)).alias("late"), F.max(F.when(ok, lag)).alias("_lag"))
    return per_minute.groupBy("symbol").agg(
        F.sum("rows").alias("rows"), F.sum("repeated").alias("repeated"), F.sum("invalid").alias("invalid"),
        F.count_if(ok & F.col("ts").isNotNull()).alias("minutes"), F.sum("late").alias("late"),
        (F.max("_lag") / 1_000_000).alias("max_lag_s"))


QUOTE_FEED_HEALTH_SQL = """
WITH s AS (SELECT symbol, seq, count(*) AS n, any_value(ts) AS ts, any_value(received_ts) AS received_ts,
                  bool_or(price > 0 AND NOT isnan(price)) AS ok
           FROM quotes GROUP BY symbol, seq)
SELECT symbol, sum(n) AS "rows", sum(n - 1) AS repeated, sum(CASE WHEN ok THEN 0 ELSE n END) AS invalid,
  count(DISTINCT CASE WHEN ok THEN ts END) AS minutes,
  count(*) FILTER (WHERE ok AND epoch_us(received_ts) - epoch_us(ts) > 120000000) AS late,
  max(CASE WHEN ok THEN epoch_us(received_ts) - epoch_us(ts) END) / 1000000 AS max_lag_s
FROM s GROUP BY symbol
"""


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV per symbol and UTC date from clean 5-minute bars, with the bar count."""
    bars = clean_bars(Tables(spark, tables_dir).candles)
    return (bars.withColumn("day", utc_date("ts")).groupBy("symbol", "day")
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


DAILY_CANDLES_SQL = f"""
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, arg_min(open, ts) AS open, max(high) AS high,
  min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
FROM ({CLEAN_BARS_SQL}) GROUP BY ALL
"""


def fill_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: how fast orders fill.

    Over current orders with at least one fill (redelivered fills once): orders, fills,
    mean and largest delay in seconds from the order's time to its first fill.
    """
    t = Tables(spark, tables_dir)
    cur = orders.current_orders(t.trade_orders).select("order_id", "account", F.col("ts").alias("order_ts"))
    first = (orders.distinct_fills(t.fills).groupBy("order_id")
             .agg(F.min("ts").alias("first_fill"), F.count(F.lit(1)).alias("n")))
    delay = (F.unix_micros("first_fill") - F.unix_micros("order_ts")) / 1_000_000
    return (cur.join(first, "order_id").withColumn("delay", delay).groupBy("account")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("fills"), F.avg("delay").alias("mean_delay_s"),
                 F.max("delay").alias("max_delay_s")))


FILL_LATENCY_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
f AS (SELECT order_id, min(ts) AS first_fill, count(*) AS n FROM ({DISTINCT_FILLS_SQL}) GROUP BY order_id)
SELECT o.account, count(*) AS orders, sum(f.n) AS fills,
  avg((epoch_us(f.first_fill) - epoch_us(o.ts)) / 1000000) AS mean_delay_s,
  max((epoch_us(f.first_fill) - epoch_us(o.ts)) / 1000000) AS max_delay_s
FROM o JOIN f ON o.order_id = f.order_id GROUP BY o.account
"""
