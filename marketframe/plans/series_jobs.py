"""Series queries and jobs: reversal and band-RSI signals, trips, as-of lookups, appends, storage.

Each query takes ``(spark, tables_dir)``; jobs write under a new run folder of the
shared folder unless ``out_dir`` is given. ``*_SQL`` constants state results in SQL
where SQL can, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import utc_date
from marketframe.operators import sequential as S
from marketframe.operators.asof import asof_backward
from marketframe.operators.bars import resample_quotes, tail_bars, upsert_bars
from marketframe.operators.cleaning import BAR_COLUMNS, clean_bars, minute_snapshots, valid_quotes
from marketframe.operators.indicators import with_band_rsi_signal, with_indicators, with_ma
from marketframe.plans.market import BAR_UPSERT_SQL
from marketframe.plans.sql_common import (
    BAND_RSI_SIGNAL_SQL,
    CLEAN_BARS_SQL,
    INDICATOR_BARS_SQL,
    MINUTE_SNAPSHOTS_SQL,
    band_rsi_signal_sql,
    indicator_bars_sql,
)
from marketframe.operators.sequence import BUCKET_SECONDS, oldest_rows
from marketframe.session import by_partition, job_dir, materialize
from marketframe.sources.tables import SCHEMAS, Tables


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS)


# ---------------------------------------------------------------- path-dependent signals

def signal_band_reversal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull-back signal around the 20-bar MA with high and low watermarks carried along each series."""
    return S.band_reversal(with_ma(clean(spark, tables_dir), 20))


def band_reversal_job(spark: SparkSession, tables_dir: str, n: int = 998) -> DataFrame:
    """Each symbol's reversal decision from a fresh scan over its newest ``n`` bars."""
    tail = tail_bars(clean(spark, tables_dir), n)
    return S.last_reversal_on_tail(tail)


def band_rsi_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_band_rsi_signal(clean(spark, tables_dir), rsi=6)


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band-RSI signals paired into long-only holding periods and their price growth."""
    return S.round_trips(band_rsi_signals(spark, tables_dir))


ROUND_TRIPS_SQL = f"""
WITH a AS (SELECT symbol, ts, close, signal FROM ({BAND_RSI_SIGNAL_SQL}) WHERE signal IN ('BUY', 'SELL')),
t AS (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM a),
x AS (SELECT * FROM t WHERE coalesce(prev, 'SELL') <> signal),
k AS (SELECT *, lead(ts) OVER w AS exit_ts, lead(close) OVER w AS exit_price FROM x
      WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts AS entry_ts, close AS entry_price, exit_ts, exit_price, exit_price / close AS growth
FROM k WHERE signal = 'BUY'
"""


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: signal counts, closed and open long-only trips and compounded growth."""
    sig = materialize(band_rsi_signals(spark, tables_dir).select("symbol", "ts", "close", "signal"))
    counts = sig.groupBy("symbol").agg(
        F.count_if(F.col("signal") == "BUY").alias("buys"), F.count_if(F.col("signal") == "SELL").alias("sells"),
        F.count_if(F.col("signal") == "HOLD").alias("holds"))
    trips = S.round_trips(sig).groupBy("symbol").agg(
        F.count("exit_ts").alias("closed_trips"), F.count_if(F.col("exit_ts").isNull()).alias("open_trips"),
        F.product("growth").alias("_g"))
    return (counts.join(trips, "symbol", "left")
            .select("symbol", "buys", "sells", "holds",
                    F.coalesce("closed_trips", F.lit(0)).cast("long").alias("closed_trips"),
                    F.coalesce("open_trips", F.lit(0)).cast("long").alias("open_trips"),
                    F.coalesce("_g", F.lit(1.0)).alias("growth")))


SIGNAL_BACKTEST_SQL = f"""
WITH c AS (SELECT symbol, count(*) FILTER (WHERE signal = 'BUY') AS buys, count(*) FILTER (WHERE signal = 'SELL') AS sells,
             count(*) FILTER (WHERE signal = 'HOLD') AS holds FROM ({BAND_RSI_SIGNAL_SQL}) GROUP BY symbol),
t AS (SELECT symbol, count(exit_ts) AS closed, count(*) FILTER (WHERE exit_ts IS NULL) AS open_,
        product(growth) AS g FROM ({ROUND_TRIPS_SQL}) GROUP BY symbol)
SELECT c.*, coalesce(t.closed, 0) AS closed_trips, coalesce(t.open_, 0) AS open_trips, coalesce(t.g, 1.0) AS growth
FROM c LEFT JOIN t ON c.symbol = t.symbol
"""


def sample_rows(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """50 seeded draws per symbol of a bar position in 2..min(1001, n), with the previous close."""
    return S.sample_draws(oldest_rows(clean(spark, tables_dir), ["symbol"], ["ts"], S.SAMPLE_SPAN + 1), seed)


# ---------------------------------------------------------------- quotes against bars

def asof_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid quote with the indicators of the latest 5-minute bar finished by its time.

    All quotes of one (symbol, ts) share the answer, and polls repeat each minute many
    times, so the as-of lookup runs on the distinct (symbol, ts) pairs only and its
    result is joined back to the quotes; a busy minute of a busy symbol is then one row
    in the lookup. Repeated deliveries (same ``seq``) are copies with the same symbol
    and time, so the quotes are hash-partitioned once by (symbol, ts), which serves both
    removing repeats and the final join; the distinct times are reduced map-side.
    """
    t = Tables(spark, tables_dir)
    valid = valid_quotes(t.quotes)
    q = (valid.select("symbol", "seq", "ts", "price").repartition("symbol", "ts")
         .dropDuplicates(["symbol", "ts", "seq"]))
    bars = with_indicators(clean_bars(t.candles, BUCKET_SECONDS), ma=20, rsi=14, bands=20).select(
        "symbol", F.col("ts").alias("bar_ts"), (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("_end"),
        "ma", "rsi", "upper", "lower")
    times = materialize(valid.select("symbol", "ts").distinct())  # the lookup reads them twice
    lookup = asof_backward(times, bars, ["symbol"], "ts", "_end", ["bar_ts", "ma", "rsi", "upper", "lower"]).drop("_end")
    return q.join(lookup, ["symbol", "ts"], "left").select(
        "symbol", "seq", "ts", "price", "bar_ts", "ma", "rsi", "upper", "lower")


VALID_QUOTES_SQL = "SELECT * FROM quotes WHERE price > 0 AND NOT isnan(price) QUALIFY row_number() OVER (PARTITION BY seq) = 1"

ASOF_INDICATORS_SQL = f"""
WITH q AS ({VALID_QUOTES_SQL}),
b AS (SELECT symbol, ts AS bar_ts, ts + INTERVAL 5 MINUTE AS bar_end, ma, rsi, upper, lower FROM ({INDICATOR_BARS_SQL}))
SELECT q.symbol, q.seq, q.ts, q.price, b.bar_ts, b.ma, b.rsi, b.upper, b.lower
FROM q ASOF LEFT JOIN b ON q.symbol = b.symbol AND q.ts >= b.bar_end
"""


def append_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched bars plus the newest snapshot of each polled minute, the latter with empty indicators."""
    t = Tables(spark, tables_dir)
    series = with_indicators(clean_bars(t.candles, BUCKET_SECONDS), ma=20, rsi=14, bands=20).select(
        "symbol", "ts", F.lit("bar").alias("source"), F.col("close").alias("price"), "volume", "ma", "rsi",
        "upper", "lower")
    ticks = minute_snapshots(t.quotes).select(
        "symbol", "ts", F.lit("tick").alias("source"), "price", "volume",
        *[F.lit(None).cast("double").alias(c) for c in ("ma", "rsi", "upper", "lower")])
    return series.unionByName(ticks)


APPEND_TICKS_SQL = f"""
SELECT symbol, ts, 'bar' AS source, close AS price, volume, ma, rsi, upper, lower FROM ({INDICATOR_BARS_SQL})
UNION ALL
SELECT symbol, ts, 'tick', price, volume, NULL, NULL, NULL, NULL FROM ({MINUTE_SNAPSHOTS_SQL})
"""


def pending_series(spark: SparkSession, tables_dir: str, warmup: int = 20) -> DataFrame:
    """Series of a mixed store whose first row has no moving average yet.

    The store holds enriched, warm-up-trimmed bars (their first row has an MA) and the
    raw polled ticks newer than a symbol's last bar, appended after them (no MA). A symbol whose earliest stored row has no
    MA has not been enriched and trimmed yet and is listed with its first time and row
    count; trimmed series are skipped, so they are never trimmed twice. At equal times a
    bar row sorts before a tick row.
    """
    t = Tables(spark, tables_dir)
    trimmed = (with_indicators(clean_bars(t.candles, BUCKET_SECONDS), ma=20, rsi=None, bands=None, keep_pos=True)
               .filter(F.col("pos") > warmup).select("symbol", "ts", "ma", F.lit(0).alias("k")))
    last = trimmed.groupBy("symbol").agg(F.max("ts").alias("_last"))
    ticks = (minute_snapshots(t.quotes).join(last, "symbol", "left")
             .filter(F.col("_last").isNull() | (F.col("ts") > F.col("_last")))
             .select("symbol", "ts", F.lit(None).cast("double").alias("ma"), F.lit(1).alias("k")))
    store = trimmed.unionByName(ticks)
    first = store.groupBy("symbol").agg(
        F.min_by(F.struct("ts", "ma"), F.struct("ts", "k")).alias("_first"), F.count(F.lit(1)).alias("rows"))
    return (first.filter(F.col("_first.ma").isNull())
            .select("symbol", F.col("_first.ts").alias("first_ts"), "rows"))


PENDING_SERIES_SQL = f"""
WITH b AS (SELECT symbol, ts, 0 AS k, ma FROM ({INDICATOR_BARS_SQL}) WHERE pos > 20),
l AS (SELECT symbol, max(ts) AS last_ts FROM b GROUP BY symbol),
t AS (SELECT m.symbol, m.ts, 1 AS k, NULL::DOUBLE AS ma FROM ({MINUTE_SNAPSHOTS_SQL}) m
      LEFT JOIN l ON m.symbol = l.symbol WHERE l.last_ts IS NULL OR m.ts > l.last_ts),
s AS (SELECT * FROM b UNION ALL SELECT * FROM t)
SELECT symbol, arg_min(ts, (ts, k)) AS first_ts, count(*) AS "rows" FROM s GROUP BY symbol
HAVING arg_min_null(ma, (ts, k)) IS NULL
"""

# ---------------------------------------------------------------- stored tables

BAR_STORE_SCHEMA = T.StructType([*SCHEMAS["candles"].fields, T.StructField("date", T.DateType())])


def store_bars(bars: DataFrame, path: str) -> DataFrame:
    """Write bars into a table partitioned by UTC date, replacing only the dates present.

    Returns the stored table read back with its declared schema, so an empty table
    (nothing written yet) still reads with the right columns.
    """
    (by_partition(bars.select(*BAR_COLUMNS).withColumn("date", utc_date("ts")), "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    return bars.sparkSession.read.schema(BAR_STORE_SCHEMA).parquet(path)


def bar_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bars stored as a typed table partitioned by UTC date and read back."""
    out = out_dir or job_dir(spark, "bar_store")
    return store_bars(clean(spark, tables_dir), out)


BAR_STORE_SQL = f"SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date FROM ({CLEAN_BARS_SQL})"

SIGNAL_COLUMNS = ["symbol", "ts", "close", "ma", "rsi", "upper", "lower", "signal", "reason"]


def refreshed_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    merged = upsert_bars(clean_bars(t.candles), resample_quotes(t.quotes)).drop("source")
    return with_band_rsi_signal(merged, rsi=6).select(*SIGNAL_COLUMNS)


def band_rsi_signal_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh bars with the newest quotes, add MA, RSI(6) and bands, and label every bar.

    The signals are written partitioned by UTC date; each run writes its own folder, so
    rerunning gives the same table.
    """
    out = out_dir or job_dir(spark, "band_rsi_signal")
    (by_partition(refreshed_signals(spark, tables_dir).withColumn("date", utc_date("ts")), "date")
     .write.mode("overwrite").partitionBy("date").parquet(out))
    return spark.read.parquet(out).select(*SIGNAL_COLUMNS)


MERGED_BARS_SQL = f"SELECT symbol, ts, open, high, low, close, volume FROM ({BAR_UPSERT_SQL})"
BAND_RSI_SIGNAL_JOB_SQL = f"""
SELECT symbol, ts, close, ma, rsi6 AS rsi, upper, lower, signal, reason
FROM ({band_rsi_signal_sql(indicator_bars_sql(MERGED_BARS_SQL))})
"""
