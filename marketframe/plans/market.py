"""Market-data queries: clean bars, series tools, indicators and the band-RSI board.

Every query function takes ``(spark, tables_dir)``, reads the market tables it needs
from that folder and returns a DataFrame; nothing is collected. ``*_SQL`` constants
state the same result in SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import utc_date
from marketframe.operators import bars as B
from marketframe.operators import cleaning
from marketframe.operators.indicators import with_band_rsi_signal, with_indicators
from marketframe.operators.sequence import number_rows
from marketframe.plans.sql_common import (
    BAND_RSI_SIGNAL_SQL,
    CLEAN_BARS_SQL,
    INDICATOR_BARS_SQL,
    QUOTE_BARS_SQL,
)
from marketframe.operators.sequence import BUCKET_SECONDS
from marketframe.session import by_partition, job_dir, materialize
from marketframe.sources.tables import Tables


def clean_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS)


# ---------------------------------------------------------------- cleaning and series tools

def candle_cleaning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bars; conflicting rows and per-reason drop counts are written aside.

    Writes ``conflicts`` (the quarantined rows) and ``report`` under ``out_dir`` (a new
    run folder under the shared folder by default) and returns the clean bars. The raw
    candles are read once: their distinct row versions are written once and all three
    outputs come from that table.
    """
    candles = Tables(spark, tables_dir).candles
    out = out_dir or job_dir(spark, "candle_cleaning")
    versions = materialize(cleaning.candle_versions(candles))
    cleaning.versions_conflicts(versions).write.mode("errorifexists").parquet(f"{out}/conflicts")
    cleaning.versions_report(versions).coalesce(1).write.mode("errorifexists").parquet(f"{out}/report")
    return cleaning.versions_clean_bars(versions)


CANDLE_CLEANING_SQL = CLEAN_BARS_SQL


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars numbered by time within each symbol, sorted by symbol then ts."""
    bars = B.with_positions(clean_candles(spark, tables_dir))
    return bars.select("symbol", "ts", "pos", "close").orderBy("symbol", "ts")


SORT_SERIES_SQL = f"""
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos, close
FROM ({CLEAN_BARS_SQL}) ORDER BY symbol, ts
"""


def latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest clean bar of every symbol."""
    return B.latest_bars(clean_candles(spark, tables_dir)).select(*cleaning.BAR_COLUMNS)


LATEST_ROW_SQL = f"""
SELECT symbol, ts, open, high, low, close, volume FROM ({CLEAN_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""


def tail_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Newest ``n`` clean bars of each symbol, ``from_end`` 1 for the newest."""
    return B.tail_bars(clean_candles(spark, tables_dir), n).select("symbol", "ts", "from_end", "close", "volume")


TAIL_ROWS_SQL = f"""
SELECT symbol, ts, from_end, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INTEGER AS from_end FROM ({CLEAN_BARS_SQL}))
WHERE from_end <= 1000
"""


def warmup_trim(spark: SparkSession, tables_dir: str, warmup: int = 20) -> DataFrame:
    """Clean bars from position ``warmup + 1`` on; shorter series give nothing."""
    bars = B.with_positions(clean_candles(spark, tables_dir))
    return bars.filter(F.col("pos") > warmup).select("symbol", "ts", "pos", "open", "high", "low", "close",
                                                     "volume")


WARMUP_TRIM_SQL = f"""
SELECT symbol, ts, pos, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos FROM ({CLEAN_BARS_SQL}))
WHERE pos > 20
"""


def price_grid(spark: SparkSession, tables_dir: str, size: float = 1.0) -> DataFrame:
    """Fixed price grid around each close: buy level below it, sell level one step up."""
    bars = clean_candles(spark, tables_dir)
    buy = (F.col("close") / size).cast("long").cast("double") * size
    return bars.select("symbol", "ts", "close", buy.alias("buy_level"), (buy + size).alias("sell_level"))


PRICE_GRID_SQL = f"""
SELECT symbol, ts, close, trunc(close / 1.0) * 1.0 AS buy_level, trunc(close / 1.0) * 1.0 + 1.0 AS sell_level
FROM ({CLEAN_BARS_SQL})
"""


def daily_base_price(spark: SparkSession, tables_dir: str, field: str = "high") -> DataFrame:
    """Each bar's base price from the latest completed UTC day's daily candle."""
    bars = clean_candles(spark, tables_dir)
    return B.with_base_price(bars, field).select("symbol", "ts", "base_day", "base_price")


DAILY_BASE_PRICE_SQL = f"""
WITH c AS ({CLEAN_BARS_SQL}),
d AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, max(high) AS high FROM c GROUP BY 1, 2),
b AS (SELECT symbol, day, lag(day) OVER (PARTITION BY symbol ORDER BY day) AS base_day,
             lag(high) OVER (PARTITION BY symbol ORDER BY day) AS base_price FROM d)
SELECT c.symbol, c.ts, b.base_day, b.base_price
FROM c JOIN b ON c.symbol = b.symbol AND CAST(timezone('UTC', c.ts) AS DATE) = b.day
"""


# ---------------------------------------------------------------- indicators

def sma(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Mean close of the last ``n`` clean bars; NULL until ``n`` exist."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=n, rsi=None, bands=None)
    return x.select("symbol", "ts", "close", "ma")


SMA_SQL = f"SELECT symbol, ts, close, ma FROM ({INDICATOR_BARS_SQL})"


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative parts of the change from the previous clean bar (0 on the first)."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=None, rsi=None, bands=None, gain_loss=True)
    return x.select("symbol", "ts", "close", "gain", "loss")


GAIN_LOSS_SQL = f"SELECT symbol, ts, close, gain, loss FROM ({INDICATOR_BARS_SQL})"


def rsi(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """RSI with simple means over ``n`` clean bars."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=None, rsi=n, bands=None)
    return x.select("symbol", "ts", "close", "rsi")


RSI_SQL = f"SELECT symbol, ts, close, rsi FROM ({INDICATOR_BARS_SQL})"


def bollinger(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """ma plus and minus two sample standard deviations of the last ``n`` closes."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=n, rsi=None, bands=n)
    return x.select("symbol", "ts", "close", "ma", "upper", "lower")


BOLLINGER_SQL = f"SELECT symbol, ts, close, ma, upper, lower FROM ({INDICATOR_BARS_SQL})"


def true_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True range of each clean bar against the previous bar's close."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=None, rsi=None, bands=None, true_range=True)
    return x.select("symbol", "ts", "tr")


TRUE_RANGE_SQL = f"SELECT symbol, ts, tr FROM ({INDICATOR_BARS_SQL})"


def atr(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Average true range: mean of the last ``n`` true ranges."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=None, rsi=None, bands=None, atr=n)
    return x.select("symbol", "ts", "tr", "atr")


ATR_SQL = f"SELECT symbol, ts, tr, atr FROM ({INDICATOR_BARS_SQL})"


def indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MA(20), RSI(14), Bollinger(20), true range and ATR(14) in one pass."""
    x = with_indicators(clean_candles(spark, tables_dir), ma=20, rsi=14, bands=20, atr=14)
    return x.select("symbol", "ts", "close", "ma", "rsi", "upper", "lower", "tr", "atr")


INDICATORS_SQL = f"SELECT symbol, ts, close, ma, rsi, upper, lower, tr, atr FROM ({INDICATOR_BARS_SQL})"


def signal_band_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band-RSI(6) label of every clean bar and the rule that fired."""
    x = with_band_rsi_signal(clean_candles(spark, tables_dir), rsi=6)
    return x.select("symbol", "ts", "signal", "reason")


SIGNAL_BAND_RSI_SQL = f"SELECT symbol, ts, signal, reason FROM ({BAND_RSI_SIGNAL_SQL})"


def indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market board: each symbol's newest clean bar with indicators and band-RSI signal.

    The newest bar's MA(20) and bands look back 20 bars and its RSI(6) 7 closes, so only
    each symbol's newest 21 bars are enriched; they keep their positions in the whole
    series, so a short series still shows no indicator before its warm-up.
    """
    tail = B.tail_bars(clean_candles(spark, tables_dir), 21).drop("from_end")
    x = with_band_rsi_signal(tail, rsi=6, keep_pos=True)
    return (x.filter(F.col("pos") == F.col("n_rows"))
            .select("symbol", "ts", "close", "ma", "rsi", "upper", "lower", "signal", "reason"))


INDICATOR_SNAPSHOT_SQL = f"""
SELECT symbol, ts, close, ma, rsi6 AS rsi, upper, lower, signal, reason FROM ({BAND_RSI_SIGNAL_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""


# ---------------------------------------------------------------- quotes to bars

def resample_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute OHLCV bars from the newest snapshot of each 1-minute candle."""
    return B.resample_quotes(Tables(spark, tables_dir).quotes)


RESAMPLE_BARS_SQL = QUOTE_BARS_SQL


def merged_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    fresh = B.resample_quotes(t.quotes)
    return B.upsert_bars(cleaning.clean_bars(t.candles), fresh)


def bar_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored clean bars replaced or extended by bars built from quotes.

    The merged bars are written as a new snapshot (a fresh folder, never the table
    being read) and the snapshot is returned.
    """
    out = out_dir or job_dir(spark, "bar_upsert")
    merged = merged_bars(spark, tables_dir)
    by_partition(merged.withColumn("date", utc_date("ts")), "date").write.mode("errorifexists").partitionBy("date").parquet(out)
    return spark.read.parquet(out).select(*cleaning.BAR_COLUMNS, "source")


BAR_UPSERT_SQL = f"""
WITH q AS ({QUOTE_BARS_SQL}), c AS ({CLEAN_BARS_SQL})
SELECT symbol, ts, open, high, low, close, volume, 'quote' AS source FROM q
UNION ALL
SELECT symbol, ts, open, high, low, close, volume, 'stored' AS source FROM c
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.symbol = c.symbol AND q.ts = c.ts)
"""


def numbered_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_rows(clean_candles(spark, tables_dir), ["symbol"], ["ts"])
