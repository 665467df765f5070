"""SQL fragments shared by the SQL statements that state query results next to the plans.

Each plan module states, next to a query, SQL that computes the same result over the
raw tables registered as views under their names. The tests run that SQL in DuckDB
and compare it with the Spark result.
"""

# Clean bars: exact repeats once, conflicting (symbol, ts) dropped, NULL or NaN close dropped.
CLEAN_BARS_SQL = """
SELECT d.symbol, d.ts, d.open, d.high, d.low, d.close, d.volume
FROM (SELECT DISTINCT symbol, ts, open, high, low, close, volume FROM candles) d
JOIN (SELECT symbol, ts FROM (SELECT DISTINCT symbol, ts, open, high, low, close, volume FROM candles)
      GROUP BY symbol, ts HAVING count(*) = 1) k
  ON d.symbol = k.symbol AND d.ts = k.ts
WHERE d.close IS NOT NULL AND NOT isnan(d.close)
"""


def indicator_bars_sql(base: str) -> str:
    """Bars of ``base`` with position, ma(20), rsi(14) and rsi(6) (simple means), Bollinger(20),
    tr and atr(14)."""
    return INDICATOR_TEMPLATE.replace("{base}", base)


INDICATOR_TEMPLATE = """
WITH c AS ({base}),
s AS (
  SELECT *, row_number() OVER w AS pos, lag(close) OVER w AS prev_close
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
g AS (
  SELECT *,
    coalesce(greatest(close - prev_close, 0), 0) AS gain,
    coalesce(greatest(prev_close - close, 0), 0) AS loss,
    greatest(CASE WHEN isnan(high) OR isnan(low) THEN NULL ELSE high - low END,
             CASE WHEN isnan(high) THEN NULL ELSE abs(high - prev_close) END,
             CASE WHEN isnan(low) THEN NULL ELSE abs(low - prev_close) END) AS tr
  FROM s
),
m AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
    stddev_samp(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20,
    avg(gain) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
    avg(loss) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14,
    avg(gain) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS g6,
    avg(loss) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS l6,
    avg(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS tr14,
    count(tr) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ntr14
  FROM g
)
SELECT symbol, ts, open, high, low, close, volume, pos, gain, loss, tr,
  CASE WHEN pos >= 20 THEN ma20 END AS ma,
  CASE WHEN pos >= 20 THEN ma20 + 2 * sd20 END AS upper,
  CASE WHEN pos >= 20 THEN ma20 - 2 * sd20 END AS lower,
  CASE WHEN pos >= 14 THEN CASE WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) WHEN g14 > 0 THEN 100.0 END END AS rsi,
  CASE WHEN pos >= 6 THEN CASE WHEN l6 > 0 THEN 100 - 100 / (1 + g6 / l6) WHEN g6 > 0 THEN 100.0 END END AS rsi6,
  CASE WHEN ntr14 = 14 THEN tr14 END AS atr
FROM m
"""

INDICATOR_BARS_SQL = indicator_bars_sql(CLEAN_BARS_SQL)


def band_rsi_signal_sql(indicator_sql: str) -> str:
    """Band-RSI signal over indicator rows (rsi over 6 bars)."""
    return BAND_RSI_TEMPLATE.replace("{indicators}", indicator_sql)


BAND_RSI_TEMPLATE = """
SELECT *,
  CASE WHEN close < lower AND rsi6 < 30 THEN 'BUY'
       WHEN close > upper AND rsi6 > 70 THEN 'SELL'
       WHEN close > ma AND rsi6 > 70 THEN 'SELL'
       WHEN close < ma AND rsi6 < 30 THEN 'BUY' ELSE 'HOLD' END AS signal,
  CASE WHEN (close < lower AND rsi6 < 30) OR (close > upper AND rsi6 > 70) THEN 'band'
       WHEN (close > ma AND rsi6 > 70) OR (close < ma AND rsi6 < 30) THEN 'ma' END AS reason
FROM ({indicators})
"""

BAND_RSI_SIGNAL_SQL = band_rsi_signal_sql(INDICATOR_BARS_SQL)

# Newest valid snapshot per (symbol, minute) of quotes.
MINUTE_SNAPSHOTS_SQL = """
SELECT symbol, ts, arg_max(price, seq) AS price, arg_max_null(volume, seq) AS volume, max(seq) AS seq
FROM quotes WHERE price > 0 AND NOT isnan(price)
GROUP BY symbol, ts
"""

# 5-minute bars from the snapshots.
QUOTE_BARS_SQL = f"""
SELECT symbol, to_timestamp(floor(epoch(ts) / 300) * 300) AS ts,
  arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
  sum(volume) AS volume, count(*)::INTEGER AS minutes
FROM ({MINUTE_SNAPSHOTS_SQL})
GROUP BY 1, 2
"""
