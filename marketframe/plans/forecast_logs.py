"""Queries over the forecast logs: parsing, signals, deviation statistics, error reports.

Each query takes ``(spark, tables_dir)``. ``*_SQL`` constants give the same result in
SQL over the raw tables, for tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import evaluation as E
from marketframe.operators.cleaning import valid_quotes
from marketframe.session import job_dir, materialize
from marketframe.sources import forecast_log as L
from marketframe.sources.tables import Tables


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_log(Tables(spark, tables_dir).forecast_log)


PARSED_LOG_SQL = r"""
WITH l AS (SELECT symbol, layout, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM forecast_log),
s AS (SELECT *, CASE WHEN t = '' THEN [] ELSE string_split(t, chr(9)) END AS f FROM l),
v AS (
  SELECT symbol, layout, line_no, len(f) AS n,
    CASE WHEN layout = 'C' AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS origin_ts,
    CASE WHEN layout = 'A' AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S')
         WHEN layout = 'B' AND regexp_full_match(f[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS observed_ts,
    CASE layout WHEN 'B' THEN try_cast(trim(f[1]) AS DOUBLE) WHEN 'C' THEN try_cast(trim(f[2]) AS DOUBLE) END AS price,
    CASE layout WHEN 'A' THEN try_cast(trim(f[3]) AS DOUBLE) WHEN 'B' THEN try_cast(trim(f[2]) AS DOUBLE) END AS forecast,
    CASE WHEN layout = 'C' AND length(f[3]) > 0 THEN f[3] END AS trend,
    CASE WHEN layout = 'C' AND ends_with(f[4], '%') THEN try_cast(trim(rtrim(f[4], '%')) AS DOUBLE) END AS range_pct,
    CASE layout WHEN 'A' THEN try_cast(trim(f[2]) AS DOUBLE) WHEN 'B' THEN try_cast(trim(f[4]) AS DOUBLE)
                WHEN 'C' THEN try_cast(trim(f[5]) AS DOUBLE) END AS actual,
    CASE WHEN layout = 'C' AND ends_with(f[6], '%') THEN try_cast(trim(rtrim(f[6], '%')) AS DOUBLE) END AS realised_pct
  FROM s)
SELECT symbol, layout, line_no, origin_ts, observed_ts, price, forecast, trend, range_pct, actual, realised_pct
FROM v
WHERE (layout = 'A' AND n = 3 AND observed_ts IS NOT NULL AND isfinite(actual) AND isfinite(forecast))
   OR (layout = 'B' AND n = 4 AND observed_ts IS NOT NULL AND isfinite(price) AND isfinite(forecast)
       AND isfinite(actual))
   OR (layout = 'C' AND n = 6 AND origin_ts IS NOT NULL AND isfinite(price) AND trend IS NOT NULL
       AND isfinite(range_pct) AND isfinite(actual) AND isfinite(realised_pct))
"""


def forecast_log_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-separated forecast log lines of three layouts as one typed forecast table."""
    return parsed_log(spark, tables_dir)


FORECAST_LOG_READ_SQL = PARSED_LOG_SQL


def signal_forecast(spark: SparkSession, tables_dir: str, on_tie: str = "HOLD") -> DataFrame:
    """Each layout-B forecast against the price at its origin: BUY above, SELL below, ``on_tie`` equal."""
    b = parsed_log(spark, tables_dir).filter(F.col("layout") == "B")
    return b.select("symbol", "line_no", "price", "forecast",
                    E.forecast_signal(F.col("price"), F.col("forecast"), on_tie).alias("signal"))


SIGNAL_FORECAST_SQL = f"""
SELECT symbol, line_no, price, forecast,
  CASE WHEN forecast > price THEN 'BUY' WHEN forecast < price THEN 'SELL' ELSE 'HOLD' END AS signal
FROM ({PARSED_LOG_SQL}) WHERE layout = 'B'
"""


def signal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged trend and range as a signal: act only when the forecast range reaches 1%."""
    c = parsed_log(spark, tables_dir).filter(F.col("layout") == "C")
    return c.select("symbol", "line_no", "trend", "range_pct",
                    E.trend_signal(F.col("trend"), F.col("range_pct")).alias("signal"))


SIGNAL_TREND_SQL = f"""
SELECT symbol, line_no, trend, range_pct,
  CASE WHEN range_pct >= 1 AND trend = 'UP' THEN 'BUY' WHEN range_pct >= 1 AND trend = 'DOWN' THEN 'SELL'
       ELSE 'HOLD' END AS signal
FROM ({PARSED_LOG_SQL}) WHERE layout = 'C'
"""


def devs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.with_dev(parsed_log(spark, tables_dir))


DEVS_SQL = f"""
SELECT *, abs((actual - forecast) / forecast * 100) AS dev
FROM ({PARSED_LOG_SQL}) WHERE layout IN ('A', 'B') AND forecast <> 0
"""


def deviation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: smallest, largest and mean absolute percent deviation from the forecast."""
    return E.deviation_stats(devs(spark, tables_dir))


DEVIATION_STATS_SQL = f"""
SELECT symbol, count(*) AS n, min(dev) AS min_dev, max(dev) AS max_dev, avg(dev) AS mean_dev,
  count(*) FILTER (WHERE dev < 0.05) / count(*) AS share_small
FROM ({DEVS_SQL}) GROUP BY symbol
"""


def deviation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviation counts per symbol in 20 equal-width bins between its smallest and largest."""
    return E.deviation_histogram(devs(spark, tables_dir))


DEVIATION_HISTOGRAM_SQL = f"""
WITH d AS ({DEVS_SQL}), r AS (SELECT symbol, min(dev) AS lo, max(dev) AS hi FROM d GROUP BY symbol),
b AS (SELECT d.symbol, CASE WHEN r.hi = r.lo THEN 1
             ELSE least(floor((d.dev - r.lo) / ((r.hi - r.lo) / 20)) + 1, 20) END::INTEGER AS bin
      FROM d JOIN r ON d.symbol = r.symbol),
c AS (SELECT symbol, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT symbol, lo, hi, unnest(range(1, 21))::INTEGER AS bin FROM r)
SELECT g.symbol, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 20) AS bin_lo, coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.bin = c.bin
"""


def deviation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of forecast deviation per symbol."""
    return E.deviation_quantiles(devs(spark, tables_dir))


def forecast_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast accuracy per symbol and log layout against the no-change baseline."""
    return E.error_report(parsed_log(spark, tables_dir))


FORECAST_ERROR_REPORT_SQL = f"""
SELECT symbol, layout, count(*) AS n, avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ^ 2)) AS rmse,
  CASE WHEN layout = 'B' THEN avg(abs(actual - price)) END AS naive_mae,
  CASE WHEN layout = 'B' THEN sqrt(avg((actual - price) ^ 2)) END AS naive_rmse,
  CASE WHEN layout = 'B' THEN count(*) FILTER (WHERE actual <> price) END AS moved,
  CASE WHEN layout = 'B' THEN count(*) FILTER (WHERE actual <> price
       AND sign(forecast - price) = sign(actual - price)) END AS hits
FROM ({PARSED_LOG_SQL}) WHERE layout IN ('A', 'B') GROUP BY symbol, layout
"""


def evaluation_summary(parsed: DataFrame, bad: DataFrame) -> DataFrame:
    ab = parsed.filter(F.col("layout").isin("A", "B"))
    err = F.col("actual") - F.col("forecast")
    dev = F.when(F.col("forecast") != 0, E.deviation(F.col("actual"), F.col("forecast")))
    naive = F.when(F.col("layout") == "B", F.abs(F.col("actual") - F.col("price")))
    stats = ab.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg(dev).alias("mean_dev"), F.max(dev).alias("max_dev"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(naive).alias("naive_mae"))
    bad_n = bad.groupBy("symbol").agg(F.count(F.lit(1)).alias("bad_lines"))
    return (stats.join(bad_n, "symbol", "left")
            .select("symbol", "n", "mean_dev", "max_dev", "mae", "rmse", "naive_mae",
                    F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines")))


def forecast_evaluation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all forecast logs, keep the parsed table, and publish per-symbol deviation statistics.

    Writes ``parsed`` (the typed table), ``bad_lines`` (quarantined raw lines),
    ``histogram`` (20-bin deviation counts) and ``summary`` under a new run folder;
    returns the summary as written.
    """
    out = out_dir or job_dir(spark, "forecast_evaluation")
    log = Tables(spark, tables_dir).forecast_log
    fields = materialize(L.with_fields(log))  # parsed once, then split
    fields.filter("ok").select(*L.PARSED_COLUMNS).write.mode("errorifexists").parquet(os.path.join(out, "parsed"))
    fields.filter(~F.col("ok")).select("symbol", "layout", "line_no", "line").write.mode("errorifexists").parquet(
        os.path.join(out, "bad_lines"))
    parsed = spark.read.parquet(os.path.join(out, "parsed"))
    bad = spark.read.parquet(os.path.join(out, "bad_lines"))
    E.deviation_histogram(E.with_dev(parsed)).write.mode("errorifexists").parquet(os.path.join(out, "histogram"))
    evaluation_summary(parsed, bad).write.mode("errorifexists").parquet(os.path.join(out, "summary"))
    return spark.read.parquet(os.path.join(out, "summary"))


FORECAST_EVALUATION_JOB_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
s AS (SELECT symbol, count(*) AS n,
        avg(CASE WHEN forecast <> 0 THEN abs((actual - forecast) / forecast * 100) END) AS mean_dev,
        max(CASE WHEN forecast <> 0 THEN abs((actual - forecast) / forecast * 100) END) AS max_dev,
        avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ^ 2)) AS rmse,
        avg(CASE WHEN layout = 'B' THEN abs(actual - price) END) AS naive_mae
      FROM p WHERE layout IN ('A', 'B') GROUP BY symbol),
b AS (SELECT f.symbol, count(*) AS bad FROM forecast_log f
      ANTI JOIN p ON f.symbol = p.symbol AND f.layout = p.layout AND f.line_no = p.line_no GROUP BY f.symbol)
SELECT s.*, coalesce(b.bad, 0) AS bad_lines FROM s LEFT JOIN b ON s.symbol = b.symbol
"""


def forecast_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each layout-C forecast's outcome re-derived from quotes: the first price seen one
    interval after its origin, and the realised percent move."""
    t = Tables(spark, tables_dir)
    c = parsed_log(spark, tables_dir).filter(F.col("layout") == "C").select("symbol", "line_no", "origin_ts", "price")
    # only quotes of minutes some outcome window touches are aggregated
    needed = E.window_minutes(c)
    quotes = valid_quotes(t.quotes).withColumn("_m", F.date_trunc("minute", "ts"))
    quotes = quotes.join(needed, ["symbol", "_m"], "left_semi").drop("_m")
    first = E.first_quote_prices(quotes)
    return E.outcomes(c, first).select("symbol", "line_no", "origin_ts", "price", "actual_q", "realised_q")


FORECAST_OUTCOMES_SQL = f"""
WITH c AS (SELECT symbol, line_no, origin_ts, price FROM ({PARSED_LOG_SQL}) WHERE layout = 'C'),
q AS (SELECT * FROM quotes WHERE price > 0 AND NOT isnan(price) QUALIFY row_number() OVER (PARTITION BY seq) = 1),
h AS (SELECT c.symbol, c.line_no, arg_min(q.price, (q.ts, q.seq)) AS actual_q
      FROM c JOIN q ON q.symbol = c.symbol AND q.ts >= c.origin_ts + INTERVAL 5 MINUTE
        AND q.ts < c.origin_ts + INTERVAL 10 MINUTE
      GROUP BY c.symbol, c.line_no)
SELECT c.*, h.actual_q, round_even(100 * (h.actual_q - c.price) / nullif(c.price, 0) * 100, 0) / 100 + 0.0 AS realised_q
FROM c LEFT JOIN h ON c.symbol = h.symbol AND c.line_no = h.line_no
"""


def forecast_log_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the parsed forecast rows as tab-separated text in their layouts; returns the
    written lines read back as (symbol, layout, line)."""
    out = out_dir or job_dir(spark, "forecast_log_write")
    L.append_log(L.format_lines(parsed_log(spark, tables_dir)), out)
    return L.read_log_text(spark, out)
