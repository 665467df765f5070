"""Regression and forecasting queries: features, splits, fits, scores and forecast jobs.

Each query takes ``(spark, tables_dir)``; jobs write under a new run folder of the
shared folder unless ``out_dir`` is given. ``*_SQL`` constants state results in SQL
where SQL can, for tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import r2
from marketframe.operators import evaluation as E
from marketframe.operators import regression as R
from marketframe.operators.bars import latest_bars, tail_bars, with_positions
from marketframe.operators.cleaning import clean_bars
from marketframe.operators.indicators import newest_with_ma, with_ma
from marketframe.plans.sql_common import INDICATOR_BARS_SQL
from marketframe.operators.sequence import BUCKET_SECONDS
from marketframe.session import job_dir, materialize
from marketframe.sources import forecast_log as L
from marketframe.sources.tables import Tables


def bars_ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_ma(clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS), 20)


def features(spark: SparkSession, tables_dir: str, horizon: int = 0) -> DataFrame:
    return R.feature_rows(bars_ma(spark, tables_dir), horizon)


def feature_frame(spark: SparkSession, tables_dir: str, horizon: int = 0) -> DataFrame:
    """Regression rows per bar: volume and 20-bar MA, target the close ``horizon`` bars later."""
    return features(spark, tables_dir, horizon).select("symbol", "ts", "volume", "ma", "target")


FEATURES_SQL = f"""
SELECT symbol, ts, volume, ma, close AS target FROM ({INDICATOR_BARS_SQL})
WHERE volume IS NOT NULL AND ma IS NOT NULL
"""
FEATURE_FRAME_SQL = FEATURES_SQL


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42, mode: str = "hash") -> DataFrame:
    """Seeded 80/20 split of regression rows, stable per (symbol, ts, seed).

    ``mode="chronological"`` holds out each symbol's newest 20% instead.
    """
    rows = features(spark, tables_dir)
    if mode == "chronological":
        return R.chronological_split(rows).select("symbol", "ts", "held_out")
    if mode != "hash":
        raise ValueError("mode is 'hash' or 'chronological'")
    return R.hash_split(rows, seed).select("symbol", "ts", "held_out")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT symbol, ts,
  ('0x' || substr(md5(concat_ws(':', symbol, CAST(epoch(ts) AS BIGINT)::VARCHAR, '42')), 1, 8))::BIGINT % 100 < 20
    AS held_out
FROM ({FEATURES_SQL})
"""

MOMENTS_SQL = """
SELECT symbol, count(*) AS n, avg(volume) AS mv, avg(ma) AS mm, avg(target) AS my, var_pop(volume) AS svv,
  var_pop(ma) AS smm, covar_pop(volume, ma) AS svm, covar_pop(volume, target) AS svy, covar_pop(ma, target) AS smy
FROM ({rows}) GROUP BY symbol
"""
SOLVE_SQL = """
SELECT symbol, n, mv, mm, my,
  CASE WHEN abs(svv * smm - svm * svm) > 1e-9 * svv * smm THEN (svy * smm - smy * svm) / (svv * smm - svm * svm)
       WHEN svv + smm > 0 THEN svy / (svv + smm) ELSE 0 END AS bv,
  CASE WHEN abs(svv * smm - svm * svm) > 1e-9 * svv * smm THEN (smy * svv - svy * svm) / (svv * smm - svm * svm)
       WHEN svv + smm > 0 THEN smy / (svv + smm) ELSE 0 END AS bm
FROM ({moments})
"""


def models_sql(rows_sql: str) -> str:
    solved = SOLVE_SQL.format(moments=MOMENTS_SQL.format(rows=rows_sql))
    return f"SELECT symbol, my - bv * mv - bm * mm AS intercept, bv AS b_volume, bm AS b_ma, n AS n_train FROM ({solved})"


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares model per symbol: close on volume and 20-bar MA, with intercept."""
    return R.fit_models(features(spark, tables_dir))


OLS_FIT_SQL = models_sql(FEATURES_SQL)

BAND_FEATURES = ["volume", "ma", "rsi", "upper", "lower"]


def ols_fit_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares model per symbol on five features: volume, 20-bar MA, RSI(14) and
    both Bollinger bands, target the close of the same bar; coef in that order."""
    from marketframe.operators.indicators import with_indicators

    bars = with_indicators(clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS), ma=20, rsi=14, bands=20)
    return R.fit_models_general(bars.withColumn("target", F.col("close")), BAND_FEATURES)


def ols_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out MSE and R-squared per symbol under a chronological 80/20 split."""
    return R.holdout_metrics(R.chronological_split(features(spark, tables_dir)))


OLS_METRICS_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos,
                  count(*) OVER (PARTITION BY symbol) AS n FROM ({FEATURES_SQL})),
tr AS (SELECT * FROM f WHERE pos <= floor(0.8 * n)), te AS (SELECT * FROM f WHERE pos > floor(0.8 * n)),
m AS ({models_sql("SELECT * FROM tr")}),
s AS (SELECT te.symbol, count(*) AS n_test,
        avg((te.target - (m.intercept + m.b_volume * te.volume + m.b_ma * te.ma)) ^ 2) AS mse,
        var_pop(te.target) AS v
      FROM te JOIN m ON te.symbol = m.symbol GROUP BY te.symbol)
SELECT m.symbol, m.n_train, s.n_test, s.mse, CASE WHEN s.v > 0 THEN 1 - s.mse / s.v END AS r2
FROM m JOIN s ON m.symbol = s.symbol WHERE m.n_train >= 2 AND s.n_test >= 1
"""


def newest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = R.fit_models(features(spark, tables_dir))
    newest = newest_with_ma(clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS), 20).filter(
        F.col("volume").isNotNull() & F.col("ma").isNotNull())
    return R.predict(newest, models)


def forecast_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest bar scored with its model: the next-price forecast."""
    return newest_forecasts(spark, tables_dir).select("symbol", "ts", "close", "forecast",
                                                      r2("forecast").alias("forecast_r2"))


NEWEST_FORECAST_SQL = f"""
WITH b AS (SELECT * FROM ({INDICATOR_BARS_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1),
m AS ({OLS_FIT_SQL})
SELECT b.symbol, b.ts, b.close, b.volume, m.intercept + m.b_volume * b.volume + m.b_ma * b.ma AS forecast
FROM b JOIN m ON b.symbol = m.symbol WHERE b.volume IS NOT NULL AND b.ma IS NOT NULL
"""
FORECAST_NEXT_SQL = f"""
SELECT symbol, ts, close, forecast, round_even(forecast * 100, 0) / 100 + 0.0 AS forecast_r2
FROM ({NEWEST_FORECAST_SQL})
"""


def forecast_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History scored with the model, each result stored on the following feature row."""
    rows = features(spark, tables_dir)
    scored = R.predict(rows, R.fit_models(rows), "fitted")
    return R.with_previous_fitted(scored).select("symbol", "ts", "close", "prev_fitted")


FORECAST_BACKFILL_SQL = f"""
WITH f AS ({FEATURES_SQL}), m AS ({OLS_FIT_SQL}),
s AS (SELECT f.symbol, f.ts, f.target AS close, m.intercept + m.b_volume * f.volume + m.b_ma * f.ma AS fitted
      FROM f JOIN m ON f.symbol = m.symbol),
p AS (SELECT *, lag(fitted) OVER (PARTITION BY symbol ORDER BY ts) AS prev_fitted FROM s)
SELECT symbol, ts, close, prev_fitted FROM p WHERE prev_fitted IS NOT NULL
"""


def append_forecast(spark: SparkSession, tables_dir: str, placeholder: bool = False) -> DataFrame:
    """Every clean bar plus one synthetic bar per symbol 5 minutes after its newest, at the forecast.

    With ``placeholder`` the appended row is a placeholder instead: one hour after the
    newest bar, close and volume empty, the rounded forecast in a ``forecast`` column.
    """
    bars = clean_bars(Tables(spark, tables_dir).candles).select(
        "symbol", "ts", "close", "volume", F.lit(False).alias("is_forecast"))
    fc = newest_forecasts(spark, tables_dir)
    if placeholder:
        nxt = fc.select("symbol", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("ts"),
                        F.lit(None).cast("double").alias("close"), F.lit(None).cast("double").alias("volume"),
                        F.lit(True).alias("is_forecast"), r2("forecast").alias("forecast"))
        return bars.withColumn("forecast", F.lit(None).cast("double")).unionByName(nxt)
    nxt = fc.select(
        "symbol", (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("ts"), r2("forecast").alias("close"), "volume",
        F.lit(True).alias("is_forecast"))
    return bars.unionByName(nxt)


APPEND_FORECAST_SQL = f"""
SELECT symbol, ts, close, volume, false AS is_forecast FROM ({INDICATOR_BARS_SQL})
UNION ALL
SELECT symbol, ts + INTERVAL 5 MINUTE, round_even(forecast * 100, 0) / 100 + 0.0, volume, true
FROM ({NEWEST_FORECAST_SQL})
"""


def forecast_rolling(spark: SparkSession, tables_dir: str, window: int = R.ROLLING_ROWS) -> DataFrame:
    """Refit on the newest ``window`` feature rows at every row and forecast that row."""
    return R.rolling_forecasts(features(spark, tables_dir), window).select(
        "symbol", "ts", F.col("target").alias("close"), "forecast")


def rolling_outcomes(spark: SparkSession, tables_dir: str, window: int = R.ROLLING_ROWS) -> DataFrame:
    fc = forecast_rolling(spark, tables_dir, window).withColumn("forecast", r2("forecast"))
    numbered = with_positions(clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS))
    nxt = numbered.select("symbol", (F.col("pos") - 1).alias("pos"), F.col("close").alias("actual"))
    actual = numbered.join(nxt, ["symbol", "pos"], "left").select("symbol", "ts", "actual")
    out = fc.join(actual, ["symbol", "ts"], "left")
    return out.select("symbol", "ts", "close", "forecast",
                      E.forecast_signal(F.col("close"), F.col("forecast")).alias("signal"), "actual",
                      E.deviation(F.col("actual"), F.col("forecast")).alias("dev"))


def rolling_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         window: int = R.ROLLING_ROWS) -> DataFrame:
    """Replay the retrain-every-cycle forecaster over history.

    Writes ``forecasts`` (one row per bar: forecast, signal, next-bar outcome) and
    appends one layout-B log line per bar (price, forecast, time, actual) to ``log``.
    """
    out = out_dir or job_dir(spark, "rolling_forecast")
    rolling_outcomes(spark, tables_dir, window).write.mode("errorifexists").parquet(os.path.join(out, "forecasts"))
    res = spark.read.parquet(os.path.join(out, "forecasts"))
    lines = res.filter(F.col("actual").isNotNull()).select(
        "symbol", F.lit("B").alias("layout"), F.unix_seconds("ts").alias("line_no"), F.col("close").alias("price"),
        "forecast", F.col("ts").alias("observed_ts"), "actual",
        *[F.lit(None).cast(t).alias(c) for c, t in (("origin_ts", "timestamp"), ("trend", "string"),
                                                     ("range_pct", "double"), ("realised_pct", "double"))])
    L.append_log(L.format_lines(lines), os.path.join(out, "log"))
    return res


def recursive_tails(spark: SparkSession, tables_dir: str, n: int = R.TAIL) -> DataFrame:
    """Newest ``n`` clean bars with a volume, of the symbols that have as many; others cannot enter the fit."""
    bars = clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS).filter(F.col("volume").isNotNull())
    return tail_bars(bars, n).filter(F.col("n_rows") >= n)


def forecast_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-step recursive forecast per symbol from its newest 998 bars that have a volume."""
    return R.recursive_forecasts(recursive_tails(spark, tables_dir))


def forecast_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recursive forecast path summarised as UP, DOWN or EQU with its percent range."""
    return R.trend_of_path(forecast_recursive(spark, tables_dir))


def recursive_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tails = materialize(recursive_tails(spark, tables_dir))
    trend = R.trend_of_path(R.recursive_forecasts(tails))
    newest = latest_bars(tails).select("symbol", F.col("close").alias("price"))
    return (trend.join(newest, "symbol")
            .select("symbol", "origin_ts", "price", "trend", "range_pct",
                    E.trend_signal(F.col("trend"), F.col("range_pct")).alias("signal")))


def outcome_lines(pending: DataFrame, bars: DataFrame) -> DataFrame:
    """Layout-C log rows for pending forecasts whose outcome bar (origin + 5 minutes) exists."""
    nxt = bars.select("symbol", (F.col("ts") - F.expr("INTERVAL 5 MINUTES")).alias("origin_ts"),
                      F.col("close").alias("actual"))
    done = pending.join(nxt, ["symbol", "origin_ts"])
    realised = r2(F.try_divide(100 * (F.col("actual") - F.col("price")), F.col("price")))
    return done.select("symbol", F.lit("C").alias("layout"), F.unix_seconds("origin_ts").alias("line_no"),
                       "origin_ts", F.lit(None).cast("timestamp").alias("observed_ts"), "price",
                       F.lit(None).cast("double").alias("forecast"), "trend", "range_pct", "actual",
                       realised.alias("realised_pct"))


def recursive_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           pending_dir: str | None = None) -> DataFrame:
    """Per symbol at its newest bar: recursive forecast, trend, range and trend-gated signal.

    Writes the signals to ``signals``. A forecast's log line needs its outcome (the close
    one bar later), which the current tables do not hold yet, so the forecasts also go to
    ``pending``. Pending forecasts of an earlier run (``pending_dir``) whose outcome bar now
    exists are appended to ``log`` as layout-C lines; the others stay pending.
    """
    out = out_dir or job_dir(spark, "recursive_forecast")
    recursive_signals(spark, tables_dir).write.mode("errorifexists").parquet(os.path.join(out, "signals"))
    signals = spark.read.parquet(os.path.join(out, "signals"))
    waiting = signals
    if pending_dir:
        pending = spark.read.parquet(os.path.join(pending_dir, "pending"))
        known = materialize(outcome_lines(pending, clean_bars(Tables(spark, tables_dir).candles)))
        L.append_log(L.format_lines(known), os.path.join(out, "log"))
        open_ = pending.join(known.select("symbol", "origin_ts"), ["symbol", "origin_ts"], "left_anti")
        # a rerun on unchanged bars makes the same forecast again
        waiting = signals.unionByName(open_.join(signals.select("symbol", "origin_ts"), ["symbol", "origin_ts"], "left_anti"))
    waiting.write.mode("errorifexists").parquet(os.path.join(out, "pending"))
    return signals
