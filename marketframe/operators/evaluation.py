"""Forecast evaluation: deviations, error reports, histograms, quantiles, outcomes, signals.

The deviation of a logged forecast is ``|(actual - forecast)/forecast*100|``, a percent
of the forecast (rows with forecast 0 are left out). All statistics are per-symbol
aggregations that combine map-side; the histogram joins a 20-row bin grid per symbol
to the counts instead of collecting anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import r2

BINS = 20
SMALL_DEV = 0.05
INTERVAL_MINUTES = 5


def deviation(actual: Column, forecast: Column) -> Column:
    return F.abs(F.try_divide(actual - forecast, forecast) * 100)


def with_dev(parsed: DataFrame) -> DataFrame:
    """Layout A and B rows with ``dev``; forecast 0 left out."""
    ab = parsed.filter(F.col("layout").isin("A", "B") & (F.col("forecast") != 0))
    return ab.withColumn("dev", deviation(F.col("actual"), F.col("forecast")))


def deviation_stats(devs: DataFrame) -> DataFrame:
    return devs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("dev").alias("min_dev"), F.max("dev").alias("max_dev"),
        F.avg("dev").alias("mean_dev"), (F.count_if(F.col("dev") < SMALL_DEV) / F.count(F.lit(1))).alias("share_small"))


def deviation_histogram(devs: DataFrame, bins: int = BINS) -> DataFrame:
    """Counts per symbol in ``bins`` equal-width bins between the smallest and largest dev.

    The maximum falls in the last bin; when all devs are equal they fall in bin 1.
    Empty bins are listed with count 0.
    """
    rng = devs.groupBy("symbol").agg(F.min("dev").alias("lo"), F.max("dev").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor(F.try_divide(F.col("dev") - F.col("lo"), width)) + 1, F.lit(bins))).cast("int")
    counts = (devs.join(rng, "symbol").withColumn("bin", b)
              .groupBy("symbol", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("symbol", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["symbol", "bin"], "left")
            .select("symbol", "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def deviation_quantiles(devs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 per symbol (each an actual dev, rank error about n/accuracy)."""
    q = F.percentile_approx("dev", [0.5, 0.9, 0.99], accuracy)
    return (devs.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def error_report(parsed: DataFrame) -> DataFrame:
    """Per (symbol, layout) over layouts A and B: MAE, RMSE, the no-change baseline, direction hits."""
    ab = parsed.filter(F.col("layout").isin("A", "B"))
    err = F.col("actual") - F.col("forecast")
    is_b = F.col("layout") == "B"
    naive = F.when(is_b, F.col("actual") - F.col("price"))
    moved = is_b & (F.col("actual") != F.col("price"))
    hit = moved & (F.signum(F.col("forecast") - F.col("price")) == F.signum(F.col("actual") - F.col("price")))
    g = ab.groupBy("symbol", "layout").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
        F.count_if(moved).alias("_moved"), F.count_if(hit).alias("_hits"))
    b = F.col("layout") == "B"
    return g.select("symbol", "layout", "n", "mae", "rmse", "naive_mae", "naive_rmse",
                    F.when(b, F.col("_moved")).alias("moved"), F.when(b, F.col("_hits")).alias("hits"))


def forecast_signal(price: Column, forecast: Column, on_tie: str = "HOLD") -> Column:
    return F.when(forecast > price, "BUY").when(forecast < price, "SELL").when(forecast == price, on_tie)


def trend_signal(trend: Column, range_pct: Column, min_range: float = 1.0) -> Column:
    act = range_pct >= min_range
    return F.when(act & (trend == "UP"), "BUY").when(act & (trend == "DOWN"), "SELL").otherwise("HOLD")


def first_quote_prices(quotes: DataFrame) -> DataFrame:
    """Per (symbol, ts) the price of the lowest-seq valid quote: the first seen at that minute."""
    return quotes.groupBy("symbol", "ts").agg(F.min_by("price", "seq").alias("price"))


def window_minutes(forecasts: DataFrame, interval_minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """(symbol, minute) pairs that outcome windows of the forecasts touch."""
    lo = F.col("origin_ts") + F.make_dt_interval(mins=F.lit(interval_minutes))
    hi = F.col("origin_ts") + F.make_dt_interval(mins=F.lit(2 * interval_minutes))
    minutes = F.sequence(F.date_trunc("minute", lo), hi, F.expr("INTERVAL 1 MINUTE"))
    return forecasts.select("symbol", F.explode(minutes).alias("_m")).distinct()


def outcomes(forecasts: DataFrame, first_prices: DataFrame, interval_minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """For each forecast (symbol, line_no, origin_ts, price): the first quote in
    [origin + interval, origin + 2*interval), by ts. Each forecast is expanded to the
    minutes its window touches and equi-joined to the quotes on (symbol, minute), so no
    forecast is ever compared with more than a few minutes of quotes.
    """
    lo = F.col("origin_ts") + F.make_dt_interval(mins=F.lit(interval_minutes))
    hi = F.col("origin_ts") + F.make_dt_interval(mins=F.lit(2 * interval_minutes))
    minute = F.expr("INTERVAL 1 MINUTE")
    f = forecasts.withColumn("_lo", lo).withColumn("_hi", hi)
    first_minute = F.date_trunc("minute", F.col("_lo"))
    exp = f.withColumn("_m", F.explode(F.sequence(first_minute, F.col("_hi"), minute)))
    q = first_prices.select("symbol", F.date_trunc("minute", "ts").alias("_m"), F.col("ts").alias("_qts"),
                            F.col("price").alias("_qp"))
    hits = (exp.join(q, ["symbol", "_m"])
            .filter((F.col("_qts") >= F.col("_lo")) & (F.col("_qts") < F.col("_hi")))
            .groupBy("symbol", "line_no").agg(F.min_by("_qp", "_qts").alias("actual_q")))
    out = forecasts.join(hits, ["symbol", "line_no"], "left")
    return out.withColumn("realised_q", r2(F.try_divide(100 * (F.col("actual_q") - F.col("price")), F.col("price"))))
