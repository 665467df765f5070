"""Least-squares forecasting of the close from volume and the 20-bar MA, one model per symbol.

A model is ``close ~ a + b_v*volume + b_m*ma``. With two features the fit has a closed
form in the population moments of each symbol, so a fit is a per-symbol aggregation
(avg, var_pop, covar_pop) that combines map-side; no rows are gathered anywhere:

    det = Svv*Smm - Svm^2
    b_v = (Svy*Smm - Smy*Svm)/det,  b_m = (Smy*Svv - Svy*Svm)/det
    a   = avg(y) - b_v*avg(v) - b_m*avg(m)

When the features are collinear or constant (``det`` negligible against ``Svv*Smm``)
the minimum-norm solution ``b = (Svy, Smy)/(Svv + Smm)`` is used (0 when both are
constant). Rolling fits over the newest 978 rows use the same formula on window sums,
taken as differences of running sums of centred values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import r2
from marketframe.operators.sequence import block_window, drop_copies, number_rows, previous_row, with_blocks

ROLLING_ROWS = 978
ROLLING_BLOCK_ROWS = 8_000
COLLINEAR = 1e-9
STEPS = 12
TAIL = 998
WARMUP = 20
MA_ROWS = 20
STEP_SECONDS = 300
FITS_AT_ONCE = 128


def feature_rows(bars_ma: DataFrame, horizon: int = 0) -> DataFrame:
    """Rows with volume, ma and target (the close ``horizon`` clean bars later) all present."""
    if horizon == 0:
        x = bars_ma.withColumn("target", F.col("close"))
    else:
        numbered = bars_ma if "pos" in bars_ma.columns else number_rows(bars_ma, ["symbol"], ["ts"], total=None)
        ahead = numbered.select("symbol", (F.col("pos") - horizon).alias("pos"), F.col("close").alias("target"))
        x = numbered.join(ahead, ["symbol", "pos"], "left").drop("pos")
    return x.filter(F.col("volume").isNotNull() & F.col("ma").isNotNull() & F.col("target").isNotNull())


def split_hash(symbol: Column, ts: Column, seed: int) -> Column:
    """A stable 0..99 bucket of (symbol, ts, seed): first 32 bits of an MD5, modulo 100."""
    key = F.concat_ws(":", symbol, F.unix_seconds(ts).cast("string"), F.lit(str(seed)))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(100))


def hash_split(rows: DataFrame, seed: int = 42, held_out_pct: int = 20) -> DataFrame:
    """Add ``held_out``: true for about ``held_out_pct`` percent of rows, fixed per (symbol, ts, seed)."""
    return rows.withColumn("held_out", split_hash(F.col("symbol"), F.col("ts"), seed) < held_out_pct)


def chronological_split(rows: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Add ``pos``, ``n_rows`` and ``held_out``: each symbol's rows after floor(share*n) are held out."""
    numbered = number_rows(rows, ["symbol"], ["ts"])
    cut = F.floor(F.col("n_rows") * F.lit(train_share))
    return numbered.withColumn("held_out", F.col("pos") > cut)


def _solve(n: Column, mv: Column, mm: Column, my: Column, svv: Column, smm: Column, svm: Column, svy: Column,
           smy: Column) -> tuple[Column, Column, Column]:
    det = svv * smm - svm * svm
    regular = F.abs(det) > F.lit(COLLINEAR) * svv * smm
    spread = svv + smm
    bv = F.when(regular, (svy * smm - smy * svm) / det).when(spread > 0, svy / spread).otherwise(F.lit(0.0))
    bm = F.when(regular, (smy * svv - svy * svm) / det).when(spread > 0, smy / spread).otherwise(F.lit(0.0))
    a = my - bv * mv - bm * mm
    return a, bv, bm


def fit_models(rows: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """One model per key from (volume, ma, target): intercept, coef [b_volume, b_ma], n_train."""
    v, m, y = F.col("volume"), F.col("ma"), F.col("target")
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(v).alias("_mv"), F.avg(m).alias("_mm"), F.avg(y).alias("_my"),
        F.var_pop(v).alias("_svv"), F.var_pop(m).alias("_smm"), F.covar_pop(v, m).alias("_svm"),
        F.covar_pop(v, y).alias("_svy"), F.covar_pop(m, y).alias("_smy"))
    a, bv, bm = _solve(*(F.col(c) for c in ("n_train", "_mv", "_mm", "_my", "_svv", "_smm", "_svm", "_svy", "_smy")))
    return g.select(*keys, a.alias("intercept"), F.array(bv, bm).alias("coef"), "n_train")


def _solve_moments(features: list[str], keys: tuple[str, ...]):
    k = len(features)

    def run(g: pd.DataFrame) -> pd.DataFrame:
        r = g.iloc[0]
        mx = np.array([r[f"_m{i}"] for i in range(k)], dtype=float)
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = r[f"_c{i}_{j}"]
        cy = np.array([r[f"_cy{i}"] for i in range(k)], dtype=float)
        b = np.linalg.pinv(cov, rcond=COLLINEAR, hermitian=True) @ cy
        out = {key: [r[key]] for key in keys}
        out.update(intercept=[float(r["_my"] - b @ mx)], coef=[b.tolist()], n_train=[int(r["n_train"])])
        return pd.DataFrame(out)
    return run


def fit_models_general(rows: DataFrame, features: list[str], target: str = "target",
                       keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Least squares with intercept on any number of features, one model per key.

    Per key, one aggregation (combined map-side) gives the feature means, the target
    mean and the population covariances of every feature pair and of each feature with
    the target; the small k-by-k system is then solved per key with a pseudo-inverse,
    which gives the minimum-norm coefficients when features are collinear or constant.
    The solve runs in ``applyInPandas`` over the one-row-per-key moments table.
    """
    k = len(features)
    x = [F.col(f) for f in features]
    y = F.col(target)
    clean = rows.dropna(subset=[*features, target])
    aggs = [F.count(F.lit(1)).alias("n_train"), F.avg(y).alias("_my")]
    aggs += [F.avg(x[i]).alias(f"_m{i}") for i in range(k)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"_c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(x[i], y).alias(f"_cy{i}") for i in range(k)]
    moments = clean.groupBy(*keys).agg(*aggs)
    schema = T.StructType([*[moments.schema[c] for c in keys], T.StructField("intercept", T.DoubleType()),
                           T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("n_train", T.LongType())])
    return moments.groupBy(*keys).applyInPandas(_solve_moments(features, keys), schema)


def predict(df: DataFrame, models: DataFrame, name: str = "forecast", keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Add ``name`` = intercept + b_v*volume + b_m*ma from the matching model (one row per key)."""
    score = F.col("intercept") + F.col("coef")[0] * F.col("volume") + F.col("coef")[1] * F.col("ma")
    return df.join(models.select(*keys, "intercept", "coef"), list(keys)).withColumn(name, score).drop(
        "intercept", "coef")


def holdout_metrics(split: DataFrame) -> DataFrame:
    """Fit on rows not held out, score held-out rows: n_train, n_test, mse and r2 per symbol."""
    models = fit_models(split.filter(~F.col("held_out")))
    test = predict(split.filter("held_out"), models, "fitted")
    err = F.col("target") - F.col("fitted")
    m = test.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"),
                                   F.var_pop("target").alias("_var"))
    return (models.select("symbol", "n_train").join(m, "symbol")
            .filter((F.col("n_train") >= 2) & (F.col("n_test") >= 1))
            .select("symbol", "n_train", "n_test", "mse",
                    F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2")))


def rolling_forecasts(rows: DataFrame, window: int = ROLLING_ROWS, block_rows: int = ROLLING_BLOCK_ROWS) -> DataFrame:
    """For each feature row with at least ``window - 1`` rows before it: the fit on that row and
    the ``window - 1`` before it, evaluated at the row (column ``forecast``).

    Each window sum is a running sum minus the one ``window`` rows earlier. The running sums
    start anew in every block of ``block_rows`` rows, centred on the block's means, so
    rounding errors do not grow with the history; blocks overlap by a window.
    """
    x = number_rows(rows.select("symbol", "ts", "volume", "ma", "target"), ["symbol"], ["ts"], total=None)
    x = with_blocks(x, ["symbol"], back=window, block_rows=max(block_rows, window + 1))
    ordered = block_window(["symbol"])
    upto, block = ordered.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("symbol", "_blk")
    for name, c in (("_cv", "volume"), ("_cm", "ma"), ("_cy", "target")):
        x = x.withColumn(name, F.avg(c).over(block))
    v = F.col("volume") - F.col("_cv")
    m = F.col("ma") - F.col("_cm")
    y = F.col("target") - F.col("_cy")
    sums = {"s_v": v, "s_m": m, "s_y": y, "s_vv": v * v, "s_mm": m * m, "s_vm": v * m, "s_vy": v * y, "s_my": m * y}
    x = x.withColumns({k: F.sum(e).over(upto) for k, e in sums.items()})
    x = x.withColumns({f"w{k}": F.col(k) - F.coalesce(F.lag(k, window).over(ordered), F.lit(0.0)) for k in sums})
    x = drop_copies(x.filter(F.col("pos") >= window))
    w = {k: F.col(f"w{k}") for k in sums}
    n = F.lit(float(window))
    mv, mm, my = w["s_v"] / n, w["s_m"] / n, w["s_y"] / n
    svv = w["s_vv"] / n - mv * mv
    smm = w["s_mm"] / n - mm * mm
    svm = w["s_vm"] / n - mv * mm
    svy = w["s_vy"] / n - mv * my
    smy = w["s_my"] / n - mm * my
    a, bv, bm = _solve(n, mv, mm, my, svv, smm, svm, svy, smy)
    fc = a + bv * v + bm * m + F.col("_cy")
    return x.withColumn("forecast", fc).drop(*sums, *[f"w{k}" for k in sums], "_cv", "_cm", "_cy")


# ---------------------------------------------------------------- recursive forecast

RECURSIVE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("origin_ts", T.TimestampType()),
    T.StructField("step", T.IntegerType()), T.StructField("ts", T.TimestampType()),
    T.StructField("forecast", T.DoubleType()), T.StructField("n_fit", T.LongType()),
])


def ols_numpy(v: np.ndarray, m: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """The closed-form fit of ``fit_models`` on arrays (population moments, minimum-norm fallback)."""
    mv, mm, my = v.mean(), m.mean(), y.mean()
    dv, dm, dy = v - mv, m - mm, y - my
    svv, smm, svm = (dv * dv).mean(), (dm * dm).mean(), (dv * dm).mean()
    svy, smy = (dv * dy).mean(), (dm * dy).mean()
    det = svv * smm - svm * svm
    if abs(det) > COLLINEAR * svv * smm:
        bv = (svy * smm - smy * svm) / det
        bm = (smy * svv - svy * svm) / det
    elif svv + smm > 0:
        bv, bm = svy / (svv + smm), smy / (svv + smm)
    else:
        bv = bm = 0.0
    return my - bv * mv - bm * mm, bv, bm


def rolling_ols_numpy(v: np.ndarray, m: np.ndarray, y: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ols_numpy`` over each ``window`` successive rows, for many windows at a time."""
    fits = [np.empty((3, 0))]
    for at in range(0, len(y) - window + 1, FITS_AT_ONCE):
        rows = [np.lib.stride_tricks.sliding_window_view(x[at:at + FITS_AT_ONCE + window - 1], window) for x in (v, m, y)]
        mv, mm, my = (x.mean(1) for x in rows)
        dv, dm, dy = (x - mean[:, None] for x, mean in zip(rows, (mv, mm, my)))
        svv, smm, svm, svy, smy = (np.einsum("ij,ij->i", a, b) / window for a, b in ((dv, dv), (dm, dm), (dv, dm), (dv, dy), (dm, dy)))
        det, spread = svv * smm - svm * svm, svv + smm
        regular = np.abs(det) > COLLINEAR * svv * smm
        det, spread = np.where(regular, det, 1.0), np.where(spread > 0, spread, 1.0)
        bv = np.where(regular, (svy * smm - smy * svm) / det, svy / spread)
        bm = np.where(regular, (smy * svv - svy * svm) / det, smy / spread)
        fits.append(np.array([my - bv * mv - bm * mm, bv, bm]))
    return tuple(np.concatenate(fits, axis=1))


def round2(x: float) -> float:
    return float(np.rint(x * 100) / 100 + 0.0)


def recursive_path(group: pd.DataFrame) -> pd.DataFrame:
    """Twelve rounds on one symbol's newest bars: MA, trim the warm-up, fit, forecast, append."""
    steps = STEPS
    g = group.sort_values("ts")
    ts = g["ts"].to_numpy(dtype="datetime64[us]")
    close = g["close"].to_numpy(dtype=float)
    vol = g["volume"].to_numpy(dtype=float)
    origin = ts[-1]
    out = []
    for k in range(1, steps + 1):
        ma = pd.Series(close).rolling(MA_ROWS).mean().to_numpy()
        ts, close, vol, ma = ts[WARMUP:], close[WARMUP:], vol[WARMUP:], ma[WARMUP:]
        a, bv, bm = ols_numpy(vol, ma, close)
        f = round2(a + bv * vol[-1] + bm * ma[-1])
        nxt = ts[-1] + np.timedelta64(STEP_SECONDS, "s")
        out.append((g["symbol"].iloc[0], origin, k, nxt, f, len(close)))
        ts = np.append(ts, nxt)
        close = np.append(close, f)
        vol = np.append(vol, vol[-1])
    res = pd.DataFrame(out, columns=["symbol", "origin_ts", "step", "ts", "forecast", "n_fit"])
    res["origin_ts"] = pd.to_datetime(res["origin_ts"])
    res["ts"] = pd.to_datetime(res["ts"])
    return res


def recursive_forecasts(tail: DataFrame) -> DataFrame:
    """Per symbol, its newest bars (at most ``TAIL`` rows: ts, close, volume) to 12 forecast steps.

    Each group is bounded by the tail length, so one symbol's group is at most 998 rows
    however long its history is.
    """
    return tail.select("symbol", "ts", "close", "volume").groupBy("symbol").applyInPandas(
        recursive_path, RECURSIVE_SCHEMA)


def trend_of_path(path: DataFrame) -> DataFrame:
    """UP, DOWN or EQU of the last forecast against the first, and r2 range percent."""
    g = path.groupBy("symbol", "origin_ts").agg(
        F.min_by("forecast", "step").alias("_first"), F.max_by("forecast", "step").alias("_last"),
        F.min("forecast").alias("_min"), F.max("forecast").alias("_max"))
    trend = (F.when(F.col("_last") > F.col("_first"), "UP").when(F.col("_last") < F.col("_first"), "DOWN")
             .otherwise("EQU"))
    rng = r2(F.try_divide(100 * (F.col("_max") - F.col("_min")), F.col("_min")))
    return g.select("symbol", "origin_ts", trend.alias("trend"), rng.alias("range_pct"))


def with_previous_fitted(scored: DataFrame) -> DataFrame:
    """Each scored feature row with the previous feature row's ``fitted`` (rows with a predecessor)."""
    numbered = number_rows(scored, ["symbol"], ["ts"], total=None)
    x = previous_row(numbered, ["symbol"], ["fitted"])
    return x.filter(F.col("prev_fitted").isNotNull()).drop("pos")
