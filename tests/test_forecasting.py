import datetime
import os

import numpy as np
import pandas as pd
import pytest
from helpers import check_query, duck, frames_equal

from marketframe.operators import regression as R
from marketframe.plans import forecasting as FC

CASES = [
    ("feature_frame", FC.feature_frame, FC.FEATURE_FRAME_SQL, ["symbol", "ts"]),
    ("train_test_split", FC.train_test_split, FC.TRAIN_TEST_SPLIT_SQL, ["symbol", "ts"]),
    ("ols_metrics", FC.ols_metrics, FC.OLS_METRICS_SQL, ["symbol"]),
    ("forecast_next", FC.forecast_next, FC.FORECAST_NEXT_SQL, ["symbol"]),
    ("forecast_backfill", FC.forecast_backfill, FC.FORECAST_BACKFILL_SQL, ["symbol", "ts"]),
    ("append_forecast", FC.append_forecast, FC.APPEND_FORECAST_SQL, ["symbol", "ts"]),
]


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, fn, sql, keys, data):
    n = check_query(spark, fn, sql, keys, tables(data))
    assert n > 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ols_fit_against_sql(spark, data):
    got = FC.ols_fit(spark, tables(data)).toPandas()
    got["b_volume"] = got.coef.map(lambda c: c[0])
    got["b_ma"] = got.coef.map(lambda c: c[1])
    got = got.drop(columns="coef")
    want = duck(tables(data)).execute(FC.OLS_FIT_SQL).df()
    frames_equal(got, want, ["symbol"], rel=1e-6)


def test_ols_fit_against_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = FC.features(spark, tables("sf0.01"))
    ours = {r.symbol: r for r in R.fit_models(rows).collect()}
    for sym in ours:
        part = VectorAssembler(inputCols=["volume", "ma"], outputCol="x").transform(rows.filter(rows.symbol == sym))
        m = LinearRegression(featuresCol="x", labelCol="target", regParam=0.0, standardization=False,
                             solver="normal").fit(part)
        assert np.allclose(m.coefficients.toArray(), ours[sym].coef, rtol=1e-5, atol=1e-8)
        assert np.isclose(m.intercept, ours[sym].intercept, rtol=1e-6, atol=1e-6)


def test_worked_fit_and_degenerate_features(spark):
    rows = spark.createDataFrame(
        [("A", 1.0, 1.0, 10.0), ("A", 2.0, 1.0, 12.0), ("A", 1.0, 2.0, 13.0), ("A", 3.0, 5.0, 26.0),
         # made-up series: constant volume, and volume collinear with the MA
         ("C", 5.0, 1.0, 2.0), ("C", 5.0, 2.0, 4.0), ("C", 5.0, 3.0, 6.0),
         ("L", 1.0, 2.0, 3.0), ("L", 2.0, 4.0, 6.0), ("L", 3.0, 6.0, 9.0)],
        "symbol string, volume double, ma double, target double")
    got = {r.symbol: r for r in R.fit_models(rows).collect()}
    assert np.isclose(got["A"].intercept, 5) and np.allclose(got["A"].coef, [2, 3])
    assert np.allclose(got["C"].coef, [0, 2]) and np.isclose(got["C"].intercept, 0)
    x = np.array([[1, 2], [2, 4], [3, 6.0]])
    xc = x - x.mean(0)
    y = np.array([3, 6, 9.0])
    want = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(got["L"].coef, want)


def direct_rolling(feat: pd.DataFrame, window: int) -> pd.DataFrame:
    out = []
    for sym, g in feat.sort_values("ts").groupby("symbol"):
        v, m, y = (g[c].to_numpy(float) for c in ("volume", "ma", "target"))
        for i in range(window - 1, len(g)):
            sl = slice(i - window + 1, i + 1)
            a, bv, bm = R.ols_numpy(v[sl], m[sl], y[sl])
            out.append((sym, g.ts.iloc[i], y[i], a + bv * v[i] + bm * m[i]))
    return pd.DataFrame(out, columns=["symbol", "ts", "close", "forecast"])


@pytest.mark.parametrize("window", [25, 400])
def test_rolling_matches_direct_fits(spark, window):
    feat = FC.feature_frame(spark, tables("sf0.01")).toPandas()
    want = direct_rolling(feat, window)
    got = FC.forecast_rolling(spark, tables("sf0.01"), window=window).toPandas()
    assert len(want) > 0
    frames_equal(got, want, ["symbol", "ts"], rel=1e-7, abs_tol=1e-6)


def test_rolling_full_window_at_larger_scale(spark):
    feat = FC.feature_frame(spark, tables("sf0.1")).toPandas()
    want = direct_rolling(feat, R.ROLLING_ROWS)
    got = FC.forecast_rolling(spark, tables("sf0.1")).toPandas()
    assert len(want) > 1000
    frames_equal(got, want, ["symbol", "ts"], rel=1e-7, abs_tol=1e-6)


def test_rolling_stays_exact_on_long_histories(spark):
    n = 60_000
    noise = np.random.default_rng(3).normal(size=(2, n))
    ma = 30_000 + np.cumsum(noise[0])
    long = pd.DataFrame({"symbol": "X", "ts": pd.date_range("2020-01-01", periods=n, freq="5min"), "volume": np.exp(noise[1]) * 1e5, "ma": ma, "target": ma + noise[1]})
    got = R.rolling_forecasts(spark.createDataFrame(long)).toPandas().sort_values("ts").reset_index(drop=True)
    assert len(got) == n - R.ROLLING_ROWS + 1
    for at in (R.ROLLING_ROWS, 8_001, n // 2, n):
        g = long.iloc[at - R.ROLLING_ROWS:at]
        x = np.column_stack([np.ones(len(g)), g.volume - g.volume.mean(), g.ma - g.ma.mean()])
        want = x[-1] @ np.linalg.lstsq(x, g.target.to_numpy(), rcond=None)[0]
        assert got.forecast[at - R.ROLLING_ROWS] == pytest.approx(want, rel=1e-9)


def recursive_by_lstsq(g: pd.DataFrame) -> list:
    g = g.sort_values("ts")
    ts, close, vol = list(g.ts), list(g.close.astype(float)), list(g.volume.astype(float))
    out = []
    for k in range(1, 13):
        ma = pd.Series(close).rolling(20).mean().to_numpy()
        ts, close, vol, ma = ts[20:], close[20:], vol[20:], ma[20:]
        x = np.column_stack([np.ones(len(close)), vol, ma])
        coef = np.linalg.lstsq(x, np.array(close), rcond=None)[0]
        f = float(np.rint((coef[0] + coef[1] * vol[-1] + coef[2] * ma[-1]) * 100) / 100)
        nxt = ts[-1] + pd.Timedelta(minutes=5)
        out.append((k, nxt, f, len(close)))
        ts, close, vol = ts + [nxt], close + [f], vol + [vol[-1]]
    return out


def test_recursive_forecast_matches_lstsq(spark):
    got = FC.forecast_recursive(spark, tables("sf0.1")).toPandas()
    tails = FC.recursive_tails(spark, tables("sf0.1")).toPandas()
    assert len(got) == 12 * tails.symbol.nunique() > 0
    for sym, g in tails.groupby("symbol"):
        mine = got[got.symbol == sym].sort_values("step")
        assert (mine.origin_ts == g.ts.max()).all()
        for (k, ts, f, n), row in zip(recursive_by_lstsq(g), mine.itertuples()):
            assert row.step == k and row.n_fit == n and pd.Timestamp(row.ts) == pd.Timestamp(ts)
            assert abs(row.forecast - f) <= 0.011


def test_trend_of_path_examples(spark):
    rows = []
    for sym, path in (("U", [100, 99, 102]), ("E", [100, 103, 100]), ("S", [100, 100.2, 100.5])):
        rows += [(sym, datetime.datetime(2025, 1, 1), i + 1, float(p)) for i, p in enumerate(path)]
    path = spark.createDataFrame(rows, "symbol string, origin_ts timestamp, step int, forecast double")
    got = {r.symbol: (r.trend, r.range_pct) for r in R.trend_of_path(path).collect()}
    assert got == {"U": ("UP", 3.03), "E": ("EQU", 3.0), "S": ("UP", 0.5)}


def test_split_share_and_stability(spark):
    s1 = FC.train_test_split(spark, tables("sf0.1")).toPandas()
    share = s1.held_out.mean()
    assert abs(share - 0.2) <= 0.01
    for _, g in s1.groupby("symbol"):
        if len(g) >= 1000:
            assert abs(g.held_out.mean() - 0.2) <= 0.04
    s2 = FC.train_test_split(spark, tables("sf0.1"), seed=7).toPandas()
    assert (s1.sort_values(["symbol", "ts"]).held_out.values != s2.sort_values(["symbol", "ts"]).held_out.values).any()


def test_chronological_split_holds_out_newest(spark):
    s = FC.train_test_split(spark, tables("sf0.01"), mode="chronological").toPandas()
    for _, g in s.sort_values("ts").groupby("symbol"):
        n = len(g)
        assert g.held_out.tolist() == [False] * (n * 8 // 10) + [True] * (n - n * 8 // 10)


def test_five_feature_fit_matches_lstsq(spark):
    from marketframe.operators.cleaning import clean_bars
    from marketframe.operators.indicators import with_indicators
    from marketframe.sources.tables import Tables

    got = {r.symbol: r for r in FC.ols_fit_bands(spark, tables("sf0.01")).collect()}
    bars = with_indicators(clean_bars(Tables(spark, tables("sf0.01")).candles), ma=20, rsi=14, bands=20).toPandas()
    rows = bars.dropna(subset=FC.BAND_FEATURES + ["close"])
    assert set(got) == set(rows.symbol)
    for sym, g in rows.groupby("symbol"):
        x = np.column_stack([np.ones(len(g))] + [g[c].to_numpy(float) for c in FC.BAND_FEATURES])
        coef, *_ = np.linalg.lstsq(x, g.close.to_numpy(float), rcond=None)
        fit = got[sym]
        pred_ours = fit.intercept + x[:, 1:] @ np.array(fit.coef)
        pred_np = x @ coef
        # the bands are collinear with the MA, so compare fitted values, not coefficients
        assert np.allclose(pred_ours, pred_np, rtol=1e-6, atol=1e-6 * np.abs(pred_np).max())
        assert fit.n_train == len(g)


def test_general_fit_equals_two_feature_closed_form(spark):
    rows = FC.features(spark, tables("sf0.01"))
    a = {r.symbol: r for r in R.fit_models(rows).collect()}
    b = {r.symbol: r for r in R.fit_models_general(rows, ["volume", "ma"]).collect()}
    for sym in a:
        assert np.allclose(a[sym].coef, b[sym].coef, rtol=1e-6) and np.isclose(a[sym].intercept, b[sym].intercept)


def test_append_forecast_placeholder(spark):
    out = FC.append_forecast(spark, tables("sf0.01"), placeholder=True)
    rows = out.filter("is_forecast").collect()
    newest = FC.newest_forecasts(spark, tables("sf0.01")).collect()
    assert len(rows) == len(newest) > 0
    by = {r.symbol: r for r in newest}
    for r in rows:
        assert r.close is None and r.volume is None
        assert (r.ts - by[r.symbol].ts).total_seconds() == 3600
        assert r.forecast == round(by[r.symbol].forecast, 2) or abs(r.forecast - by[r.symbol].forecast) <= 0.005


def test_trend_and_job_follow_the_recursive_path(spark, tmp_path):
    path = FC.forecast_recursive(spark, tables("sf0.1")).toPandas()
    trend = FC.forecast_trend(spark, tables("sf0.1")).toPandas().set_index("symbol")
    job = FC.recursive_forecast_job(spark, tables("sf0.1"), out_dir=str(tmp_path / "job")).toPandas().set_index("symbol")
    newest = FC.latest_bars(FC.clean_bars(FC.Tables(spark, tables("sf0.1")).candles)).toPandas().set_index("symbol")
    assert set(trend.index) == set(job.index) == set(path.symbol) != set()
    for sym, g in path.sort_values("step").groupby("symbol"):
        f = g.forecast.to_numpy()
        want = "UP" if f[-1] > f[0] else "DOWN" if f[-1] < f[0] else "EQU"
        rng = float(np.rint(100 * (f.max() - f.min()) / f.min() * 100) / 100)
        assert trend.loc[sym, "trend"] == want and trend.loc[sym, "range_pct"] == pytest.approx(rng)
        j = job.loc[sym]
        assert j.trend == want and j.price == newest.loc[sym, "close"]
        sig = "BUY" if rng >= 1 and want == "UP" else "SELL" if rng >= 1 and want == "DOWN" else "HOLD"
        assert j.signal == sig


def test_many_fits_at_a_time_equal_single_fits():
    from marketframe.operators.regression import FITS_AT_ONCE, ols_numpy, rolling_ols_numpy

    rng = np.random.default_rng(5)
    v, m, y = rng.random((3, 3 * FITS_AT_ONCE))
    v[40:80], m[60:120] = 1.0, 2.0  # constant features
    got = np.array(rolling_ols_numpy(v, m, y, 20)).T
    want = [ols_numpy(v[i:i + 20], m[i:i + 20], y[i:i + 20]) for i in range(len(y) - 19)]
    assert got.shape == (len(want), 3) and np.allclose(got, want, rtol=1e-9)
    assert np.array(rolling_ols_numpy(v[:19], m[:19], y[:19], 20)).shape == (3, 0)
