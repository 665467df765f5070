"""Properties of the indicator and signal operators on the test tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe.operators.cleaning import clean_bars
from marketframe.operators.indicators import with_band_rsi_signal, with_indicators
from marketframe.sources.tables import Tables

COLS = ["ma", "rsi", "upper", "lower", "tr", "atr"]


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def enriched(candles):
    return with_indicators(clean_bars(candles), ma=20, rsi=14, bands=20, atr=14).toPandas()


def same(a: pd.DataFrame, b: pd.DataFrame):
    a = a.sort_values(["symbol", "ts"]).reset_index(drop=True)
    b = b.sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(a) == len(b)
    for c in COLS:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        assert np.allclose(x, y, rtol=1e-9, atol=1e-9, equal_nan=True), c


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ranges(spark, data):
    x = enriched(Tables(spark, tables(data)).candles)
    rsi = x.rsi.dropna()
    assert ((rsi >= 0) & (rsi <= 100)).all()
    b = x.dropna(subset=["ma", "upper", "lower"])
    assert ((b.lower <= b.ma + 1e-9) & (b.ma <= b.upper + 1e-9)).all()
    assert (x.tr.dropna() >= 0).all()


def test_input_order_and_partitioning_do_not_matter(spark):
    c = Tables(spark, tables("odd")).candles
    base = enriched(c)
    shuffled = c.withColumn("_r", F.rand(3)).orderBy("_r").drop("_r").repartition(7)
    same(enriched(shuffled), base)


def test_symbols_do_not_affect_each_other(spark):
    c = Tables(spark, tables("sf0.01")).candles
    base = enriched(c)
    for sym in base.symbol.unique():
        same(enriched(c.filter(F.col("symbol") == sym)), base[base.symbol == sym])


def test_later_rows_never_change_earlier_values(spark):
    c = Tables(spark, tables("sf0.01")).candles
    base = with_band_rsi_signal(clean_bars(c)).toPandas()
    cut = base.ts.sort_values().iloc[len(base) // 2]
    early = with_band_rsi_signal(clean_bars(c.filter(F.col("ts") <= F.lit(cut)))).toPandas()
    want = base[base.ts <= cut]
    m = early.merge(want, on=["symbol", "ts"], suffixes=("", "_w"))
    assert len(m) == len(want) == len(early)
    assert (m.signal == m.signal_w).all()
    assert np.allclose(m.rsi.astype(float), m.rsi_w.astype(float), equal_nan=True)


def test_small_blocks_give_the_same_indicators(spark):
    bars = clean_bars(Tables(spark, tables("odd")).candles)
    a = with_indicators(bars, ma=20, rsi=14, bands=20, atr=14).toPandas()
    b = with_indicators(bars, ma=20, rsi=14, bands=20, atr=14, block_rows=23).toPandas()
    same(a, b)


def test_small_blocks_give_the_same_running_sums(spark):
    from marketframe.operators import orders
    from marketframe.operators import regression as R
    from marketframe.plans import forecasting as FC

    t = Tables(spark, tables("odd"))
    a = orders.equity_curve(t.fills, t.accounts).toPandas().sort_values("fill_id").reset_index(drop=True)
    b = orders.equity_curve(t.fills, t.accounts, block_rows=7).toPandas().sort_values("fill_id").reset_index(drop=True)
    assert np.allclose(a[["cash", "holding", "equity"]].to_numpy(float), b[["cash", "holding", "equity"]].to_numpy(float))
    rows = FC.features(spark, tables("odd"))
    x = R.rolling_forecasts(rows, window=50).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    y = R.rolling_forecasts(rows, window=50, block_rows=31).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(x) == len(y) > 0
    assert np.allclose(x.forecast.to_numpy(float), y.forecast.to_numpy(float), rtol=1e-7)
