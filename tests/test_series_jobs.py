import datetime
import os

import numpy as np
import pandas as pd
import pytest
from helpers import check_query

from marketframe.operators import sequential as S
from marketframe.plans import series_jobs as SJ

CASES = [
    ("round_trips", SJ.round_trips, SJ.ROUND_TRIPS_SQL, ["symbol", "entry_ts"]),
    ("signal_backtest", SJ.signal_backtest, SJ.SIGNAL_BACKTEST_SQL, ["symbol"]),
    ("asof_indicators", SJ.asof_indicators, SJ.ASOF_INDICATORS_SQL, ["seq"]),
    ("append_ticks", SJ.append_ticks, SJ.APPEND_TICKS_SQL, ["symbol", "ts", "source"]),
    ("pending_series", SJ.pending_series, SJ.PENDING_SERIES_SQL, ["symbol"]),
    ("bar_store", SJ.bar_store, SJ.BAR_STORE_SQL, ["symbol", "ts"]),
    ("band_rsi_signal_job", SJ.band_rsi_signal_job, SJ.BAND_RSI_SIGNAL_JOB_SQL, ["symbol", "ts"]),
]


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, fn, sql, keys, data):
    n = check_query(spark, fn, sql, keys, tables(data))
    assert n > 0


def brute_reversal(p, ma, t=0.05, z=10.0):
    hi = lo = None
    sig = "HOLD"
    out = []
    for x, m in zip(p, ma):
        if m is None or np.isnan(m):
            sig = "HOLD"
        else:
            if x > m + m * t:
                hi = x if hi is None else max(hi, x)
            elif x < m - m * t:
                lo = x if lo is None else min(lo, x)
            if x > m + z:
                if hi is None or x < hi - z:
                    sig, lo = "SELL", None
            elif x < m - z:
                if lo is None or x > lo + z:
                    sig, hi = "BUY", None
            else:
                sig = "HOLD"
        out.append(sig)
    return out


def test_reversal_example():
    sigs, _ = S.reversal_signals(np.array([1000, 1020, 1000, 1060, 1045, 940, 955.0]), np.full(7, 1000.0))
    assert sigs == ["HOLD", "SELL", "HOLD", "HOLD", "SELL", "SELL", "BUY"]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reversal_matches_plain_loop(spark, data):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = SJ.signal_band_reversal(spark, tables(data)).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    from marketframe.plans.trading import bars_ma

    bars = bars_ma(spark, tables(data)).toPandas().sort_values(["symbol", "ts"])
    want = []
    for sym, g in bars.groupby("symbol"):
        ma = g["ma"].astype(float).to_numpy()
        want += list(zip([sym] * len(g), g.ts, brute_reversal(g.close.to_numpy(float), ma)))
    want = pd.DataFrame(want, columns=["symbol", "ts", "signal"])
    m = got.merge(want, on=["symbol", "ts"], suffixes=("", "_w"))
    assert len(m) == len(want) == len(got)
    assert (m.signal == m.signal_w).all()
    assert set(want.signal) >= {"BUY", "SELL", "HOLD"}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_band_reversal_job_rescans_the_tail(spark, data):
    got = SJ.band_reversal_job(spark, tables(data), n=300).toPandas()
    from marketframe.plans.trading import bars_ma

    bars = bars_ma(spark, tables(data)).toPandas().sort_values(["symbol", "ts"])
    for sym, g in bars.groupby("symbol"):
        tail = g.tail(300)
        ma = tail.close.rolling(20).mean().to_numpy()
        want = brute_reversal(tail.close.to_numpy(float), ma)[-1]
        row = got[got.symbol == sym].iloc[0]
        assert row.signal == want and pd.Timestamp(row.ts) == pd.Timestamp(tail.ts.iloc[-1])


def test_round_trips_example(spark):
    sig = ["SELL", "BUY", "BUY", "HOLD", "SELL", "SELL", "BUY"]
    t0 = datetime.datetime(2025, 1, 1)
    rows = [("X", t0 + datetime.timedelta(minutes=5 * i), float(100 + i), s) for i, s in enumerate(sig)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double, signal string")
    got = S.round_trips(df).orderBy("entry_ts").collect()
    assert [(r.entry_price, r.exit_price) for r in got] == [(101.0, 104.0), (106.0, None)]
    assert got[0].growth == pytest.approx(104 / 101) and got[1].growth is None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_sample_rows_properties(spark, data):
    a = SJ.sample_rows(spark, tables(data), seed=3).toPandas()
    b = SJ.sample_rows(spark, tables(data), seed=3).toPandas()
    c = SJ.sample_rows(spark, tables(data), seed=4).toPandas()
    key = ["symbol", "draw"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert not a.sort_values(key).pos.reset_index(drop=True).equals(c.sort_values(key).pos.reset_index(drop=True))
    from marketframe.plans.market import numbered_bars

    bars = numbered_bars(spark, tables(data)).toPandas().set_index(["symbol", "pos"])
    for sym, g in a.groupby("symbol"):
        n = int(bars.loc[sym].index.max())
        assert sorted(g.draw) == list(range(1, 51))
        assert g.pos.between(2, min(1001, n)).all()
        for r in g.itertuples():
            assert bars.loc[(sym, r.pos), "close"] == r.close
            assert bars.loc[(sym, r.pos - 1), "close"] == r.prev_close


def test_bar_store_replaces_only_present_dates(spark, scratch):
    from marketframe.operators.cleaning import clean_bars
    from marketframe.sources.tables import Tables

    path = os.path.join(scratch, "bars")
    bars = clean_bars(Tables(spark, tables("sf0.01")).candles)
    empty = SJ.store_bars(bars.limit(0), path)
    assert empty.count() == 0 and empty.schema == SJ.BAR_STORE_SCHEMA
    full = SJ.store_bars(bars, path).count()
    assert SJ.store_bars(bars, path).count() == full
    first_day = bars.selectExpr("min(ts)").first()[0].date()
    one_day = bars.filter(bars.ts < datetime.datetime.combine(first_day, datetime.time()) + datetime.timedelta(days=1))
    changed = one_day.withColumn("close", one_day.close + 1)
    after = SJ.store_bars(changed, path)
    assert after.count() == full
    assert after.filter(after.date == first_day).count() == one_day.count()


@pytest.mark.parametrize("block_rows", [37, 500])
def test_reversal_in_small_blocks_matches_plain_loop(spark, block_rows):
    from marketframe.plans.trading import bars_ma

    b = bars_ma(spark, tables("odd"))
    got = S.band_reversal(b, block_rows=block_rows).toPandas()
    bars = b.toPandas().sort_values(["symbol", "ts"])
    want = []
    for sym, g in bars.groupby("symbol"):
        want += list(zip([sym] * len(g), g.ts, brute_reversal(g.close.to_numpy(float), g["ma"].astype(float).to_numpy())))
    want = pd.DataFrame(want, columns=["symbol", "ts", "signal"])
    m = got.merge(want, on=["symbol", "ts"], suffixes=("", "_w"))
    assert len(m) == len(want) == len(got)
    assert (m.signal == m.signal_w).all()
