"""Small hand-made inputs with known answers, one per rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.operators import  orders
from marketframe.operators.indicators import signal_columns, with_indicators

T0 = dt.datetime(2025, 3, 3)
BAR = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"
INSTR = ("symbol string, multiplier decimal(20,8), fee_rate double, stake double, grid_start double, "
         "grid_step double, sell_step double, buy_step double")


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def bars_of(spark, closes, highs=None, lows=None, symbol="X"):
    highs = highs or closes
    lows = lows or closes
    rows = [(symbol, t(5 * i), float(closes[i]), float(highs[i]), float(lows[i]), float(closes[i]), 1.0)
            for i in range(len(closes))]
    return spark.createDataFrame(rows, BAR)


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(values, want):
    return all((a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-4)
               for a, b in zip(values, want)) and len(values) == len(want)


def test_resample_keeps_newest_snapshot_per_minute(spark):
    q = spark.createDataFrame([("X", t(0), 1, 10.0, 1.0), ("X", t(0), 2, 12.0, 3.0), ("X", t(1), 3, 11.0, 2.0)],
                              "symbol string, ts timestamp, seq long, price double, volume double")
    r = B.resample_quotes(q).collect()
    assert len(r) == 1
    assert (r[0].open, r[0].high, r[0].low, r[0].close, r[0].volume) == (12.0, 12.0, 11.0, 11.0, 5.0)


def test_sma_rsi_period_three(spark):
    x = with_indicators(bars_of(spark, [1, 2, 3, 3, 3, 3, 2.0]), ma=3, rsi=3, bands=None)
    assert approx(col(x, "ma"), [None, None, 2, 8 / 3, 3, 3, 8 / 3])
    assert approx(col(x, "rsi"), [None, None, 100, 100, 100, None, 0])


def test_bollinger_period_three(spark):
    x = with_indicators(bars_of(spark, [1, 2, 3.0]), ma=3, rsi=None, bands=3)
    last = x.orderBy(F.desc("ts")).first()
    assert last.lower == pytest.approx(0) and last.upper == pytest.approx(4)


def test_true_range_and_atr(spark):
    x = with_indicators(bars_of(spark, [10, 14, 9.0], highs=[11, 15, 12.0], lows=[9, 13, 8.0]),
                        ma=None, rsi=None, bands=None, atr=2)
    assert col(x, "tr") == [2, 5, 6]
    assert approx(col(x, "atr"), [None, 3.5, 5.5])


def test_band_rsi_rules(spark):
    cases = [(89, 29), (95, 29), (111, 71), (105, 71), (95, 30), (100, 10)]
    df = spark.createDataFrame([(i, float(p), float(r)) for i, (p, r) in enumerate(cases)], "i int, p double, r double")
    out = df.select("i", *signal_columns(F.col("p"), F.lit(100.0), F.col("r"), F.lit(110.0), F.lit(90.0)))
    got = [(r.signal, r.reason) for r in out.orderBy("i").collect()]
    assert got == [("BUY", "band"), ("BUY", "ma"), ("SELL", "band"), ("SELL", "ma"), ("HOLD", None), ("HOLD", None)]


def ma_rows(spark, prices, ma=100.0):
    rows = [("X", t(5 * i), float(p), ma) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, close double, ma double")


POS = ("position_id long, pair_id long, account string, symbol string, side string, is_open boolean, "
       "entry_ts timestamp, entry_price double, qty double, leverage double, margin double, liquidation_price double")


def test_reconciliation_results(spark):
    o = spark.createDataFrame([(i, "a", "X", t(0), 10.0, 1.0, "finished", t(1)) for i in (1, 2, 3)],
                              "order_id long, account string, symbol string, ts timestamp, size double, price double, "
                              "status string, updated_ts timestamp")
    f = spark.createDataFrame([(10, 1, "a", "X", t(1), 4.0, 1.0), (11, 1, "a", "X", t(1), 6.0, 1.0),
                               (12, 2, "a", "X", t(1), 4.0, 1.0), (13, 2, "a", "X", t(1), 5.0, 1.0),
                               (13, 2, "a", "X", t(1), 5.0, 1.0)],
                              "fill_id long, order_id long, account string, symbol string, ts timestamp, size double, "
                              "price double")
    got = {r.order_id: r.result for r in orders.reconcile(o, f).collect()}
    assert got == {1: "ok", 2: "mismatch", 3: "no_fills"}


def test_equity_curve(spark):
    f = spark.createDataFrame([(1, 1, "a", "X", t(0), 2.0, 100.0), (2, 2, "a", "X", t(5), -1.0, 110.0)],
                              "fill_id long, order_id long, account string, symbol string, ts timestamp, size double, "
                              "price double")
    acc = spark.createDataFrame([("a", 1000.0)], "account string, cash double")
    got = [(r.cash, r.equity) for r in orders.equity_curve(f, acc).orderBy("fill_id").collect()]
    assert got == [(800.0, 1000.0), (910.0, 1020.0)]
