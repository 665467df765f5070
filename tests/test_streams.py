import os
import tempfile
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from marketframe.plans import market as MK
from marketframe.plans import series_jobs as SJ
from marketframe.plans import streams as ST
from marketframe.plans import trading as TR
from marketframe.streaming import jobs as J
from marketframe.streaming.sources import MAP_STATE, map_state
from marketframe.streaming.state import ExitAlerts

DATA = "sf0.01"


def tables(name=DATA):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def land(src_dir: str, landing: str, name: str, parts: int, upto: int | None = None, by: str | None = None) -> None:
    """Copy a table into ``parts`` files, the first ``upto`` of them, in file order or sorted by ``by``
    (a feed delivers bars of all symbols interleaved in time)."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if by:
        t = t.sort_by(by)
    folder = os.path.join(landing, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def copy_small_tables(src_dir, landing, names):
    for n in names:
        land(src_dir, landing, n, 1)


def test_stream_ticks_exactly_once_across_restart(spark):
    landing, out = tempfile.mkdtemp(prefix="mf-land-"), tempfile.mkdtemp(prefix="mf-out-")
    land(tables(), landing, "quotes", 6, upto=3)
    ST.stream_ticks(spark, landing, out_dir=out, max_files=1)
    land(tables(), landing, "quotes", 6)
    got = ST.stream_ticks(spark, landing, out_dir=out, max_files=1).toPandas()
    assert not got.duplicated(["seq"]).any()
    q = pd.read_parquet(os.path.join(tables(), "quotes.parquet"))
    valid = q[(q.price > 0) & q.price.notna()].drop_duplicates("seq")
    assert set(got.seq) <= set(valid.seq)
    assert len(got) >= 0.97 * len(valid)
    merged = got.merge(valid, on="seq", suffixes=("", "_w"))
    assert (merged.price == merged.price_w).all()


def test_stream_bars_equal_batch_bars_after_each_run(spark):
    landing, out = tempfile.mkdtemp(prefix="mf-land-"), tempfile.mkdtemp(prefix="mf-out-")
    for upto in (2, 4):
        land(tables(), landing, "quotes", 4, upto=upto, by="ts")
        got = ST.stream_bars(spark, landing, out_dir=out).toPandas()
        want = MK.resample_bars(spark, landing).toPandas()
        assert not got.duplicated(["symbol", "ts"]).any()
        m = got.merge(want, on=["symbol", "ts"], suffixes=("", "_w"))
        assert len(m) == len(got) == len(want)
        for c in ["open", "high", "low", "close"]:
            assert (m[c] == m[f"{c}_w"]).all(), c
        assert ((m.volume - m.volume_w).abs() <= 1e-6 * m.volume_w.abs()).all()
    # what waits is stored once a bar, not once a minute
    waiting = spark.read.format("statestore").load(os.path.join(out, "checkpoint"))
    assert 0 < waiting.count() <= len(got) and len(os.listdir(os.path.join(out, "checkpoint", "state"))) == 1


def test_stream_signals_equal_batch_after_each_run(spark):
    from marketframe.operators.cleaning import clean_bars
    from marketframe.operators.indicators import with_band_rsi_signal
    from marketframe.sources.tables import Tables

    landing, out = tempfile.mkdtemp(prefix="mf-land-"), tempfile.mkdtemp(prefix="mf-out-")
    for upto in (2, 4):
        land(tables(), landing, "candles", 4, upto=upto, by="ts")
        got = ST.stream_signals(spark, landing, out_dir=out).toPandas()
        assert not got.duplicated(["symbol", "ts"]).any()
        batch = with_band_rsi_signal(clean_bars(Tables(spark, landing).candles), rsi=6).toPandas()
        rev = SJ.signal_band_reversal(spark, landing).toPandas().rename(columns={"signal": "reversal"})
        want = batch.merge(rev, on=["symbol", "ts"])
        m = got.merge(want, on=["symbol", "ts"], suffixes=("", "_w"))
        assert len(m) == len(got) == len(want)
        for c in ["ma", "rsi", "upper", "lower"]:
            a, b = m[c].astype(float), m[f"{c}_w"].astype(float)
            assert (((a - b).abs() <= 1e-6 * (1 + b.abs())) | (a.isna() & b.isna())).all(), c
        for c in ["signal", "reversal"]:
            assert (m[c] == m[f"{c}_w"]).all(), c
    # one large first batch: every stored entry is one bar, and only the newest are kept
    alone = tempfile.mkdtemp(prefix="mf-out-")
    ST.stream_signals(spark, tables(), out_dir=alone, close=False)
    state = spark.read.format("statestore").option("stateVarName", "bars").load(os.path.join(alone, "checkpoint"))
    assert state.select("user_map_value.*").columns == ["close"] and state.count() > 0
    assert state.groupBy("key", "user_map_key").count().where("count > 1").count() == 0
    assert state.groupBy("key").count().where("count > 20").count() == 0


class CountedMap:
    """A map state that counts its calls."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value

    def removeKey(self, key):
        self.calls += 1
        del self.values[key]

    def iterator(self):
        self.calls += 1
        return iter(list(self.values.items()))


def test_state_calls_do_not_grow_with_the_bars_of_a_batch():
    calls = []
    for bars in (1_000, 10_000):
        maps = {}
        machine = ExitAlerts()
        machine.init(SimpleNamespace(getMapState=lambda name, *_: maps.setdefault(name, CountedMap()), registerTimer=lambda ts: None))
        rows = pd.DataFrame({"kind": "bar", "ts_us": range(bars), "close": 100.0})
        rows["h"] = rows["ts_us"]
        entry = pd.DataFrame({"kind": ["position"], "id": ["1"], "side": ["long"], "ts_us": [0], "entry_price": [100.0],
                              "sell_step": [np.nan], "buy_step": [np.nan], "leverage": [10.0], "h": [0], "close": [np.nan]})
        assert not any(len(x) for x in machine.handleInputRows(("A",), iter([entry, rows]), None))
        calls.append(sum(m.calls for m in maps.values()))
        fall = pd.DataFrame({"kind": ["bar"] * 2, "ts_us": [bars, bars + 1], "close": [90.0, 80.0], "h": [0, 0]})
        out = pd.concat(machine.handleInputRows(("A",), iter([fall]), None))
        assert out[["id", "exit_ts_us", "exit_price", "reason"]].values.tolist() == [["1", bars + 1, 80.0, "stop"]]
        assert sorted(maps["bars"].values) == [(x,) for x in range(bars - 18, bars + 2)] and not maps["open"].values
    assert calls[0] == calls[1]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_exit_alerts_match_batch_exits(spark, parts):
    landing, out = tempfile.mkdtemp(prefix="mf-land-"), tempfile.mkdtemp(prefix="mf-out-")
    copy_small_tables(tables(), landing, ["instruments"])
    for name in ("lot_ledger", "positions"):
        land(tables(), landing, name, parts)
    for upto in {1, parts}:
        land(tables(), landing, "candles", parts, upto=upto, by="ts")
        got = ST.stream_exit_alerts(spark, landing, out_dir=out).toPandas()
    assert not got.duplicated(["kind", "id"]).any()
    lots = TR.take_profit_exits(spark, tables()).toPandas().dropna(subset=["exit_ts"])
    pos = TR.stop_exits(spark, tables()).toPandas().dropna(subset=["exit_ts"])
    want = pd.concat([
        pd.DataFrame({"kind": "lot", "id": lots.lot_id, "exit_ts": lots.exit_ts, "exit_price": lots.exit_price,
                      "reason": "take_profit"}),
        pd.DataFrame({"kind": "position", "id": pos.position_id.astype(str), "exit_ts": pos.exit_ts,
                      "exit_price": pos.exit_price, "reason": pos.reason})])
    m = got.merge(want, on=["kind", "id"], suffixes=("", "_w"))
    assert len(m) == len(got) > 0
    assert (pd.to_datetime(m.exit_ts) == pd.to_datetime(m.exit_ts_w)).all()
    assert (m.exit_price == m.exit_price_w).all() and (m.reason == m.reason_w).all()
    assert len(got) == len(want)


def test_only_busy_symbols_repeat_their_bars(spark, monkeypatch):
    def run():
        out = tempfile.mkdtemp(prefix="mf-out-")
        alerts = ST.stream_exit_alerts(spark, tables(), out_dir=out).toPandas()
        state = spark.read.format("statestore").options(operatorId=0, stateVarName="bars").load(os.path.join(out, "checkpoint"))
        keys = state.select("key.symbol", "key.shard").distinct().toPandas()
        return alerts.sort_values(["kind", "id"]).reset_index(drop=True), keys.groupby("symbol").size()

    alerts, keys = run()
    assert len(alerts) and set(keys) == {1}
    monkeypatch.setattr(J, "busy_symbols", partial(J.busy_symbols, entries=50))
    spread, keys = run()
    pd.testing.assert_frame_equal(spread, alerts)
    assert keys.max() > 1


def test_state_stores_reserve_no_disk_count_no_rows_and_settings_return(spark):
    before = {name: spark.conf.get(name, None) for name in MAP_STATE}
    with map_state(spark):
        for name in ("allowFAllocate", "trackTotalNumberOfRows"):
            assert spark.conf.get(f"spark.sql.streaming.stateStore.rocksdb.{name}") == "false"
    assert {name: spark.conf.get(name, None) for name in MAP_STATE} == before


def test_stream_forecasts_equal_a_batch_and_are_logged_once(spark):
    from marketframe.operators.bars import resample_quotes
    from marketframe.operators.indicators import with_ma
    from marketframe.operators.regression import feature_rows, rolling_forecasts
    from marketframe.sources.tables import Tables

    landing, out = tempfile.mkdtemp(prefix="mf-land-"), tempfile.mkdtemp(prefix="mf-out-")
    for upto in (2, 4):
        land(tables(), landing, "quotes", 4, upto=upto, by="ts")
        got = ST.stream_forecast_job(spark, landing, out_dir=out, window=60).toPandas()
    rows = feature_rows(with_ma(resample_quotes(Tables(spark, landing).quotes)))
    want = rolling_forecasts(rows, 60).select("symbol", "ts", "target", "forecast").toPandas()
    want["origin_ts"] = want.ts + pd.Timedelta("5min")
    q = pd.read_parquet(os.path.join(landing, "quotes.parquet"))
    q = q[q.price > 0].sort_values(["ts", "seq"])
    q["origin_ts"] = pd.to_datetime(q.ts).dt.tz_localize(None).dt.floor("5min") - pd.Timedelta("5min")
    first = q.drop_duplicates(["symbol", "origin_ts"])[["symbol", "origin_ts", "price"]].rename(columns={"price": "actual_w"})
    want = want.merge(first, on=["symbol", "origin_ts"])
    m = got.merge(want, on=["symbol", "origin_ts"], suffixes=("", "_w"))
    assert len(m) == len(got) == len(want) > 100
    assert (m.price == m.target).all() and (m.actual == m.actual_w).all()
    assert np.allclose(m.forecast, m.forecast_w, rtol=1e-6)
    assert set(m.signal[m.forecast > m.price]) == {"BUY"}
    assert spark.read.text(os.path.join(out, "log")).count() == len(got)
