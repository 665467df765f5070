"""Jobs that write tables: retry safety, snapshots and logs."""

import datetime as dt
import os

import pandas as pd
import pytest

from marketframe.plans import forecasting as FC
from marketframe.plans import series_jobs as SJ
from marketframe.plans import trading as TR
from marketframe.sources import forecast_log as L
from marketframe.sources.tables import SCHEMAS


def tables(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ledger_open_appends_once(spark, scratch, data):
    out = os.path.join(scratch, "ledger")
    first = TR.ledger_open(spark, tables(data), out_dir=out).toPandas()
    again = TR.ledger_open(spark, tables(data), out_dir=out).toPandas()
    assert len(first) == len(again)
    assert not again.lot_id.duplicated().any()
    stored = TR.lots(spark, tables(data)).count()
    new = first[first.entry_dev_pct.notna()]
    assert len(first) == stored + len(new)
    assert (new.exit_ts.isna()).all()


def test_append_lots_is_safe_to_retry(spark, scratch):
    import datetime as dt

    table = os.path.join(scratch, "lots")
    schema = ("lot_id string, symbol string, side string, entry_ts timestamp, entry_price double, qty double, "
              "entry_dev_pct double, exit_ts timestamp, exit_price double")
    t0 = dt.datetime(2025, 3, 3)
    # made-up lots: two existing, then a retry that repeats one and adds one
    base = spark.createDataFrame([("a", "X", "long", t0, 1.0, 1.0, None, None, None),
                                  ("b", "X", "short", t0, 1.0, 1.0, None, None, None)], schema)
    TR.append_lots(spark, table, base)
    more = spark.createDataFrame([("b", "X", "short", t0, 1.0, 1.0, None, None, None),
                                  ("c", "X", "long", t0, 2.0, 1.0, 1.5, None, None)], schema)
    TR.append_lots(spark, table, more)
    out = TR.append_lots(spark, table, more).toPandas()
    assert sorted(out.lot_id) == ["a", "b", "c"]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_grid_cycle_keeps_every_lot_and_caps_entries(spark, scratch, data):
    snap = TR.grid_ledger_job(spark, tables(data), out_dir=os.path.join(scratch, "grid")).toPandas()
    lots = TR.lots(spark, tables(data)).toPandas()
    assert set(lots.lot_id) <= set(snap.lot_id)
    assert not snap.lot_id.duplicated().any()
    new = snap[~snap.lot_id.isin(lots.lot_id)]
    assert (new.entry_dev_pct.notna()).all()
    newest = TR.latest_bars_ma(spark, tables(data)).toPandas().set_index("symbol")
    for r in new.itertuples():
        assert pd.Timestamp(r.entry_ts) == pd.Timestamp(newest.loc[r.symbol, "ts"])
        assert r.entry_price == newest.loc[r.symbol, "close"]
    closed = snap[snap.exit_ts.notna() & snap.exit_price.notna() & snap.entry_price.notna()]
    assert closed.return_pct.notna().all()
    again = TR.grid_ledger_job(spark, tables(data), out_dir=os.path.join(scratch, "grid2")).toPandas()
    assert sorted(again.lot_id) == sorted(snap.lot_id)


def test_rolling_job_logs_layout_b(spark, scratch):
    out = os.path.join(scratch, "rolling")
    res = FC.rolling_forecast_job(spark, tables("sf0.01"), out_dir=out, window=100).toPandas()
    assert len(res) > 0 and set(res.signal) <= {"BUY", "SELL", "HOLD"}
    log = L.read_log_text(spark, os.path.join(out, "log"))
    parsed = L.parse_log(log.withColumn("line_no", log["line"].isNotNull().cast("long"))).toPandas()
    assert len(parsed) == res.actual.notna().sum()
    assert set(parsed.layout) == {"B"}


def test_recursive_job_logs_outcomes_of_pending_forecasts(spark, scratch):
    first = os.path.join(scratch, "rec1")
    sig = FC.recursive_forecast_job(spark, tables("sf0.1"), out_dir=first).toPandas()
    assert len(sig) > 0 and set(sig.signal) <= {"BUY", "SELL", "HOLD"}
    # a later run over the same tables finds no outcome bar yet, so it logs nothing
    second = os.path.join(scratch, "rec2")
    FC.recursive_forecast_job(spark, tables("sf0.1"), out_dir=second, pending_dir=first)
    log = os.path.join(second, "log")
    assert not os.path.exists(log) or spark.read.text(log).count() == 0


def write_tables(spark, folder, **rows):
    """Small market tables made up for a test: lists of rows by table name; the others stay away."""
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_recursive_forecast_is_logged_once_its_outcome_is_known(spark, scratch):
    start = dt.datetime(2025, 3, 3)
    bar = lambda symbol, i, volume=5.0: (symbol, start + dt.timedelta(minutes=5 * i), *[100.0 + i % 7 + i / 50] * 4, volume and volume + i % 3)
    bars = [bar("A", i) for i in range(998)] + [bar("B", i, None if i == 500 else 5.0) for i in range(999)]
    now = write_tables(spark, os.path.join(scratch, "now"), candles=bars)
    # B lacks one volume and is forecast from its other bars
    assert {r.symbol for r in FC.forecast_recursive(spark, now).collect()} == {"A", "B"}
    runs = [os.path.join(scratch, f"run{i}") for i in range(3)]
    first = {r.symbol: r for r in FC.recursive_forecast_job(spark, now, out_dir=runs[0]).collect()}
    assert {*first} == {"A", "B"}
    then = write_tables(spark, os.path.join(scratch, "then"), candles=bars + [bar("A", 998)])
    FC.recursive_forecast_job(spark, then, out_dir=runs[1], pending_dir=runs[0])
    line, = L.read_log_text(spark, os.path.join(runs[1], "log")).collect()
    assert (line.symbol, line.layout) == ("A", "C") and line.line.split("\t")[2] == first["A"].trend
    later = write_tables(spark, os.path.join(scratch, "later"), candles=bars + [bar("A", 998), bar("B", 999)])
    FC.recursive_forecast_job(spark, later, out_dir=runs[2], pending_dir=runs[1])
    assert [r.symbol for r in L.read_log_text(spark, os.path.join(runs[2], "log")).collect()] == ["B"]


def test_grid_cycle_adds_a_lot_only_below_the_cap(spark, scratch):
    start = dt.datetime(2025, 3, 3)
    falling = [(s, start + dt.timedelta(minutes=5 * i), *[100.0 if i < 19 else 98.0] * 4, 1.0) for s in ("FOUR", "FIVE", "FREE") for i in range(20)]
    # one lot of FIVE has no readable entry time, and still counts
    lot = lambda s, i: (f"{s}{i}", s, "多", "unknown" if i == 4 else f"2025-03-0{1 + i % 2} 00:00:00", 200.0, 1.0, None, None, None)
    ledger = [lot("FOUR", i) for i in range(4)] + [lot("FIVE", i) for i in range(5)] + [("short", "FREE", "空", None, None, None, "2025-03-01 00:00:00", 99.0, 1.0)]
    data = write_tables(spark, os.path.join(scratch, "grid"), candles=falling, lot_ledger=ledger, instruments=[("FREE", None, 0.0, 100.0, 1.0, 0.5, 1.0, 1.0)])
    runs = [TR.grid_ledger_job(spark, data, out_dir=os.path.join(scratch, f"out{i}")).toPandas() for i in range(2)]
    old = {r[0] for r in ledger}
    for snap in runs:
        new = snap[~snap.lot_id.isin(old)].set_index("symbol")
        assert {*new.index} == {"FOUR", "FREE"} and (new.side == "long").all() and (new.entry_price == 98.0).all()
        # FREE exits at any profit, so its new lot closes in the same cycle
        assert new.exit_price.to_dict()["FREE"] == 98.0 and pd.isna(new.exit_price.to_dict()["FOUR"])
        assert old <= {*snap.lot_id}
    opened = TR.ledger_open(spark, data, out_dir=os.path.join(scratch, "open")).toPandas()
    assert {*opened[~opened.lot_id.isin(old)].symbol} == {"FOUR", "FREE"}


def test_partitioned_tables_have_few_files(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        SJ.bar_store(spark, tables("sf0.01"), out_dir=os.path.join(scratch, "store"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for folder, _, files in os.walk(os.path.join(scratch, "store")):
        assert len([f for f in files if f.endswith(".parquet")]) <= 2, folder


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reconciliation_job_quarantines_orphan_fills(spark, scratch, data):
    from helpers import duck

    out = os.path.join(scratch, "recon")
    res = TR.order_reconciliation_job(spark, tables(data), out_dir=out).toPandas()
    orphans = spark.read.parquet(os.path.join(out, "orphan_fills")).toPandas()
    con = duck(tables(data))
    want = con.execute("SELECT count(DISTINCT fill_id) FROM fills WHERE order_id NOT IN "
                       "(SELECT order_id FROM trade_orders)").fetchone()[0]
    assert len(orphans) == want and not orphans.fill_id.duplicated().any()
    assert (res.result == "orphan").sum() == orphans.order_id.nunique()
    fills = spark.read.parquet(os.path.join(out, "fills"))
    assert fills.count() == fills.select("fill_id").distinct().count()


def test_evaluation_job_writes_its_tables(spark, scratch):
    from marketframe.plans import forecast_logs as FL

    out = os.path.join(scratch, "eval")
    summary = FL.forecast_evaluation_job(spark, tables("odd"), out_dir=out).toPandas()
    parsed = spark.read.parquet(os.path.join(out, "parsed")).count()
    bad = spark.read.parquet(os.path.join(out, "bad_lines")).count()
    total = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "forecast_log.parquet")).count()
    assert parsed + bad == total and bad > 0
    hist = spark.read.parquet(os.path.join(out, "histogram")).toPandas()
    assert set(hist.groupby("symbol").bin.count()) == {20}
    bad_by_symbol = spark.read.parquet(os.path.join(out, "bad_lines")).groupBy("symbol").count().toPandas()
    want = bad_by_symbol.set_index("symbol")["count"]
    for r in summary.itertuples():
        assert r.bad_lines == want.get(r.symbol, 0)
