import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from helpers import frames_equal

from marketframe.operators import orders
from marketframe.operators.bars import latest_bars
from marketframe.operators.cleaning import clean_bars
from marketframe.plans import upkeep as U
from marketframe.sources.tables import Tables


def tables(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plain_statement(fills, fees, marks):
    rows = []
    for (account, symbol), g in fills[fills["size"] != 0].sort_values(["ts", "fill_id"]).groupby(["account", "symbol"]):
        held = avg = pnl = 0.0
        for size, price in zip(g["size"], g["price"]):
            if held * size >= 0:
                avg = (avg * abs(held) + price * abs(size)) / (abs(held) + abs(size))
            else:
                closed = min(abs(size), abs(held))
                pnl += (price - avg) * closed * np.sign(held)
                if abs(size) > abs(held):
                    avg = price
            held += size
        mark, fee = marks.get(symbol), fees.get(symbol)
        rows.append((account, symbol, len(g), held, avg if held else None, pnl, 0.0 if not held else None if mark is None else (mark - avg) * held,
                     None if fee is None else (g["size"].abs() * g["price"]).sum() * fee))
    return pd.DataFrame(rows, columns=["account", "symbol", "n_fills", "position", "avg_entry", "realised_pnl", "unrealised_pnl", "fees"])


@pytest.mark.parametrize("data,block", [("sf0.01", U.BLOCK_FILLS), ("sf0.01", 3), ("odd", 2)])
def test_statement_equals_a_loop(spark, data, block):
    t = Tables(spark, tables(data))
    newest = latest_bars(clean_bars(t.candles))
    fills = orders.distinct_fills(t.fills)
    got = U.statement(fills, t.instruments, newest, block).toPandas()
    fees = {r.symbol: r.fee_rate for r in t.instruments.collect()}
    want = plain_statement(fills.toPandas(), fees, {r.symbol: r.close for r in newest.collect()})
    frames_equal(got, want, ["account", "symbol"], rel=1e-6, abs_tol=1e-4)


def test_statement_of_a_worked_case(spark):
    rows = [(i, "a", "X", datetime(2025, 1, i), s, p) for i, (s, p) in enumerate([(2.0, 100.0), (2.0, 110.0), (-5.0, 120.0)], 1)]
    fills = spark.createDataFrame(rows, "fill_id long, account string, symbol string, ts timestamp, size double, price double")
    none = Tables(spark, tables()).instruments.limit(0)
    row, = U.statement(fills, none, spark.createDataFrame([("X", 115.0)], "symbol string, close double")).collect()
    assert (row.realised_pnl, row.position, row.avg_entry, row.unrealised_pnl, row.fees, row.n_fills) == (60.0, -1.0, 120.0, 5.0, None, 3)


def test_slots_that_no_source_has_are_marked(spark):
    at = lambda minute: datetime(2025, 1, 1, 23, 50) + timedelta(minutes=minute)
    frame = lambda *rows: spark.createDataFrame([("X", at(m), *[v] * 5) for m, v in rows], "symbol string, ts timestamp, open double, high double, low double, close double, volume double")
    got = U.repaired_bars(frame((0, 1.0), (7, 9.0), (25, 2.0)), frame((0, 5.0), (10, 6.0)), frame((10, 7.0), (15, 8.0), (30, 8.0))).orderBy("ts").collect()
    assert [(r.ts, r.close, r.source) for r in got] == [
        (at(0), 1.0, "stored"), (at(5), None, "missing"), (at(10), 6.0, "payload"), (at(15), 8.0, "quotes"), (at(20), None, "missing"), (at(25), 2.0, "stored")]
