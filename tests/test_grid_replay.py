import math
import os
import tempfile

import pytest
from test_streams import land
from marketframe.plans import streams as ST
from marketframe.plans.trading import bars_ma
from marketframe.sources.tables import Tables


@pytest.fixture(scope="module")
def data(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    bars = bars_ma(spark, tables).toPandas().sort_values(["symbol", "ts"])
    return tables, bars, {r.symbol: r for r in Tables(spark, tables).instruments.collect()}


def plain_replay(bars, stake, start, step, sell, buy):
    """Every lot of one symbol by the rules, bar by bar."""
    lots = []
    for bar in bars.itertuples():
        p, ma = bar.close, bar.ma
        if ma is None or math.isnan(ma):
            continue
        for side in ("long", "short"):
            dev = round((1 - p / ma if side == "long" else p / ma - 1) * 100 * 100) / 100
            tiers = [k for k in range(5) if dev >= start + step * k]
            is_open = [x for x in lots if x["side"] == side and x["exit"] is None]
            if tiers and len(is_open) < 5 and (qty := math.floor(stake * (1 + 0.5 * tiers[-1]) / p * 100) / 100) > 0:
                lots.append({"side": side, "entry": bar.ts, "price": p, "qty": qty, "dev": dev, "exit": None, "at": None})
            for x in lots:
                if x["side"] == side and x["exit"] is None:
                    if (p >= x["price"] * sell and p <= ma * 1.01) if side == "long" else (p <= x["price"] * buy and p >= ma * 0.99):
                        x["exit"], x["at"] = bar.ts, p
    return lots


def test_stream_equals_a_replay_whatever_the_batches(spark, data):
    tables, bars, settings = data
    want = {}
    for symbol, own in bars.groupby("symbol"):
        s = settings.get(symbol)
        found = plain_replay(own, *((s.stake, s.grid_start, s.grid_step, s.sell_step, s.buy_step) if s else (100, 1, 0.5, 1.025, 0.975)))
        want |= {(symbol, x["side"], x["entry"]): (x["price"], x["qty"], x["exit"]) for x in found}
    landing, out = tempfile.mkdtemp(prefix="mf-land-"), tempfile.mkdtemp(prefix="mf-out-")
    land(tables, landing, "instruments", 1)
    for upto in (2, 3):  # in file order, so that some bars come late
        land(tables, landing, "candles", 3, upto=upto)
        got = ST.stream_grid_job(spark, landing, out_dir=out, max_files=1).toPandas()
    again = ST.stream_grid_job(spark, landing, out_dir=out).toPandas()
    none = lambda t: None if t is None or t != t else t
    assert len(got) == len(again) == len(want) > 20
    assert {(r.symbol, r.side, r.entry_ts): (r.entry_price, r.qty, none(r.exit_ts)) for r in got.itertuples()} == want
    assert (got.return_pct.isna() == got.exit_ts.isna()).all()
