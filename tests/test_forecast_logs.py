import math
import os

import pytest
from helpers import check_query, duck

from marketframe.plans import forecast_logs as FL

CASES = [
    ("forecast_log_read", FL.forecast_log_read, FL.FORECAST_LOG_READ_SQL, ["symbol", "layout", "line_no"]),
    ("signal_forecast", FL.signal_forecast, FL.SIGNAL_FORECAST_SQL, ["symbol", "line_no"]),
    ("signal_trend", FL.signal_trend, FL.SIGNAL_TREND_SQL, ["symbol", "line_no"]),
    ("deviation_stats", FL.deviation_stats, FL.DEVIATION_STATS_SQL, ["symbol"]),
    ("deviation_histogram", FL.deviation_histogram, FL.DEVIATION_HISTOGRAM_SQL, ["symbol", "bin"]),
    ("forecast_error_report", FL.forecast_error_report, FL.FORECAST_ERROR_REPORT_SQL, ["symbol", "layout"]),
    ("forecast_evaluation_job", FL.forecast_evaluation_job, FL.FORECAST_EVALUATION_JOB_SQL, ["symbol"]),
    ("forecast_outcomes", FL.forecast_outcomes, FL.FORECAST_OUTCOMES_SQL, ["symbol", "line_no"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, fn, sql, keys, data):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], data)
    n = check_query(spark, fn, sql, keys, tables)
    assert n > 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_are_actual_values_within_rank_tolerance(spark, data):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = FL.deviation_quantiles(spark, tables).toPandas().set_index("symbol")
    devs = duck(tables).execute(f"SELECT symbol, dev FROM ({FL.DEVS_SQL})").df()
    assert set(got.index) == set(devs.symbol)
    for sym, g in devs.groupby("symbol"):
        vals = sorted(g.dev)
        n = len(vals)
        assert got.loc[sym, "n"] == n
        tol = max(1, math.floor(0.01 * n))
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got.loc[sym, col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{sym} {col}={v} is not a deviation"
            assert min(abs(r - target) for r in ranks) <= tol


def test_log_write_round_trip(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from marketframe.sources import forecast_log as L

    written = FL.forecast_log_write(spark, tables, out_dir=os.path.join(scratch, "log"))
    parsed = FL.parsed_log(spark, tables)
    n = parsed.count()
    assert written.count() == n
    again = L.parse_log(written.withColumn("line_no", written["line"].isNotNull().cast("long")))
    cols = ["symbol", "layout", "origin_ts", "observed_ts", "price", "forecast", "trend", "range_pct", "actual",
            "realised_pct"]
    assert again.count() == n
    assert again.select(*cols).exceptAll(parsed.select(*cols)).count() == 0
    assert parsed.select(*cols).exceptAll(again.select(*cols)).count() == 0
