import os
from datetime import datetime

import pytest
from helpers import check_query

from marketframe import session
from marketframe.plans import monitoring as MO
from marketframe.sources.tables import SCHEMAS

CASES = [
    ("quote_feed_health", MO.quote_feed_health, MO.QUOTE_FEED_HEALTH_SQL, ["symbol"]),
    ("daily_candles", MO.daily_candles, MO.DAILY_CANDLES_SQL, ["symbol", "day"]),
    ("fill_latency", MO.fill_latency, MO.FILL_LATENCY_SQL, ["account"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, fn, sql, keys, data):
    n = check_query(spark, fn, sql, keys, os.path.join(os.environ["TEST_DATA_DIR"], data))
    assert n > 0


def test_quote_feed_health_deals_more_quotes_to_more_tasks(spark, scratch, monkeypatch):
    rows = [(s, datetime(2025, 3, 3, 0, i // 2), i, 0.0 if i % 10 == 0 else 5.0, 1.0, datetime(2025, 3, 3, 3)) for s in "AB" for i in range(100)]
    spark.createDataFrame(rows + rows[:7], SCHEMAS["quotes"]).write.parquet(f"{scratch}/quotes.parquet")
    monkeypatch.setattr(session, "TASK_ROWS", 5)
    plan = MO.quote_feed_health(spark, scratch)
    dealt = plan._jdf.queryExecution().executedPlan().toString()
    assert dealt.count(", 42), REPARTITION_BY_NUM") == 2
    got = {r.symbol: (r.rows, r.repeated, r.invalid, r.minutes, r.late, r.max_lag_s) for r in plan.collect()}
    assert got == {"A": (107, 7, 11, 50, 90, 10800.0), "B": (100, 0, 10, 50, 90, 10800.0)}
