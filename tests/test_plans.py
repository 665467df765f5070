"""Shape of physical plans: work that several branches need is scanned and shuffled once."""

import os

import pytest
from pyspark.sql import functions as F

from marketframe.operators.sequence import newest_rows, number_rows, oldest_rows
from marketframe.plans import market


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def static_plan(spark, df) -> str:
    """The physical plan as planned before running (exchange reuse shows as ``ReusedExchange``)."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("query", [market.indicators, market.signal_band_rsi, market.sort_series])
def test_numbered_clean_bars_read_candles_once(spark, query):
    plan = static_plan(spark, query(spark, tables("sf0.01")))
    assert plan.count("FileScan parquet") == 1, plan
    assert "ReusedExchange" in plan, plan


def test_numbering_keeps_rows_with_a_missing_time_first(spark):
    # made-up rows: one series with a NULL time among ordinary ones
    rows = [("a", None, 1.0), ("a", "2024-01-01 00:05:00", 2.0), ("a", "2024-01-01 00:00:00", 3.0),
            ("b", "2024-01-01 00:00:00", 4.0)]
    df = spark.createDataFrame(rows, "symbol string, t string, v double").select(
        "symbol", F.to_timestamp("t").alias("ts"), "v")
    got = {(r.symbol, r.v): (r.pos, r.n_rows) for r in number_rows(df, ["symbol"], ["ts"]).collect()}
    assert got == {("a", 1.0): (1, 3), ("a", 3.0): (2, 3), ("a", 2.0): (3, 3), ("b", 4.0): (1, 1)}


@pytest.mark.parametrize("n,bucket_seconds", [(1, 3600), (7, 300), (1000, 900), (100_000, 3600)])
def test_newest_rows_match_a_full_numbering(spark, n, bucket_seconds):
    from marketframe.operators.cleaning import clean_bars
    from marketframe.sources.tables import Tables

    bars = clean_bars(Tables(spark, tables("sf0.01")).candles).select("symbol", "ts", "close")
    got = newest_rows(bars, ["symbol"], ["ts"], n, bucket_seconds=bucket_seconds).toPandas()
    full = number_rows(bars, ["symbol"], ["ts"]).toPandas()
    full["from_end"] = full["n_rows"] - full["pos"] + 1
    want = full[full["from_end"] <= n]
    key = ["symbol", "ts"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) > 0
    for c in ("close", "pos", "n_rows", "from_end"):
        assert got[c].tolist() == want[c].tolist(), c


def test_newest_rows_put_a_missing_time_oldest(spark):
    # made-up rows: a NULL time counts as the oldest row of its series
    rows = [("a", None, 1.0), ("a", "2024-01-01 00:05:00", 2.0), ("a", "2024-01-01 03:00:00", 3.0)]
    df = spark.createDataFrame(rows, "symbol string, t string, v double").select(
        "symbol", F.to_timestamp("t").alias("ts"), "v")
    got = {r.v: (r.from_end, r.pos) for r in newest_rows(df, ["symbol"], ["ts"], 3).collect()}
    assert got == {3.0: (1, 3), 2.0: (2, 2), 1.0: (3, 1)}
    assert {r.v for r in newest_rows(df, ["symbol"], ["ts"], 2).collect()} == {3.0, 2.0}


@pytest.mark.parametrize("n,bucket_seconds", [(1, 3600), (21, 300), (1001, 900)])
def test_oldest_rows_match_a_full_numbering(spark, n, bucket_seconds):
    from marketframe.operators.cleaning import clean_bars
    from marketframe.sources.tables import Tables

    bars = clean_bars(Tables(spark, tables("sf0.01")).candles).select("symbol", "ts", "close")
    got = oldest_rows(bars, ["symbol"], ["ts"], n, bucket_seconds=bucket_seconds).toPandas()
    full = number_rows(bars, ["symbol"], ["ts"]).toPandas()
    want = full[full["pos"] <= n]
    key = ["symbol", "ts"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) > 0
    for c in ("close", "pos", "n_rows"):
        assert got[c].tolist() == want[c].tolist(), c


def scans(df, table):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in line and all(c in line for c in table) for line in plan.splitlines())
