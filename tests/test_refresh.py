import os

import numpy as np
import pandas as pd
import pytest

from marketframe.operators.cleaning import clean_bars
from marketframe.plans import refresh as R
from marketframe.sources.tables import Tables


def test_days_without_a_refreshed_row_stay(spark, scratch):
    bars = pd.DataFrame({"symbol": "A", "ts": pd.date_range("2025-03-03", periods=900, freq="5min"), "close": range(900)})
    path = os.path.join(scratch, "t")
    table = spark.createDataFrame(bars)
    table.withColumn("date", R.utc_date("ts")).write.partitionBy("date").parquet(path)
    files = lambda: {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("date=")}
    before = files()
    R.replace_rows(table.where("ts = '2025-03-04 01:00:00'").withColumn("close", R.F.lit(-1).cast("long")), path)
    after = files()
    assert {d for d in before if before[d] != after[d]} == {"date=2025-03-04"}
    now = spark.read.parquet(path)
    assert now.count() == 900 and now.where("close = -1").count() == 1
