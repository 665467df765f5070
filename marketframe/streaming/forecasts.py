"""Forecasts of each new bar in a quote stream, and their outcomes.

Bars come from a window aggregation, so a bar arrives once, after all earlier ones.
Per symbol, the state holds the newest closes for the moving average, the rows of one fit
and the forecasts that still wait for their outcome: a fixed number of values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from marketframe.functions.columns import FIVE_MINUTES_US
from marketframe.operators.evaluation import forecast_signal
from marketframe.operators.regression import MA_ROWS, ROLLING_ROWS, rolling_ols_numpy
from marketframe.streaming.jobs import bar_stream

QUOTE_DELAY = "4 hours"
OUTPUT = "symbol string, bar_us bigint, price double, forecast double, observed_us bigint, actual double"
STATE = ("closes array<double>, volumes array<double>, averages array<double>, targets array<double>, "
         "bars array<bigint>, prices array<double>, forecasts array<double>")


class Forecasts(StatefulProcessor):
    """Fits each row with the ``window - 1`` rows before it, and pairs its forecast with the first quote
    five to ten minutes after the bar's end."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("newest", STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows)).sort_values("bar_us")
        closes, volumes, averages, targets, bars, prices, forecasts = (list(x) for x in (self.state.get() if self.state.exists() else [[]] * 7))
        at = new["bar_us"].to_numpy(np.int64)
        every = np.array(closes + new["close"].tolist())
        ma = pd.Series(every).rolling(MA_ROWS).mean().to_numpy()[len(closes):]
        volume, close = new["volume"].to_numpy(float), new["close"].to_numpy(float)
        usable = np.flatnonzero(~np.isnan(volume) & ~np.isnan(ma))
        known = len(targets)
        v, m, y = (np.array(old + fresh[usable].tolist()) for old, fresh in ((volumes, volume), (averages, ma), (targets, close)))
        fitted = max(known, self.window - 1)  # rows before this one have too few before them, or their forecast
        since = fitted - self.window + 1
        a, bv, bm = rolling_ols_numpy(v[since:], m[since:], y[since:], self.window)
        bars += at[usable][fitted - known:].tolist()
        prices += y[fitted:].tolist()
        forecasts += (a + bv * v[fitted:] + bm * m[fitted:]).tolist()
        first = dict(zip(at.tolist(), zip(new["first_us"].tolist(), new["first_price"].tolist())))
        out, wait = [], []
        for bar, price, forecast in zip(bars, prices, forecasts):
            due = bar + 2 * FIVE_MINUTES_US
            if due in first:
                out.append((key[0], bar, price, forecast, *first[due]))
            elif due > at[-1]:
                wait.append((bar, price, forecast))
        keep = self.window - 1
        newest = lambda x: x[max(0, len(x) - keep):].tolist()
        self.state.update((every[-MA_ROWS + 1:].tolist(), newest(v), newest(m), newest(y), *(list(x) for x in (zip(*wait) if wait else [[]] * 3))))
        yield pd.DataFrame(out, columns=["symbol", "bar_us", "price", "forecast", "observed_us", "actual"])

    def close(self) -> None:
        pass


def forecast_stream(quotes: DataFrame, window: int = ROLLING_ROWS) -> DataFrame:
    """One row per forecast whose outcome has been seen: price at the bar's end, forecast, signal and later price."""
    bars = bar_stream(quotes, QUOTE_DELAY, first_quote=True).select(
        "symbol", F.unix_micros("ts").alias("bar_us"), "close", "volume", F.unix_micros("first.ts").alias("first_us"), F.col("first.price").alias("first_price"))
    out = bars.groupBy("symbol").transformWithStateInPandas(Forecasts(window), OUTPUT, "Append", "None")
    return out.select("symbol", F.timestamp_micros(F.col("bar_us") + FIVE_MINUTES_US).alias("origin_ts"), "price", "forecast",
                      forecast_signal(F.col("price"), F.col("forecast")).alias("signal"), F.timestamp_micros("observed_us").alias("observed_ts"), "actual")
