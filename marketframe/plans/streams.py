"""Streaming queries over the landed tables, run until everything landed is processed.

Each query takes ``(spark, tables_dir)``, streams the landed tables of that folder
into a new run folder of the shared folder (or ``out_dir``; pass the same folder again
to resume from its checkpoint) and returns the job's output table as read back. Results
that later rows could still change are worked out aside, unless ``close`` is false, so each
run returns everything, and the next one goes on where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.regression import ROLLING_ROWS
from marketframe.session import job_dir, materialize, path_kind
from marketframe.sources import forecast_log as L
from marketframe.sources.tables import Tables
from marketframe.streaming import jobs as J
from marketframe.streaming.forecasts import forecast_stream
from marketframe.streaming.grid import stream_grid
from marketframe.streaming.sources import drain, map_state


def stream_ticks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Polled quote snapshots collected into a deduplicated table partitioned by UTC date."""
    return J.collect_ticks(spark, tables_dir, out_dir or job_dir(spark, "stream_ticks"), max_files)


def stream_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                max_files: int | None = None, close: bool = True) -> DataFrame:
    """Tumbling 5-minute bars from the quote stream, each emitted once its window closes."""
    return J.stream_quote_bars(spark, tables_dir, out_dir or job_dir(spark, "stream_bars"), max_files, close)


def stream_payload_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Landed candle payloads decoded into an upserted bar table, rejects quarantined."""
    return J.ingest_payload_stream(spark, tables_dir, out_dir or job_dir(spark, "stream_payload_ingest"), max_files)


def stream_signals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   max_files: int | None = None, close: bool = True) -> DataFrame:
    """Indicators, band-RSI and band-reversal signals for each bar of the candle stream."""
    return J.stream_bar_signals(spark, tables_dir, out_dir or job_dir(spark, "stream_signals"), max_files, close)


def stream_exit_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files: int | None = None, close: bool = True) -> DataFrame:
    """One exit alert per open lot (take profit) and open position (trailing or fixed stop)."""
    instruments = Tables(spark, tables_dir).instruments
    return J.stream_alerts(spark, tables_dir, instruments, out_dir or job_dir(spark, "stream_exit_alerts"),
                           max_files, close)


def stream_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None,
                        close: bool = True, window: int = ROLLING_ROWS) -> DataFrame:
    """Each new bar forecast as quotes arrive, with the signal and the price seen five minutes later.

    Every outcome is appended once to ``log``, as a line of price, forecast, time and actual
    price; a symbol has one outcome at a time, which tells lines apart after a restart.
    """
    out = out_dir or job_dir(spark, "stream_forecast_job")
    with map_state(spark):
        seen = materialize(drain(lambda quotes: forecast_stream(quotes, window), spark, tables_dir, "quotes", out, max_files, close, price=1.0, seq=-1))
    log, new = os.path.join(out, "log"), seen
    if path_kind(spark, log):
        logged = L.parse_log(L.read_log_text(spark, log).withColumn("line_no", F.lit(0)))
        new = seen.join(logged.select("symbol", "observed_ts"), ["symbol", "observed_ts"], "left_anti")
    if new.isEmpty():
        return seen
    lines = new.select("*", F.lit("B").alias("layout"), F.unix_seconds("origin_ts").alias("line_no"),
                       *[F.lit(None).cast(t).alias(c) for c, t in (("trend", "string"), ("range_pct", "double"), ("realised_pct", "double"))])
    L.append_log(L.format_lines(lines), log)
    return seen


def stream_grid_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The MA-deviation grid run on each new bar: capped lots opened, those in profit closed, the ledger kept."""
    return stream_grid(spark, tables_dir, Tables(spark, tables_dir).instruments, out_dir or job_dir(spark, "stream_grid_job"), max_files)
