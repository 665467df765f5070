"""Structured Streaming jobs: tick collection, quote bars, payload ingestion, signals, exit alerts.

Every job reads landed tables as file streams, keeps its progress and state in a
checkpoint folder, and writes to a Parquet (file) sink, whose commit log makes output
exactly-once across restarts. ``out`` holds ``checkpoint/`` and the job's tables; run a
job again with the same ``out`` to continue where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import FIVE_MINUTES_US, finite, utc_date
from marketframe.operators.cleaning import BAR_VALUES, _row_hashes
from marketframe.operators.ledger import DEFAULT_BUY_STEP, DEFAULT_SELL_STEP, ledger_lots
from marketframe.session import by_partition, path_kind
from marketframe.sources import payloads as P
from marketframe.sources.tables import Tables
from marketframe.streaming import state as ST
from marketframe.streaming.sources import drain, map_state, run_until_drained, table_stream

QUOTE_DELAY = "10 minutes"
BAR_DELAY = "1 hour"
MINUTES = range(5)  # of a bar
TICK_COLUMNS = ["symbol", "ts", "seq", "price", "volume"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def _paths(out: str) -> tuple[str, str]:
    return os.path.join(out, "checkpoint"), os.path.join(out, "table")


# ---------------------------------------------------------------- ticks

def tick_stream(quotes: DataFrame) -> DataFrame:
    """Valid quotes, each (symbol, ts, seq) once, behind a 10-minute watermark."""
    valid = quotes.filter(finite("price") > 0).select(*TICK_COLUMNS)
    return (valid.withWatermark("ts", QUOTE_DELAY)
            .dropDuplicatesWithinWatermark(["symbol", "ts", "seq"])
            .withColumn("date", utc_date("ts")))


def collect_ticks(spark: SparkSession, landing: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run tick collection over what has landed; returns the collected table."""
    ckpt, table = _paths(out)
    stream = tick_stream(table_stream(spark, landing, "quotes", max_files))
    run_until_drained(stream.writeStream.format("parquet").option("path", table)
                      .option("checkpointLocation", ckpt).partitionBy("date").outputMode("append"))
    return spark.read.parquet(table).select(*TICK_COLUMNS)


# ---------------------------------------------------------------- bars from quotes

def bar_stream(quotes: DataFrame, delay: str = QUOTE_DELAY, first_quote: bool = False) -> DataFrame:
    """Tumbling 5-minute bars from quote snapshots, each emitted once its window closes.

    Of each 1-minute candle only the newest snapshot (highest seq) counts. A window keeps one
    for each of its five minutes, so a single aggregation holds all state, one entry a bar.
    Quotes may be ``delay`` late. With ``first_quote``, ``first`` tells time, seq and price of
    the window's first quote.
    """
    valid = quotes.filter(finite("price") > 0).withWatermark("ts", delay)
    minute = F.floor(F.pmod(F.unix_micros("ts"), F.lit(FIVE_MINUTES_US)) / 60_000_000).cast("int")
    newest = []
    for i in MINUTES:
        seq = F.when(minute == i, F.col("seq"))
        newest += [F.max_by("price", seq).alias(f"p{i}"), F.max_by("volume", seq).alias(f"v{i}"), F.max(minute == i).alias(f"seen{i}")]
    first = [F.min(F.struct("ts", "seq", "price")).alias("first")] if first_quote else []
    bars = valid.groupBy("symbol", F.window("ts", "5 minutes").alias("w")).agg(*newest, *first)
    prices, volumes = ([F.col(f"{x}{i}") for i in MINUTES] for x in "pv")
    seen = [F.when(F.col(f"seen{i}"), F.struct(F.col(f"p{i}").alias("price"))) for i in MINUTES]
    volume = F.when(F.coalesce(*volumes).isNotNull(), sum(F.coalesce(v, F.lit(0.0)) for v in volumes))
    return bars.select("symbol", F.col("w.start").alias("ts"), F.coalesce(*seen)["price"].alias("open"), F.greatest(*prices).alias("high"),
                       F.least(*prices).alias("low"), F.coalesce(*reversed(seen))["price"].alias("close"), volume.alias("volume"), *["first"] * first_quote)


def stream_quote_bars(spark: SparkSession, landing: str, out: str, max_files: int | None = None,
                      close: bool = True) -> DataFrame:
    """Run the bar stream over what has landed; with ``close``, windows that are still open are returned too."""
    return drain(bar_stream, spark, landing, "quotes", out, max_files, close, price=1.0, seq=-1).select(*BAR_COLUMNS)


# ---------------------------------------------------------------- payloads

def _merge_batch(out: str):
    bars_path = os.path.join(out, "bars")
    rejects_path = os.path.join(out, "rejects")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # decoded once per micro-batch, read by both writes
        decoded = P.elements(batch).persist()
        try:
            P.element_rejects(decoded).write.mode("overwrite").parquet(os.path.join(rejects_path, f"batch={batch_id}"))
            fresh = P.current_bars(P.usable_candles(decoded)).withColumn("date", utc_date("ts"))
            old = None
            if path_kind(spark, bars_path) == "dir":
                # the days a batch touches are few, and as literals they prune the stored table
                dates = [r.date for r in fresh.select("date").distinct().collect()]
                old = spark.read.parquet(bars_path).filter(F.col("date").isin(dates))
            merged = fresh if old is None else fresh.unionByName(old.select(*fresh.columns))
            cols = ["open", "high", "low", "close", "volume", "closed", "seq"]
            best = (merged.groupBy("symbol", "ts", "date").agg(F.max_by(F.struct(*cols), "seq").alias("_v"))
                    .select("symbol", "ts", *[F.col(f"_v.{c}").alias(c) for c in cols], "date")).checkpoint()
            (by_partition(best, "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
             .parquet(bars_path))
        finally:
            decoded.unpersist()
    return run


def ingest_payload_stream(spark: SparkSession, landing: str, out: str, max_files: int | None = None) -> DataFrame:
    """Decode payloads as they land; upsert bars by (symbol, ts) keeping the highest seq.

    Each micro-batch rewrites only the dates it touches (read, merge, checkpoint, then
    overwrite those date partitions) and writes its rejects to its own quarantine
    folder, so a batch replayed after a failure gives the same tables.
    """
    stream = table_stream(spark, landing, "payloads", max_files)
    run_until_drained(stream.writeStream.foreachBatch(_merge_batch(out))
                      .option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(os.path.join(out, "bars")).select(*BAR_COLUMNS, "seq")


# ---------------------------------------------------------------- signals

def settled_bars(candles: DataFrame) -> DataFrame:
    """Clean bars (symbol, ts_us, close), each given once, when no earlier one can follow.

    Candles wait until the watermark has passed them. One that came in differing versions is
    a conflict and is left out, like one without a usable close; exact repeats count once.
    """
    h, _ = _row_hashes(BAR_VALUES)
    waiting = candles.filter("ts is not null").withColumn("h", h).withColumn("close", finite("close")).withWatermark("ts", BAR_DELAY)
    bars = waiting.groupBy("symbol", "ts").agg(F.min("h").alias("h"), F.max("h").alias("other"), F.max("close").alias("close"))
    return bars.filter((F.col("h") == F.col("other")) & F.col("close").isNotNull()).select("symbol", F.unix_micros("ts").alias("ts_us"), "close")


def signal_stream(candles: DataFrame) -> DataFrame:
    out = settled_bars(candles).groupBy("symbol").transformWithStateInPandas(ST.BarSignals(), ST.SIGNAL_OUTPUT, "Append", "None")
    return out.withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


SIGNAL_COLUMNS = ["symbol", "ts", "ma", "rsi", "upper", "lower", "signal", "reason", "reversal"]


def stream_bar_signals(spark: SparkSession, landing: str, out: str, max_files: int | None = None,
                       close: bool = True) -> DataFrame:
    """Run the signal stream over what has landed; with ``close``, bars that still wait are returned too."""
    with map_state(spark):
        return drain(signal_stream, spark, landing, "candles", out, max_files, close).select(*SIGNAL_COLUMNS)


# ---------------------------------------------------------------- exit alerts

#: Open lots and positions that one key of the alert state holds.
SHARD_ENTRIES = 10_000


def _null(name: str, t: str):
    return F.lit(None).cast(t).alias(name)


def _open_positions(positions: DataFrame) -> DataFrame:
    return positions.filter(F.col("is_open") & F.col("entry_ts").isNotNull() & F.col("entry_price").isNotNull() & F.col("leverage").isNotNull())


def busy_symbols(ledger: DataFrame, positions: DataFrame, entries: int = SHARD_ENTRIES) -> DataFrame:
    """Symbols with more than ``entries`` open lots and positions, and how many ``shards`` hold those.

    The counts only balance the work, so repeated ledger rows may count twice.
    """
    held = ledger.filter("buy_time is null or sell_time is null").select("symbol").unionByName(_open_positions(positions).select("symbol"))
    counts = held.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > entries).select("symbol", F.ceil(F.col("n") / entries).alias("shards"))


def alert_stream(candles: DataFrame, ledger: DataFrame, positions: DataFrame, instruments: DataFrame, busy: DataFrame) -> DataFrame:
    """One stream of bars, open lots and open positions, into the alert state machine.

    State is kept per (symbol, shard). Most symbols have one shard, so their bars are sent
    once. The open entries of a symbol in ``busy`` are spread over several state rows and
    tasks by a hash of their id, at the cost of repeating its bars, which have settled by
    then. Lots and positions are given at the start and leave event time to the bars.
    ``instruments`` is a static lookup joined to the lot stream for the take-profit steps.
    """
    bars = settled_bars(candles).select(
        F.lit("bar").alias("kind"), "symbol", "ts_us", "close", _null("id", "string"),
        _null("side", "string"), _null("entry_price", "double"), _null("sell_step", "double"),
        _null("buy_step", "double"), _null("leverage", "double"))
    steps = instruments.select("symbol", "sell_step", "buy_step")
    lots = (ledger_lots(ledger).filter(F.col("is_open") & F.col("entry_ts").isNotNull()
                                       & F.col("entry_price").isNotNull())
            .join(steps, "symbol", "left")
            .select(F.lit("lot").alias("kind"), "symbol", F.unix_micros("entry_ts").alias("ts_us"), _null("close", "double"),
                    F.col("lot_id").alias("id"), "side", "entry_price",
                    F.coalesce("sell_step", F.lit(DEFAULT_SELL_STEP)).alias("sell_step"),
                    F.coalesce("buy_step", F.lit(DEFAULT_BUY_STEP)).alias("buy_step"), _null("leverage", "double")))
    pos = (_open_positions(positions)
           .select(F.lit("position").alias("kind"), "symbol", F.unix_micros("entry_ts").alias("ts_us"), _null("close", "double"),
                   F.col("position_id").cast("string").alias("id"), "side", "entry_price",
                   _null("sell_step", "double"), _null("buy_step", "double"), "leverage"))
    events = bars.unionByName(lots).unionByName(pos).join(busy, "symbol", "left")
    shards = F.coalesce("shards", F.lit(1).cast("long"))
    of_event = F.when(F.col("kind") == "bar", F.sequence(F.lit(0).cast("long"), shards - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), shards)))
    events = events.withColumn("shard", F.explode(of_event)).drop("shards")
    out = events.groupBy("symbol", "shard").transformWithStateInPandas(ST.ExitAlerts(), ST.ALERT_OUTPUT, "Append", "None")
    return out.withColumn("exit_ts", F.timestamp_micros("exit_ts_us")).drop("exit_ts_us")


ALERT_COLUMNS = ["kind", "id", "symbol", "exit_ts", "exit_price", "reason"]


def stream_alerts(spark: SparkSession, landing: str, instruments: DataFrame, out: str,
                  max_files: int | None = None, close: bool = True) -> DataFrame:
    """Run the alert stream over what has landed; with ``close``, exits at bars that still wait are returned too.

    Open lots and positions are known at the start: all their files are read with the first
    micro-batch, before event time has moved, so none can be late. ``max_files`` holds for
    bars. The first run counts them to find busy symbols and keeps those in ``out/busy``, as a
    later run must look for an entry where it was stored.
    """
    path = os.path.join(out, "busy")
    if path_kind(spark, path) is None:
        tables = Tables(spark, landing)
        busy_symbols(tables.lot_ledger, tables.positions).coalesce(1).write.parquet(path)
    busy = spark.read.schema("symbol string, shards bigint").parquet(path)

    def transform(candles: DataFrame) -> DataFrame:
        return alert_stream(candles, table_stream(spark, landing, "lot_ledger"), table_stream(spark, landing, "positions"), instruments, busy)

    with map_state(spark):
        return drain(transform, spark, landing, "candles", out, max_files, close).select(*ALERT_COLUMNS)
