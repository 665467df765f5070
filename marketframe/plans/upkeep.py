"""Account statements from fills, and repair of gaps in the stored bars."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import FIVE_MINUTES_US
from marketframe.operators import orders
from marketframe.operators.bars import latest_bars, resample_quotes
from marketframe.operators.cleaning import BAR_VALUES, clean_bars
from marketframe.operators.sequence import day_number, number_rows
from marketframe.plans.sql_common import CLEAN_BARS_SQL, QUOTE_BARS_SQL
from marketframe.session import job_dir, materialize
from marketframe.sources import payloads as P
from marketframe.sources.tables import Tables

# ---------------------------------------------------------------- account statements

BLOCK_FILLS = 50_000
#: What a block of fills does to the average entry price ``a`` it starts with: the price
#: becomes ``shift + keep * a`` and the realised profit grows by ``gain + drag * a``.
EFFECT = "account string, symbol string, _blk long, shift double, keep double, gain double, drag double"


def block_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The effect of each block of fills; rows ``account, symbol, _blk, size, price, _held`` come sorted by block."""
    names = [column.split()[0] for column in EFFECT.split(", ")]
    current, held = None, 0.0
    shift, keep, gain, drag = 0.0, 1.0, 0.0, 0.0
    for batch in batches:
        out = []
        for account, symbol, block, size, price, before in batch.itertuples(index=False, name=None):
            if (account, symbol, block) != current:
                if current:
                    out.append((*current, shift, keep, gain, drag))
                current, held = (account, symbol, block), before
                shift, keep, gain, drag = 0.0, 1.0, 0.0, 0.0
            after = held + size
            if held * size >= 0:
                shift, keep = (shift * abs(held) + price * abs(size)) / abs(after), keep * abs(held) / abs(after)
            else:
                closed = min(abs(size), abs(held)) * (1 if held > 0 else -1)
                gain, drag = gain + (price - shift) * closed, drag - keep * closed
                if after * held < 0:
                    shift, keep = price, 0.0
            held = after
        yield pd.DataFrame(out, columns=names)
    if current:
        yield pd.DataFrame([(*current, shift, keep, gain, drag)], columns=names)


def statement(fills: DataFrame, instruments: DataFrame, newest: DataFrame, block_fills: int = BLOCK_FILLS) -> DataFrame:
    """One row per account and symbol, from distinct ``fills`` and the newest closes.

    The average entry price depends on all fills before, but what a stretch of fills does
    to it is a straight line in the price it starts with. Blocks of a busy account are
    therefore read side by side, and only their few coefficients are put in order.
    """
    keys = ["account", "symbol"]
    f = materialize(fills.filter(F.col("size") != 0).select("fill_id", *keys, "ts", "size", "price"))
    f = materialize(number_rows(f, keys, ["ts", "fill_id"], total=None).withColumn("_blk", F.floor((F.col("pos") - 1) / block_fills).cast("long")))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    held = f.groupBy(*keys, "_blk").agg(F.sum("size").alias("_sum")).select(*keys, "_blk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_held"))
    rows = f.join(held, [*keys, "_blk"]).repartition(*keys, "_blk").sortWithinPartitions(*keys, "_blk", "pos")
    effects = rows.select(*keys, "_blk", "size", "price", "_held").mapInPandas(block_effects, EFFECT)
    blocks = F.array_sort(F.collect_list(F.struct("_blk", "shift", "keep", "gain", "drag")))
    start = F.struct(F.lit(0.0).alias("avg"), F.lit(0.0).alias("pnl"))
    line = effects.groupBy(*keys).agg(F.aggregate(blocks, start, lambda s, b: F.struct(
        (b.shift + b.keep * s.avg).alias("avg"), (s.pnl + b.gain + b.drag * s.avg).alias("pnl"))).alias("_s"))
    totals = orders.with_fees(f, instruments).groupBy(*keys).agg(
        F.count("*").alias("n_fills"), F.sum("size").alias("position"), F.when(F.count("fee") == F.count("*"), F.sum("fee")).alias("fees"))
    flat = F.col("position") == 0
    return (totals.join(line, keys).join(newest.select("symbol", F.col("close").alias("_mark")), "symbol", "left")
            .select(*keys, "n_fills", "position", F.when(~flat, F.col("_s.avg")).alias("avg_entry"), F.col("_s.pnl").alias("realised_pnl"),
                    F.when(flat, 0.0).otherwise((F.col("_mark") - F.col("_s.avg")) * F.col("position")).alias("unrealised_pnl"), "fees"))


def account_statement_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Position, average entry price, realised and unrealised profit, and fees per account and symbol."""
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "account_statement")
    statement(orders.distinct_fills(t.fills), t.instruments, latest_bars(clean_bars(t.candles))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- gaps in stored bars

SLOTS_A_DAY = 288


def repaired_bars(stored: DataFrame, payload_bars: DataFrame, quote_bars: DataFrame) -> DataFrame:
    """One row for every 5-minute slot between a symbol's first and last stored bar, from the first source that has it."""
    on_slot = F.pmod(F.unix_micros("ts"), F.lit(FIVE_MINUTES_US)) == 0
    stored = stored.filter(on_slot)
    span = stored.groupBy("symbol").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    days = span.withColumn("_day", F.explode(F.sequence(day_number("_first"), day_number("_last"))))
    slot = F.timestamp_micros((F.col("_day") * SLOTS_A_DAY + F.col("_slot")) * FIVE_MINUTES_US)
    slots = (days.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_A_DAY - 1)))).withColumn("ts", slot)
             .filter(F.col("ts").between(F.col("_first"), F.col("_last"))).select("symbol", "ts"))
    bars = [d.select("symbol", "ts", F.lit(i).alias("_i"), F.struct(*BAR_VALUES, F.lit(name).alias("source")).alias("_bar"))
            for i, (name, d) in enumerate((("stored", stored), ("payload", payload_bars), ("quotes", quote_bars)))]
    best = bars[0].unionByName(bars[1]).unionByName(bars[2]).groupBy("symbol", "ts").agg(F.min_by("_bar", "_i").alias("_bar"))
    return slots.join(best, ["symbol", "ts"], "left").select(
        "symbol", "ts", *[F.col(f"_bar.{c}").alias(c) for c in BAR_VALUES], F.coalesce("_bar.source", F.lit("missing")).alias("source"))


def bar_gap_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holes in the stored bars filled from landed payloads, then from polled quotes; what stays missing is marked.

    The repaired bars are a new table; stored bars stay as they are.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or job_dir(spark, "bar_gap_repair")
    landed = P.current_bars(P.decoded_candles(t.payloads)).filter("closed")
    repaired_bars(clean_bars(t.candles), landed, resample_quotes(t.quotes)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


GRID_SQL = f"""
SELECT symbol, unnest(generate_series(min(ts), max(ts), INTERVAL 5 MINUTE)) AS ts
FROM ({CLEAN_BARS_SQL}) WHERE epoch_us(ts) % {FIVE_MINUTES_US} = 0 GROUP BY symbol
"""
#: Repair from quotes alone, for tables without payloads.
GAPS_FROM_QUOTES_SQL = f"""
SELECT g.symbol, g.ts, CASE WHEN b.ts IS NOT NULL THEN b.close ELSE q.close END AS close,
  CASE WHEN b.ts IS NOT NULL THEN 'stored' WHEN q.ts IS NOT NULL THEN 'quotes' ELSE 'missing' END AS source
FROM ({GRID_SQL}) g LEFT JOIN ({CLEAN_BARS_SQL}) b ON b.symbol = g.symbol AND b.ts = g.ts
LEFT JOIN ({QUOTE_BARS_SQL}) q ON q.symbol = g.symbol AND q.ts = g.ts
"""
