"""Orders and fills: current order versions, fill reconciliation, affordability, fees, equity.

Order rows are a status history: an order appears once per status it was seen in and
the row with the newest ``updated_ts`` is current. Fills can be redelivered, so a
``fill_id`` counts once. Sizes are signed (negative sells) whole numbers, so sums of
sizes compare exactly.

Every aggregation here groups by ``order_id`` or ``account``; partial aggregation runs
map-side, so a busy account or order shrinks before its shuffle. Running totals per
account go through ``sequence.running_sums`` so one account never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.sequence import BLOCK_ROWS, number_rows, previous_row, running_sums
from marketframe.session import materialize

ORDER_VALUES = ["account", "symbol", "ts", "size", "price", "status", "updated_ts"]


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest updated_ts, plus ``versions``.

    ``versions`` counts distinct rows. Exact repeats share their values, so the
    distinct count of a row hash is the number of versions; ties on ``updated_ts``
    between different rows resolve to one of them.
    """
    row_hash = F.xxhash64(*ORDER_VALUES)
    return (orders.groupBy("order_id")
            .agg(F.max_by(F.struct(*ORDER_VALUES), "updated_ts").alias("_v"),
                 F.count_distinct(row_hash).cast("int").alias("versions"))
            .select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ORDER_VALUES], "versions"))


def distinct_fills(fills: DataFrame) -> DataFrame:
    """Fills with redelivered rows (same fill_id) counted once."""
    return fills.dropDuplicates(["fill_id"])


def fill_totals(fills: DataFrame) -> DataFrame:
    """Per order_id: filled (signed size sum), n_fills, weighted-price terms and any account/symbol."""
    abs_size = F.abs("size")
    return fills.groupBy("order_id").agg(
        F.sum("size").alias("filled"), F.count(F.lit(1)).alias("n_fills"),
        F.sum(abs_size).alias("_abs_size"), F.sum(abs_size * F.col("price")).alias("_notional"),
        F.any_value("account").alias("_account"), F.any_value("symbol").alias("_symbol"))


def reconcile(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Each current order (and each order_id known only from fills) checked against its fills.

    result: ``open`` (left = size - filled), ``no_fills``, ``ok``, ``mismatch`` or
    ``orphan``. Keeps ``_abs_size`` and ``_notional`` for averages downstream.
    """
    cur = current_orders(orders)
    tot = fill_totals(distinct_fills(fills))
    j = cur.join(tot, "order_id", "full_outer")
    filled = F.coalesce(F.col("filled"), F.lit(0.0))
    n = F.coalesce(F.col("n_fills"), F.lit(0)).cast("long")
    known = F.col("status").isNotNull() | F.col("size").isNotNull() | F.col("account").isNotNull()
    result = (F.when(~known, "orphan")
              .when(F.col("status") == "open", "open")
              .when(n == 0, "no_fills")
              .when(filled == F.col("size"), "ok")
              .otherwise("mismatch"))
    return j.select(
        "order_id",
        F.coalesce("account", "_account").alias("account"),
        F.coalesce("symbol", "_symbol").alias("symbol"),
        "status", "size", filled.alias("filled"), n.alias("n_fills"),
        F.when(known & (F.col("status") == "open"), F.col("size") - filled).alias("left"),
        result.alias("result"), "_abs_size", "_notional")


def with_fees(fills: DataFrame, instruments: DataFrame) -> DataFrame:
    """Fills with notional = |size|*price and fee = notional*fee_rate (NULL without a rate).

    ``instruments`` has one row per symbol, so this is a many-to-one lookup join.
    """
    rates = instruments.select("symbol", "fee_rate")
    notional = F.abs("size") * F.col("price")
    return (fills.join(rates, "symbol", "left")
            .withColumn("notional", notional)
            .withColumn("fee", notional * F.col("fee_rate")))


def funds_check(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each current order against its account's cash snapshot, alone.

    A buy is accepted when notional <= cash, a sell always, size 0 never; a buy whose
    account is missing or has NULL cash is refused.
    """
    cur = current_orders(orders)
    notional = F.abs("size") * F.col("price")
    accepted = (F.when(F.col("size") < 0, F.lit(True))
                .when(F.col("size") > 0, F.coalesce(notional <= F.col("cash"), F.lit(False)))
                .otherwise(F.lit(False)))
    return (cur.join(accounts.select("account", "cash"), "account", "left")
            .select("order_id", "account", notional.alias("notional"), "cash", accepted.alias("accepted")))


def equity_curve(fills: DataFrame, accounts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Running cash, holding and equity of each account after each of its fills.

    Order within an account is (ts, fill_id). cash = start cash - running sum of
    size*price. holding = running size of that fill's symbol. Equity adds the market
    value of every symbol at its latest fill price; a fill changes only its own
    symbol's value, from holding_before*last_price to holding_after*price, so equity is
    cash plus a running sum of those changes. Both running sums are split by
    ``running_sums`` and the per-symbol previous value comes from an equi-join on
    position, so no account or symbol is ever processed in one task. The two stages are
    materialized, because each split-by-position step reads its input twice.
    """
    f = materialize(distinct_fills(fills).select("fill_id", "account", "symbol", "ts", "size", "price"))
    by_sym = number_rows(f, ["account", "symbol"], ["ts", "fill_id"], pos="spos", total=None, bucket_seconds=60)
    by_sym = running_sums(by_sym, ["account", "symbol"], {"holding": F.col("size")}, pos="spos",
                          block_rows=block_rows)
    by_sym = previous_row(by_sym, ["account", "symbol"], ["holding", "price"], pos="spos")
    value_change = (F.col("holding") * F.col("price")
                    - F.coalesce(F.col("prev_holding") * F.col("prev_price"), F.lit(0.0)))
    x = materialize(by_sym.withColumn("_dv", value_change).drop("prev_holding", "prev_price", "spos"))
    x = number_rows(x, ["account"], ["ts", "fill_id"], pos="apos", total=None, bucket_seconds=60)
    x = running_sums(x, ["account"], {"_spent": F.col("size") * F.col("price"), "_value": F.col("_dv")}, pos="apos",
                     block_rows=block_rows)
    start = accounts.select("account", F.coalesce("cash", F.lit(0.0)).alias("_start"))
    x = x.join(start, "account", "left").withColumn("_start", F.coalesce("_start", F.lit(0.0)))
    cash = F.col("_start") - F.col("_spent")
    return x.select("fill_id", "account", "symbol", "ts", cash.alias("cash"), "holding",
                    (cash + F.col("_value")).alias("equity"))
