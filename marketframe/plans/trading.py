"""Order, fill, position and ledger queries.

Every query function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
must leave tables behind write them under a new run folder in the shared folder
(``session.job_dir``) unless ``out_dir`` is given. ``*_SQL`` constants state the same
results in SQL over the raw tables, for tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import grid, ledger, orders, risk
from marketframe.operators.bars import latest_bars
from marketframe.operators.cleaning import clean_bars
from marketframe.operators.indicators import newest_with_ma, with_ma
from marketframe.plans.sql_common import CLEAN_BARS_SQL, INDICATOR_BARS_SQL
from marketframe.operators.sequence import BUCKET_SECONDS
from marketframe.session import job_dir, materialize, path_kind
from marketframe.sources.tables import Tables

# ---------------------------------------------------------------- orders and fills

CURRENT_ORDERS_SQL = """
SELECT order_id, account, symbol, ts, size, price, status, updated_ts, versions::INTEGER AS versions FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS versions,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) AS rn
  FROM (SELECT DISTINCT * FROM trade_orders))
WHERE rn = 1
"""

DISTINCT_FILLS_SQL = "SELECT * FROM fills QUALIFY row_number() OVER (PARTITION BY fill_id) = 1"


def order_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order: the newest version, with the number of versions seen."""
    return orders.current_orders(Tables(spark, tables_dir).trade_orders)


ORDER_CURRENT_STATUS_SQL = CURRENT_ORDERS_SQL

RECONCILIATION_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), f AS ({DISTINCT_FILLS_SQL}),
t AS (SELECT order_id, sum(size) AS filled, count(*) AS n_fills, any_value(account) AS account,
             any_value(symbol) AS symbol, sum(abs(size)) AS abs_size, sum(abs(size) * price) AS notional,
             list(symbol) AS symbols FROM f GROUP BY order_id)
SELECT coalesce(o.order_id, t.order_id) AS order_id, coalesce(o.account, t.account) AS account,
  coalesce(o.symbol, t.symbol) AS symbol, o.status, o.size, coalesce(t.filled, 0) AS filled,
  coalesce(t.n_fills, 0) AS n_fills,
  CASE WHEN o.status = 'open' THEN o.size - coalesce(t.filled, 0) END AS "left",
  CASE WHEN o.order_id IS NULL THEN 'orphan' WHEN o.status = 'open' THEN 'open'
       WHEN coalesce(t.n_fills, 0) = 0 THEN 'no_fills' WHEN t.filled = o.size THEN 'ok' ELSE 'mismatch' END AS result,
  t.abs_size, t.notional
FROM o FULL OUTER JOIN t ON o.order_id = t.order_id
"""


def fill_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's fills against its size: ok, open, no_fills, mismatch, or orphan fills."""
    t = Tables(spark, tables_dir)
    return orders.reconcile(t.trade_orders, t.fills).drop("_abs_size", "_notional")


FILL_RECONCILIATION_SQL = f"""
SELECT order_id, account, symbol, status, size, filled, n_fills, "left", result FROM ({RECONCILIATION_SQL})
"""


def order_reconciliation_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly order book check.

    Writes, under a new run folder: ``current_orders`` (newest version of each order),
    ``fills`` (redelivered fills dropped), ``orphan_fills`` (fills of unknown orders,
    quarantined) and ``reconciliation`` (the result), and returns the written result.
    """
    out = out_dir or job_dir(spark, "order_reconciliation")
    t = Tables(spark, tables_dir)
    cur = orders.current_orders(t.trade_orders)
    cur.write.mode("errorifexists").parquet(os.path.join(out, "current_orders"))
    orders.distinct_fills(t.fills).write.mode("errorifexists").parquet(os.path.join(out, "fills"))
    fills = spark.read.parquet(os.path.join(out, "fills"))
    fills.join(cur.select("order_id"), "order_id", "left_anti").write.mode("errorifexists").parquet(
        os.path.join(out, "orphan_fills"))
    order_book_check_from(spark, out, t.instruments).write.mode("errorifexists").parquet(
        os.path.join(out, "reconciliation"))
    return spark.read.parquet(os.path.join(out, "reconciliation"))


def order_book_check_from(spark: SparkSession, out: str, instruments: DataFrame) -> DataFrame:
    cur = spark.read.parquet(os.path.join(out, "current_orders"))
    f = spark.read.parquet(os.path.join(out, "fills"))
    fees = (orders.with_fees(f, instruments).groupBy("order_id")
            .agg(F.sum("fee").alias("_fees"), F.count("fee").alias("_n_fee"), F.count(F.lit(1)).alias("_n")))
    tot = orders.fill_totals(f)
    j = cur.join(tot, "order_id", "full_outer")
    filled = F.coalesce(F.col("filled"), F.lit(0.0))
    n = F.coalesce(F.col("n_fills"), F.lit(0)).cast("long")
    result = (F.when(F.col("status").isNull(), "orphan").when(F.col("status") == "open", "open")
              .when(n == 0, "no_fills").when(filled == F.col("size"), "ok").otherwise("mismatch"))
    return (j.join(fees, "order_id", "left")
            .select("order_id", "status", "size", filled.alias("filled"), n.alias("n_fills"), result.alias("result"),
                    F.try_divide(F.col("_notional"), F.col("_abs_size")).alias("avg_price"),
                    F.when((F.col("_n") > 0) & (F.col("_n_fee") == F.col("_n")), F.col("_fees")).alias("fees")))


ORDER_RECONCILIATION_JOB_SQL = f"""
WITH r AS ({RECONCILIATION_SQL}),
fe AS (SELECT f.order_id, sum(abs(f.size) * f.price * i.fee_rate) AS fees, count(i.fee_rate) AS n_fee, count(*) AS n
       FROM ({DISTINCT_FILLS_SQL}) f LEFT JOIN instruments i ON f.symbol = i.symbol GROUP BY f.order_id)
SELECT r.order_id, r.status, r.size, r.filled, r.n_fills, r.result, r.notional / r.abs_size AS avg_price,
  CASE WHEN fe.n > 0 AND fe.n_fee = fe.n THEN fe.fees END AS fees
FROM r LEFT JOIN fe ON r.order_id = fe.order_id
"""


def funds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order marked affordable or not against its account's cash snapshot."""
    t = Tables(spark, tables_dir)
    return orders.funds_check(t.trade_orders, t.accounts)


FUNDS_CHECK_SQL = f"""
SELECT o.order_id, o.account, abs(o.size) * o.price AS notional, a.cash,
  CASE WHEN o.size < 0 THEN true WHEN o.size > 0 THEN coalesce(abs(o.size) * o.price <= a.cash, false)
       ELSE false END AS accepted
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN accounts a ON o.account = a.account
"""


def trade_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notional and fee of every fill from its symbol's fee rate."""
    t = Tables(spark, tables_dir)
    return orders.with_fees(orders.distinct_fills(t.fills), t.instruments).select(
        "fill_id", "account", "symbol", "notional", "fee")


TRADE_FEES_SQL = f"""
SELECT f.fill_id, f.account, f.symbol, abs(f.size) * f.price AS notional, abs(f.size) * f.price * i.fee_rate AS fee
FROM ({DISTINCT_FILLS_SQL}) f LEFT JOIN instruments i ON f.symbol = i.symbol
"""


def equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cash, holdings and equity of every account after each of its fills."""
    t = Tables(spark, tables_dir)
    return orders.equity_curve(t.fills, t.accounts)


# Brute force: for each fill, every symbol's holding and last price as of that fill.
EQUITY_CURVE_SQL = f"""
WITH f AS ({DISTINCT_FILLS_SQL}),
upto AS (
  SELECT r.fill_id, r.account, r.symbol AS rsymbol, r.ts AS rts, r.size * 0 AS z, p.symbol, p.size, p.price,
         p.ts, p.fill_id AS pid
  FROM f r JOIN f p ON p.account = r.account AND (p.ts < r.ts OR (p.ts = r.ts AND p.fill_id <= r.fill_id))),
per AS (
  SELECT fill_id, account, rsymbol, rts, symbol, sum(size) AS holding, arg_max(price, (ts, pid)) AS last_price,
         sum(size * price) AS spent
  FROM upto GROUP BY ALL)
SELECT per.fill_id, per.account, per.rsymbol AS symbol, per.rts AS ts,
  coalesce(any_value(a.cash), 0) - sum(per.spent) AS cash,
  sum(CASE WHEN per.symbol = per.rsymbol THEN per.holding END) AS holding,
  coalesce(any_value(a.cash), 0) - sum(per.spent) + sum(per.holding * per.last_price) AS equity
FROM per LEFT JOIN accounts a ON per.account = a.account
GROUP BY per.fill_id, per.account, per.rsymbol, per.rts
"""

# ---------------------------------------------------------------- positions and risk

LATEST_CLOSE_SQL = f"""
SELECT symbol, close FROM ({CLEAN_BARS_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""


def latest_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_bars(clean_bars(Tables(spark, tables_dir).candles)).select("symbol", "close")


def position_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leveraged points and in-profit flag of each open position at its symbol's newest bar."""
    t = Tables(spark, tables_dir)
    return risk.position_pnl(t.positions, latest_closes(spark, tables_dir)).select(
        "position_id", "account", "symbol", "side", "mark_price", "points", "in_profit")


POSITION_PNL_SQL = f"""
SELECT p.position_id, p.account, p.symbol, p.side, l.close AS mark_price,
  CASE WHEN p.side = 'short' THEN -1 ELSE 1 END * (l.close - p.entry_price) * p.leverage AS points,
  CASE WHEN p.side = 'short' THEN -1 ELSE 1 END * (l.close - p.entry_price) * p.leverage > 0 AS in_profit
FROM positions p LEFT JOIN ({LATEST_CLOSE_SQL}) l ON p.symbol = l.symbol
WHERE p.is_open
"""


def margin_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose open long plus short margin exceeds 70% of their funds."""
    t = Tables(spark, tables_dir)
    return risk.margin_usage(t.positions, t.accounts)


MARGIN_USAGE_SQL = """
WITH m AS (SELECT account, sum(CASE WHEN side = 'long' THEN margin END) AS lm,
                  sum(CASE WHEN side = 'short' THEN margin END) AS sm
           FROM positions WHERE is_open GROUP BY account)
SELECT coalesce(m.account, a.account) AS account, coalesce(m.lm, 0) AS long_margin, coalesce(m.sm, 0) AS short_margin,
  a.cash, coalesce(m.lm, 0) + coalesce(m.sm, 0) > 0.7 * a.cash AS flagged
FROM m FULL OUTER JOIN accounts a ON m.account = a.account
"""


def bracket_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take-profit and stop prices for open positions of over-margined accounts."""
    t = Tables(spark, tables_dir)
    return risk.bracket_levels(t.positions, t.accounts)


BRACKET_LEVELS_SQL = f"""
SELECT p.position_id, p.account, p.side,
  CASE WHEN p.side = 'long' THEN p.entry_price * 1.015 ELSE p.entry_price * 0.985 END AS take_profit,
  CASE WHEN p.side = 'long' THEN p.liquidation_price + 10 ELSE p.liquidation_price - 10 END AS stop
FROM positions p JOIN ({MARGIN_USAGE_SQL}) m ON p.account = m.account AND m.flagged
WHERE p.is_open
"""


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pnl = risk.position_pnl(t.positions, latest_closes(spark, tables_dir))
    flags = risk.margin_usage(t.positions, t.accounts).select("account", F.col("flagged").alias("account_flagged"))
    tp, stop = risk.bracket_prices(F.col("side"), F.col("entry_price"), F.col("liquidation_price"))
    flagged = F.coalesce(F.col("account_flagged"), F.lit(False))
    return (pnl.join(flags, "account", "left")
            .select("position_id", "account", "symbol", "side", "mark_price", "points", "in_profit",
                    "account_flagged", F.when(flagged, tp).alias("take_profit"), F.when(flagged, stop).alias("stop")))


def risk_guard_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk report over open positions, written as a table and returned as read back."""
    out = out_dir or job_dir(spark, "risk_guard")
    risk_report(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


RISK_GUARD_JOB_SQL = f"""
SELECT p.position_id, p.account, p.symbol, p.side, p.mark_price, p.points, p.in_profit, m.flagged AS account_flagged,
  CASE WHEN m.flagged THEN b.take_profit END AS take_profit, CASE WHEN m.flagged THEN b.stop END AS stop
FROM ({POSITION_PNL_SQL}) p LEFT JOIN ({MARGIN_USAGE_SQL}) m ON p.account = m.account
LEFT JOIN (SELECT position_id, CASE WHEN side = 'long' THEN entry_price * 1.015 ELSE entry_price * 0.985 END AS take_profit,
  CASE WHEN side = 'long' THEN liquidation_price + 10 ELSE liquidation_price - 10 END AS stop FROM positions) b
  ON p.position_id = b.position_id
"""


def stop_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First trailing-profit or fixed-stop exit of every open leveraged position."""
    t = Tables(spark, tables_dir)
    return risk.stop_exits(t.positions, clean_bars(t.candles))


STOP_EXITS_SQL = f"""
WITH p AS (SELECT * FROM positions WHERE is_open),
x AS (
  SELECT p.position_id, b.ts, b.close, p.side, p.entry_price, p.leverage,
    CASE WHEN p.side = 'short' THEN -1 ELSE 1 END * (b.close - p.entry_price) * p.leverage AS points
  FROM p JOIN ({CLEAN_BARS_SQL}) b ON b.symbol = p.symbol AND b.ts > p.entry_ts),
y AS (SELECT *, greatest(0, max(points) OVER (PARTITION BY position_id ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak FROM x),
z AS (SELECT position_id, ts, close,
        CASE WHEN points > 0 AND peak - points >= 200 THEN 'trailing'
             WHEN (side = 'long' AND close <= entry_price - 200 / leverage)
               OR (side <> 'long' AND close >= entry_price + 200 / leverage) THEN 'stop' END AS reason
      FROM y),
e AS (SELECT position_id, arg_min(ts, ts) AS exit_ts, arg_min(close, ts) AS exit_price, arg_min(reason, ts) AS reason
      FROM z WHERE reason IS NOT NULL GROUP BY position_id)
SELECT p.position_id, p.symbol, p.side, e.exit_ts, e.exit_price, e.reason
FROM p LEFT JOIN e ON p.position_id = e.position_id
"""


def hedge_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each long-short hedge pair, the first bar where summed profit falls 20% from its
    positive peak while profit after fees exceeds 10."""
    t = Tables(spark, tables_dir)
    return risk.hedge_drawdown(t.positions, clean_bars(t.candles), t.instruments)


HEDGE_DRAWDOWN_SQL = f"""
WITH legs AS (SELECT * FROM positions WHERE is_open AND pair_id IS NOT NULL),
g AS (SELECT pair_id, account, symbol, count(*) AS n, sum(CASE WHEN side = 'long' THEN 1 ELSE 0 END) AS longs,
        max(CASE WHEN side = 'long' THEN entry_price END) AS le, max(CASE WHEN side = 'long' THEN qty END) AS lq,
        max(CASE WHEN side = 'short' THEN entry_price END) AS se, max(CASE WHEN side = 'short' THEN qty END) AS sq,
        max(entry_ts) AS start_ts
      FROM legs GROUP BY ALL),
pr AS (SELECT g.*, coalesce(i.fee_rate, 0) AS fr FROM g LEFT JOIN instruments i ON g.symbol = i.symbol
       WHERE n = 2 AND longs = 1),
x AS (SELECT pr.pair_id, b.ts, b.close, lq * (b.close - le) + sq * (se - b.close) AS profit,
        fr * (lq * (le + b.close) + sq * (se + b.close)) AS fees
      FROM pr JOIN ({CLEAN_BARS_SQL}) b ON b.symbol = pr.symbol AND b.ts > pr.start_ts),
y AS (SELECT *, greatest(0, max(profit) OVER (PARTITION BY pair_id ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak FROM x),
e AS (SELECT pair_id, min(ts) AS exit_ts, arg_min(close, ts) AS exit_price, arg_min(peak, ts) AS peak_profit,
        arg_min(profit, ts) AS profit, arg_min(fees, ts) AS fees
      FROM y WHERE peak > 0 AND profit <= 0.8 * peak AND profit - fees > 10 GROUP BY pair_id)
SELECT pr.pair_id, pr.account, pr.symbol, pr.start_ts, e.exit_ts, e.exit_price, e.peak_profit, e.profit, e.fees
FROM pr LEFT JOIN e ON pr.pair_id = e.pair_id
"""

# ---------------------------------------------------------------- lot ledger

LOTS_SQL = """
SELECT lot_id, symbol, CASE direction WHEN '多' THEN 'long' ELSE 'short' END AS side,
  try_strptime(replace(CASE direction WHEN '多' THEN buy_time ELSE sell_time END, ' UTC+0', ''),
               '%Y-%m-%d %H:%M:%S') AS entry_ts,
  CASE direction WHEN '多' THEN buy_price ELSE sell_price END AS entry_price,
  CASE direction WHEN '多' THEN buy_amount ELSE sell_amount END AS qty,
  try_strptime(replace(CASE direction WHEN '多' THEN sell_time ELSE buy_time END, ' UTC+0', ''),
               '%Y-%m-%d %H:%M:%S') AS exit_ts,
  CASE direction WHEN '多' THEN sell_price ELSE buy_price END AS exit_price,
  CASE direction WHEN '多' THEN sell_amount ELSE buy_amount END AS exit_qty,
  (CASE direction WHEN '多' THEN sell_time ELSE buy_time END) IS NULL AS is_open
FROM (SELECT * FROM lot_ledger QUALIFY row_number() OVER (PARTITION BY lot_id) = 1)
WHERE direction IN ('多', '空')
"""


def lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_lots(Tables(spark, tables_dir).lot_ledger)


def open_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots still open, in entry and exit terms."""
    return lots(spark, tables_dir).filter("is_open").select(
        "lot_id", "symbol", "side", "entry_ts", "entry_price", "qty")


OPEN_LOTS_SQL = f"SELECT lot_id, symbol, side, entry_ts, entry_price, qty FROM ({LOTS_SQL}) WHERE is_open"


def lot_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realised percent return of every closed lot."""
    x = lots(spark, tables_dir).filter(~F.col("is_open"))
    return x.select("lot_id", "symbol", "side", "entry_price", "exit_price",
                    ledger.return_pct(F.col("side"), F.col("entry_price"), F.col("exit_price")).alias("return_pct"))


def lot_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the grid's lots did, per symbol and side.

    Open and closed lot counts; for closed lots the winners (return above 0), win rate
    among those with a return, mean, best, worst and summed percent return, and the
    mean minutes a lot was held. One aggregation that combines map-side, so a symbol
    holding most of the ledger never reaches one task whole.
    """
    x = lots(spark, tables_dir).withColumn(
        "_ret", F.when(~F.col("is_open"), ledger.return_pct(F.col("side"), F.col("entry_price"), F.col("exit_price"))))
    closed = ~F.col("is_open")
    held = F.when(closed, (F.unix_micros("exit_ts") - F.unix_micros("entry_ts")) / 60_000_000)
    return x.groupBy("symbol", "side").agg(
        F.count_if(F.col("is_open")).alias("open_lots"),
        F.count_if(closed).alias("closed_lots"),
        F.count_if(F.col("_ret") > 0).alias("winning_lots"),
        F.try_divide(F.count_if(F.col("_ret") > 0), F.count("_ret")).alias("win_rate"),
        F.avg("_ret").alias("mean_return_pct"),
        F.max("_ret").alias("best_return_pct"),
        F.min("_ret").alias("worst_return_pct"),
        F.sum("_ret").alias("total_return_pct"),
        F.avg(held).alias("mean_hold_minutes"))


R2_SQL = "(round_even(({x}) * 100, 0) / 100 + 0.0)"
LOT_RETURN_EXPR_SQL = ("CASE WHEN side = 'long' THEN " + R2_SQL.format(x="(exit_price / nullif(entry_price, 0) - 1) * 100")
                       + " ELSE " + R2_SQL.format(x="(entry_price / nullif(exit_price, 0) - 1) * 100") + " END")
LOT_RETURN_SQL = f"""
SELECT lot_id, symbol, side, entry_price, exit_price, {LOT_RETURN_EXPR_SQL} AS return_pct
FROM ({LOTS_SQL}) WHERE NOT is_open
"""

LOT_PERFORMANCE_SQL = f"""
WITH x AS (SELECT *, CASE WHEN NOT is_open THEN {LOT_RETURN_EXPR_SQL} END AS ret FROM ({LOTS_SQL}))
SELECT symbol, side, count_if(is_open) AS open_lots, count_if(NOT is_open) AS closed_lots,
  count_if(ret > 0) AS winning_lots, count_if(ret > 0) / nullif(count(ret), 0) AS win_rate,
  avg(ret) AS mean_return_pct, max(ret) AS best_return_pct, min(ret) AS worst_return_pct,
  sum(ret) AS total_return_pct,
  avg(CASE WHEN NOT is_open THEN (epoch_us(exit_ts) - epoch_us(entry_ts)) / 60000000 END) AS mean_hold_minutes
FROM x GROUP BY symbol, side
"""


def contract_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lot's coin quantity as whole futures contracts at leverage 50, signed by direction."""
    return ledger.contract_lots(lots(spark, tables_dir), Tables(spark, tables_dir).instruments)


CONTRACT_LOTS_SQL = f"""
SELECT l.lot_id, l.symbol, l.side, l.qty,
  CASE WHEN i.multiplier IS NULL OR i.multiplier = 0 THEN NULL
       ELSE (CASE WHEN l.side = 'short' THEN -1 ELSE 1 END)
            * trunc(CAST(CAST(l.qty AS VARCHAR) AS DECIMAL(30, 12)) * 50 / i.multiplier)::BIGINT END AS contracts,
  (i.multiplier IS NULL OR i.multiplier = 0) AS missing_multiplier
FROM ({LOTS_SQL}) l LEFT JOIN instruments i ON l.symbol = i.symbol
"""

# ---------------------------------------------------------------- grid entries

BARS_MA_SQL = f"SELECT symbol, ts, open, high, low, close, volume, ma FROM ({INDICATOR_BARS_SQL})"


def bars_ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_ma(clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS), 20)


def ma_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent distance of the close below and above its 20-bar MA, in cents of a percent."""
    return grid.deviations(bars_ma(spark, tables_dir)).select("symbol", "ts", "close", "ma", "below", "above")


DEVIATION_SQL = f"""
SELECT *, {R2_SQL.format(x="(1 - close / nullif(ma, 0)) * 100")} AS below,
  {R2_SQL.format(x="(close / nullif(ma, 0) - 1) * 100")} AS above
FROM ({BARS_MA_SQL})
"""
MA_DEVIATION_SQL = f"SELECT symbol, ts, close, ma, below, above FROM ({DEVIATION_SQL})"

SETTINGS_SQL = f"""
SELECT d.*, coalesce(i.stake, 100.0) AS stake, coalesce(i.grid_start, 1.0) AS gs, coalesce(i.grid_step, 0.5) AS gp
FROM ({DEVIATION_SQL}) d LEFT JOIN instruments i ON d.symbol = i.symbol
"""
TIER_SQL = ("CASE WHEN {d} >= gs + 4 * gp THEN 4 WHEN {d} >= gs + 3 * gp THEN 3 WHEN {d} >= gs + 2 * gp THEN 2 "
            "WHEN {d} >= gs + gp THEN 1 WHEN {d} >= gs THEN 0 END")
ENTRIES_SQL = f"""
SELECT * FROM (
  SELECT symbol, ts, close, ma, stake, 'long' AS side, below AS dev, ({TIER_SQL.format(d="below")})::INTEGER AS tier
  FROM ({SETTINGS_SQL})
  UNION ALL
  SELECT symbol, ts, close, ma, stake, 'short' AS side, above AS dev, ({TIER_SQL.format(d="above")})::INTEGER AS tier
  FROM ({SETTINGS_SQL}))
WHERE tier IS NOT NULL
"""


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.grid_entries(bars_ma(spark, tables_dir), Tables(spark, tables_dir).instruments)


def grid_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid entries by side with tier, stake multiplier and amount."""
    return entries(spark, tables_dir).select("symbol", "ts", "side", "dev", "tier", "multiplier", "amount")


GRID_TIERS_SQL = f"""
SELECT symbol, ts, side, dev, tier, 1 + 0.5 * tier AS multiplier, stake * (1 + 0.5 * tier) AS amount
FROM ({ENTRIES_SQL})
"""


def signal_grid_breakout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakout variant: follow moderate moves away from the MA, fade extreme ones."""
    return grid.breakout_signals(bars_ma(spark, tables_dir), Tables(spark, tables_dir).instruments)


SIGNAL_GRID_BREAKOUT_SQL = f"""
WITH t AS (SELECT symbol, ts, stake, {TIER_SQL.format(d="below")} AS lo, {TIER_SQL.format(d="above")} AS hi
           FROM ({SETTINGS_SQL}))
SELECT symbol, ts, coalesce(lo = 4, false) OR coalesce(hi < 4, false) AS go_long,
  coalesce(lo < 4, false) OR coalesce(hi = 4, false) AS go_short, stake AS amount
FROM t WHERE lo IS NOT NULL OR hi IS NOT NULL
"""


def sized_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.entry_quantities(entries(spark, tables_dir))


def order_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid entries sized as stake times multiplier over price, floored to cents; zeros dropped."""
    return sized_entries(spark, tables_dir).select("symbol", "ts", "side", F.col("close").alias("price"), "tier",
                                                   "qty")


SIZED_SQL = f"""
SELECT *, floor(stake * (1 + 0.5 * tier) / close * 100) / 100 AS qty FROM ({ENTRIES_SQL})
"""
ORDER_QUANTITY_SQL = f"SELECT symbol, ts, side, close AS price, tier, qty FROM ({SIZED_SQL}) WHERE qty > 0"


def lot_cap(spark: SparkSession, tables_dir: str, cap: int = ledger.LOT_CAP) -> DataFrame:
    """Grid entries admitted only while fewer than ``cap`` lots of that symbol and side are open."""
    cand = materialize(sized_entries(spark, tables_dir).select("symbol", "ts", "side", "qty"))
    counts = ledger.open_count_at(cand.select("symbol", "side", "ts"), lots(spark, tables_dir))
    return (cand.join(counts, ["symbol", "side", "ts"])
            .select("symbol", "ts", "side", "qty", "open_count", (F.col("open_count") < cap).alias("admitted")))


LOT_CAP_SQL = f"""
WITH c AS ({ORDER_QUANTITY_SQL}), l AS ({LOTS_SQL})
SELECT c.symbol, c.ts, c.side, c.qty, count(l.lot_id) AS open_count, count(l.lot_id) < 5 AS admitted
FROM c LEFT JOIN l ON l.symbol = c.symbol AND l.side = c.side AND l.entry_ts <= c.ts
  AND (l.is_open OR l.exit_ts IS NULL OR l.exit_ts >= c.ts)
GROUP BY c.symbol, c.ts, c.side, c.qty
"""

# ---------------------------------------------------------------- exits and snapshots


def take_profit_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each open lot's first take-profit bar (no stop-loss, no horizon)."""
    t = Tables(spark, tables_dir)
    open_ = lots(spark, tables_dir).filter("is_open")
    return ledger.take_profit_exits(open_, bars_ma(spark, tables_dir), t.instruments)


TAKE_PROFIT_EXITS_SQL = f"""
WITH l AS (SELECT l.*, coalesce(i.sell_step, 1.025) AS ss, coalesce(i.buy_step, 0.975) AS bs
           FROM ({LOTS_SQL}) l LEFT JOIN instruments i ON l.symbol = i.symbol WHERE l.is_open),
b AS ({BARS_MA_SQL}),
h AS (SELECT l.lot_id, min(b.ts) AS exit_ts, arg_min(b.close, b.ts) AS exit_price
      FROM l JOIN b ON b.symbol = l.symbol AND b.ts >= l.entry_ts AND b.ma IS NOT NULL
        AND ((l.side = 'long' AND b.close >= l.entry_price * l.ss AND b.close <= b.ma * 1.01)
          OR (l.side = 'short' AND b.close <= l.entry_price * l.bs AND b.close >= b.ma * 0.99))
      GROUP BY l.lot_id)
SELECT l.lot_id, l.symbol, l.side, h.exit_ts, h.exit_price FROM l LEFT JOIN h ON l.lot_id = h.lot_id
"""

LEDGER_COLUMNS = ["lot_id", "symbol", "side", "entry_ts", "entry_price", "qty", "exit_ts", "exit_price", "exit_qty",
                  "return_pct"]


def closed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    all_lots = lots(spark, tables_dir)
    exits = ledger.take_profit_exits(all_lots.filter("is_open"), bars_ma(spark, tables_dir), t.instruments)
    return ledger.close_lots(all_lots, exits).select(*LEDGER_COLUMNS)


def ledger_close(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Found take-profit exits written onto the ledger; the new snapshot is written and returned."""
    out = out_dir or job_dir(spark, "ledger_close")
    closed_ledger(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LEDGER_CLOSE_SQL = f"""
WITH l AS ({LOTS_SQL}), e AS ({TAKE_PROFIT_EXITS_SQL}),
c AS (SELECT l.lot_id, l.symbol, l.side, l.entry_ts, l.entry_price, l.qty,
        CASE WHEN l.is_open AND e.exit_ts IS NOT NULL THEN e.exit_ts ELSE l.exit_ts END AS exit_ts,
        CASE WHEN l.is_open AND e.exit_ts IS NOT NULL THEN e.exit_price ELSE l.exit_price END AS exit_price,
        CASE WHEN l.is_open AND e.exit_ts IS NOT NULL THEN l.qty ELSE l.exit_qty END AS exit_qty,
        l.is_open AND e.exit_ts IS NULL AS still_open
      FROM l LEFT JOIN e ON l.lot_id = e.lot_id)
SELECT lot_id, symbol, side, entry_ts, entry_price, qty, exit_ts, exit_price, exit_qty,
  CASE WHEN NOT still_open THEN {LOT_RETURN_EXPR_SQL} END AS return_pct
FROM c
"""


def latest_bars_ma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest clean bar with its 20-bar MA (from its newest 20 bars only)."""
    return newest_with_ma(clean_bars(Tables(spark, tables_dir).candles, BUCKET_SECONDS), 20)


def newest_bar_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sized grid entries on each symbol's newest clean bar, with a deterministic lot_id."""
    t = Tables(spark, tables_dir)
    newest = latest_bars_ma(spark, tables_dir)
    sized = grid.entry_quantities(grid.grid_entries(newest, t.instruments))
    lot_id = F.concat_ws("-", F.lower(F.col("symbol")), F.col("side"), F.unix_seconds("ts").cast("string"))
    return sized.select(lot_id.alias("lot_id"), "symbol", "side", F.col("ts").alias("entry_ts"),
                        F.col("close").alias("entry_price"), "qty", F.col("dev").alias("entry_dev_pct"),
                        "close", "ma")


def append_lots(spark: SparkSession, table: str, new_lots: DataFrame) -> DataFrame:
    """Append lots whose lot_id the table does not hold yet; safe to run again after a failure.

    ``table`` is a Parquet folder; it is created when absent. Returns the table.
    """
    if path_kind(spark, table) is not None:
        have = spark.read.parquet(table).select("lot_id")
        new_lots = new_lots.join(have, "lot_id", "left_anti")
    new_lots.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def below_cap(cand: DataFrame, book: DataFrame) -> DataFrame:
    """Candidates whose symbol and side have fewer than the capped number of open lots, whenever those were entered."""
    held = book.filter("is_open").groupBy("symbol", "side").agg(F.count("*").alias("_open"))
    return cand.join(held.filter(F.col("_open") >= ledger.LOT_CAP), ["symbol", "side"], "left_anti")


def ledger_open(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append new open lots (admitted grid entries of each symbol's newest bar) to a ledger table.

    The table under ``out_dir`` starts as the stored ledger's lots; new lots carry a
    lot_id made from symbol, side and bar time, so a retry appends nothing twice.
    """
    out = out_dir or job_dir(spark, "ledger_open")
    table = os.path.join(out, "lots")
    base = lots(spark, tables_dir).select("lot_id", "symbol", "side", "entry_ts", "entry_price", "qty",
                                          F.lit(None).cast("double").alias("entry_dev_pct"), "exit_ts", "exit_price")
    append_lots(spark, table, base)
    cand = newest_bar_entries(spark, tables_dir)
    admitted = (below_cap(cand, lots(spark, tables_dir))
                .select("lot_id", "symbol", "side", "entry_ts", "entry_price", "qty", "entry_dev_pct",
                        F.lit(None).cast("timestamp").alias("exit_ts"), F.lit(None).cast("double").alias("exit_price")))
    return append_lots(spark, table, admitted)


GRID_LEDGER_COLUMNS = ["lot_id", "symbol", "side", "entry_ts", "entry_price", "qty", "entry_dev_pct", "exit_ts",
                       "exit_price", "return_pct"]


def grid_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One grid cycle on every symbol's newest bar: capped entries, then take-profit exits at that bar."""
    t = Tables(spark, tables_dir)
    old = lots(spark, tables_dir)
    cand = newest_bar_entries(spark, tables_dir)
    new = (below_cap(cand, old)
           .join(old.select("lot_id"), "lot_id", "left_anti")
           .select("lot_id", "symbol", "side", "entry_ts", "entry_price", "qty", "entry_dev_pct",
                   F.lit(None).cast("timestamp").alias("exit_ts"), F.lit(None).cast("double").alias("exit_price"),
                   F.lit(True).alias("is_open")))
    book = (old.select("lot_id", "symbol", "side", "entry_ts", "entry_price", "qty",
                       F.lit(None).cast("double").alias("entry_dev_pct"), "exit_ts", "exit_price", "is_open")
            .unionByName(new))
    bar = latest_bars_ma(spark, tables_dir).select("symbol", F.col("ts").alias("bar_ts"),
                                                         F.col("close").alias("bar_close"), F.col("ma").alias("bar_ma"))
    book = ledger.with_steps(book, t.instruments).join(bar, "symbol", "left")
    hit = (F.col("is_open") & (F.col("bar_ts") >= F.col("entry_ts"))
           & ledger.take_profit_condition(F.col("side"), F.col("bar_close"), F.col("bar_ma"), F.col("entry_price"),
                                          F.col("sell_step"), F.col("buy_step")))
    hit = F.coalesce(hit, F.lit(False))
    book = (book.withColumn("exit_ts", F.when(hit, F.col("bar_ts")).otherwise(F.col("exit_ts")))
            .withColumn("exit_price", F.when(hit, F.col("bar_close")).otherwise(F.col("exit_price")))
            .withColumn("is_open", F.col("is_open") & ~hit))
    rp = F.when(~F.col("is_open"), ledger.return_pct(F.col("side"), F.col("entry_price"), F.col("exit_price")))
    return book.withColumn("return_pct", rp).select(*GRID_LEDGER_COLUMNS)


def grid_ledger_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One grid cycle; the new ledger snapshot is written to a fresh folder and returned.

    The stored ledger is never emptied or overwritten. New lots have ids made from
    symbol, side and bar time, and lots already in the ledger are not added again, so
    rerunning the cycle after a stop appends nothing twice.
    """
    out = out_dir or job_dir(spark, "grid_ledger")
    grid_cycle(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
