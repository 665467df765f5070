import os

import pytest
from helpers import check_query

from marketframe.plans import trading as T

CASES = [
    ("order_current_status", T.order_current_status, T.ORDER_CURRENT_STATUS_SQL, ["order_id"]),
    ("fill_reconciliation", T.fill_reconciliation, T.FILL_RECONCILIATION_SQL, ["order_id"]),
    ("order_reconciliation_job", T.order_reconciliation_job, T.ORDER_RECONCILIATION_JOB_SQL, ["order_id"]),
    ("funds_check", T.funds_check, T.FUNDS_CHECK_SQL, ["order_id"]),
    ("trade_fees", T.trade_fees, T.TRADE_FEES_SQL, ["fill_id"]),
    ("equity_curve", T.equity_curve, T.EQUITY_CURVE_SQL, ["fill_id"]),
    ("position_pnl", T.position_pnl, T.POSITION_PNL_SQL, ["position_id"]),
    ("margin_usage", T.margin_usage, T.MARGIN_USAGE_SQL, ["account"]),
    ("bracket_levels", T.bracket_levels, T.BRACKET_LEVELS_SQL, ["position_id"]),
    ("risk_guard_job", T.risk_guard_job, T.RISK_GUARD_JOB_SQL, ["position_id"]),
    ("stop_exits", T.stop_exits, T.STOP_EXITS_SQL, ["position_id"]),
    ("hedge_drawdown", T.hedge_drawdown, T.HEDGE_DRAWDOWN_SQL, ["pair_id"]),
    ("open_lots", T.open_lots, T.OPEN_LOTS_SQL, ["lot_id"]),
    ("lot_return", T.lot_return, T.LOT_RETURN_SQL, ["lot_id"]),
    ("lot_performance", T.lot_performance, T.LOT_PERFORMANCE_SQL, ["symbol", "side"]),
    ("contract_lots", T.contract_lots, T.CONTRACT_LOTS_SQL, ["lot_id"]),
    ("ma_deviation", T.ma_deviation, T.MA_DEVIATION_SQL, ["symbol", "ts"]),
    ("grid_tiers", T.grid_tiers, T.GRID_TIERS_SQL, ["symbol", "ts", "side"]),
    ("signal_grid_breakout", T.signal_grid_breakout, T.SIGNAL_GRID_BREAKOUT_SQL, ["symbol", "ts"]),
    ("order_quantity", T.order_quantity, T.ORDER_QUANTITY_SQL, ["symbol", "ts", "side"]),
    ("lot_cap", T.lot_cap, T.LOT_CAP_SQL, ["symbol", "ts", "side"]),
    ("take_profit_exits", T.take_profit_exits, T.TAKE_PROFIT_EXITS_SQL, ["lot_id"]),
    ("ledger_close", T.ledger_close, T.LEDGER_CLOSE_SQL, ["lot_id"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, fn, sql, keys, data):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], data)
    n = check_query(spark, fn, sql, keys, tables)
    assert n > 0
