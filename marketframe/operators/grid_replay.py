"""The MA-deviation grid replayed bar by bar, with the ledger's cap and take-profit rule.

Whether a bar opens a lot depends on the lots still open, so bars are visited in order. The
state is a handful of open lots for each setting and side, however long the series is.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from marketframe.operators.grid import TIERS
from marketframe.operators.ledger import LOT_CAP, MA_BAND

Lot = tuple[object, float, float, float]


class Side:
    """Open lots of one side under one setting."""

    __slots__ = ("long", "stake", "start", "step", "exit", "open")

    def __init__(self, long: bool, stake: float, start: float, step: float, exit: float):
        self.long, self.stake, self.start, self.step, self.exit = long, stake, start, step, exit
        self.open: list[Lot] = []

    def bar(self, ts: object, price: float, ma: float, cap: int = LOT_CAP) -> tuple[Lot | None, list[Lot]]:
        """The lot that a bar opens, if any, and those it closes: ``(time, price, quantity, deviation)``."""
        opened = None
        if len(self.open) < cap and price > 0 and ma:
            ratio = price / ma
            dev = float(np.rint(((1 - ratio) if self.long else (ratio - 1)) * 100 * 100) / 100 + 0.0)
            tier = next((k for k in range(TIERS - 1, -1, -1) if dev >= self.start + self.step * k), None)
            if tier is not None and (qty := math.floor(self.stake * (1 + 0.5 * tier) / price * 100) / 100) > 0:
                opened = (ts, price, qty, dev)
                self.open.append(opened)
        if not self.open or (price > ma * (1 + MA_BAND) if self.long else price < ma * (1 - MA_BAND)):
            return opened, []
        closed = [x for x in self.open if (price >= x[1] * self.exit if self.long else price <= x[1] * self.exit)]
        if closed:
            self.open = [x for x in self.open if x not in closed]
        return opened, closed


def ledger_machine() -> Callable[[tuple | None], list[tuple]]:
    """Lots of one symbol from its open lots and then its bars: ``symbol, is_bar, ts, price, ma, side, qty, dev, stake,
    grid_start, grid_step, sell_step, buy_step``. Closed lots come at their exit, open ones at the end."""
    sides: dict[str, Side] = {}
    symbol = None

    def step(row: tuple | None) -> list[tuple]:
        nonlocal symbol
        if row is None:
            return [(symbol, name, *lot, None, None) for name, side in sides.items() for lot in side.open]
        symbol, is_bar, ts, price, ma, name, qty, dev, stake, start, grid_step, sell, buy = row
        if not sides:
            sides.update(long=Side(True, stake, start, grid_step, sell), short=Side(False, stake, start, grid_step, buy))
        if is_bar:
            return [(symbol, n, *lot, ts, price) for n, side in sides.items() for lot in side.bar(ts, price, ma)[1]]
        sides[name].open.append((ts, price, qty, dev))
        return []

    return step


def tuning(settings: list[tuple[float, float, float, float]], stake: float) -> Callable[[], Callable[[tuple | None], list[tuple]]]:
    """Results of several settings over the bars ``symbol, grid_start, ts, close, ma, fee_rate`` of one symbol."""
    def machine() -> Callable[[tuple | None], list[tuple]]:
        sides, last = [], None

        def step(row: tuple | None) -> list[tuple]:
            nonlocal last
            if row is None:
                symbol, start, _, price, _, fee = last
                out = []
                for (_, grid_step, sell, buy), pair, totals in sides:
                    rest = [(s.long, x) for s in pair for x in s.open]
                    profit = totals[1] + sum(x[2] * (price - x[1]) * (1 if long else -1) - x[2] * x[1] * fee for long, x in rest)
                    out.append((symbol, start, grid_step, sell, buy, totals[0], len(rest), float(profit)))
                return out
            if last is None:
                sides.extend((s, (Side(True, stake, s[0], s[1], s[2]), Side(False, stake, s[0], s[1], s[3])), [0, 0.0]) for s in settings if s[0] == row[1])
            last = row
            _, _, ts, price, ma, fee = row
            if ma == ma:
                for _, pair, totals in sides:
                    for side in pair:
                        for x in side.bar(ts, price, ma)[1]:
                            totals[0] += 1
                            totals[1] += x[2] * (price - x[1]) * (1 if side.long else -1) - x[2] * (x[1] + price) * fee
            return []

        return step

    return machine
