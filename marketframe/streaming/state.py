"""Keyed state of the bar streams, for ``transformWithStateInPandas``: bar signals and exit alerts.

Bars reach these processors settled (``jobs.settled_bars``): each (symbol, ts) once, and only
after all earlier ones. Of each key, the newest bars stay as entries of a map, as averages and
bands need them, and open lots and positions as entries of a second map. No stored value holds
more than one bar or one open entry, and the number of calls to the state store does not depend
on how many bars a micro-batch brings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from marketframe.operators.ledger import MA_BAND
from marketframe.operators.sequential import ReversalState, reversal_signals

MA_ROWS = 20
RSI_ROWS = 6
RSI_HI, RSI_LO = 70, 30
TRAIL_POINTS = 200.0
STOP_POINTS = 200.0
FIRST_LOOK = 256


class SettledBars(StatefulProcessor):
    """Hands the new bars of each key to ``taken`` in time order, after the newest bars before them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bars = handle.getMapState("bars", "ts bigint", "close double")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([self.other_rows(batch)[["ts_us", "close"]] for batch in rows]).sort_values("ts_us")
        if not len(new):
            return
        kept = sorted((ts, close) for (ts,), (close,) in self.bars.iterator())
        ts = np.array([x for x, _ in kept] + new["ts_us"].tolist(), np.int64)
        close = np.array([x for _, x in kept] + new["close"].tolist(), float)
        for old, _ in kept[:max(0, len(ts) - MA_ROWS)]:
            self.bars.removeKey((old,))
        for i in range(max(len(kept), len(ts) - MA_ROWS), len(ts)):
            self.bars.updateValue((int(ts[i]),), (float(close[i]),))
        yield self.taken(key, ts, close, len(kept))

    def other_rows(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Keeps what is no bar, and returns the bars."""
        return batch

    def taken(self, key: tuple, ts: np.ndarray, close: np.ndarray, known: int) -> pd.DataFrame:
        """Results of the bars from ``known`` on; those before it were taken earlier."""
        raise NotImplementedError

    def close(self) -> None:
        pass


def _rolling(values: np.ndarray, rows: int, how) -> np.ndarray:
    """``how`` over the last ``rows`` values at each position; NaN where there are fewer."""
    out = np.full(len(values), np.nan)
    if len(values) >= rows:
        out[rows - 1:] = how(np.lib.stride_tricks.sliding_window_view(values, rows))
    return out


# ---------------------------------------------------------------- signals

SIGNAL_OUTPUT = ("symbol string, ts_us bigint, ma double, rsi double, upper double, lower double, "
                 "signal string, reason string, reversal string")


class BarSignals(SettledBars):
    """Moving average, RSI(6), bands, band-RSI signal and band-reversal signal of each bar."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.marks = handle.getValueState("reversal", "hi double, lo double, signal string")

    def taken(self, key: tuple, ts: np.ndarray, close: np.ndarray, known: int) -> pd.DataFrame:
        ma = _rolling(close, MA_ROWS, lambda w: w.mean(1))
        sd = _rolling(close, MA_ROWS, lambda w: w.std(1, ddof=1))
        change = np.diff(close, prepend=close[0])
        gain, loss = (_rolling(np.maximum(x, 0.0), RSI_ROWS, lambda w: w.mean(1)) for x in (change, -change))
        with np.errstate(divide="ignore", invalid="ignore"):
            rsi = np.where(loss > 0, 100 - 100 / (1 + gain / loss), np.where(gain > 0, 100.0, np.nan))
        upper, lower = ma + 2 * sd, ma - 2 * sd
        rules = [(close < lower) & (rsi < RSI_LO), (close > upper) & (rsi > RSI_HI), (close > ma) & (rsi > RSI_HI), (close < ma) & (rsi < RSI_LO)]
        state = ReversalState()
        if self.marks.exists():
            hi, lo, state.sig = self.marks.get()
            state.hi, state.lo = (np.nan if x is None else x for x in (hi, lo))
        reversal, state = reversal_signals(close[known:], ma[known:], state=state)
        self.marks.update((state.hi, state.lo, state.sig))
        return pd.DataFrame({"symbol": key[0], "ts_us": ts, "ma": ma, "rsi": rsi, "upper": upper, "lower": lower,
                             "signal": np.select(rules, ["BUY", "SELL", "SELL", "BUY"], "HOLD"),
                             "reason": np.select(rules, ["band", "band", "ma", "ma"], None)}).iloc[known:].assign(reversal=reversal)


# ---------------------------------------------------------------- exit alerts

ALERT_OUTPUT = "kind string, id string, symbol string, exit_ts_us bigint, exit_price double, reason string"


class ExitAlerts(SettledBars):
    """The exit of each open lot and position, reported once; what has left is forgotten."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.open = handle.getMapState("open", "kind string, id string",
                                       "side string, ts bigint, price double, sell_step double, buy_step double, leverage double, peak double")

    def other_rows(self, batch: pd.DataFrame) -> pd.DataFrame:
        entries = batch[batch["kind"] != "bar"]
        for r in entries.itertuples():
            self.open.updateValue((r.kind, r.id), (r.side, int(r.ts_us), *(float(x) for x in (r.entry_price, r.sell_step, r.buy_step, r.leverage)), 0.0))
        return batch[batch["kind"] == "bar"]

    def taken(self, key: tuple, ts: np.ndarray, close: np.ndarray, known: int) -> pd.DataFrame:
        ma = _rolling(close, MA_ROWS, lambda w: w.mean(1))[known:]
        ts, close = ts[known:], close[known:]
        # closes at which a long or a short lot may be sold, as far as the average goes
        long_exits = np.where(close <= ma * (1 + MA_BAND), close, -np.inf)
        short_exits = np.where(close >= ma * (1 - MA_BAND), close, np.inf)
        out, gone, raised = [], [], []
        for (kind, name), (side, since, price, sell_step, buy_step, leverage, peak) in self.open.iterator():
            if kind == "position" and not leverage:
                continue
            at, rows, before = int(np.searchsorted(ts, since, "left" if kind == "lot" else "right")), FIRST_LOOK, peak
            while at < len(ts):  # most exits come soon: look at few bars first, then at ever more
                part = slice(at, at + rows)
                if kind == "lot":
                    exits = long_exits[part] >= price * sell_step if side == "long" else short_exits[part] <= price * buy_step
                else:
                    points = (close[part] - price) * leverage * (-1 if side == "short" else 1)
                    peaks = np.maximum.accumulate(np.maximum(points, peak))
                    trailing = (points > 0) & (peaks - points >= TRAIL_POINTS)
                    gap = STOP_POINTS / leverage
                    exits = trailing | (close[part] <= price - gap if side == "long" else close[part] >= price + gap)
                    peak = float(peaks[-1])
                if exits.any():
                    first = int(np.argmax(exits))
                    reason = "take_profit" if kind == "lot" else "trailing" if trailing[first] else "stop"
                    out.append((kind, name, key[0], int(ts[at + first]), float(close[at + first]), reason))
                    gone.append((kind, name))
                    break
                at, rows = at + rows, 4 * rows
            else:
                if peak > before:
                    raised.append(((kind, name), (side, since, price, sell_step, buy_step, leverage, peak)))
        for entry in gone:
            self.open.removeKey(entry)
        for entry, value in raised:
            self.open.updateValue(entry, value)
        return pd.DataFrame(out, columns=["kind", "id", "symbol", "exit_ts_us", "exit_price", "reason"])
