"""Path-dependent signals and trips: band reversal, long-only round trips, spot-check draws.

The band-reversal signal carries state (high and low watermarks and the last signal)
along each series, so each symbol's bars must be visited in order. The scan runs per
block of a series in parallel and repeats only the blocks whose entry state turns out
different (see ``band_reversal``), so no task ever holds more than one block. Round
trips, by contrast, need only the previous signal, which an equi-join on position
provides, so they run as ordinary joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.sequence import number_rows, previous_row
from marketframe.session import materialize

THRESHOLD = 0.05
NO_TRADE = 10.0
SAMPLE_DRAWS = 50
SAMPLE_SPAN = 1000
REVERSAL_BLOCK_ROWS = 50_000


class ReversalState:
    """State of the band-reversal rule for one series: hi, lo (NaN when unset) and signal."""

    __slots__ = ("hi", "lo", "sig")

    def __init__(self) -> None:
        self.hi = np.nan
        self.lo = np.nan
        self.sig = "HOLD"

    def step(self, p: float, ma: float, t: float, z: float) -> str:
        if ma is None or np.isnan(ma):
            self.sig = "HOLD"
            return self.sig
        if p > ma * (1 + t):
            self.hi = p if np.isnan(self.hi) else max(self.hi, p)
        elif p < ma * (1 - t):
            self.lo = p if np.isnan(self.lo) else min(self.lo, p)
        if p > ma + z:
            if np.isnan(self.hi) or p < self.hi - z:
                self.sig = "SELL"
                self.lo = np.nan
        elif p < ma - z:
            if np.isnan(self.lo) or p > self.lo + z:
                self.sig = "BUY"
                self.hi = np.nan
        else:
            self.sig = "HOLD"
        return self.sig


def reversal_signals(p: np.ndarray, ma: np.ndarray, t: float = THRESHOLD, z: float = NO_TRADE,
                     state: ReversalState | None = None) -> tuple[list[str], ReversalState]:
    s = state or ReversalState()
    return [s.step(float(a), float(b), t, z) for a, b in zip(p, ma)], s


BLOCK_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("blk", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("signal", T.StringType()),
    T.StructField("_last", T.BooleanType()), T.StructField("_hi", T.DoubleType()),
    T.StructField("_lo", T.DoubleType()), T.StructField("_sig", T.StringType())])


def _scan_block(t: float, z: float):
    def run(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("pos")
        s = ReversalState()
        first = g.iloc[0]
        s.hi = np.nan if pd.isna(first["in_hi"]) else float(first["in_hi"])
        s.lo = np.nan if pd.isna(first["in_lo"]) else float(first["in_lo"])
        s.sig = first["in_sig"]
        ma = g["ma"].to_numpy(dtype=float, na_value=np.nan)
        sigs = [s.step(p, m, t, z) for p, m in zip(g["close"].to_numpy(dtype=float), ma)]
        n = len(g)
        return pd.DataFrame({
            "symbol": g["symbol"].to_numpy(), "blk": g["blk"].to_numpy(), "ts": g["ts"].to_numpy(), "signal": sigs,
            "_last": [False] * (n - 1) + [True],
            "_hi": [None] * (n - 1) + [None if np.isnan(s.hi) else s.hi],
            "_lo": [None] * (n - 1) + [None if np.isnan(s.lo) else s.lo],
            "_sig": [None] * (n - 1) + [s.sig]})
    return run


def band_reversal(bars_ma: DataFrame, t: float = THRESHOLD, z: float = NO_TRADE,
                  block_rows: int = REVERSAL_BLOCK_ROWS) -> DataFrame:
    """Signal per bar (symbol, ts, signal) from bars with ``close`` and ``ma``.

    The scan is exact but never puts a whole series into one task. Each symbol's bars
    are cut into blocks of ``block_rows`` rows, and all blocks are scanned in parallel
    (``applyInPandas``, one bounded group per block) from an assumed entry state: at
    first the empty state, later the exit state the previous block produced in the
    round before. Blocks whose entry state changed are scanned again until no entry
    state changes. The first block always starts from the true (empty) state, so at
    that fixed point every block has started from its true entry state. The state
    (running high, low and last signal) forgets its past quickly, so one or two extra
    rounds usually settle every block; the number of rounds is at most the number of
    blocks of the longest series.
    """
    numbered = number_rows(bars_ma.select("symbol", "ts", "close", "ma"), ["symbol"], ["ts"], total=None)
    numbered = materialize(numbered.withColumn("blk", F.floor((F.col("pos") - 1) / block_rows).cast("long")))
    state_cols = ["in_hi", "in_lo", "in_sig"]
    entries = materialize(numbered.select("symbol", "blk").distinct().select(
        "symbol", "blk", F.lit(None).cast("double").alias("in_hi"), F.lit(None).cast("double").alias("in_lo"),
        F.lit("HOLD").alias("in_sig")))
    todo = entries
    rounds: list[DataFrame] = []
    while True:
        out = materialize(numbered.join(todo, ["symbol", "blk"]).groupBy("symbol", "blk")
                          .applyInPandas(_scan_block(t, z), BLOCK_SCHEMA))
        rounds.append(out)
        proposed = out.filter("_last").select(
            "symbol", (F.col("blk") + 1).alias("blk"), F.col("_hi").alias("in_hi"), F.col("_lo").alias("in_lo"),
            F.col("_sig").alias("in_sig"))
        current = entries.select("symbol", "blk", *[F.col(c).alias(f"cur_{c}") for c in state_cols])
        same = F.lit(True)
        for c in state_cols:
            same = same & F.col(c).eqNullSafe(F.col(f"cur_{c}"))
        changed = materialize(proposed.join(current, ["symbol", "blk"]).filter(~same)
                              .select("symbol", "blk", *state_cols))
        if changed.isEmpty():
            break
        entries = materialize(entries.join(changed.select("symbol", "blk"), ["symbol", "blk"], "left_anti")
                              .unionByName(changed))
        todo = changed
    final = rounds[-1]
    seen = final.select("symbol", "blk").distinct()
    for earlier in reversed(rounds[:-1]):
        final = final.unionByName(earlier.join(seen, ["symbol", "blk"], "left_anti"))
        seen = seen.unionByName(earlier.select("symbol", "blk")).distinct()
    return final.select("symbol", "ts", "signal")


LAST_REVERSAL_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
                                     T.StructField("close", T.DoubleType()), T.StructField("ma", T.DoubleType()),
                                     T.StructField("signal", T.StringType())])


def _last_reversal(t: float, z: float, ma_rows: int):
    def run(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("ts")
        close = g["close"].to_numpy(dtype=float)
        ma = pd.Series(close).rolling(ma_rows).mean().to_numpy()
        sigs, _ = reversal_signals(close, ma, t, z)
        return pd.DataFrame({"symbol": [g["symbol"].iloc[-1]], "ts": [g["ts"].iloc[-1]], "close": [close[-1]],
                             "ma": [None if np.isnan(ma[-1]) else ma[-1]], "signal": [sigs[-1]]})
    return run


def last_reversal_on_tail(tail: DataFrame, t: float = THRESHOLD, z: float = NO_TRADE, ma_rows: int = 20) -> DataFrame:
    """Rerun the scan from empty state on each symbol's tail (bounded rows) and keep the last signal."""
    return (tail.select("symbol", "ts", "close").groupBy("symbol")
            .applyInPandas(_last_reversal(t, z, ma_rows), LAST_REVERSAL_SCHEMA))


def round_trips(signals: DataFrame) -> DataFrame:
    """Long-only trips from BUY/SELL signals (symbol, ts, close, signal).

    HOLD rows are dropped; a BUY opens when the previous non-HOLD signal was a SELL (or
    there was none), a SELL closes when the previous one was a BUY. Openings and closings
    then alternate, so each opening pairs with the next transition.
    """
    act = materialize(signals.filter(F.col("signal").isin("BUY", "SELL")).select("symbol", "ts", "close", "signal"))
    numbered = number_rows(act, ["symbol"], ["ts"], total=None)
    prev = previous_row(numbered, ["symbol"], ["signal"])
    trans = prev.filter(F.coalesce(F.col("prev_signal"), F.lit("SELL")) != F.col("signal")).drop("pos", "prev_signal")
    tn = number_rows(trans, ["symbol"], ["ts"], pos="k", total=None)
    opens = tn.filter(F.col("signal") == "BUY")
    closes = tn.filter(F.col("signal") == "SELL").select(
        "symbol", (F.col("k") - 1).alias("k"), F.col("ts").alias("exit_ts"), F.col("close").alias("exit_price"))
    return (opens.join(closes, ["symbol", "k"], "left")
            .select("symbol", F.col("ts").alias("entry_ts"), F.col("close").alias("entry_price"), "exit_ts",
                    "exit_price", F.try_divide(F.col("exit_price"), F.col("close")).alias("growth")))


def sample_draws(numbered: DataFrame, seed: int, draws: int = SAMPLE_DRAWS, span: int = SAMPLE_SPAN) -> DataFrame:
    """``draws`` positions per symbol with replacement, uniform on 2..min(span + 1, n), seeded.

    ``numbered`` holds bars with ``pos`` and ``n_rows`` (at least the oldest ``span + 1``
    of each symbol, as ``sequence.oldest_rows`` gives); draw ``d`` of a symbol picks a
    position from a hash of (symbol, d, seed), and an equi-join on (symbol, pos) fetches
    the bar and the bar before it.
    """
    per = numbered.groupBy("symbol").agg(F.max("n_rows").alias("n")).filter(F.col("n") >= 2)
    d = per.select("symbol", "n", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
    h = F.xxhash64(F.col("symbol"), F.col("draw"), F.lit(seed))
    choices = F.least(F.col("n"), F.lit(span + 1)) - 1
    d = d.withColumn("pos", (F.pmod(h, choices) + 2).cast("long"))
    head = numbered.filter(F.col("pos") <= span + 1)
    bars = head.select("symbol", "pos", "ts", "close")
    prev = head.select("symbol", (F.col("pos") + 1).alias("pos"), F.col("close").alias("prev_close"))
    return (d.join(bars, ["symbol", "pos"]).join(prev, ["symbol", "pos"])
            .select("symbol", F.col("draw").cast("int").alias("draw"), "pos", "ts", "close", "prev_close"))
