"""Rolling indicators over clean bars: SMA, gain/loss, RSI, Bollinger bands, true range, ATR.

Frames count rows, not time, and a value is NULL until its frame is full. RSI uses
plain (not Wilder-smoothed) means of gains and losses: ``100 - 100/(1 + g/l)``, 100
when only gains occurred and NULL on a flat window. Bollinger bands use the sample
standard deviation.

All frames of one call share one window specification over (symbol, block), so they
cost one shuffle and one sort; see ``sequence.with_blocks`` for why blocks replace a
plain per-symbol window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import finite
from marketframe.operators.sequence import BLOCK_ROWS, block_window, drop_copies, newest_rows, number_rows, with_blocks

KEYS = ["symbol"]


def _frame(w, n: int):
    return w.rowsBetween(-(n - 1), 0)


def rsi_expr(g: Column, loss: Column) -> Column:
    """RSI from mean gain and mean loss; 100 when only gains, NULL when flat."""
    return F.when(loss > 0, 100 - 100 / (1 + g / loss)).when(g > 0, F.lit(100.0))


def with_indicators(bars: DataFrame, *, ma: int | None = 20, rsi: int | None = 14, bands: int | None = 20,
                    atr: int | None = None, true_range: bool = False, gain_loss: bool = False,
                    price: str = "close", keep_pos: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the requested indicators to clean bars (one row per symbol and ts).

    Adds ``ma``, ``rsi``, ``upper``/``lower`` (with ``sd``), ``gain``/``loss``, ``tr``,
    ``atr`` as requested. ``pos`` and ``n_rows`` are kept when ``keep_pos``.
    """
    numbered = bars if "pos" in bars.columns else number_rows(bars, KEYS, ["ts"])
    periods = [p for p in (ma, rsi, bands, atr) if p]
    back = max(periods + [1]) + 1
    x = with_blocks(numbered, KEYS, back, block_rows=block_rows)
    w = block_window(KEYS)
    p = F.col(price)
    x = x.withColumn("_prev", F.lag(price).over(w))
    d = p - F.col("_prev")
    x = x.withColumn("gain", F.greatest(d, F.lit(0.0))).withColumn("loss", F.greatest(-d, F.lit(0.0)))
    if true_range or atr:
        hi, lo = finite("high"), finite("low")
        x = x.withColumn("tr", F.greatest(hi - lo, F.abs(hi - F.col("_prev")), F.abs(lo - F.col("_prev"))))
    pos = F.col("pos")
    if ma:
        x = x.withColumn("ma", F.when(pos >= ma, F.avg(p).over(_frame(w, ma))))
    if bands:
        mean = F.avg(p).over(_frame(w, bands))
        x = x.withColumn("sd", F.when(pos >= bands, F.stddev_samp(p).over(_frame(w, bands))))
        centre = F.col("ma") if ma == bands else mean
        x = (x.withColumn("upper", F.when(pos >= bands, centre + 2 * F.col("sd")))
             .withColumn("lower", F.when(pos >= bands, centre - 2 * F.col("sd"))))
    if rsi:
        g = F.avg("gain").over(_frame(w, rsi))
        lo_ = F.avg("loss").over(_frame(w, rsi))
        x = x.withColumn("rsi", F.when(pos >= rsi, rsi_expr(g, lo_)))
    if atr:
        fr = _frame(w, atr)
        x = x.withColumn("atr", F.when(F.count("tr").over(fr) == atr, F.avg("tr").over(fr)))
    out = drop_copies(x).drop("_prev")
    if not gain_loss:
        out = out.drop("gain", "loss")
    if not (true_range or atr):
        out = out.drop("tr") if "tr" in out.columns else out
    if not keep_pos:
        out = out.drop("pos", "n_rows")
    return out


def signal_columns(p: Column, ma: Column, rsi: Column, upper: Column, lower: Column) -> list[Column]:
    """Band-RSI rule, first match wins; returns ``signal`` and ``reason`` columns.

    p < lower and rsi < 30: BUY (band); p > upper and rsi > 70: SELL (band);
    p > ma and rsi > 70: SELL (ma); p < ma and rsi < 30: BUY (ma); else HOLD.
    A NULL input makes every test false, which gives HOLD.
    """
    buy_band = (p < lower) & (rsi < 30)
    sell_band = (p > upper) & (rsi > 70)
    sell_ma = (p > ma) & (rsi > 70)
    buy_ma = (p < ma) & (rsi < 30)
    signal = (F.when(buy_band, "BUY").when(sell_band, "SELL").when(sell_ma, "SELL").when(buy_ma, "BUY")
              .otherwise("HOLD"))
    reason = (F.when(buy_band | sell_band, "band").when(sell_ma | buy_ma, "ma"))
    return [signal.alias("signal"), reason.cast("string").alias("reason")]


def with_band_rsi_signal(bars: DataFrame, rsi: int = 6, keep_pos: bool = False) -> DataFrame:
    """Clean bars plus ma(20), rsi(``rsi``), Bollinger(20) and the band-RSI signal."""
    x = with_indicators(bars, ma=20, rsi=rsi, bands=20, keep_pos=keep_pos)
    p = F.col("close")
    return x.select("*", *signal_columns(p, F.col("ma"), F.col("rsi"), F.col("upper"), F.col("lower")))


def with_ma(bars: DataFrame, n: int = 20, keep_pos: bool = False) -> DataFrame:
    return with_indicators(bars, ma=n, rsi=None, bands=None, keep_pos=keep_pos)


def newest_with_ma(bars: DataFrame, n: int = 20) -> DataFrame:
    """Each symbol's newest bar with its ``n``-bar MA (NULL while the series is shorter).

    That MA spans only the newest ``n`` bars, so only those are enriched; they keep their
    positions in the whole series, which decide the warm-up.
    """
    tail = newest_rows(bars, KEYS, ["ts"], n).drop("from_end")
    return with_ma(tail, n, keep_pos=True).filter(F.col("pos") == F.col("n_rows")).drop("pos", "n_rows")
