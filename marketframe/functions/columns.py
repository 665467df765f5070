"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Rounding follows the conventions of the trading rules:

* ``r2`` rounds to cents with halves to even on the binary value and turns ``-0.0``
  into ``0.0``, so two engines that round the same double agree.
* ``floor2`` floors to cents in doubles (0.29 stays 0.28 as in plain Python floating
  point, which ``floor(x, 2)`` would not give).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_MINUTES_US = 300_000_000
DAY_SECONDS = 86_400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities become NULL)."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c: Column | str) -> Column:
    """A quoted or bare number as a finite double; anything else is NULL."""
    return finite(F.trim(col(c)).try_cast("double"))


def r2(c: Column | str) -> Column:
    """Round to 2 decimals, halves to even, with -0.0 turned into 0.0."""
    return F.rint(col(c) * 100) / 100 + F.lit(0.0)


def floor2(c: Column | str) -> Column:
    """Floor to 2 decimals in doubles."""
    return F.floor(col(c) * 100).cast("double") / 100


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def utc_text_ts(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` (optionally ending in `` UTC+0``) read as a UTC timestamp.

    The explicit offset makes the result independent of the session time zone.
    """
    text = F.trim(F.replace(col(c), F.lit(" UTC+0"), F.lit("")))
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / DAY_SECONDS).cast("int"))


def floor_time(ts: Column | str, micros: int = FIVE_MINUTES_US) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` microseconds holding ``ts``."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def text_ts(ts: Column | str) -> Column:
    """A timestamp as UTC text ``YYYY-MM-DD HH:MM:SS``."""
    return F.date_format(F.to_utc_timestamp(col(ts), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
