"""Column expressions and small numeric helpers used across the operators."""

from marketframe.functions.columns import (
    finite,
    floor2,
    floor_time,
    parse_number,
    r2,
    safe_div,
    text_ts,
    utc_date,
    utc_text_ts,
)

__all__ = [
    "finite",
    "floor2",
    "floor_time",
    "parse_number",
    "r2",
    "safe_div",
    "text_ts",
    "utc_date",
    "utc_text_ts",
]
