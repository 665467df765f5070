"""Tab-separated forecast logs: parse three layouts into one table, and write them back.

Layouts (fields in order):

* ``A``: observed_ts, actual, forecast
* ``B``: price, forecast, observed_ts, actual
* ``C``: origin_ts, price, trend, range_pct%, actual, realised_pct%

Times are text ``YYYY-MM-DD HH:MM:SS`` in UTC. A line is usable when, after removing
a trailing carriage return and outer white space, it has exactly its layout's field
count and every field parses (numbers must be finite). Unusable lines go to
``bad_lines`` for quarantine; they are never repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import parse_number, text_ts, utc_text_ts
from marketframe.session import by_partition

PARSED_COLUMNS = ["symbol", "layout", "line_no", "origin_ts", "observed_ts", "price", "forecast", "trend",
                  "range_pct", "actual", "realised_pct"]


def _strict_ts(c: Column) -> Column:
    """UTC text time, exactly ``YYYY-MM-DD HH:MM:SS``."""
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, utc_text_ts(c))


def _pct(c: Column) -> Column:
    return F.when(c.endswith("%"), parse_number(F.regexp_replace(c, "%$", "")))


def with_fields(log: DataFrame) -> DataFrame:
    """Lines with their typed fields and ``ok`` (field count matches and all fields parse).

    The work is staged over several projections (text, split fields, typed fields, then
    the checks) so every parse runs once per line and the generated code stays small.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    split = log.select("symbol", "layout", "line_no", "line", text.alias("_text")).select(
        "*", F.split("_text", "\t").alias("_f"))
    raw = split.select(
        "symbol", "layout", "line_no", "line",
        F.when(F.col("_text") == "", F.lit(0)).otherwise(F.size("_f")).alias("_n"),
        *[F.get(F.col("_f"), i).alias(f"_s{i}") for i in range(6)])

    def at(i: int) -> Column:
        return F.col(f"_s{i}")

    lay = F.col("layout")
    is_a, is_b, is_c = lay == "A", lay == "B", lay == "C"
    typed = raw.select(
        "symbol", "layout", "line_no", "line", "_n",
        F.when(is_c, _strict_ts(at(0))).alias("origin_ts"),
        F.when(is_a, _strict_ts(at(0))).when(is_b, _strict_ts(at(2))).alias("observed_ts"),
        F.when(is_b, parse_number(at(0))).when(is_c, parse_number(at(1))).alias("price"),
        F.when(is_a, parse_number(at(2))).when(is_b, parse_number(at(1))).alias("forecast"),
        F.when(is_c & (F.length(at(2)) > 0), at(2)).cast("string").alias("trend"),
        F.when(is_c, _pct(at(3))).alias("range_pct"),
        F.when(is_a, parse_number(at(1))).when(is_b, parse_number(at(3))).when(is_c, parse_number(at(4)))
        .alias("actual"),
        F.when(is_c, _pct(at(5))).alias("realised_pct"))

    def have(*cols: str) -> Column:
        out = F.lit(True)
        for c in cols:
            out = out & F.col(c).isNotNull()
        return out

    n = F.col("_n")
    count_ok = F.when(is_a, n == 3).when(is_b, n == 4).when(is_c, n == 6).otherwise(F.lit(False))
    fields_ok = (F.when(is_a, have("observed_ts", "actual", "forecast"))
                 .when(is_b, have("price", "forecast", "observed_ts", "actual"))
                 .when(is_c, have("origin_ts", "price", "trend", "range_pct", "actual", "realised_pct"))
                 .otherwise(F.lit(False)))
    return typed.select(
        "symbol", "layout", "line_no", "line", "origin_ts", "observed_ts", "price", "forecast", "trend",
        "range_pct", "actual", "realised_pct", (count_ok & F.coalesce(fields_ok, F.lit(False))).alias("ok"))


def parse_log(log: DataFrame) -> DataFrame:
    """One typed row per usable line; fields a layout lacks are NULL."""
    return with_fields(log).filter("ok").select(*PARSED_COLUMNS)


def _num(c: str) -> Column:
    return F.col(c).cast("string")


def format_lines(parsed: DataFrame) -> DataFrame:
    """Typed forecast rows back to log text in their layout: (symbol, layout, line_no, line).

    Numbers are written in their shortest round-trip form, so parsing the text gives the
    same doubles.
    """
    lay = F.col("layout")
    a = F.concat_ws("\t", text_ts("observed_ts"), _num("actual"), _num("forecast"))
    b = F.concat_ws("\t", _num("price"), _num("forecast"), text_ts("observed_ts"), _num("actual"))
    c = F.concat_ws("\t", text_ts("origin_ts"), _num("price"), F.col("trend"),
                    F.concat(_num("range_pct"), F.lit("%")), _num("actual"), F.concat(_num("realised_pct"), F.lit("%")))
    line = F.when(lay == "A", a).when(lay == "B", b).when(lay == "C", c)
    return parsed.select("symbol", "layout", "line_no", line.alias("line"))


def append_log(lines: DataFrame, path: str) -> None:
    """Append log lines as tab-separated text files, one folder per symbol and layout.

    Within each written file the lines keep ``line_no`` order. A busy symbol is written by
    several tasks, any other by one.
    """
    (by_partition(lines, "symbol", "layout").sortWithinPartitions("symbol", "layout", "line_no")
     .select("symbol", "layout", "line")
     .write.mode("append").partitionBy("symbol", "layout").text(path))


def read_log_text(spark, path: str) -> DataFrame:
    """Log text files written by ``append_log``: (symbol, layout, line)."""
    return spark.read.text(path).select("symbol", "layout", F.col("value").alias("line"))
