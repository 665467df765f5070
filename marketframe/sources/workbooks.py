"""Bulk import of per-symbol spreadsheet workbooks (.xlsx): series sheets and ledger sheets.

Trading scripts keep one workbook per symbol, whose name begins the file name
(``BDZK_20250303.xlsx``, ``BDZK_trade.xlsx``), and save it again and again. Workbooks
come as rows of path and content, from a landing table or Spark's ``binaryFile`` source,
and are decoded on the executors with ``zipfile`` and ``xml.etree`` (an .xlsx is a zip of
XML parts). The first sheet's rows come out as string cells, and column names come from
its header row. Files that cannot be read are listed instead of failing the import.
Typing is then plain Spark: numbers with ``try_cast``, dates either as spreadsheet
serial days or as UTC text (possibly ending in `` UTC+0``).

Series sheets have ``Date, Price, Volume, MA, RSI, Upper_BB, Lower_BB, Future_Price``
(spot) or ``Date, Open, High, Low, Close, ...`` (futures); ledger sheets have
``buy_time, buy_price, buy_amount, buy_percentage, sell_time, sell_price, sell_amount,
sell_percentage, direction``.
"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import parse_number, utc_text_ts
from marketframe.operators.ledger import LONG
from marketframe.session import materialize

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
CELL_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("row_no", T.LongType()),
                            T.StructField("cells", T.ArrayType(T.StringType()))])
SYMBOL_PATTERN, QUOTE_COIN = r"([^/_]+)(_[^/]*)?\.xlsx$", "_USDT"
LEDGER_COLUMNS = ["lot_id", "symbol", "direction", "buy_time", "buy_price", "buy_amount", "sell_time", "sell_price", "sell_amount"]
EXCEL_EPOCH_US = -2_209_161_600_000_000  # 1899-12-30 00:00:00 UTC, day 0 of spreadsheet serial dates
DAY_US = 86_400_000_000


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first worksheet of an .xlsx file as lists of cell strings, read one at a time."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as f:
                shared = ["".join(t.text or "" for t in si.iter(f"{NS}t")) for si in _elements(f, "si")]
        sheet = "xl/worksheets/sheet1.xml"
        if sheet not in names:
            sheet = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))[0]
        with z.open(sheet) as f:
            for row in _elements(f, "row"):
                vals: dict[int, str | None] = {}
                for c in row.iter(f"{NS}c"):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{NS}t"))
                    else:
                        v = c.find(f"{NS}v")
                        text = None if v is None else v.text
                        if kind == "s" and text is not None:
                            text = shared[int(text)]
                    vals[_col_index(c.get("r"))] = text
                yield [vals.get(i) for i in range(max(vals) + 1 if vals else 0)]


def _elements(file: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Each element of a kind, once it is complete; what was read before it is dropped."""
    parents: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == f"{NS}{tag}":
            yield element
            parents[-1].clear()


#: Rows of a workbook that are passed on at once.
CHUNK = 5_000


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for path, content in zip(b["path"], b["content"]):
            content = bytes(content)
            try:  # the whole sheet must be readable before any of its rows counts
                count = sum(1 for _ in sheet_rows(content))
            except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, EOFError):
                count = 0
            rows = ((path, i, cells) for i, cells in enumerate(sheet_rows(content), start=1)) if count else iter([(path, 0, None)])
            while chunk := list(itertools.islice(rows, CHUNK)):
                yield pd.DataFrame(chunk, columns=["path", "row_no", "cells"])


def workbook_cells(files: DataFrame) -> DataFrame:
    """(path, row_no, cells) of the first sheet of every workbook of ``path, content``.

    A file that is no workbook, or has no rows, gives one row with number 0.
    """
    return files.select("path", "content").mapInPandas(_decode, CELL_SCHEMA)


def named_rows(cells: DataFrame) -> DataFrame:
    """Data rows (row 2 on) with a ``row`` map from header name to cell, and the file's symbol.

    Columns without a header are left out; of several with the same one the first counts.
    """
    header = cells.filter(F.col("row_no") == 1).select("path", F.col("cells").alias("_h"))
    data = cells.filter(F.col("row_no") > 1).join(header, "path")
    named = F.transform("_h", lambda h, i: F.struct(h.alias("name"), F.get("cells", i).alias("cell"), (F.array_position("_h", h) == i + 1).alias("first")))
    row = F.map_from_entries(F.transform(F.filter(named, lambda c: c.first & (c["name"] != "")), lambda c: F.struct(c["name"], c.cell)))
    symbol = F.regexp_extract("path", SYMBOL_PATTERN, 1)
    return data.select("path", F.when(symbol != "", F.concat(symbol, F.lit(QUOTE_COIN))).alias("symbol"), "row_no", row.alias("row"))


def sheet_time(c: Column) -> Column:
    """A date cell: spreadsheet serial days (UTC) or UTC text."""
    serial = parse_number(c)
    from_serial = F.timestamp_micros((F.lit(EXCEL_EPOCH_US) + F.round(serial * DAY_US)).cast("long"))
    return F.when(serial.isNotNull(), from_serial).otherwise(utc_text_ts(c))


def cell(name: str) -> Column:
    """The cell under header ``name`` (NULL when the sheet has no such column)."""
    return F.try_element_at(F.col("row"), F.lit(name))


def num(name: str) -> Column:
    return parse_number(cell(name))


def series_rows(rows: DataFrame) -> DataFrame:
    """Series sheets as (symbol, ts, open, high, low, close, volume, ma, rsi, upper, lower, future_price).

    Spot sheets have ``Price`` (the close) and no open, high or low.
    """
    close = F.coalesce(num("Close"), num("Price"))
    return rows.filter(cell("Date").isNotNull()).select(
        "path", "row_no", "symbol", sheet_time(cell("Date")).alias("ts"), num("Open").alias("open"), num("High").alias("high"),
        num("Low").alias("low"), close.alias("close"), num("Volume").alias("volume"), num("MA").alias("ma"),
        num("RSI").alias("rsi"), num("Upper_BB").alias("upper"), num("Lower_BB").alias("lower"),
        num("Future_Price").alias("future_price"))


def ledger_rows(rows: DataFrame) -> DataFrame:
    """Ledger sheets in the stored ledger layout; the lot id is made from the file and the row."""
    lot_id = F.concat_ws("-", F.lower(F.col("symbol")), F.substring(F.md5(F.col("path")), 1, 8),
                         F.col("row_no").cast("string"))
    return rows.filter(cell("direction").isNotNull()).select(
        "path", "row_no", lot_id.alias("lot_id"), "symbol", cell("direction").alias("direction"), cell("buy_time").alias("buy_time"),
        num("buy_price").alias("buy_price"), num("buy_amount").alias("buy_amount"),
        cell("sell_time").alias("sell_time"), num("sell_price").alias("sell_price"),
        num("sell_amount").alias("sell_amount"))


def newest(rows: DataFrame, files: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``, from the workbook received last; of several in it, the last row."""
    values = [c for c in rows.columns if c not in ("path", "row_no", *keys)]
    order = F.struct("received_ts", "path", "row_no")
    return (rows.join(files.select("path", "received_ts"), "path").groupBy(*keys)
            .agg(F.max_by(F.struct(*values), order).alias("_row")).select(*keys, "_row.*"))


def import_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All workbooks of ``path, received_ts, content``: series rows, ledger rows, and paths that hold no sheet.

    Workbooks of one symbol overlap. A bar is taken from the one received last, and so is a
    ledger lot, which is known by its side and its opening leg.
    """
    cells = materialize(workbook_cells(files))
    rows = named_rows(cells.filter(F.col("row_no") > 0))
    is_ledger = F.map_contains_key("row", "direction")
    series = newest(series_rows(rows.filter(~is_ledger)), files, ["symbol", "ts"])
    lots = ledger_rows(rows.filter(is_ledger))
    opening = F.when(F.col("direction") == LONG, F.struct(F.col("buy_time").alias("t"), F.col("buy_price").alias("p"), F.col("buy_amount").alias("a"))).otherwise(
        F.struct(F.col("sell_time").alias("t"), F.col("sell_price").alias("p"), F.col("sell_amount").alias("a")))
    ledger = newest(lots.withColumn("_opening", opening), files, ["symbol", "direction", "_opening"])
    return series, ledger.drop("_opening").select(*LEDGER_COLUMNS), cells.filter(F.col("row_no") == 0).select("path")
