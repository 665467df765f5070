import datetime as dt
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from marketframe.sources.tables import Tables
from marketframe.sources.workbooks import import_workbooks


def xlsx(rows):
    """A minimal workbook made up for the test: numbers as they are, texts inline."""
    cell = lambda ref, v: "" if v is None else f'<c r="{ref}"><v>{v}</v></c>' if isinstance(v, float) else f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
    body = "".join(f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>" for i, r in enumerate(rows, 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


def test_newest_workbook_wins_and_broken_files_are_listed(spark):
    head, lots = ["Date", "Price", "Volume"], ["buy_time", "buy_price", "buy_amount", "sell_time", "sell_price", "sell_amount", "direction"]
    at = lambda day: dt.datetime(2025, 3, day)
    first = xlsx([head, ["2025-03-03 00:00:00", 1.5, 7.0], ["2025-03-03 00:05:00 UTC+0", 2.5, None], [None, None, None]])
    second = xlsx([head, [45719.0 + 5 / 1440, 3.5, 9.0], [45719.0 + 5 / 1440, 3.5, 9.0]])
    open_lot = ["2025-03-03 01:00:00", 10.0, 1.0]
    rows = [("l/1/AB_1.xlsx", at(4), first), ("l/2/AB_2_history_data_5m.xlsx", at(5), second), ("l/1/AB_trade.xlsx", at(4), xlsx([lots, [*open_lot, None, None, None, "多"]])),
            ("l/2/AB_trade.xlsx", at(5), xlsx([lots, [*open_lot, "2025-03-04 01:00:00", 11.0, 1.0, "多"]])),
            ("l/1/CD_1.xlsx", at(4), first[:200]), ("l/1/EF_1.xlsx", at(4), b""), ("l/1/GH_1.xlsx", at(4), xlsx([head]))]
    series, ledger, rejects = import_workbooks(spark.createDataFrame(rows, "path string, received_ts timestamp, content binary"))
    assert [(r.symbol, r.ts, r.close, r.volume) for r in series.orderBy("ts").collect()] == [
        ("AB_USDT", dt.datetime(2025, 3, 3), 1.5, 7.0), ("AB_USDT", dt.datetime(2025, 3, 3, 0, 5), 3.5, 9.0)]
    assert [(r.symbol, r.buy_price, r.sell_price) for r in ledger.collect()] == [("AB_USDT", 10.0, 11.0)]
    assert sorted(r.path for r in rejects.collect()) == ["l/1/CD_1.xlsx", "l/1/EF_1.xlsx"]


def test_odd_headers_and_long_sheets(spark, monkeypatch):
    head = ["Date", "Price", None, "", "Price", "Volume", "Volume"]
    rows = [[f"2025-03-03 {i // 60:02d}:{i % 60:02d}:00", float(i + 1), "note", "x", 99.0, 7.0, None] for i in range(300)]
    series, _, rejects = import_workbooks(spark.createDataFrame([("l/1/AB_1.xlsx", dt.datetime(2025, 3, 4), xlsx([head, *rows]))], "path string, received_ts timestamp, content binary"))
    got = series.orderBy("ts").collect()
    assert [(r.close, r.volume) for r in got] == [(i + 1, 7.0) for i in range(300)] and rejects.count() == 0
