import hashlib
import re

import pytest

from marketframe.llm import fill_middle as fm


def plain_form(key, text, rate=100, first=50):
    """The same rule by splitting the whole text into lines."""
    text = text or ""
    drawn = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in fm.MARKS) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    out = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < first else f"<P>{p}<S>{s}<M>{m}"
    return n, "spm" if h[3] % 100 < first else "psm", len(p), len(m), out


TEXTS = ["", None, "\n", "\n\n", "a", "a\n", "é中\U0001f600\nb", "x <P> y\nz", "<S", "<P\nS>\n<M", "a\r\nb c\n",
         "line of text\n" * 5_000, "no end " * 20_000, "\n" * 40_000, "".join(f"{i} shared passage\n" for i in range(3_000))]


@pytest.mark.parametrize("rate,first", [(100, 50), (40, 100), (0, 0)])
def test_equals_splitting_into_lines(spark, rate, first, monkeypatch):
    rows = [(i, t) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame([(i, "form", t) for i, t in rows], "doc_id long, form string, text string")
    found = fm.fill_in_middle(docs, rate=rate, suffix_first=first).withColumn("restored", fm.restored(fm.F.col("output"), fm.F.col("form")))
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for i, t in rows:
        assert got[i][:-1] == plain_form(i, t, rate, first)
        assert got[i][-1] == (t or "")


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (1, "c"), (None, "d\ne\n")], "doc_id long, text string")
    got = fm.fill_in_middle(docs).collect()
    assert len(got) == 4 and got[0] == got[1]
    assert fm.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_share_chunks(monkeypatch):
    passage = "".join(f"{i * i} is a square\n" for i in range(2_000)).encode()
    a, b = fm.chunks(b"one start " + passage), fm.chunks(b"another, longer start of it " + passage)
    assert len(a) > 10 and len(set(a) - set(b)) <= 1
    whole = fm.chunks(passage * 3)
    monkeypatch.setattr(fm, "PART", 1_000)
    assert fm.chunks(passage * 3) == whole and b"".join(whole) == passage * 3
