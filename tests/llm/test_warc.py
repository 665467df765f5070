import hashlib
import os

import pytest
import zstandard
from pyspark.errors import PythonException

from marketframe.llm import warc as W


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: repeated bodies long and short, odd addresses, nulls."""
    long, short = "<p>löng</p>" * 200, "<p>short</p>"
    rows = [(i, f"http://a.example/{i}", f"<h1>{i}</h1>" * (i % 90)) for i in range(300)]
    rows += [(1000 + i, "http://b.example/", long) for i in range(50)] + [(2000 + i, None, short) for i in range(3)]
    rows += [(3000, "http://c.example/a b\r\nX-Made-Up: 1%20é", None), (3001, "", ""), (None, "http://d.example/", long), (3002, "x", "WARC/1.1\r\n\r\n" * 300)]
    return spark.createDataFrame([(*r, "s") for r in rows], "page_id long, url string, html string, payload string")


def expected(rows):
    bodies = {r.page_id: (r.html or "").encode() for r in rows}
    latest = {}
    for k, b in bodies.items():
        if len(b) >= 1000:
            latest[b] = max(latest.get(b, -1), -1 if k is None else k)
    out = {}
    for k, b in bodies.items():
        refers = latest.get(b)
        out[k] = (len(b), hashlib.sha1(b).hexdigest(), "response" if refers in (None, k) else "revisit", None if refers in (None, k) else refers)
    return out


def test_archives_hold_every_page(spark, pages, scratch):
    path = os.path.join(scratch, "w")
    W.write_archives(pages.repartition(3), path, date="2025-01-01T00:00:00Z")
    rows = W.read_archives(spark, path).collect()
    want = {r.page_id: r for r in pages.collect()}
    assert len(rows) == len(want)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(want.values())
    for r in rows:
        assert (r.payload is None) == (r.record_type == "revisit")
        assert r.payload is None or r.payload.decode() == (want[r.page_id].html or "")
    assert {r.url for r in rows if r.page_id == 3000} == {"http://c.example/a%20b%0D%0AX-Made-Up:%201%20é"}


def test_files_are_plain_zstandard_with_a_dictionary(spark, pages, scratch):
    path = os.path.join(scratch, "w")
    W.write_archives(pages.coalesce(1), path)
    file, = [f for f in os.listdir(path) if f.startswith("part-")]
    data = open(os.path.join(path, file), "rb").read()
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == W.DICTIONARY_FRAME and 0 < size <= W.DICTIONARY_BYTES
    # any single record can be read alone, from its own frame
    start = data.index(zstandard.FRAME_HEADER, 8 + size)
    one = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj().decompress(data[start:])
    assert one.startswith(b"WARC/1.1\r\n") and one.endswith(b"\r\n\r\n") and one.count(b"WARC-Record-ID") == 1


def test_few_or_no_pages(spark, pages, scratch):
    for name, few in (("one", pages.limit(1)), ("none", pages.limit(0))):
        path = os.path.join(scratch, name)
        W.write_archives(few, path)
        assert W.read_archives(spark, path).count() == few.count()


def test_damaged_payloads_raise(spark, scratch):
    record = W._record(1, "u", b"body", 4, hashlib.sha1(b"other").hexdigest(), None, "2025-01-01T00:00:00Z")
    os.makedirs(os.path.join(scratch, "bad"))
    with open(os.path.join(scratch, "bad", "part-0"), "wb") as f:
        f.write(zstandard.compress(record))
    with pytest.raises(PythonException, match="doesn't match its digest"):
        W.read_archives(spark, os.path.join(scratch, "bad")).collect()


def test_query_over_stored_pages(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    rows = W.archived_pages(spark, sf001).collect()
    assert len(rows) == len(stored)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(stored)
