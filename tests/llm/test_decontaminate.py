import hashlib
import random
import re

import pytest

from marketframe.llm import decontaminate as D

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(size, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def made():
    """Texts of few different words, so that windows occur often, with odd separators."""
    rng = random.Random(4)
    some = lambda n, k: "".join(rng.choice(["a", "B", "ß", "x1", "漢", "É"][:k]) + rng.choice([" ", ", ", "\n", "_", "'"]) for _ in range(n))
    items = [(i, some(rng.randint(0, 15), 2)) for i in range(12)] + [(2, None), (None, some(12, 2)), (7, "one"), (7, "one"), (8, "É É")]
    docs = [(i, some(rng.randint(0, 200), rng.choice([2, 3, 6])), "k") for i in range(120)] + [(500, None, "k"), (501, "", None), (502, "x" * 3000 + " one", "k")]
    return items, docs


@pytest.mark.parametrize("block", [D.BLOCK_BYTES, 60])
def test_report_equals_a_plain_scan(spark, made, block):
    items, docs = made
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    got = {r.doc_id: r for r in D.contamination(frame, bench, block_bytes=block).collect()}
    real = [(i, t) for i, t in items if i is not None and t is not None]
    assert len(got) == len(docs)
    for key, text, _ in docs:
        r = got[key]
        assert (r.n_words, r.n_hit, r["items"]) == plain(text, real), key
        assert sum(s.end - s.start for s in r.spans) == r.n_hit


def test_removal_of_documents_and_spans(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    rows = [(1, f"Before, {passage.upper()}! after é.", "a"), (2, "clean text", "b"), (3, None, "c"), (4, passage[:40], "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    assert sorted(r.doc_id for r in D.decontaminate(docs, bench).collect()) == [2, 3, 4]
    cut = {r.doc_id: r for r in D.decontaminate(docs, bench, "spans").collect()}
    assert cut[1].text == "Before, ! after é." and cut[1].item_id == "a"
    assert [cut[k].text for k in (2, 3, 4)] == [r[1] for r in rows[1:]]
    several = bench.unionByName(spark.createDataFrame([("r", "clean text")], "item_id string, text string"))
    assert sorted(r.doc_id for r in D.decontaminate(docs, several, block_bytes=30).collect()) == [3, 4]
    assert D.decontaminate(docs, bench.limit(0)).count() == 4 and D.decontaminate(docs.limit(0), bench).count() == 0
    assert [r.n_hit for r in D.contamination(docs, bench.limit(0)).collect()] == [0] * 4


def test_query_over_stored_documents(spark, sf001):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    got = {r.doc_id: r for r in D.benchmark_overlap(spark, sf001).collect()}
    assert len(got) == len(docs) and any(r.contaminated for r in got.values())
    held = {}
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            held.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    assert {len(w) for w in held} == {10}
    for d in docs:
        own, hit, found = words(d.text), set(), set()
        for i in range(len(own) - 9):
            if items_here := held.get(tuple(own[i:i + 10])):
                hit |= set(range(i, i + 10))
                found |= items_here
        r = got[d.doc_id]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(found), digest, bool(hit))


@pytest.mark.parametrize("block", [D.BLOCK_BYTES, 30])
def test_rows_that_share_an_id_or_have_none(spark, block):
    one, two = "one two three four five six", "five six seven eight nine"
    bench = spark.createDataFrame([("a", one), ("b", two)], "item_id string, text string")
    rows = [(1, f"x {one} y"), (1, "clean"), (None, two), (None, "clean"), (1, f"x {one} y"), (2, f"{one} seven eight nine end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in D.contamination(docs, bench, size=5, block_bytes=block).collect())
    assert got == [(0, 1, 0), (0, 5, 5), (1, 1, 0), (1, 8, 6), (1, 8, 6), (2, 10, 9)]
    cut = D.decontaminate(docs, bench, "spans", size=5, block_bytes=block)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == [(0, ""), (0, "clean"), (1, "clean"), (1, "x  y"), (1, "x  y"), (2, " end")]
