import itertools
import random

import numpy as np
import pytest
import xxhash

from marketframe.llm import simhash
from marketframe.llm.components import components


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, near):
    """Smallest key reachable for each key of ``values``, by comparing all pairs."""
    root = {k: k for k in values}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(values, 2):
        if near(values[a], values[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {k: top(k) for k in values}


def test_fingerprints_equal_a_plain_count(monkeypatch):
    rng = random.Random(3)
    words = ["Alpha", "beta", "É", "x", "漢字", "gamma-ray", "\x0bdelta", "zeta\t"]
    texts = [None, "", "  \n", "One", "one TWO", "a b c", "nb sp x y", *(" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(200))]
    want = [plain_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == want
    monkeypatch.setattr(simhash, "PART", 16)  # long texts are hashed in parts
    assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == want


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_set_of_differing_bits(radius):
    bits = list(range(5, 30))
    tables = simhash.masks(bits, radius)
    for chosen in itertools.combinations(bits, radius):
        assert any(not m & sum(1 << b for b in chosen) for m in tables)


@pytest.mark.parametrize("crowd", [2, 4096])
def test_links_reach_what_all_pairs_reach(spark, crowd):
    rng = random.Random(11)
    values = set()
    for _ in range(60):  # chains of small changes, and one dense group
        x = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(x)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
    x = rng.getrandbits(64)
    values |= {x ^ 1 << a ^ 1 << b for a in range(8) for b in range(8)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed * 2], "fingerprint long")
    got = {r.node: r.component for r in components(simhash.links(prints, 3, crowd)).collect()}
    want = plain_groups({v: v for v in sorted(signed)}, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3)
    assert {v: got.get(v, v) for v in signed} == want


def test_components_of_paths_cycles_and_stray_rows(spark):
    path = [(i, i + 1) for i in range(100, 300)]
    rows = path + [(1, 2), (2, 1), (3, 3), (None, 4), (7, 9), (9, 8), (8, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 301)} | {1: 1, 2: 1, 7: 7, 8: 7, 9: 7}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    base = " ".join(rng.choices([f"w{i}" for i in range(300)], k=400))
    other = " ".join(rng.choices([f"v{i}" for i in range(300)], k=400))
    rows = [(5, base, 1), (3, base + " end", 2), (9, base, 3), (9, base, 3), (4, other, 4), (6, None, 5), (7, "", 6), (None, other, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 4), (3, 3), (4, 4), (5, 3), (6, 6), (7, 6), (9, 3), (9, 3)]
    assert sorted((r.doc_id or 0, r.fingerprint) for r in simhash.keep_one(docs).collect()) == [(0, 7), (3, 2), (4, 4), (6, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_query_over_stored_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    prints = {k: plain_fingerprint(t) for k, t in sorted(docs.items())}
    want = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_near_duplicates(spark, sf001).collect()}
    assert got == {k: (f"{prints[k]:016x}", want[k]) for k in docs}


def test_texts_that_share_an_id_stay_apart(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choices([f"{k}{i}" for i in range(300)], k=300)) for k in "abc")
    rows = [(5, a, 1), (5, b, 2), (5, a, 3), (6, b + " end", 4), (7, c, 5), (8, c, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(5, a), (5, b), (7, c)])
