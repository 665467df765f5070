import math
import random
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import fingerprints as fp


def prose(seed, words):
    """Made-up prose."""
    rng = random.Random(seed)
    parts = ["the", "ing", "er", "an", "re", "on", "at", "en", "nd", "ti", "es", "or", "te", "of", "ed", "is", "it", "al", "ar", "st"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def plain_class(window):
    counts = Counter(window)
    return (fp._TOP - sum(int(fp._GAIN[:c + 1].sum()) for c in counts.values())) * fp.CLASSES // fp._TOP


def plain_features(data, ranks):
    """Start of every feature, by looking at each span on its own."""
    keys = [(ranks[plain_class(data[i:i + 64])], i) for i in range(len(data) - 63)]
    wins = Counter(min(keys[s:s + 64])[1] for s in range(max(1, len(keys) - 63)))
    return sorted(i for i, n in wins.items() if n >= fp.WINS) or [min(keys)[1]]


@pytest.fixture(scope="module")
def texts():
    return [prose(i, 20 * i) for i in range(1, 30)] + ["", None, "a", "a" * 500, "naïve \U0001f600 " * 40, prose(1, 20), "x" * 63, "y" * 64]


@pytest.fixture(scope="module")
def ranks(spark, texts):
    return fp.entropy_ranks(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))


def test_entropy(monkeypatch):
    monkeypatch.setattr(fp, "PART", 100)
    data = prose(5, 200).encode()
    found = fp.entropy_classes(np.frombuffer(data, np.uint8))
    assert found.tolist() == [plain_class(data[i:i + 64]) for i in range(len(data) - 63)]
    entropy = -sum(c / 64 * math.log2(c / 64) for c in Counter(data[:64]).values())
    assert abs(found[0] - 1000 * entropy / 6) < 1.01


def test_ranks_follow_rarity_over_all_texts(texts, ranks):
    counts = Counter(plain_class(d[i:i + 64]) for t in texts for d in [(t or "").encode()] for i in range(len(d) - 63))
    order = np.argsort(ranks)
    assert [counts[c] for c in order[:fp.CLASSES + 1 - fp.WEAK]] == sorted(counts[c] for c in range(fp.WEAK, fp.CLASSES + 1))
    assert set(order[-fp.WEAK:]) == set(range(fp.WEAK))


def test_features_win_their_spans(texts, ranks):
    for text in texts:
        data = (text or "").encode()
        if len(data) >= 64:
            got = fp._features(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ranks)
            assert got.tolist() == plain_features(data, ranks)


def test_company_and_length_do_not_matter(texts, ranks, monkeypatch):
    data = [(t or "").encode() for t in texts]
    together = fp.digests(data, ranks)
    assert together == [fp.digests([d], ranks)[0] for d in data]
    monkeypatch.setattr(fp, "LONG", 700)
    assert [fp.digests([d], ranks)[0] for d in data[:29]] == together[:29]


def test_likeness(ranks):
    whole, other = prose(101, 3_000).encode(), prose(102, 3_000).encode()
    half = whole[:len(whole) // 2]
    a, b, mixed, part = fp.digests([whole, other, half + other[:len(half)], half], ranks)
    assert len(a) > 512
    assert fp.likeness(a, a) == 1 and fp.likeness(b"", b"") == 1 and fp.likeness(a, b"") == 0
    assert fp.likeness(a, b) < 0.05
    assert 0.35 < fp.likeness(a, mixed) < 0.65
    assert fp.likeness(part, a) > 0.8
    assert fp.likeness(a, mixed) == fp.likeness(mixed, a)


def test_table(spark, texts, ranks):
    rows = [(None if i == 3 else i // 2, t, "extra", texts[i - 1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, other string")
    got = fp.fingerprints(docs, ranks, versions=("other",)).collect()
    assert len(got) == len(texts)
    want = [fp.encoded(d) for d in fp.digests([(t or "").encode() for t in texts], ranks)]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint) for r in got) == sorted((-1 if i == 3 else i // 2, w) for i, w in enumerate(want))
    assert all(0 <= r.near_other <= 1 for r in got)
    assert fp.fingerprints(docs.limit(0), ranks).count() == 0 and len(fp.entropy_ranks(docs.limit(0))) == fp.CLASSES + 1
