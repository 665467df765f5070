import random
import re
from collections import Counter, defaultdict

import pytest

from marketframe.llm import spelling


def neighbours(words):
    """All words one inserted, deleted or replaced letter away from each word."""
    gaps = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            gaps[w[:i], w[i + 1:]].add(w)
    return {w: {v for i in range(len(w)) for v in gaps[w[:i], w[i + 1:]] | {w[:i] + w[i + 1:]} & words}
            | {v for i in range(len(w) + 1) for v in gaps.get((w[:i], w[i:]), ()) if len(v) == len(w) + 1} for w in words}


def plain_variants(texts, shortest=5, fewest=3, times=2):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    out, close = {}, neighbours(set(counts))
    for w, n in counts.items():
        around = sorted((-counts[v], v) for v in close[w] - {w})
        form = around[0][1] if around and -around[0][0] >= times * n else None
        out[w] = [form, w, n, len(around), counts[form] if form else None]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up words with misspellings, accents, upper case, one very long word and empty texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aabcdeéÀÿ") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words += [w[:i] + rng.choice("abzé") + w[i + rng.randint(0, 1):] for w in words for i in (1, 3)]
    out = [" ".join(rng.choices(words, range(1, len(words) + 1), k=400)).replace("a", rng.choice("aA")) for _ in range(30)]
    long = "xy" * 40
    return out + [f"{long} {long[:-1]}, {long}1{long[1:]}", f"{long} {long[:-1]};{long[1:]}.{long[1:]}-{long}-{long[:-1]}", "planet " * 16 + "planes " * 7 + "plaes " * 3, "", None, "aaaaÀ A", "Ā中"]


@pytest.mark.parametrize("blocks", [spelling.SLICE_BLOCKS, 7])
def test_equals_comparing_all_words(spark, texts, blocks):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs, slice_blocks=blocks).collect()}
    want = plain_variants(texts)
    assert got == want
    assert sum(v[0] is not None for v in want.values()) > 20 and any(v[1] not in (w, v[0]) for w, v in want.items())


def test_texts_are_cut_between_words(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 10)
    assert [w for p in spelling._parts(texts[0]) for w in re.findall(r"\w+", p)] == re.findall(r"\w+", texts[0])


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
