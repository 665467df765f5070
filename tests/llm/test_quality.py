import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marketframe.llm import quality as Q


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose of random words, and junk: shouting, symbols, repeated words."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "té", "ru", "sen"], k=rng.randint(1, 4)))
    junk = [lambda w: w.upper() + "!!", lambda w: w + "$$$", lambda w: (w + " ") * 20]
    rows, labels = [], []
    for i in range(900):
        bad = i % 5 == 0
        make = rng.choice(junk) if bad else (lambda w: w)
        rows.append((i, " ".join(make(word()) for _ in range(rng.randint(5, 60))) + ".", "s"))
        labels.append((i, 0 if bad else 1))
    return (spark.createDataFrame(rows + [(1000, None, "s"), (1001, "", "s"), (None, "lo mi", "s")], "doc_id long, text string, score string"),
            spark.createDataFrame(labels + [(None, 1), (3, None), (5000, 0)], "doc_id long, quality int"))


def test_scores_tell_prose_from_junk(corpus):
    docs, labels = corpus
    known = labels.where(~Q.held_out())
    weights = Q.train(docs, known)
    assert np.array_equal(weights, Q.train(docs, known))
    scores = {r.doc_id: r.score for r in Q.quality_scores(docs, weights).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    unseen = [i for i in range(900) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(scores[i] >= 0.7) == (i % 5 != 0) for i in unseen]) > 0.95
    kept = Q.keep_good(docs, weights)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}


def test_scores_are_plain_dot_products():
    texts = ["a b a b, c", "", "x", "a a a !!", "long " * 9000, "z y"]
    import pyarrow as pa

    weights = np.random.default_rng(1).normal(size=(1 << Q.BITS) + 1).astype("f4")
    got = Q._scores(weights, 0)(pa.record_batch([pa.array(texts)], names=["t"]))
    for text, score in zip(texts, got):
        _, at, x = next(Q._examples(Q.Features(), pa.record_batch([pa.array([1]), pa.array([text])], names=["l", "t"])))
        assert score == pytest.approx(1 / (1 + np.exp(-np.clip(weights[at] @ x + weights[-1], -30, 30))), abs=1e-6)


def test_empty_tables(corpus):
    docs, labels = corpus
    weights = Q.train(docs.limit(0), labels)
    assert not weights.any() and Q.quality_scores(docs.limit(0), weights).count() == 0
    assert {r.score for r in Q.quality_scores(docs, weights).collect()} == {0.5}


def test_query_over_stored_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = Q.document_quality(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in rows)
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]) > 0.9


def plain_features(text, bits=Q.BITS):
    """Shares of single words and neighbouring pairs, counted one by one, by a name for each."""
    words = re.findall(r"[A-Za-z0-9\u0080-\U0010ffff]+|[^\sA-Za-z0-9\u0080-\U0010ffff\x00-\x20]+", text)
    pairs = ["again" if a == b or words[i + 2:i + 3] == [a] else f"{a} {b}" for i, (a, b) in enumerate(zip(words, words[1:]))]
    return sorted(Q.SCALE * n / len(grams) for grams in (words, pairs) for n in Counter(grams).values())


def test_neighbouring_texts_do_not_matter():
    import pyarrow as pa

    texts = ["we saw foo bar", "foo bar we", "", "bar", "bar bar baz", "one, two, three", "x y x", "y", "naïve té té !!"]
    read = lambda some: [(at.tolist(), x.tolist()) for _, at, x in Q._examples(Q.Features(), pa.record_batch([pa.array([1] * len(some)), pa.array(some)], names=["l", "t"]))]
    together = read(texts)
    assert together == [read([t])[0] for t in texts]
    for text, (_, x) in zip(texts, together):
        assert sorted(x) == pytest.approx(plain_features(text)), text
