"""Text quality by logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Words and runs of punctuation are hashed, alone and in pairs, into a fixed number of
weights. A text's features are the shares of its n-grams, so its score is one sparse dot
product. Training follows the regularised leader coordinate by coordinate (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", 2013), which keeps most weights at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.llm.texts import WordReader, slices, utf8, window_hashes
from marketframe.session import materialize

#: Weights of a model, as a power of two.
BITS = 18
#: Labelled texts that a model learns from at most, and those that each of several tasks learns from.
SAMPLE, SHARE = 24_000, 4_000
#: Value of an n-gram that is all a text consists of.
SCALE = 8

_BYTES = np.arange(256)
_ALNUM = (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_KINDS = np.where(_ALNUM, 1, np.where(_BYTES > 32, 2, 0)).astype(np.uint8)


class Features:
    """Hashed n-grams of many texts at once."""

    def __init__(self, bits: int = BITS):
        self.reader, self.shift = WordReader(_KINDS, _BYTES), np.uint64(64 - bits)

    def read(self, at: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For single words and for pairs: the weight index of each, and where each text's begin."""
        _, _, hashes, first = self.reader.words(at, data)
        for n in (1, 2):
            grams = window_hashes(hashes, n) * np.uint64(0x9FB21C651E98DF25 + 2 * n)
            if n == 2:  # any word that comes again at once, or behind one other, is the same feature
                grams[hashes[:-1] == hashes[1:]] = 0
                again = hashes[:-2] == hashes[2:]
                ends = first[1:]
                again[ends[(ends >= 2) & (ends - 2 < len(again))] - 2] = False  # the word behind is in the next text
                grams[:-1][again] = 0
            last = np.maximum(first[:-1], first[1:] - (n - 1))  # a pair must not reach into the next text
            inside = np.zeros(len(grams) + 1, np.int64)
            np.add.at(inside, np.minimum(first[:-1], len(grams)), 1)
            np.add.at(inside, np.minimum(last, len(grams)), -1)
            kept = np.cumsum(inside)[:-1] > 0
            yield (grams[kept] >> self.shift).astype(np.int64), np.concatenate([[0], np.cumsum(last - first[:-1])])


class Follower:
    """FTRL-Proximal state of a logistic regression; the last weight is the bias."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        """One step on a text with the distinct weight indices ``at`` and their values ``x``."""
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def _examples(features: Features, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Label, distinct weight indices and their values, for each row ``label, text`` of a batch."""
    at, data = utf8(batch.column(1))
    labels = batch.column(0).to_pylist()
    for low, high in slices(at):
        parts = list(features.read(at[low:high + 1] - at[low], data[at[low]:at[high]]))
        for t in range(high - low):
            grams = [np.unique(index[first[t]:first[t + 1]], return_counts=True) for index, first in parts]
            seen, place = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True)
            shares = np.concatenate([SCALE * n / max(1, n.sum()) for _, n in grams])
            yield labels[low + t], seen, np.bincount(place, shares, len(seen))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE, epochs: int = 4, bits: int = BITS) -> np.ndarray:
    """Weights learnt from labelled documents; the last one is the bias.

    Learns from at most ``sample`` labelled rows, those with the smallest hashed ids; the
    bound keeps training as long on any corpus. They are dealt to tasks of about ``SHARE``,
    each follows its leader for ``epochs`` passes, and the weights are averaged. Rows without an
    id or a label are passed over. Without any labelled text all weights are zero.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    known = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` short rows
                        .select("label", "text", F.xxhash64("doc_id", "text").alias("place")))
    shards = max(1, known.count() // SHARE)
    size = 1 << bits

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(bits)
        rows = [e for batch in batches for e in _examples(features, batch)]
        if not rows:
            return
        state = Follower(size)
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                y, at, x = rows[i]
                state.learn(np.append(at, size), np.append(x, 1.0), y)
        yield pa.RecordBatch.from_arrays([pa.array([len(rows)], pa.int64()), pa.array([state.weights().astype("<f4").tobytes()])], names=["n", "w"])

    dealt = known.repartition(shards, F.pmod("place", F.lit(shards))).sortWithinPartitions("place").select("label", "text")
    learnt = dealt.mapInArrow(learn, "n bigint, w binary").collect()  # one row a shard
    total = sum(r.n for r in learnt)
    return sum((np.frombuffer(r.w, "<f4") * (r.n / total) for r in learnt), np.zeros(size + 1, np.float32)).astype(np.float32)


def _scores(weights: np.ndarray, place: int):
    """A function from a batch to the scores of its texts."""
    features = Features((len(weights) - 1).bit_length() - 1)

    def score(batch: pa.RecordBatch) -> np.ndarray:
        at, data = utf8(batch.column(place))
        out = np.full(batch.num_rows, float(weights[-1]))
        for low, high in slices(at):
            for grams, first in features.read(at[low:high + 1] - at[low], data[at[low]:at[high]]):
                sums = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
                out[low:high] += SCALE * (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    return score


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every document, from 0 to 1. Null and empty texts have the score of the bias alone."""
    shape = docs.select("doc_id").schema.add("score", "double")
    out = to_arrow_schema(shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scores(weights, 1)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch))], schema=out)

    return docs.select("doc_id", "text").mapInArrow(run, shape)


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.7) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns.

    Null and empty texts have the score of the bias. A model that has learnt nothing rejects nothing.
    """
    if not weights.any():
        return docs
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scores(weights, place)
        for batch in batches:
            yield batch.filter(pa.array(score(batch) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def stored_model(spark: SparkSession, tables: str) -> np.ndarray:
    """A quality model learnt from the stored labels, without the held-out documents."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return train(spark.read.parquet(f"{tables}/documents.parquet"), labels.where(~held_out()))


def document_quality(spark: SparkSession, tables: str, least: float = 0.7) -> DataFrame:
    """Quality score of every document, whether it passes, and whether it was held out from training."""
    scores = quality_scores(spark.read.parquet(f"{tables}/documents.parquet"), stored_model(spark, tables))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
