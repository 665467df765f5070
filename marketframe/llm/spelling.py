"""Spelling variants: words that differ by one letter, found through Bloom filters.

Every word generates the words one edit away from it, and asks Bloom filters of the
vocabulary which of them may exist. The filters are split by word length and into blocks
of 64 bits, so a question reads one number. Only what the filters let through is shuffled
to an exact join with the vocabulary, which removes the false positives.

Each pair is generated from one side only: the longer word loses a letter, or the word
with the larger letter takes the smaller one. Filters are broadcast in slices of at most
``SLICE_BLOCKS`` blocks, one pass a slice, so their size has a bound however large the
vocabulary grows.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize

LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
#: Words of this length and longer share a filter.
LONG = 64
#: Words for each 64-bit block of a filter, and blocks that are broadcast at once (32 MB).
WORDS_A_BLOCK, SLICE_BLOCKS = 4, 4_000_000
#: Blocks that one task puts together, words whose edits one task makes, and edits that are looked up at once.
PIECE, SHARE, EDITS = 50_000, 20_000, 500_000
#: Distinct words that a task counts before it passes them on, and characters it reads at once.
HELD, PART = 200_000, 1_000_000

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_REST = re.compile("[^A-Za-zÀ-ÿ]")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BASE = 0x9E3779B97F4A7C15
_CODES = np.frombuffer(LETTERS.encode("latin-1"), np.uint8)


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word, n`` of every word with at least ``shortest`` letters and ``fewest`` occurrences.

    Words are the longest runs of A-Z, a-z and the letters from U+00C0 to U+00FF; only A-Z
    become lower case. A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in _parts(value.as_py() or ""):
                    counts.update(_WORD.findall(part))
                    if len(counts) >= HELD:
                        yield _counted(counts, shortest)
                        counts.clear()
        yield _counted(counts, shortest)

    return docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _parts(text: str) -> Iterator[str]:
    """A text in pieces that cut no word."""
    at = 0
    while at < len(text):
        gap = _REST.search(text, at + PART)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def _counted(counts: Counter[str], shortest: int) -> pa.RecordBatch:
    lower: Counter[str] = Counter()
    for word, n in counts.items():
        if len(word) >= shortest:
            lower[word.translate(_LOWER)] += n
    return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], names=["word", "n"])


class Layout:
    """Where the filter of each word length lies in one row of blocks, from the number of words of each length."""

    def __init__(self, words: dict[int, int]):
        self.sizes = np.zeros(LONG + 1, np.int64)
        for length, n in words.items():
            self.sizes[length] = -(-n // WORDS_A_BLOCK)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.blocks = int(self.starts[-1])

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each hashed word of one length."""
        h = hashes ^ (hashes >> np.uint64(32))
        h = h * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        kind = min(length, LONG)
        block = ((h >> np.uint64(32)) * np.uint64(self.sizes[kind]) >> np.uint64(32)).astype(np.int64) + self.starts[kind]
        bits = np.zeros(len(h), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
        return block, bits

    def lengths(self, low: int, high: int) -> list[int]:
        """Word lengths whose filters have blocks from ``low`` to ``high``."""
        return [k for k in range(LONG + 1) if self.sizes[k] and self.starts[k] < high and self.starts[k + 1] > low]


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE, np.uint64)]), dtype=np.uint64)


def _same_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch and their letters as a matrix, for words of one length at a time."""
    words = [w.as_py().encode("latin-1") for w in batch.column(0)]
    sizes = np.array([len(w) for w in words])
    for length in np.unique(sizes):
        rows = np.flatnonzero(sizes == length)
        step = max(1, EDITS // int(length))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            yield part, np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), length)


def bloom_blocks(words: DataFrame, layout: Layout, low: int, high: int) -> np.ndarray:
    """Blocks ``low`` to ``high`` of the vocabulary's filters; tasks put together ``PIECE`` blocks each."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _same_length(batch):
                hashes = (letters.astype(np.uint64) * _powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64)
                block, bits = layout.place(hashes, letters.shape[1])
                own = (block >= low) & (block < high)
                block, bits = block[own] - low, bits[own]
                yield pa.RecordBatch.from_arrays([pa.array(block // PIECE), pa.array(block % PIECE), pa.array(bits.view(np.int64))], names=["piece", "block", "bits"])

    def build(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        piece = np.zeros(PIECE, np.uint64)
        np.bitwise_or.at(piece, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pa.table({"piece": [key[0].as_py()], "bits": [piece.tobytes()]}, schema=pa.schema({"piece": pa.int64(), "bits": pa.binary()}))

    placed = words.select("word").mapInArrow(place, "piece bigint, block bigint, bits bigint")
    out = np.zeros((-(-(high - low) // PIECE), PIECE), np.uint64)
    for row in placed.groupBy("piece").applyInArrow(build, "piece bigint, bits binary").collect():
        out[row.piece] = np.frombuffer(row.bits, np.uint64)
    return out.reshape(-1)[:high - low]


def _edits(letters: np.ndarray, powers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of the edits of equally long words: new length, hash, word, position and new letter (0: deleted)."""
    count, length = letters.shape
    values = letters.astype(np.uint64)
    terms = values * powers[:length]
    total = terms.sum(1, dtype=np.uint64)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    gone = before + (total[:, None] - before - terms) * inverse
    first = np.ones((count, length), bool)  # of equal neighbours, either leaves the same word
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, at = np.nonzero(first)
    yield length - 1, gone[row, at], row, at, np.zeros(len(row), np.uint8)

    smaller = np.searchsorted(_CODES, letters).reshape(-1)
    ends = np.cumsum(smaller)
    low = 0
    while low < len(smaller):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + EDITS, "right")))
        many = smaller[low:high]
        cell = np.repeat(np.arange(low, high), many)
        new = _CODES[np.arange(len(cell)) - np.repeat(np.cumsum(many) - many, many)]
        row, at = np.divmod(cell, length)
        yield length, total[row] + (new.astype(np.uint64) - values[row, at]) * powers[at], row, at, new
        low = high


def candidates(words: DataFrame, layout: Layout, low: int, high: int) -> DataFrame:
    """``word, n, near``: edits of the words that filter blocks ``low`` to ``high`` let through."""
    blocks = words.sparkSession.sparkContext.broadcast(bloom_blocks(words, layout, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = blocks.value
        for batch in batches:
            for rows, letters in _same_length(batch):
                found: list[tuple[int, str]] = []
                for length, hashes, row, at, new in _edits(letters, _powers(letters.shape[1])):
                    if not layout.sizes[min(length, LONG)]:
                        continue
                    block, bits = layout.place(hashes, length)
                    own = (block >= low) & (block < high)
                    hit = np.flatnonzero(own)[(known[block[own] - low] & bits[own]) == bits[own]]
                    for r, i, c in zip(row[hit].tolist(), at[hit].tolist(), new[hit].tolist()):
                        word = letters[r].tobytes()
                        found.append((r, (word[:i] + (bytes([c]) if c else b"") + word[i + 1:]).decode("latin-1")))
                picked = batch.take(pa.array(rows[[r for r, _ in found]], pa.int64()))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array([w for _, w in found], pa.string())], names=["word", "n", "near"])

    reach = sorted({k for found in layout.lengths(low, high) for k in (found, min(found + 1, LONG))})
    return words.where(F.least(F.length("word"), F.lit(LONG)).isin(reach)).mapInArrow(run, "word string, n bigint, near string")


def near_words(words: DataFrame, slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """``word, n, near, near_n``: every pair of words one inserted, deleted or replaced letter apart, once."""
    sizes = words.groupBy(F.least(F.length("word"), F.lit(LONG)).alias("length")).count().collect()
    layout = Layout({r["length"]: r["count"] for r in sizes})
    dealt = words.repartition(1 + sum(r["count"] for r in sizes) // SHARE)
    maybe = [candidates(dealt, layout, low, min(low + slice_blocks, layout.blocks)) for low in range(0, layout.blocks, slice_blocks)]
    if not maybe:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = maybe[0]
    for more in maybe[1:]:
        pairs = pairs.union(more)
    return pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 5, fewest: int = 3, times: int = 2,
                      slice_blocks: int = SLICE_BLOCKS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``docs`` (see ``word_counts``).

    ``form`` is the most frequent word one letter away, the first in code-point order of
    equally frequent ones, if it occurs at least ``times`` as often; ``form_n`` is its count.
    ``root`` follows the forms to the last one, and is the word itself where it has none.
    ``n_near`` counts all words one letter away. Tables without words give no rows.
    """
    words = materialize(word_counts(docs, text, shortest, fewest))
    pairs = near_words(words, slice_blocks)
    both = F.array(F.struct("word", F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")).alias("near")),
                   F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form")).alias("near")))
    best = pairs.select(F.explode(both).alias("p")).groupBy("p.word").agg(F.count("*").alias("n_near"), F.min("p.near").alias("best"))
    much = -F.col("best.rank") >= times * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("best.form")).alias("form"), F.when(much, -F.col("best.rank")).alias("form_n")))
    found = forms.join(roots(forms.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(steps: DataFrame) -> DataFrame:
    """``word, root``: where the links from ``word`` to ``root`` end, each round doubling the steps taken.

    Counts at least double along a link, so chains are short and free of circles.
    """
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
