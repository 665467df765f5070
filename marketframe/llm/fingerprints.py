"""Fingerprints of texts from their most improbable byte windows.

Windows of 64 bytes are ranked by how rare their entropy is in the corpus. A window that
ranks first in many of the spans around it is a feature: texts that share a passage choose
the same features in it, whatever surrounds the passage. Features go into Bloom filters of
2,048 bits, a new one after every 160, and two fingerprints are compared by the bits they
have in common beyond what chance explains (Roussev, "Data Fingerprinting with Similarity
Digests", 2010).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.llm.texts import slices, utf8

#: Bytes of a window, neighbouring windows that compete, and the spans a window must win to be a feature.
WINDOW, SPAN, WINS = 64, 64, 16
#: Entropy from 0 to its maximum is cut into this many classes; the lowest say nothing about a text.
CLASSES, WEAK = 1_000, 100
#: Bits and features of a filter, and bits set for each feature.
BITS, FULL, HASHES = 2_048, 160, 5
#: Windows whose entropy is computed at once, bytes of short texts taken together, and bytes of a long text taken at a time.
PART, TOGETHER, LONG = 100_000, 300_000, 1_000_000

_counts = np.arange(WINDOW + 1)
_sums = np.concatenate([[0.0], _counts[1:] * np.log2(_counts[1:])])
#: What the k-th equal byte of a window adds to its sum of count * log2(count), in whole steps of 2^-16.
_GAIN = np.concatenate([[0], np.rint(np.diff(_sums) * 65_536)]).astype(np.int64)
_TOP = int(_GAIN.sum())


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Entropy class of every window of ``data``, by its first byte."""
    found = [np.empty(0, np.int16)]
    for low in range(0, len(data) - WINDOW + 1, PART):
        part = data[low:low + PART + WINDOW - 1]
        ahead, behind = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8)
        for step in range(1, WINDOW):
            equal = (part[:-step] == part[step:]).view(np.uint8)
            ahead[:-step] += equal
            behind[step:] += equal
        sums = np.empty(len(part) - WINDOW + 1, np.int64)
        sums[0] = sum(_GAIN[:c + 1].sum() for c in np.bincount(part[:WINDOW]))
        # sliding on by a byte takes away the gain of the first and adds that of the new one
        sums[1:] = _GAIN[behind[WINDOW:] + 1] - _GAIN[ahead[:len(sums) - 1] + 1]
        found.append(((_TOP - np.cumsum(sums)) * CLASSES // _TOP).astype(np.int16))
    return np.concatenate(found)


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy class: the fewer windows of all texts have it, the lower. Weak classes come last.

    Keep the ranks to compare fingerprints that are made at different times.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            at, data = utf8(batch.column(0))
            for low, high in slices(at):
                begin, end = int(at[low]), int(at[high])
                classes = entropy_classes(data[begin:end])
                inside = np.repeat(at[low + 1:high + 1], np.diff(at[low:high + 1]))[:len(classes)] - np.arange(begin, begin + len(classes)) >= WINDOW
                totals += np.bincount(classes[inside], minlength=CLASSES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES + 1)), pa.array(totals)], names=["class", "n"])

    counts = np.zeros(CLASSES + 1, np.int64)
    for row in docs.select(text).mapInArrow(run, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[row["class"]] = row.n
    order = np.lexsort((np.arange(CLASSES + 1), counts, np.arange(CLASSES + 1) < WEAK))
    ranks = np.empty(CLASSES + 1, np.int64)
    ranks[order] = np.arange(CLASSES + 1)
    return ranks


def _features(data: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """First bytes of the features of all texts; ``at`` are the texts' offsets, none shorter than a window."""
    order = (ranks[entropy_classes(data)] << 40) + np.arange(len(data) - WINDOW + 1)
    tails = at[1:, None] - np.arange(1, WINDOW + SPAN - 1)
    across = tails[:, :WINDOW - 1]  # windows that reach into the next text
    order[across[across < len(order)]] = np.iinfo(np.int64).max
    best = order.copy()
    for step in (1, 2, 4, 8, 16, 32):
        np.minimum(best[:-step], best[step:], out=best[:-step])
    tails = np.maximum(tails, at[:-1, None])
    best[tails[tails < len(best)]] = -1  # spans that reach into the next text
    edges = np.append(np.flatnonzero(np.diff(best, prepend=-2)), len(best))
    won = best[edges[:-1]][(np.diff(edges) >= WINS) & (best[edges[:-1]] >= 0)] & ((1 << 40) - 1)
    without = np.ones(len(at) - 1, bool)
    without[np.searchsorted(at, won, "right") - 1] = False
    firsts = [order[a:b - WINDOW + 1].min() & ((1 << 40) - 1) for a, b in zip(at[:-1][without], at[1:][without])]
    return np.sort(np.concatenate([won, np.array(firsts, np.int64)]))


def _hashed_features(data: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of the features of all texts."""
    where = _features(data, at, ranks)
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[where].view("<u8")
    h = np.full(len(where), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(words.shape[1]):
        h = (h ^ words[:, k]) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return where, h


def _filters(owner: np.ndarray, h: np.ndarray, count: int) -> list[bytes]:
    """Filters of ``count`` texts from the hashes of their features, in order. A feature counts once a text."""
    order = np.lexsort((np.arange(len(h)), h, owner))
    again = np.zeros(len(order), bool)
    again[1:] = (h[order][1:] == h[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    once = np.sort(order[~again])
    h, owner = h[once], owner[once]
    firsts = np.searchsorted(owner, np.arange(count + 1))
    begins = np.cumsum(np.concatenate([[0], -(-np.diff(firsts) // FULL)]))
    place = begins[owner] + (np.arange(len(owner)) - firsts[owner]) // FULL
    filters = np.zeros((begins[-1], BITS // 8), np.uint8)
    for k in range(HASHES):
        bit = (h >> np.uint64(11 * k) & np.uint64(BITS - 1)).astype(np.int64)
        np.bitwise_or.at(filters, (place, bit >> 3), np.uint8(1) << (bit & 7).astype(np.uint8))
    return [filters[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """Filters of each text, one behind the other. An empty text has none; a short one is a single feature."""
    out = [b""] * len(texts)
    rows: list[int] = []
    held = 0
    for i, text in enumerate([*texts, b""]):
        if rows and (held >= TOGETHER or i == len(texts)):
            padded = [texts[r].ljust(WINDOW, b"\0") for r in rows]
            at = np.cumsum([0, *map(len, padded)])
            where, h = _hashed_features(np.frombuffer(b"".join(padded), np.uint8), at, ranks)
            for r, digest in zip(rows, _filters(np.searchsorted(at, where, "right") - 1, h, len(rows))):
                out[r] = digest
            rows, held = [], 0
        if len(text) > LONG:
            h = _long(np.frombuffer(text, np.uint8), ranks)
            out[i] = _filters(np.zeros(len(h), np.int64), h, 1)[0]
        elif text:
            rows.append(i)
            held += len(text)
    return out


def _long(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashed features of one long text, piece by piece; pieces overlap by all that decides about a window."""
    found = []
    for low in range(0, len(data) - WINDOW + 1, LONG):
        begin = max(0, low - SPAN)
        part = data[begin:low + LONG + WINDOW + SPAN]
        where, h = _hashed_features(part, np.array([0, len(part)]), ranks)
        found.append(h[(where >= low - begin) & (where < low - begin + LONG)])
    return np.concatenate(found)


def likeness(a: bytes, b: bytes) -> float:
    """Share of the features of the smaller fingerprint that the other one has, from 0 to 1.

    Each filter of the smaller one takes its best match. Common bits count beyond their
    expected number; a match within four standard deviations of it counts as chance.
    Equal fingerprints, empty ones included, give 1.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    small, large = (np.frombuffer(x, np.uint64).reshape(-1, BITS // 64) for x in sorted((a, b), key=lambda x: (len(x), x)))
    set_small, set_large = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (small, large))
    total = 0.0
    for own, n in zip(small, set_small):
        common = np.bitwise_count(own & large).sum(1, dtype=np.int64)
        chance = n * set_large / BITS
        least = np.minimum(n, set_large)
        real = common > chance + 4 * np.sqrt(chance * (1 - set_large / BITS))
        total += n * float(np.max(np.where(real | (common == least), (common - chance) / np.maximum(least - chance, 1e-9), 0.0)))
    return min(1.0, max(0.0, total / float(set_small.sum())))


def encoded(digest: bytes) -> str:
    """A fingerprint as text."""
    return base64.b64encode(digest).decode()


def fingerprints(docs: DataFrame, ranks: np.ndarray, text: str = "text", versions: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint`` of every document, and how much other versions of its text resemble it.

    ``versions`` names further text columns; each adds ``<name>_fingerprint`` and
    ``near_<name>``, its likeness to the text. Equal texts have equal fingerprints, null and
    empty texts an empty one. Each row is answered on its own.
    """
    fields = [f"{v}_fingerprint string, near_{v} double" for v in versions]
    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", "fingerprint string", *fields])
    struct = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(struct)
        for batch in batches:
            sizes = sum(np.diff(utf8(c)[0]) for c in batch.columns[1:])
            for low, high in slices(np.concatenate([[0], np.cumsum(sizes)])):
                part = batch.slice(low, high - low)
                own, *others = [digests([(t.as_py() or "").encode() for t in c], ranks) for c in part.columns[1:]]
                columns = [part.column(0), pa.array(map(encoded, own), pa.string())]
                for other in others:
                    columns += [pa.array(map(encoded, other), pa.string()), pa.array(map(likeness, own, other), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, schema=out)

    return docs.select("doc_id", text, *versions).mapInArrow(run, schema)
