"""Helpers for Arrow functions over text columns.

Texts reach Python as Arrow batches. The helpers here read them without building one
Python object per word: as raw UTF-8 with offsets, as hashed words, or one text at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Output rows are sent back once they hold about this many bytes, so a batch stays small.
FLUSH_BYTES = 8_000_000
#: Words are hashed over slices of about this many bytes; the working memory is some 30 times that.
SLICE_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def map_rows(df: DataFrame, fn: Callable[..., tuple], schema: str, setup: Callable[[], object] | None = None) -> DataFrame:
    """One output row per input row: ``fn(state, *row)`` over the columns of ``df``.

    ``setup`` makes the state once per task (a loaded model, a cache). Output is sent back
    in pieces of about ``FLUSH_BYTES``, whatever the batch size and the length of the texts.
    """
    struct = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema = to_arrow_schema(struct)
        state = setup() if setup else None
        rows, held = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                row = fn(state, *(v.as_py() for v in values))
                rows.append(row)
                held += sum(len(v) if isinstance(v, (str, bytes, list)) else 8 for v in row)
                if held >= FLUSH_BYTES:
                    yield _batch(rows, out_schema)
                    rows, held = [], 0
        if rows:
            yield _batch(rows, out_schema)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text and one array of all bytes; nulls are empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return at - at[0], raw[at[0]:at[-1]]


class WordReader:
    """Hashed words of many texts at once.

    ``kinds`` gives each byte its kind (0 separates words; a word is a longest run of one
    kind) and ``folded`` the byte that stands for it, such as its lower case.
    """

    def __init__(self, kinds: np.ndarray, folded: np.ndarray):
        self.kinds, self.folded = kinds, folded.astype(np.uint8)
        self._grow(SLICE_BYTES)

    def _grow(self, n: int) -> None:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
        self.inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, inverse)]), dtype=np.uint64)

    def words(self, at: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word, and the index of each text's first word (one more at the end)."""
        kind = self.kinds[data]
        begins = np.ones(len(data), bool)
        np.not_equal(kind[1:], kind[:-1], out=begins[1:])
        begins[at[:-1][at[:-1] < len(data)]] = True
        edges = np.append(np.flatnonzero(begins), len(data))
        real = kind[edges[:-1]] != 0
        starts, ends = edges[:-1][real], edges[1:][real]
        hashes = np.empty(len(starts), np.uint64)
        low = 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES, "right")))
            first, last = int(starts[low]), int(ends[high - 1])
            if last - first >= len(self.powers):
                self._grow(last - first)
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum((self.folded[data[first:last]].astype(np.uint64) + np.uint64(1)) * self.powers[:last - first], out=sums[1:])
            s, e = starts[low:high] - first, ends[low:high] - first
            hashes[low:high] = (sums[e] - sums[s]) * self.inverses[s]
            low = high
        return starts, ends, hashes, np.searchsorted(starts, at)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words, by its first word; empty if there are fewer."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total, factor = np.zeros(len(hashes) - n + 1, np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(n):
            total += hashes[k:len(hashes) - n + 1 + k] * factor
            factor = factor * _WINDOW_BASE
    return total ^ (total >> np.uint64(31))


def slices(at: np.ndarray, most: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``most`` bytes together, at least one text each."""
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, "right")) - 1)
        yield low, high
        low = high
