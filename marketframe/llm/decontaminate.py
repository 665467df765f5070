"""Benchmark decontamination: find test passages in training texts and take them out.

Benchmark texts are cut into windows of neighbouring words after lower-casing. The
windows go to every task as a hash set. A task hashes all word windows of its texts at
once, looks them up, compares the words of each hit, and marks every word of a true one.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.llm.texts import WordReader, map_rows, slices, utf8, window_hashes
from marketframe.session import materialize

#: Bytes of benchmark texts whose windows are sent to the tasks at once; more go in further passes.
BLOCK_BYTES = 16_000_000

_BYTES = np.arange(256)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_KINDS = ((_FOLDED >= 97) & (_FOLDED <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128)).astype(np.uint8)
_FOLD = bytes(int(f) if k else 32 for f, k in zip(_FOLDED, _KINDS))


class Windows:
    """The windows of benchmark texts, by length, with the items that hold them.

    Kept as arrays sorted by hash, some 25 bytes a window, so that a block fits every task.
    """

    def __init__(self, items: list[tuple[object, str]], size: int):
        self.ids = sorted({str(i) for i, _ in items})
        number = {i: n for n, i in enumerate(self.ids)}
        own = np.array([number[str(i)] for i, _ in items], np.int32)
        texts = [b" ".join(t.encode().translate(_FOLD).split()) for _, t in items]
        self.text = b"".join(texts)
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        starts, ends, hashes, first = WordReader(_KINDS, _FOLDED).words(at, np.frombuffer(self.text, np.uint8))
        lengths = np.minimum(np.diff(first), size)
        self.known, self.maybe = {}, {}
        for n in np.unique(lengths[lengths > 0]).tolist():
            hashed = window_hashes(hashes, n)
            places = np.arange(len(hashed))
            item = np.searchsorted(first, places, "right") - 1
            order = np.flatnonzero((lengths[item] == n) & (places + n <= first[item + 1]))
            order = order[np.argsort(hashed[order], kind="stable")]
            self.known[n] = hashed[order], starts[order], (ends[order + n - 1] - starts[order]).astype(np.int32), own[item[order]]
            self.maybe[n] = np.zeros(1 << 20, bool)
            self.maybe[n][(hashed[order] >> np.uint64(44)).astype(np.int64)] = True

    def scan(self, reader: WordReader, at: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, set[int], np.ndarray, np.ndarray]]:
        """Of each text: its words, which of them are hit, the items found, and where its words start and end."""
        starts, ends, hashes, first = reader.words(at, data)
        hit, found = np.zeros(len(starts) + 1, np.int64), defaultdict(set)
        for n, (known, begins, sizes, items) in self.known.items():
            windows = window_hashes(hashes, n)
            near = np.flatnonzero(self.maybe[n][(windows >> np.uint64(44)).astype(np.int64)])
            text = np.searchsorted(first, near, "right") - 1
            low, high = (np.searchsorted(known, windows[near], side) for side in ("left", "right"))
            real = (low < high) & (near + n <= first[text + 1])
            for i, t, a, b in zip(*(x[real].tolist() for x in (near, text, low, high))):
                words = b" ".join(data[starts[i]:ends[i + n - 1]].tobytes().translate(_FOLD).split())
                same = {item for at, size, item in zip(*(x[a:b].tolist() for x in (begins, sizes, items))) if self.text[at:at + size] == words}
                if same:
                    found[t] |= same
                    hit[i] += 1
                    hit[i + n] -= 1
        hit = np.cumsum(hit)[:-1] > 0
        for t in range(len(at) - 1):
            own = slice(int(first[t]), int(first[t + 1]))
            yield own.stop - own.start, hit[own], found.get(t, set()), starts[own] - at[t], ends[own] - at[t]


def _blocks(benchmark: DataFrame, size: int, block_bytes: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about ``block_bytes`` of text; one block if it is small."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(total // block_bytes) + 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block) if count > 1 else items
        yield Windows([(r.item, r.text) for r in part.toLocalIterator()], size)


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items, spans``.

    ``n_hit`` counts words inside any occurrence of a benchmark window of ``size`` words
    (a shorter item is one window), ``items`` names the items found, in text order of their
    ids, and ``spans`` gives the hit stretches as word positions, end exclusive. Texts
    without words and null texts have no hits; benchmark rows without an id or a text are
    no items, and repeated ones count once. Each row is answered on its own, also where rows
    share an id or have none. A benchmark beyond ``block_bytes`` is looked for in several
    passes over a stored copy of the texts, whose results are merged by row.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"
    blocks = _blocks(benchmark, size, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.select("doc_id", "text").mapInArrow(_report(first, docs.select("doc_id").schema), schema)
    rows = materialize(docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text"))
    keyed = schema.replace(f"doc_id {key}", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}")
    merged = None
    for windows in itertools.chain([first, second], blocks):  # stored, so that one block at a time is held
        part = materialize(rows.mapInArrow(_report(windows, rows.select("doc_id").schema), keyed))
        merged = part if merged is None else merged.unionByName(part)
    words = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.end - 1)))))
    # a run of covered words starts and stops where its neighbour in the sorted positions is not the next word
    starts = F.filter("at", lambda x, i: (i == 0) | (F.get("at", i - 1) != x - 1))
    stops = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != x + 1))
    return (merged.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"), F.flatten(F.collect_list("spans")).alias("spans"))
            .withColumn("at", words)
            .select("doc_id.doc_id", "n_words", F.size("at").cast("long").alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
                    F.arrays_zip(starts.alias("start"), F.transform(stops, lambda x: x + 1).alias("end")).cast("array<struct<start:bigint,end:bigint>>").alias("spans")))


def _report(windows: Windows, key) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    key_type = to_arrow_schema(key).field(0).type
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(_KINDS, _FOLDED)
        for batch in batches:
            at, data = utf8(batch.column(1))
            rows = []
            for low, high in slices(at):
                for n, hit, items, _, _ in windows.scan(reader, at[low:high + 1] - at[low], data[at[low]:at[high]]):
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist() if items else []
                    rows.append((n, int(hit.sum()), [windows.ids[i] for i in sorted(items)], [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]))
            n, hit, items, spans = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(key_type), pa.array(n, pa.int64()), pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(span))],
                names=["doc_id", "n_words", "n_hit", "items", "spans"])

    return run


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` cuts the hit words
    out of its text, with what stands between them, and keeps the rest. Documents without
    a hit stay as they are, null texts too.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    place = docs.columns.index("text")
    blocks = _blocks(benchmark, size, block_bytes)
    first, second = next(blocks), next(blocks, None)
    if second and remove == "spans":  # passages of different blocks may overlap, so all are found before any is cut
        rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "text", F.struct(*docs.columns).alias("all")))
        found = contamination(rows.select(F.col("row").alias("doc_id"), "text"), benchmark, size, block_bytes).where("n_hit > 0")
        cut = rows.join(found, rows.row == found.doc_id).select("all", "text", "spans")
        cut = map_rows(cut, lambda reader, row, text, spans: (row, _without(reader, text.encode(), spans)), f"all {rows.schema['all'].dataType.simpleString()}, text string",
                       lambda: WordReader(_KINDS, _FOLDED))
        return rows.join(found, rows.row == found.doc_id, "left_anti").select("all.*").union(cut.select(*[F.col("text" if c == "text" else f"all.{c}") for c in docs.columns]))
    docs = docs.mapInArrow(_removal(first, place, remove), docs.schema)
    for windows in itertools.chain([second] if second else [], blocks):
        docs = materialize(docs)  # so that a task holds one block at a time
        docs = docs.mapInArrow(_removal(windows, place, remove), docs.schema)
    return docs


def _without(reader: WordReader, text: bytes, spans: list[dict[str, int]]) -> str:
    """A text without the given stretches of words."""
    starts, ends, _, _ = reader.words(np.array([0, len(text)]), np.frombuffer(text, np.uint8))
    done, rest = 0, []
    for span in spans:
        rest.append(text[done:starts[span["start"]]])
        done = int(ends[span["end"] - 1])
    return b"".join([*rest, text[done:]]).decode()


def _removal(windows: Windows, place: int, remove: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(_KINDS, _FOLDED)
        for batch in batches:
            at, data = utf8(batch.column(place))
            keep, cut = np.ones(batch.num_rows, bool), {}
            for low, high in slices(at):
                for t, (_, hit, items, starts, ends) in enumerate(windows.scan(reader, at[low:high + 1] - at[low], data[at[low]:at[high]]), low):
                    if items and remove == "documents":
                        keep[t] = False
                    elif items:
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                        whole, done, rest = data[at[t]:at[t + 1]].tobytes(), 0, []
                        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                            rest.append(whole[done:starts[a]])
                            done = int(ends[b - 1])
                        cut[t] = b"".join([*rest, whole[done:]]).decode()
            if cut:
                column = batch.column(place)
                texts = pa.array([cut[i] if i in cut else v.as_py() for i, v in enumerate(column)], column.type)
                batch = batch.set_column(place, batch.schema.field(place), texts)
            yield batch if keep.all() else batch.filter(pa.array(keep))

    return run


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark, with a digest of the items found."""
    report = contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
