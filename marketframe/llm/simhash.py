"""SimHash near-duplicate detection with covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles. Fingerprints that differ in at most ``radius`` bits are linked. Ordinary
bit sampling misses some such pairs; here the bit masks are structured so that none is
missed (Pagh, "CoveringLSH", 2016). Give every bit a non-zero vector of radius + 1 zeros
and ones, and let each non-zero vector v mask the bits whose vector has an odd product
with it. At most ``radius`` differing bits leave some v that is orthogonal to all of
them, so the two fingerprints are equal under that mask and meet in its table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import components
from marketframe.llm.texts import map_rows
from marketframe.session import materialize

#: Fingerprints that are compared with each other in one bucket; fuller buckets are masked again.
CROWD = 4_096
#: Bytes of a text whose shingles are hashed at once.
PART = 4_000_000


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed integer.

    Words stand between ASCII white space; A-Z count as lower case. A text of fewer words
    than a shingle is one shingle, one without words has fingerprint 0.
    """
    data, ones, total, carry = (text or "").encode(), np.zeros(64, np.int64), 0, []
    parts = [data] if len(data) <= PART else _parts(data)
    for part in parts:
        words = carry + part.lower().split()
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        if len(words) >= shingle:
            starts = [0, *(ends[:len(words) - shingle] + 1).tolist()]
            hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in zip(starts, ends[shingle - 1:].tolist())], "<u8")
            for at in range(0, len(hashes), 65_536):
                ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
        carry = words[max(0, len(words) - shingle + 1):]
    if not total and carry:
        return int(np.array(xxhash.xxh64_intdigest(b" ".join(carry), seed), np.uint64).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _parts(data: bytes) -> Iterator[bytes]:
    """A long text in order, cut at white space."""
    at = 0
    while at < len(data):
        end = at + PART
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield data[at:end]
        at = end


def masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bits: any ``radius`` of the bits are all left out by at least one mask."""
    vectors = range(1, 1 << (radius + 1))
    given = {b: vectors[i % len(vectors)] for i, b in enumerate(bits)}
    return [sum(1 << b for b, own in given.items() if (own & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _stars(radius: int):
    """Links of each bucket's fingerprints: everyone within reach of another is tied to one of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(sizes)
            pairs = ends[sizes == 2] - 2  # most buckets hold two
            close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
            a, b = [values[close]], [values[close + 1]]
            for end, size in zip(ends[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                own = values[end - size:end]
                left = np.ones(size, bool)
                while left.any():  # walk each group from its first fingerprint
                    seed = int(np.argmax(left))
                    left[seed], wave = False, [seed]
                    while wave:
                        rest = np.flatnonzero(left)
                        reached = rest[np.bitwise_count(own[rest] ^ own[wave.pop()]) <= radius]
                        left[reached] = False
                        wave += reached.tolist()
                        a.append(own[reached])
                        b.append(np.full(len(reached), own[seed]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return run


def links(prints: DataFrame, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` that tie together all distinct ``fingerprint`` values within ``radius`` bits, through others too.

    Every fingerprint goes to one bucket per mask. Buckets of up to ``crowd`` are compared
    within. In a fuller one all agree on the mask's bits, so its members are masked again
    over the other bits, which leaves so few free bits that no bucket can outgrow a task.
    """
    tables = masks(list(range(64)), radius)
    refined = [[m | n for n in masks([b for b in range(64) if not m >> b & 1], radius)] for m in tables]
    outer = F.array(*[F.lit(_signed(m)) for m in tables])
    inner = F.array(*[F.array(*[F.lit(_signed(n)) for n in own]) for own in refined])
    buckets = (prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(outer).alias("table", "mask"))
               .select("fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")))
    sizes = buckets.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(buckets.join(sizes, ["table", "bucket"]))
    again = (shared.where(F.col("n") > crowd).select("fingerprint", "table", F.posexplode(F.get(inner, F.col("table"))).alias("second", "mask"))
             .select("fingerprint", "table", "second", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")))
    near = [d.groupBy(*keys).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members").mapInArrow(_stars(radius), "a bigint, b bigint")
            for d, keys in ((shared.where(F.col("n") <= crowd), ["table", "bucket"]), (again, ["table", "second", "bucket"]))]
    return near[0].union(near[1]).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is a signed 64-bit integer, ``component_id`` the smallest document id
    that is reachable over links. Equal texts have equal fingerprints and are one node of
    the graph, however many there are. Null and empty texts have fingerprint 0 and are
    linked like others. Rows without an id name no component, and repeated rows are
    answered each.
    """
    prints = materialize(fingerprints(docs, shingle))
    return prints.join(_classes(prints, radius, crowd), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), lambda _, key, text: (key, fingerprint(text, shingle)), f"doc_id {kind}, fingerprint bigint")


def _classes(prints: DataFrame, radius: int, crowd: int) -> DataFrame:
    """``fingerprint, component, component_id`` of every fingerprint; a component is also named by one of its fingerprints."""
    groups = components(links(prints, radius, crowd))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = (classes.join(groups, classes.fingerprint == groups.node, "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return materialize(named.join(smallest, "component").select("fingerprint", "component", "component_id"))


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    All columns stay. Rows that share an id are told apart by their fingerprints, so a text
    of its own is never lost; rows without an id belong to no group and all stay.
    """
    prints = materialize(fingerprints(docs, shingle).where("doc_id is not null"))
    first = F.min(F.struct("doc_id", "fingerprint")).alias("first")
    kept = prints.join(_classes(prints, radius, crowd), "fingerprint").groupBy("component").agg(first).select("first.*")
    shared = materialize(prints.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    one = docs.join(kept.join(shared, "doc_id", "left_anti"), "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
    if shared.isEmpty():
        return one
    # the few rows that share an id are read once more
    key = F.struct("doc_id", F.struct(*docs.columns).alias("all")).alias("doc_id")
    again = fingerprints(docs.join(shared, "doc_id", "left_semi").select(key, "text"), shingle)
    again = again.select("doc_id.doc_id", "doc_id.all", "fingerprint").join(kept, ["doc_id", "fingerprint"]).dropDuplicates(["doc_id", "fingerprint"])
    return one.union(again.select("all.*"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
