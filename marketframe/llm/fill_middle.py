"""Fill-in-the-middle: texts rearranged so that a model learns to write what is missing.

A text is cut at two line ends, and its middle moves to the end behind marks. To find a
cut, the text is split into chunks where a rolling hash says so, which puts the same
chunks into texts that share passages. A cache keeps the line ends of each chunk, looked
up by its whole content; the chunks' line counts then lead to the one chunk that holds
the cut.
"""

from __future__ import annotations

import functools
import hashlib
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.texts import map_rows

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Chunks have about ``MEAN`` bytes, at most ``MOST``; a task remembers ``KEPT`` of them.
MEAN, MOST, KEPT = 1_024, 16_384, 4_096
#: Bytes of a text that are hashed at once.
PART = 4_000_000

_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut behind each run of 16 bytes whose hash ends in zeros, and after ``MOST`` bytes without one."""
    edges = [np.zeros(1, np.int64)]
    for start in range(0, len(data), PART):
        low = max(0, start - 15)
        h = _GEAR[np.frombuffer(data, np.uint8, min(start + PART, len(data)) - low, low)]
        for step in (1, 2, 4, 8):  # each round doubles the bytes that a hash covers
            h[step:] = h[step:] + (h[:-step] << np.uint32(step))
        found = np.flatnonzero(h[15:] >> np.uint32(16) & np.uint32(MEAN - 1) == 0) + low + 16
        edges.append(found)
    at = np.append(np.concatenate(edges), len(data))
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        out += [data[i:min(i + MOST, b)] for i in range(a, b, MOST)]
    return out


@functools.lru_cache(KEPT)
def line_ends(chunk: bytes) -> np.ndarray:
    """Positions behind the line feeds of a chunk."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10) + 1


def cut_lines(data: bytes, pick) -> tuple[int, list[int]]:
    """The number of lines of ``data``, and the positions behind as many lines as ``pick(number)`` lists."""
    parts = chunks(data)
    ends = [line_ends(c) for c in parts]
    lines = np.cumsum([len(e) for e in ends])
    begins = np.cumsum([0, *map(len, parts)])
    n = (int(lines[-1]) if parts else 0) + (data[-1:] not in (b"", b"\n"))
    cuts = []
    for k in pick(n):
        if k == 0 or k >= n:
            cuts.append(len(data) if k else 0)
        else:
            chunk = int(np.searchsorted(lines, k))
            cuts.append(int(begins[chunk] + ends[chunk][k - 1 - (lines[chunk - 1] if chunk else 0)]))
    return n, cuts


def rearrange(key: object, text: str | None, seed: int, rate: int, suffix_first: int, marks: tuple[str, str, str]) -> tuple[int, str, int | None, int | None, str]:
    """Lines, form, characters of prefix and middle, and the new text of one document."""
    text = text or ""
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    data = text.encode()
    n, (a, b) = cut_lines(data, lambda n: sorted((h[0] % (n + 1), h[1] % (n + 1))))
    if not text or h[2] % 100 >= rate or any(m in text for m in marks):
        return n, "plain", None, None, text
    before, middle, after = data[:a].decode(), data[a:b].decode(), data[b:].decode()
    p, s, m = marks
    if h[3] % 100 < suffix_first:
        return n, "spm", len(before), len(middle), f"{s}{after}{p}{before}{m}{middle}"
    return n, "psm", len(before), len(middle), f"{p}{before}{s}{after}{m}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of them to
    suffix, prefix, middle (``spm``), the others to prefix, suffix, middle (``psm``). Seed
    and id decide, so a document is always treated alike. Empty texts, null ones among
    them, and texts that contain a mark stay as they are (``plain``, with null lengths).
    ``n`` counts lines; the last one needs no line feed. Each row is answered on its own.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return map_rows(docs.select("doc_id", "text"), lambda _, key, text: (key, *rearrange(key, text, seed, rate, suffix_first, marks)), schema)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``. A mark must not begin like it ends."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    first, second, third = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, third, second)).when(form == "spm", F.concat(second, third, first)).otherwise(output)


def document_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document is cut, with digests of the rearranged text and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
