"""Token counts of texts: Arrow batches go in, only lengths come out.

A batch is cut into groups of about equal bytes, and a long text into parts at places
that no token spans, so the encoder never holds the tokens of more than a few megabytes.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.llm.bpe import Encoder, byte_letters, segments, vocabulary
from marketframe.llm.texts import slices

#: Characters of a text that are encoded at once, and bytes of texts that make a group.
PART, GROUP = 250_000, 2_000_000
#: The rank encoder runs out of stack on much longer white space than this.
_SPACE = re.compile(r"(?<!\s)\s{200000}")


def counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, for the vocabulary at ``path``.

    Byte-level ``.json`` vocabularies whose ids follow merge order run on a rank encoder,
    which gives the same tokens several times faster; other ``.json`` files and ``.model``
    files run on their own libraries, whole text by whole text.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre, vocab = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"] or merged != list(range(256, 256 + len(merged))):
        import tokenizers

        whole = tokenizers.Tokenizer.from_file(path)
        whole.no_truncation(), whole.no_padding()
        return lambda texts: [len(whole.encode(t, add_special_tokens=False)) for t in texts]
    import tiktoken

    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    @functools.cache
    def patient() -> Encoder:
        return Encoder(path)

    def size(segment: str) -> int:
        return len(patient().encode(segment)) // 4 if _SPACE.search(segment) else len(encoding.encode_ordinary(segment))

    def count(texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            parts = cut.split(text)
            out.append(len(parts) - 1 + sum(size(s) for p in parts for s in segments(p, PART)))
        return out

    return count


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text. A null text is empty and counts zero of both."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    struct = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, out = counter(tokenizer), to_arrow_schema(struct)
        for batch in batches:
            sizes = np.array(batch.column(1).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
            tokens: list[int] = []
            for low, high in slices(np.concatenate([[0], np.cumsum(sizes)]), GROUP):
                tokens += count([t or "" for t in batch.column(2).slice(low, high - low).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens, pa.int64())], schema=out)

    return docs.select("doc_id", F.octet_length(text).alias("n_bytes"), text).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, tables: str, context: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
