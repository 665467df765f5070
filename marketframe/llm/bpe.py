"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

Merges of a byte-pair vocabulary act locally: what follows a text can move a token
boundary only within a fixed distance of the end. ``Merges`` derives that distance, the
sufficient lookahead, from the merge list. The encoder therefore reads long unbroken
pieces through a window, emits every token that ends further than the lookahead from the
window's end, and goes on behind it, with the same memory for a piece of any length.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.texts import map_rows

#: Byte-level vocabularies cut texts with this pattern before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{s}{l}{n}]+|[{s}]+(?![^{s}])|[{s}]+"
#: Pieces whose ids are remembered, per task.
REMEMBERED = 200_000
#: Characters of a text that are cut into pieces at once.
SEGMENT = 1_000_000
_NO_RANK = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merges:
    """The merge list of a byte-level vocabulary, with its sufficient lookahead in bytes."""

    def __init__(self, vocab: dict[str, int], merges: list):
        letters = byte_letters()
        self.texts = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.bytes = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.ranks = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self.made = [vocab[a + b] for a, b in pairs]
        self.lookahead = self._lookahead(pairs)

    @staticmethod
    def _lookahead(pairs: list[tuple[str, str]]) -> int:
        """How far from the end of a text its continuation can change the tokens.

        Compare a text with any continuation of it, merge by merge. Left of some boundary
        both have the same tokens; at first it is the text's end. A rule (a, b) moves it
        back by the length of a, if a ends there and b begins there in one of the two. By
        then every token that begins there has grown from the a of the rule that moved the
        boundary before, so b must begin with it. The longest such chain of rules, taken in
        merge order, bounds the distance.
        """
        moved: dict[str, int] = {}
        heads: dict[str, set[str]] = {}
        for a, b in pairs:
            before, open_ = 0, [b]
            while open_:
                t = open_.pop()
                before = max(before, moved.get(t, 0))
                open_ += heads.get(t, ())
            moved[a] = max(moved.get(a, 0), len(a) + before)
            heads.setdefault(a + b, set()).add(a)
        return max(moved.values(), default=0)

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short piece: the lowest-ranked pair is merged first, from the left."""
        ids = [self.bytes[b] for b in data]
        rank = self.ranks.get
        ranks = [rank(p, _NO_RANK) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < _NO_RANK:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), _NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), _NO_RANK)
        return ids

    def stream(self, data: bytes, window: int = 0) -> Iterator[int]:
        """Ids of a piece of any length, each emitted once no later byte can change it."""
        window, at = max(window, self.lookahead + max(map(len, self.texts.values()))), 0
        while len(data) - at > window:
            stable = at + window - self.lookahead
            for i in self.merge(data[at:at + window]):
                if at + len(self.texts[i]) > stable:
                    break
                at += len(self.texts[i])
                yield i
        yield from self.merge(data[at:])


class Encoder(dict):
    """Texts to ids, as little-endian unsigned 32-bit integers. Remembers the ids of pieces."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
        self.merges = Merges(model["vocab"], model["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        short = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
        within = lambda p: _ranges([ord(c) for c in regex.findall(p, short)])
        letters, numbers, spaces = within(r"\p{L}"), within(r"\p{N}"), within(r"\s")
        #: the standard module is twice as fast, but only when its classes stay within 16 bits
        self.plain = re.compile(PIECES.format(L=f"[{letters}]", N=f"[{numbers}]", l=letters, n=numbers, s=spaces))
        self.wide = regex.compile(PIECES.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}", s=r"\s"))

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) > self.merges.lookahead:
            return np.fromiter(self.merges.stream(data), "<u4").tobytes()
        ids = self[piece] = np.array(self.merges.merge(data), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens inside it become those tokens."""
        out = []
        for part in self.cut.split(text) if self.special else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for segment in segments(part):
                if len(self) > REMEMBERED:
                    self.clear()
                pieces = self.plain if len(segment.encode("utf-16-le")) == 2 * len(segment) else self.wide
                out.append(b"".join(map(self.__getitem__, pieces.findall(segment))))
        return b"".join(out)


class Decoder:
    """Ids to text, a block at a time; bytes of an unfinished character wait for the next block."""

    def __init__(self, path: str, block: int = 65_536):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        self.texts = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        self.texts |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.block = 4 * block

    def decode(self, ids: bytes) -> str:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for at in range(0, len(ids), self.block):
            numbers = np.frombuffer(ids[at:at + self.block], "<u4").tolist()
            out.append(state.decode(b"".join(map(self.texts.__getitem__, numbers))))
        return "".join(out) + state.decode(b"", final=True)


def _ranges(codes: list[int]) -> str:
    """A regular expression class body for sorted code points."""
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if after != c + 1]
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(starts, ends))


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """A text in order, cut only before white space that follows other text.

    No piece of the pattern spans such a place, so the segments encode as the whole does.
    """
    at, space = 0, re.compile(r"(?<=[^\s\x1c-\x1f])[ \t\n\r]")
    while len(text) - at > size and (cut := space.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Every text's token ids beside its key: ``doc_id, token_ids``.

    ``token_ids`` is binary, four little-endian bytes a token, as training loaders map it.
    A null text is empty and has no tokens; rows that repeat are encoded each.
    """
    return map_rows(docs.select("doc_id", text), lambda enc, key, t: (key, enc.encode(t or "")),
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ids} binary", lambda: Encoder(tokenizer))


def decode(tokens: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Every row's ids and the text they stand for: ``doc_id, token_ids, decoded``. Null ids give the empty text."""
    return map_rows(tokens.select("doc_id", ids), lambda dec, key, i: (key, i, dec.decode(i or b"")),
                    f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, {ids} binary, decoded string", lambda: Decoder(tokenizer))


def transcode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``doc_id, token_ids, decoded``: what ``encode`` and ``decode`` give one after the other, in one pass and one worker."""
    def both(coders: tuple[Encoder, Decoder], key: object, t: str | None) -> tuple:
        ids = coders[0].encode(t or "")
        return key, ids, coders[1].decode(ids)

    return map_rows(docs.select("doc_id", text), both, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded string",
                    lambda: (Encoder(tokenizer), Decoder(tokenizer)))


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text.

    Comparing the digests with those of another encoder, or of the stored text, shows
    whether a vocabulary can be swapped in without changing training data.
    """
    return transcode(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary("byte_bpe_50k.json")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
