"""Secret scan with structural confirmation.

Plain patterns find assignments to secret-looking names, access key ids and long hex
strings. Encoded keys and tokens are reported on evidence instead of looks: a candidate is
decoded from base64 or hex, and its content must be what it claims to be. A DER key must
be nested elements whose lengths fill their parent exactly, an OpenSSH key a list of
length-prefixed fields behind its magic, and a signed token must begin with a JSON header
that names its algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.texts import map_rows

#: Kinds in reporting order: three plain ones, then those confirmed by their structure.
KINDS = ("assign", "access", "hex", "der", "openssh", "jwt")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Base64 of a DER sequence begins with M, of an OpenSSH key with its magic. An escaped line break may stand right before either.
_HEAD = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{22}")
_BASE64 = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))(?:(?<=M)[A-P]|(?<=b)3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{22}")
# Hex of a DER sequence begins with 30; its digits are in one case or both.
_HEX_HEAD = re.compile(r"30[0-9A-Fa-f]{30}")
_HEX_DER = re.compile(r"30(?:(?<![0-9a-f]..)[0-9a-f]{30}|(?<![0-9A-F]..)[0-9A-F]{30}|(?<![0-9A-Fa-f]..)[0-9A-Fa-f]{30})")
_LETTERS, _DIGITS = re.compile(r"[A-Za-z0-9+/]+"), re.compile(r"[0-9A-Fa-f]+")
# What parts the lines of a wrapped key: white space, escaped line breaks, and the quotes and joints of strings in code.
_GAP = re.compile(r"""(?:[\s"',]|\\+[nrt]?|\+(?=\s))+""")
_JWT = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_OPENSSH = b"openssh-key-v1\0"

Span = tuple[str, int, int]


def der_elements(data: bytes, at: int = 0, end: int | None = None) -> list[tuple[int, int, int]] | None:
    """Tag, start and end of the elements that fill ``data[at:end]`` exactly, or None if they don't."""
    end, found = len(data) if end is None else end, []
    while at < end:
        if at + 2 > end:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            n = size & 127
            if not 1 <= n <= 4 or at + n > end:
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > end:
            return None
        found.append((tag, at, at + size))
        at += size
    return found


def der_size(data: bytes) -> int:
    """Bytes of the element that the data begin with, by its own account; the data may end earlier."""
    long = data[1] & 127 if len(data) > 1 and data[1] > 127 else 0
    return 2 + long + (int.from_bytes(data[2:2 + long], "big") if long else data[1] if len(data) > 1 else 0)


def der_key_size(data: bytes) -> int:
    """Bytes of the private key that the data begin with, or 0: PKCS#1, PKCS#8, its encrypted form, or SEC 1.

    The outer sequence must lie within the data, and its elements must fill it exactly.
    """
    size = der_size(data)
    outer = der_elements(data, 0, size) if size <= len(data) else None
    parts = der_elements(data, *outer[0][1:]) if outer and outer[0][0] == 0x30 else None
    if not parts:
        return 0
    tags = [t for t, _, _ in parts]
    body = lambda i: data[parts[i][1]:parts[i][2]]
    algorithm = lambda i: bool(inner := der_elements(body(i))) and inner[0][0] == 6
    pkcs1 = len(tags) >= 9 and set(tags[:9]) == {2}  # version and eight integers
    pkcs8 = tags[:3] == [2, 0x30, 4] and algorithm(1)  # version, algorithm, key
    sec1 = tags[:2] == [2, 4] and body(0) == b"\1" and len(body(1)) >= 20  # version 1, key
    sealed = tags == [0x30, 4] and algorithm(0) and len(body(1)) >= 32  # algorithm, encrypted key
    return size if pkcs1 or pkcs8 or sec1 or sealed else 0


def openssh_key_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that the data begin with, or 0.

    Behind the magic stand cipher, key derivation and its options, the number of keys, as
    many public keys, and the private part, each with its length before it.
    """
    if not data.startswith(_OPENSSH):
        return 0
    number = lambda at: int.from_bytes(data[at:at + 4], "big")
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    keys, at = number(at), at + 4
    while keys and at < len(data):
        at, keys = at + 4 + number(at), keys - 1
    private = number(at)
    return at + 4 + private if private and at + 4 + private <= len(data) else 0


def is_signed_token(token: str) -> bool:
    """Whether a dotted token has a JSON header with an algorithm, and a JSON payload."""
    try:
        header, payload = (json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in token.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def _unwrapped(text: str, at: int, count: int, line: re.Pattern) -> tuple[str, int]:
    """The next ``count`` characters of an encoding without what parts its lines, or all there are, and where they end."""
    parts, end = [], at
    while count and (m := line.match(text, at, at + count)):
        parts.append(m[0])
        count, end = count - len(m[0]), m.end()
        at = gap.end() if (gap := _GAP.match(text, end)) else end
    return "".join(parts), end


def _decoded(letters: str) -> bytes:
    letters = letters[:-1] if len(letters) % 4 == 1 else letters
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def _base64_key(text: str, start: int) -> Span | None:
    """The private key whose base64 begins at ``start``, with its padding."""
    if text[start] == "M":
        kind, size_of = "der", der_key_size
        counts = [-(-4 * der_size(_decoded(text[start:start + 24])) // 3)]
    else:  # only the fields tell how long it is
        kind, size_of = "openssh", openssh_key_size
        counts = [1 << 12, 1 << 16, len(text)]
    for count in counts:
        if count <= len(text) - start or kind == "openssh":
            if size := size_of(_decoded(_unwrapped(text, start, count, _LETTERS)[0])):
                letters = -(-4 * size // 3)
                end = _unwrapped(text, start, letters, _LETTERS)[1]
                padding = -letters % 4
                return kind, start, end + len(text[end:end + padding]) - len(text[end:end + padding].lstrip("="))
    return None


def _hex_key(text: str, start: int) -> Span | None:
    """The private key whose hex digits begin at ``start``."""
    count = 2 * der_size(bytes.fromhex(text[start:start + 32]))
    if count <= len(text) - start:
        digits, end = _unwrapped(text, start, count, _DIGITS)
        if len(digits) == count and der_key_size(bytes.fromhex(digits)):
            return "der", start, end
    return None


def _keys(text: str, first: re.Pattern, head: re.Pattern, key: Callable[[str, int], Span | None]) -> Iterator[Span]:
    """Keys one after another: the search goes on right behind each, where the next may begin at once."""
    m = first.search(text)
    while m:
        if found := key(text, m.start()):
            yield found
            m = head.match(text, found[2]) or first.search(text, found[2])
        else:
            m = first.search(text, m.end())


def _confirmed(text: str) -> Iterator[Span]:
    yield from _keys(text, _BASE64, _HEAD, _base64_key)
    yield from _keys(text, _HEX_DER, _HEX_HEAD, _hex_key)
    for m in _JWT.finditer(text):
        if is_signed_token(m[0]):
            yield "jwt", m.start(), m.end()


def scan(text: str) -> list[Span]:
    """All secrets of a text as (kind, start, end) in characters, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted([*found, *_confirmed(text)], key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, secrets``, an array of ``kind, start, end`` in characters, end exclusive.

    Every text is read whole. Null and empty texts have none; repeated rows are answered each.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    as_rows = lambda text: [dict(zip(("kind", "start", "end"), s)) for s in scan(text or "")]
    return map_rows(docs.select("doc_id", "text"), lambda _, key, text: (key, as_rows(text)), schema)


def redact(text: str, spans: list[Span], mark: str) -> str:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def without_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay, clean texts unchanged."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, changed = batch.column(place), {}
            for i, value in enumerate(column):
                if spans := scan(value.as_py() or ""):
                    changed[i] = redact(value.as_py(), spans, mark)
            if changed:
                texts = pa.array([changed[i] if i in changed else v.as_py() for i, v in enumerate(column)], column.type)
                batch = batch.set_column(place, batch.schema.field(place), texts)
            yield batch

    return docs.mapInArrow(run, docs.schema)


def span_digest(spans: str, base: tuple[str, ...], plain: Callable[[Column], Column] | None = None) -> dict:
    """Columns that summarise an array of ``kind, start, end``: counts and a digest of the base kinds, and all spans as text.

    ``plain`` tells which spans count for the base kinds, if not all of these kinds do.
    """
    text = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    own = F.filter(spans, plain or (lambda s: s.kind.isin(*base)))
    count = lambda kind: F.size(F.filter(own, lambda s: s.kind == kind)).cast("long")
    counts = {f"n_{k}": count(k) for k in base}
    return counts | {"base_sha256": F.sha2(text(own), 256), "spans": text(F.col(spans))}


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they stand."""
    found = secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", *[c.alias(n) for n, c in span_digest("secrets", KINDS[:3]).items()])
