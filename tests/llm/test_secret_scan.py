import base64
import hashlib
import json
import random
import re

from marketframe.llm import secret_scan as S

# Every key, token and password here is made up for the tests; none was ever in use.


def der(tag, *parts):
    body = b"".join(parts)
    n = len(body)
    size = bytes([n]) if n < 128 else bytes([0x80 + (n.bit_length() + 7) // 8]) + n.to_bytes((n.bit_length() + 7) // 8, "big")
    return bytes([tag]) + size + body


rng = random.Random(1)
number = lambda n: der(2, b"\1" + rng.randbytes(n))
RSA = der(0x30, der(2, b"\0"), *[number(60) for _ in range(8)])
PKCS8 = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, RSA))
EC = der(0x30, der(2, b"\1"), der(4, rng.randbytes(32)), der(0xA0, der(6, b"\x2a\x86")))
field = lambda b: len(b).to_bytes(4, "big") + b
SSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(b"public" * 5) + field(rng.randbytes(90))
url64 = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
JWT = f"{url64({'alg': 'HS256', 'typ': 'JWT'})}.{url64({'sub': 'nobody'})}.c2lnbmF0dXJl"


def wrapped(data, width=64):
    text = base64.b64encode(data).decode()
    return "\n".join(text[i:i + width] for i in range(0, len(text), width))


def plain(text):
    found = [("assign", m.start(), m.end()) for m in re.finditer(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_plain_kinds_equal_their_patterns():
    parts = ["password", "PassWD", "ſecret", "toKen", "api_key", "\"", "'", " ", ":", "=", "abcdef12", "x.y/z==", "AKIA", "AKIAABCDEFGH", "QWERTY12", "0a1b2c3d4e5f", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert sorted(s for s in S.scan(text) if s[0] in S.KINDS[:3]) == sorted(plain(text)), text


def test_encoded_keys_are_confirmed_by_structure():
    for kind, data in (("der", RSA), ("der", PKCS8), ("der", EC), ("openssh", SSH)):
        for body in (wrapped(data), base64.b64encode(data).decode()):
            text = f"before\n{body}\nafter 漢"
            assert (kind, 7, 7 + len(body)) in S.scan(text)
        broken = bytearray(data)
        broken[-40:] = b""
        assert kind not in {k for k, _, _ in S.scan(wrapped(bytes(broken)))}
    assert ("der", 2, 2 + 2 * len(EC)) in S.scan(f"x {EC.hex()} y")
    assert S.scan("M" + "A" * 5000) == [] and S.scan("MIIB" + "x1" * 90) == []


def test_keys_are_found_however_they_are_wrapped():
    keys = (("der", RSA), ("der", PKCS8), ("der", EC), ("openssh", SSH))
    for kind, data in keys:
        lines = wrapped(data).split("\n")
        for gap in ("\\n", "\\r\\n", "\\\\n", "\r\n", "\n    ", "\n\t", '\\n"\n    "', '\\n" +\n  "', " "):
            text = f"-----BEGIN KEY-----{gap}{gap.join(lines)}{gap}-----END KEY-----"
            start = text.index(lines[0])
            assert [s for s in S.scan(text) if s[0] == kind] == [(kind, start, text.rindex(lines[-1]) + len(lines[-1]))], (kind, gap)
    bare = [base64.b64encode(data).decode().rstrip("=") for _, data in keys * 2]
    for gap in ("\n", ""):
        text, at, want = gap.join(bare), 0, []
        for (kind, _), body in zip(keys * 2, bare):
            want.append((kind, at, at + len(body)))
            at += len(body) + len(gap)
        assert [s for s in S.scan(text) if s[0] in ("der", "openssh")] == want


def test_hex_keys_of_either_case():
    for _, data in (("der", RSA), ("der", EC)):
        for digits in (data.hex(), data.hex().upper()):
            found = S.scan(f"DATA {digits} {digits}.")
            assert [s for s in found if s[0] == "der"] == [("der", 5, 5 + len(digits)), ("der", 6 + len(digits), 6 + 2 * len(digits))]
    assert "hex" not in {k for k, _, _ in S.scan("F" * 64)}


def test_signed_tokens_need_a_header():
    assert S.scan(f"see {JWT} now") == [("jwt", 4, 4 + len(JWT))]
    assert S.scan("eyes.wide.open eyJhbGciOi.eyJ.x " + url64({"typ": "x"}) + ".e30.a") == []


def test_redaction_over_frames(spark):
    text = f"a password = hunter2hunter2 b {JWT}"
    docs = spark.createDataFrame([(1, text, 7), (2, "clean", 8), (3, None, 9), (4, "", None)], "doc_id long, text string, secrets int")
    rows = {r.doc_id: r for r in S.without_secrets(docs).collect()}
    assert rows[1].text == "a [SECRET] b [SECRET]" and rows[1].secrets == 7
    assert (rows[2].text, rows[3].text, rows[4].text) == ("clean", None, "")
    assert {r.doc_id: len(r.secrets) for r in S.secrets(docs).collect()} == {1: 2, 2: 0, 3: 0, 4: 0}
    assert S.without_secrets(docs.limit(0)).count() == 0


def test_query_over_stored_documents(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = S.document_secrets(spark, sf001).collect()
    assert len(rows) == len(docs) and sum(r.n_assign + r.n_hex + r.n_access for r in rows)
    for r in rows:
        want = sorted(plain(docs[r.doc_id]), key=lambda s: (s[1], S.KINDS.index(s[0])))
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == x for x, _, _ in want) for k in S.KINDS[:3])
        assert {*filter(None, text.split(","))} <= {*r.spans.split(",")}
