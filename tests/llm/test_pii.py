import hashlib
import random
import re

from marketframe.llm import pii as P

# Every address and number here is made up for the tests.


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and checked(digits(m[0]))]
    found += [("phone", m.start(), m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], P.KINDS.index(s[0])))


def checked(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def test_plain_kinds_equal_their_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "@d.e", ".", "-", " ", "(", ")", "+", "1", "25", "255", "256", "007", "4111", "1111", "0", "é", "٣", "\n", "%_"]
    for _ in range(8000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 24)))
        assert P.plain_finds(text) == plain(text), text
    assert P.plain_finds("1" * 50_000 + ".2.3.4") == plain("1" * 4000 + ".2.3.4") == []
    assert P.plain_finds("a" * 200_000) == []


def test_context_finds_unseen_identifiers(spark):
    rows = [(i, f"please call me at +49 30 1234{i:04d} today") for i in range(20)]
    rows += [(100, "Please call me at 0301-55512 today"), (101, "the build took 0301-55512 cycles"), (102, "copies: 88-7766-1"), (103, None), (104, "")]
    rows += [(200 + i, f"release notes of v{i}.77-x and mail m{i}@example.org") for i in range(9)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kind string")
    got = {r.doc_id: [(f.kind, f.start, f.end) for f in r.finds] for r in P.personal_data(docs).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        assert [f for f in got[key] if f in plain(text or "")] == plain(text or "")
    assert got[100] == [("phone", 18, 28)]
    assert got[101] == got[102] == got[103] == got[104] == []
    assert all(len(got[200 + i]) == 1 for i in range(9))
    assert P.personal_data(docs.limit(0)).count() == 0


def test_finds_by_context_lead_to_further_patterns(spark):
    texts = [f"please call me at +49 30 1234{i:04d} today" for i in range(40)]
    texts += [f"please call me at 0301-5551{i} today" for i in range(8)] + [f"or ring us under 0301-5551{i} now" for i in range(8)]
    texts += [f"or ring us under 0402-6662{i} now" for i in range(2)] * 2 + ["please call me at @some_name today", "please call me at some.name today", "we met some.name today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(f.kind, texts[r.doc_id][f.start:f.end]) for f in r.finds] for r in P.personal_data(docs).collect()}
    for i, text in enumerate(texts[40:], 40):
        assert got[i] == ([] if "we met" in text else [("phone", re.search(r"(?:at|under) (\S+)", text)[1])]), text


def test_query_over_stored_documents(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = P.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(docs) and sum(r.n_email + r.n_ip for r in rows)
    for r in rows:
        want = plain(docs[r.doc_id])
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert {*filter(None, text.split(","))} <= {*r.spans.split(",")}
        assert r.n_email == sum(k == "email" for k, _, _ in want)


def test_counts_and_digest_leave_out_finds_by_context(spark, tmp_path):
    rows = [(i, f"please call me at +49 30 1234{i:04d} today") for i in range(20)] + [(100, "Please call me at 0301-55512 today")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in P.document_personal_data(spark, str(tmp_path)).collect()}
    assert got[100].spans == "phone:18:28" and got[100].n_phone == 0
    assert got[100].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].n_phone == 1 and got[3].base_sha256 == hashlib.sha256(got[3].spans.encode()).hexdigest()


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(i, f"please call me at +49 30 1234{i:04d} today") for i in range(20)]
    rows += [(100, "please call me at 0301-55512 today"), (100, "short"), (None, "please call me at 0301-55513 today"), (None, "please call me at " + "x" * 60 + "7 today")]
    found = P.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, [(f.start, f.end) for f in r.finds]) for r in found if r.doc_id is None or r.doc_id == 100)
    assert got == [(0, [(18, 28)]), (0, [(18, 79)]), (100, []), (100, [(18, 28)])]
