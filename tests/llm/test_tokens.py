import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers

from marketframe.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# texts made up for the tests: white space of all kinds, special strings, wide characters, long runs
ODD = ["", " ", "a", "it's  we'LL\n\n\tgo", "x<|endoftext|> y<|endoftext|>", "日本語 テキスト 𝒳𝒴 🙂🙂", "\x1c a\x85b　c",
       "a" * 5000, "-" * 4099, " " * 3000 + "b", "½ Ⅷ 12３ ٣", "é ñ​", "\r\n \r\n", "ab" * 4000, "word " * 50_000]


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(PATH)


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_encoder_and_decoder_equal_the_library(reference, encoder):
    rng = random.Random(5)
    letters = "etaoin -'.\n\tüñß漢🙂019"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    decoder = bpe.Decoder(PATH, block=7)
    for text in texts:
        want = reference.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text)
        assert ids(got) == want, text[:80]
        assert decoder.decode(got) == reference.decode(want, skip_special_tokens=False)


def test_classes_of_every_character_equal_the_library(reference, encoder):
    for low in range(0, 0x30000, 64):
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(low, low + 64) if not 0xD800 <= c < 0xE000)
        if text:
            assert ids(encoder.encode(text)) == reference.encode(text, add_special_tokens=False).ids, hex(low)


def test_streaming_equals_merging_whole_pieces(encoder):
    rng = random.Random(7)
    parts = [t for t in encoder.merges.texts.values() if t.isalpha()]
    for _ in range(30):
        data = b"".join(rng.choices(parts, k=700))
        assert list(encoder.merges.stream(data)) == encoder.merges.merge(data)


def test_lookahead_of_a_small_merge_list():
    # "abc" merges bc first, so the a waits to see whether a c follows the b
    letters = {c: i for i, c in enumerate(bpe.byte_letters())}
    vocab = letters | {"bc": 256, "ab": 257}
    merges = bpe.Merges(vocab, [("b", "c"), ("a", "b")])
    assert merges.lookahead == 2
    assert merges.merge(b"ab") == [257] and merges.merge(b"abc") == [letters["a"], 256]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *texts])], "doc_id long, text string, token_ids string")


def test_encode_and_decode_over_frames(spark, reference):
    rows = bpe.decode(bpe.encode(frame(spark, ODD), PATH), PATH).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        text = [None, *ODD][r.doc_id] or ""
        assert ids(r.token_ids) == reference.encode(text, add_special_tokens=False).ids and r.decoded == text
    assert bpe.encode(frame(spark, ODD).limit(0), PATH).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_each_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        model = tokenizers.Tokenizer.from_file(path)
        model.no_truncation()
        count = lambda t: len(model.encode(t, add_special_tokens=False))
    for r in token_counts.token_counts(frame(spark, ODD), path).collect():
        text = [None, *ODD][r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), count(text))


def test_queries_over_stored_documents(spark, sf001, reference):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    trips = bpe.bpe_round_trip(spark, sf001).collect()
    counts = {r.doc_id: r for r in token_counts.document_token_counts(spark, sf001).collect()}
    assert len(trips) == len(counts) == len(docs)
    for r in trips:
        want = reference.encode(docs[r.doc_id], add_special_tokens=False).ids
        assert r.ids_sha256 == sha(np.array(want, "<u4").tobytes()) and r.decoded_sha256 == sha(docs[r.doc_id].encode())
        assert r.n_tokens == counts[r.doc_id].n_tokens == len(want) and counts[r.doc_id].over_limit == (len(want) > 1024)


def test_very_long_white_space(reference, encoder):
    path = bpe.vocabulary("byte_bpe_50k.json")
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 300_000, "a b " * 100_000]
    assert token_counts.counter(path)(texts) == [len(encoder.encode(t)) // 4 for t in texts]
    assert token_counts.counter(path)([" " * 250_000]) == [len(reference.encode(" " * 250_000, add_special_tokens=False).ids)]
