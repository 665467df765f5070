import corpus_pipeline as C
import numpy as np
import tokenizers
from marketframe.llm.bpe import vocabulary
from marketframe.session import materialize


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in C.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001))
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert any("[SECRET]" in t for t in texts.values())
    rows = C.run(spark, sf001).collect()
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert {r.doc_id: r.text for r in rows} == texts
    for r in rows[:50]:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(r.text, add_special_tokens=False).ids


def test_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for empty in (False, True):
        for name, stage in C.STAGES:
            found = stage(spark, docs.limit(0) if empty else docs, odd)
            assert (found.count() == 0) == empty, name


def test_lengths_follow_masked_texts(spark):
    # made-up rows, the password too
    docs = spark.createDataFrame([(1, "password=abcdefgh1 ends", 23), (2, "clean", 5), (3, None, 40)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: (r.text, r.n_chars) for r in C.no_secrets(spark, docs, "").collect()}
    assert rows == {1: ("[SECRET] ends", 13), 2: ("clean", 5), 3: (None, 40)}
