"""Stages of the corpus pipeline on small made-up rows, and odd values that operators meet."""

import os
from collections import Counter

import corpus_pipeline
from caudal.llm.personal_data import find_patterns
from caudal.llm.tokens import encode_documents, encoder


def test_one_row_of_each_group_of_copies_stays(spark):
    copied = " ".join(f"w{i}" for i in range(60))
    near, other = copied + " more", " ".join(f"x{i}" for i in range(60))
    rows = [(1, copied), (1, copied), (1, other), (2, near), (None, copied), (None, other), (3, None), (3, None), (4, ""), (5, "only these words")]
    docs = spark.createDataFrame([(i, t, "en", k % 2) for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, row int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter("near" if t in (copied, near) else t for t in (r.text for r in kept.collect()))
    assert texts == {"near": 1, other: 1, None: 2, "": 1, "only these words": 1}


def test_long_words_where_chunks_meet(spark):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    texts = ["ab " * 16_667 + " ".join(letter * size for letter in "xyzxyz") + " ab" * 9_000 for size in (1_000, 1_249, 1_300, 2_499, 5_001)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.ids) for r in encode_documents(docs, ranks).collect()}
    assert got == {i: encoder(ranks).ids(t) for i, t in enumerate(texts)}


def test_long_numbers_are_no_addresses():
    zeros = "0" * 5_000
    assert find_patterns(f"{zeros}.1.1.1") == [(1, 0, 5_006)]
    assert find_patterns(f"1{zeros}.1.1.1") == []
