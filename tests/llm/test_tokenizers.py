"""Encoding, decoding and counting against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paylake.llm.bpe import encode_texts
from paylake.llm.token_counts import CACHE_SCHEMA, count_tokens, single_spaces


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    letters = "abcdeinrstu    \n\t'st09.,!éßñ漢🙂́\xa0\x85\x1c²K"
    texts = [None, "", " ", "a  b", "x \n y", "it's  we'll", "<|endoftext|>a <|endoftext|>", "aaaa" * 3000, "a" * 9 + " " * 50]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_and_decoded_text_equal_the_library(docs):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in encode_texts(docs, _file("byte_bpe_50k.json"), decoded=True).collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]


def test_counts_equal_the_library_and_are_stored_once(spark, docs, scratch):
    library, cache = Tokenizer.from_file(_file("word_bpe_49k.json")), scratch + "/cache"
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    expected = {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    count = lambda d: {r.id: (r.n_bytes, r.n_tokens) for r in count_tokens(
        spark, d, _file("word_bpe_49k.json"), cache, normalise=single_spaces, words_apart=True).collect()}
    assert count(docs.where("doc_id % 2 = 0").union(docs.where("doc_id = 0"))) == {i: e for i, e in expected.items() if i % 2 == 0}
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).count()
    assert count(docs) == expected
    total = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    assert stored < total.count() == total.distinct().count()
    assert count(docs.limit(0)) == {}


def test_counts_of_a_sentencepiece_model(spark, scratch):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    rows = [(1, "Some words,  twice spaced."), (2, None)]
    got = count_tokens(spark, spark.createDataFrame(rows, "doc_id long, text string"), _file("piece_bpe_32k.model"), scratch + "/cache")
    assert {r.id: r.n_tokens for r in got.collect()} == {1: len(model.encode(rows[0][1])), 2: 0}
