"""Hard negatives, language-model scores and ranked search against brute-force versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import hard_negatives as negatives
from paylake.llm import language_model, ranked_search
from paylake.llm.hard_negatives import hard_negatives, multiply
from paylake.llm.language_model import score_texts
from paylake.llm.ranked_search import rank_documents


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 40), (64, 64, 64), (100, 7, 300), (50, 0, 50)])
def test_products_are_exact(shape):
    random = np.random.default_rng(3)
    a, b = random.integers(-(2**27), 2**27, shape[:2]), random.integers(-(2**27), 2**27, shape[1:])
    assert (multiply(a, b) == a @ b).all()


def _brute_negatives(rows, anchors):
    """All windows from full sorted lists of scores."""
    out = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-dot(vector, v), i, l) for i, (l, v) in rows.items() if i != a)
        for score, i, l in [r for r in ranked if r[2] == label][:5]:
            fits = [(n, -s) for s, n, m in ranked if m != label and -80 * score <= -100 * s <= -100 * score]
            out |= {(a, i, rank, n, -score, s) for rank, (n, s) in enumerate(fits[:5], 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    random = np.random.default_rng(5)
    data = [(i, [float(x) for x in random.integers(-3, 4, 5) / 4], int(random.integers(3)), "x") for i in range(300)]
    data += [(300 + i, data[0][1], i % 3, "copy") for i in range(40)]  # equal vectors tie
    odd = [(None, [1.0] * 5, 1, ""), (900, None, 1, ""), (901, [1.0] * 5, None, ""), (902, [1.0, None], 1, ""),
           (903, [float("nan")], 1, ""), (910, [float("inf")], 1, ""), (920, [], 1, ""), (930, [4.0], 0, "short")]
    schema = "vec_id long, embedding array<float>, label int, `row` string"
    found = hard_negatives(spark, spark.createDataFrame(data + odd + data[:3], schema), F.col("vec_id") % 10 == 0)
    rows = {i: (l, [math.floor(256 * x) for x in v]) for i, v, l, _ in data} | {920: (1, []), 930: (0, [1024])}
    assert found.count() > 300
    assert {tuple(r) for r in found.collect()} == _brute_negatives(rows, [i for i in rows if i % 10 == 0])
    assert hard_negatives(spark, spark.createDataFrame([], schema), F.col("vec_id") % 10 == 0).count() == 0


TEXTS = ["the cat sat on the mat", "The cat\tsat", "", None, "a dog sat on the cat", "the " * 300, "x", "unknown words here", "the cat sat on the mat",
         " \n ", "café the cat"]


def _brute_scores(texts, learn, order, prior):
    """Smoothed probabilities of one token after another, straight from the definition."""
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(tuple(t[i - n + 1:i + 1]) for t, l in zip(tokens, learn) if l for n in range(1, order + 1) for i in range(n - 1, len(t)))
    words = {k: c for k, c in counts.items() if len(k) == 1}
    total, known = sum(words.values()), len(words)

    def chance(state, word):
        if not state:
            return (counts[(word,)] + 1) / (total + known + 1)
        return (counts[(*state, word)] + prior * chance(state[1:], word)) / (counts[state] + prior)

    base = [sum(math.log10(chance((), w)) for w in t) for t in tokens]
    full = [sum(math.log10(chance(tuple(t[max(0, i - order + 1):i]), w)) for i, w in enumerate(t)) for t in tokens]
    return [(len(t), sum(counts[(w,)] > 0 for w in t), total, b, s) for t, b, s in zip(tokens, base, full)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(spark, order):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, `block` string")
    learn = [i not in (4, 7) for i in range(len(TEXTS))]
    want = _brute_scores(TEXTS, learn, order, language_model.PRIOR)
    for size in (200, 1 << 20):
        got = score_texts(spark, docs, ~F.col("doc_id").isin(4, 7), order=order, block_bytes=size).orderBy("id").collect()
        assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [w[:3] for w in want]
        assert [(r.base_score, r.score) for r in got] == [pytest.approx(w[3:]) for w in want]
        assert [r.learn for r in got] == learn


def test_scores_without_training_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = score_texts(spark, docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert score_texts(spark, docs.limit(0), F.lit(True)).count() == 0


def test_model_prefers_the_order_of_words_it_has_learnt(spark):
    docs = spark.createDataFrame([(i, "one two three four five") for i in range(20)] + [(90, "one two three four five"), (91, "five three one four two")],
                                 "doc_id long, text string")
    score = {r.id: r.score for r in score_texts(spark, docs, F.col("doc_id") < 90).collect()}
    assert score[90] > score[91] + 2


def _brute_search(docs, items, k):
    """Every document's score for every item."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs]
    total, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 10 + 90 * c.total() * total // max(length, 1)
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scored if x[0])[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("postings", [50, 2_000_000])
def test_search_equals_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    random = np.random.default_rng(9)
    word = lambda: f"w{int(random.zipf(1.4)) % 60}"
    docs = [(i, " ".join(word() for _ in range(int(random.integers(1, 30))))) for i in range(400)]
    docs += [(400 + i, "W1, w2;w3 中文") for i in range(50)] + [(500, None), (501, ""), (502, "?!"), (503, "w5 " * 3000)]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(15)] + [(20, None), (21, ""), (22, "nowhere"), (23, "中文 w3"), (24, "w5")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("item_id", F.lit(1)).withColumn("terms", F.lit("x"))
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(0))
    got = rank_documents(spark, frame, asked)
    assert sorted(map(tuple, got.collect())) == _brute_search(docs, items, 10)


def test_search_with_repeated_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 4)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (2, "b c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "c"), ("x", "c"), ("y", "d"), (None, "d")], "item_id string, text string")
    got = {(r.item_id, r.rank, r.id) for r in rank_documents(spark, docs, items).collect()}
    assert got == {("x", 1, 1), ("x", 2, 2), ("x", 3, 2), ("y", 1, 3)}
    assert rank_documents(spark, docs.limit(0), items).count() == 0
    assert rank_documents(spark, docs, items.limit(0)).count() == 0
