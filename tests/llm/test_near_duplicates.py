"""Near-duplicate groups against all pairs, and connected components."""

import random
import re
from fractions import Fraction

import pytest

from paylake.llm.components import connected_components
from paylake.llm.minhash import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(docs, width):
    sets = [_set(text, width) for _, text in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {docs[i][0]: min(docs[j][0] for j in range(len(docs)) if group[j] == group[i]) for i in range(len(docs))}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, width):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "one", "One", "two words", "two  WORDS\n", "a b c d e", "é É"]
    for _ in range(12):  # families of copies with some words changed, similar to each other in all degrees
        base = rng.choices(vocabulary, k=rng.choice([6, 40, 150]))
        for _ in range(12):
            texts.append(" ".join(rng.choice(vocabulary) if rng.random() < 0.03 else w for w in base))
    docs = list(enumerate(texts, 10))
    rows = [(i, t, "x", 1) for i, t in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node string, bands int").repartition(5)
    got = near_duplicates(spark, frame, width=width, threshold=Fraction(4, 5)).collect()
    assert {r.id: r.component_id for r in got} == _groups(docs, width)
    assert {r.id: r.n_shingles for r in got} == {i: len(_set(t, width)) for i, t in docs}
    assert all(r.keeper == (r.id == r.component_id) for r in got)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    text = "the same ten words stand in this text again today"
    rows = [(1, text), (1, text), (None, text), (2, None), (None, None)]
    got = near_duplicates(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.id or 0, r.component_id or 0, r.keeper) for r in got) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert near_duplicates(spark, spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 40)]
    links = spark.createDataFrame(path + star + [(5, 5), (2, 1), (2, 1)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(spark, links).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 1 for i in range(2, 40)}
