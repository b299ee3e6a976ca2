"""Ranked search: the documents that match each query text best, by term weights and the Best Position Algorithm.

Each term has a list of its documents by falling impact (what the term adds to a document's score).  A search reads
the lists of its terms side by side from the top.  Every document met is looked up in all lists at once, which gives
its whole score and marks its places in them.  A list's best position is the end of its unbroken run of marked places,
often far below the last place read.  No document that is still unknown can score more than the impacts next to the
best positions together, so the search ends once that sum is below the k-th best score.

Documents stay where they are: each task searches the lists of its own documents, and only the k best of each item and
block of documents are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.batches import map_batches, slices
from paylake.llm.words import NOT_ALPHANUMERIC, text_bytes, word_hashes
from paylake.plans.staging import stage

ITEM_BYTES = 16 << 20
"""Bytes of query texts that are sent to the tasks at once; more of them take further passes over the documents."""
BLOCK_POSTINGS = 2_000_000
"""Postings that a task searches at once."""
LENGTH_SHARE, SATURATION = 90, 8
"""Percentage of the length correction that depends on a document's length, and how soon repeats of a term add little."""


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(batch.column("text")), NOT_ALPHANUMERIC)


def _postings(vocabulary: np.ndarray):
    """Arrow function: each document's number of terms, and which terms of the vocabulary it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                terms, first = _terms(part)
                place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[place] == terms
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                held, times = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
                bounds = np.searchsorted(held, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                listed = lambda values: pa.ListArray.from_arrays(bounds, pa.array(values.astype(np.int32)))
                yield pa.record_batch({"id": part.column("id"), "n": pa.array(np.diff(first)),
                                       "terms": listed(held % len(vocabulary)), "times": listed(times)})
    return run


@dataclass
class ImpactLists:
    """Postings of a block of documents, which are numbered by ascending id.

    Term t has the postings ``start[t]`` to ``start[t + 1]``, by document.  ``fallen`` holds the same postings by falling
    impact, and ``place`` each posting's place in that order, counted from the term's first.
    """

    start: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    fallen: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int) -> "ImpactLists":
        by_doc = np.lexsort((doc, term))
        term, doc, impact = term[by_doc], doc[by_doc], impact[by_doc]
        start = np.searchsorted(term, np.arange(terms + 1))
        fallen = np.lexsort((-impact, term))
        place = np.empty(len(term), np.int64)
        place[fallen] = np.arange(len(term)) - start[term]
        return cls(start, doc, impact, fallen, place)

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest scores above 0, and the scores; equal scores by ascending document."""
        lists = [(a, b) for a, b in zip(self.start[terms], self.start[terms + 1]) if a < b]
        marked = [np.zeros(b - a + 1, bool) for a, b in lists]  # the last one never is
        best = np.zeros(len(lists), np.int64)
        top, scores, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, step = 0, k
        while True:
            met = np.unique(np.concatenate([seen[:0], *(self.doc[self.fallen[a + read:min(a + read + step, b)]] for a, b in lists)]))
            met = np.setdiff1d(met, seen, assume_unique=True)
            seen = np.union1d(seen, met)
            total, limit = np.zeros(len(met), np.int64), 0
            for i, (a, b) in enumerate(lists):
                at = a + np.searchsorted(self.doc[a:b], met)
                has = self.doc[np.minimum(at, b - 1)] == met
                total[has] += self.impact[at[has]]
                marked[i][self.place[at[has]]] = True
                best[i] += marked[i][best[i]:].argmin()
                limit += self.impact[self.fallen[a + best[i]]] if a + best[i] < b else 0
            top, scores = np.concatenate((top, met[total > 0])), np.concatenate((scores, total[total > 0]))
            keep = np.lexsort((top, -scores))[:k]
            top, scores = top[keep], scores[keep]
            if limit < (scores[-1] if len(top) == k else 1):
                return top, scores
            read, step = read + step, 2 * step


def _search_blocks(weights: np.ndarray, documents: int, length: int, items: list[np.ndarray], names: pa.Array, k: int):
    """Arrow function over postings: the k best documents of each item in each block of documents."""
    def best(block: pa.Table) -> pa.RecordBatch:
        block = block.take(pc.sort_indices(block, [("id", "ascending")])).combine_chunks()
        flat = lambda name: pc.list_flatten(block.column(name)).to_numpy().astype(np.int64)
        size, n = pc.list_value_length(block.column("terms")).to_numpy(), block.column("n").to_numpy()
        doc, term, times = np.repeat(np.arange(block.num_rows), size), flat("terms"), flat("times")
        longer = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // max(length, 1)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + SATURATION * longer[doc]))
        lists = ImpactLists.of(term, doc, impact, len(weights))
        found = [lists.search(terms, k) for terms in items]
        return pa.record_batch({"item_id": names.take(pa.array(np.repeat(np.arange(len(items)), [len(d) for d, _ in found]))),
                                "id": block.column("id").combine_chunks().take(pa.array(np.concatenate([d for d, _ in found]))),
                                "score": pa.array(np.concatenate([s for _, s in found]))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, postings = [], 0
        for batch in batches:
            block.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= BLOCK_POSTINGS:
                yield best(pa.Table.from_batches(block))
                block, postings = [], 0
        if block:
            yield best(pa.Table.from_batches(block))
    return run


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id",
                   text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters; only A-Z are lower-cased.  A document's
    score adds up, over the item's different terms, the term's weight (rarer terms weigh more) times a share that grows
    with its repeats and shrinks with the document's length.  Scores are integers; equal ones rank by ascending id.

    NULL and empty texts have no terms: such documents are never found, and such items find nothing.  Rows of documents
    repeated in full each take a rank.  Items that share an id are one item with the terms of all of them; items without
    an id are left out.  Empty tables give an empty result.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    asked = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    found = [_rank(spark, source, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def _rank(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of each block of documents, for one pass's items."""
    id_type, item_type = docs.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_type}, id {id_type}, score long"
    asked = items.toArrow().combine_chunks()
    names = asked.column("item_id").combine_chunks() if asked.num_rows else pa.array([], pa.int64())
    parts = [_terms(batch) for batch in asked.to_batches()]
    words = np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in parts)])
    vocabulary = np.unique(words)
    if not len(vocabulary):
        return spark.createDataFrame([], schema)
    known, owner = names.unique(), pc.index_in(names, names.unique()).to_numpy()
    counts = np.concatenate([np.diff(first) for _, first in parts])
    pairs = np.unique(np.repeat(owner, counts) * len(vocabulary) + np.searchsorted(vocabulary, words))
    each = np.split(pairs % len(vocabulary), np.searchsorted(pairs, np.arange(1, len(known)) * len(vocabulary)))

    index = stage(spark, map_batches(docs, _postings(vocabulary), f"id {id_type}, n long, terms array<int>, times array<int>"), "postings")
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    return map_batches(index, _search_blocks(weights, documents, length, each, known, k), schema)
