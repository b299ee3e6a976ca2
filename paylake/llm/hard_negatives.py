"""Hard negatives for contrastive training: rows of another label that score almost as well as an anchor's positives.

Anchors and candidates are dealt into a grid of bounded cells.  A cell's scores are one matrix product over integers,
multiplied by Strassen's method, and each cell keeps the few best rows of an anchor.  Such lists merge: the best of all
cells' lists are the best of all candidates.  A first pass finds the positives, a second one the negatives in the window
of scores that each positive opens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.batches import on_executors
from paylake.plans.staging import stage

ANCHORS, CANDIDATES = 4096, 8192
"""About how many of each meet in one cell."""
TILE = 512
"""Anchors of a cell that are multiplied at once."""
LEAF = 16


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's seven products of halves; odd sizes are padded with zeros.

    Sums beyond 64 bits wrap around.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < np.asarray(vectors.value_lengths())[:, None]] = vectors.flatten().to_numpy()
    return rows


def _scores(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's row number and its scores with all candidates."""
    width = max(np.asarray(t.column("vector").combine_chunks().value_lengths()).max() for t in (anchors, candidates))
    left, right = _matrix(anchors.column("vector"), width), _matrix(candidates.column("vector"), width).T
    for at in range(0, len(left), TILE):
        yield from enumerate(multiply(left[at:at + TILE], right), at)


def _cell(find):
    """Arrow function over a cell: ``find(anchor, candidates, scores)`` gives the rows of each anchor."""
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        rows = []
        if anchors.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("id")
            ids, labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()
            about = anchors.drop_columns(["vector"]).to_pylist()
            for i, scores in _scores(anchors, candidates):
                rows += find(about[i], ids, labels, scores)
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})
    return run


def _positives(k: int):
    def find(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        best = same[np.argsort(-scores[same], kind="stable")[:k]]
        return [(anchor["id"], ids[i], scores[i], None, None) for i in best]
    return find


def _negatives(k: int, percent: int):
    def find(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        rows, opened = [], anchor["positives"]
        least, most = min(p["score"] for p in opened), max(p["score"] for p in opened)
        other = np.flatnonzero((labels != anchor["label"]) & (100 * scores >= percent * least) & (scores <= most))
        other = other[np.argsort(-scores[other], kind="stable")]
        falling = -scores[other]
        for positive in opened:
            begin = np.searchsorted(falling, -positive["score"])
            rows += [(anchor["id"], positive["id"], positive["score"], ids[i], scores[i]) for i in other[begin:begin + k]
                     if 100 * scores[i] >= percent * positive["score"]]
        return rows
    return find


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchor: Column, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the positive's window of scores.

    Components are multiplied by ``scale`` and rounded down; a score is the integer inner product.  An anchor's positives
    are its best other rows of the same label.  A negative has another label and scores from ``percent`` percent of the
    positive's score up to that score.  Equal scores go by ascending id.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``, with fewer rows where fewer fit.

    Rows without an id, label or vector, or with a NULL or non-finite component, take no part.  Of rows that share an id,
    the one with the greatest label and vector counts.  A shorter vector is filled up with zeros.  Anchors without a
    positive, and empty tables, give no rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    valid = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = valid.select(F.col(id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole,
                                                                     F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = stage(spark, rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"), "vectors")
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    across, down = 1 + total // CANDIDATES, 1 + asking // ANCHORS
    dealt = lambda seed, parts: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    candidates = rows.select("id", "label", "vector", dealt(1, across).alias("column"), every(down).alias("row"))
    anchors = on_executors(stage(spark, rows.where("anchor").select("id", "label", "vector", dealt(2, down).alias("row")), "anchors"))

    def search(anchors: DataFrame, find) -> DataFrame:
        cells = anchors.withColumn("column", every(across)).groupBy("row", "column").cogroup(candidates.groupBy("row", "column"))
        return cells.applyInArrow(_cell(find), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")

    def best(found: DataFrame, group: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    chosen = best(search(anchors, _positives(positives)), ["anchor_id"], "positive", positives)
    opened = stage(spark, chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")), "positives")
    found = best(search(anchors.join(opened, "id"), _negatives(negatives, percent)), ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
