"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a fixed-length window of bytes; each keeps its strongest response (max
pooling), and a softmax over these gives the languages' probabilities.  The network is trained here, with numpy,
on a bounded sample of labelled windows.  A document's probabilities are the mean over all windows of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.batches import map_batches, slices
from paylake.llm.words import text_bytes

WINDOW = 256
"""Bytes in a window; the rest of a text's last window is filled with zeros."""
WIDTHS, FILTERS = (2, 3, 4), 16
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[w]`` holds, for each offset and byte value, what it adds to the responses of width ``w``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int) -> "ByteNetwork":
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        units = len(WIDTHS) * FILTERS
        return cls(languages, {w: normal(w, 256, FILTERS) for w in WIDTHS}, np.zeros(units, np.float32),
                   normal(units, len(languages)), np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response in each window and, if asked for, its place."""
        best, places = [], []
        for width, filters in self.filters.items():
            end = windows.shape[1] - width + 1
            response = filters[0][windows[:, :end]]
            for j in range(1, width):
                response += filters[j][windows[:, j:end + j]]
            best.append(response.max(axis=1))
            if where:
                places.append(response.argmax(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), np.concatenate(places, axis=1) if where else None

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train_step(self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the weighted cross-entropy."""
        pooled, places = self.pooled(windows, where=True)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error *= (weights / len(labels))[:, None]
        back = (error @ self.output.T) * (pooled > 0)
        self.output -= rate * (pooled.T @ error)
        self.output_bias -= rate * error.sum(axis=0)
        self.bias -= rate * back.sum(axis=0)
        rows, units = np.arange(len(labels))[:, None], np.arange(FILTERS)
        for i, (width, filters) in enumerate(self.filters.items()):
            mine = slice(i * FILTERS, (i + 1) * FILTERS)
            for j in range(width):  # only the place that won the pooling has a gradient
                np.subtract.at(filters[j], (windows[rows, places[:, mine] + j], units), rate * back[:, mine])


def to_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows: the windows, and each text's first window's index.  An empty text has one of zeros."""
    sizes = np.diff(offsets)
    first = np.concatenate(([0], np.cumsum(np.maximum(-(-sizes // WINDOW), 1))))
    text = np.repeat(np.arange(len(sizes)), np.diff(first))
    begin = offsets[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, np.append(data, np.uint8(0))[np.minimum(at, len(data))], np.uint8(0)), first


def train(texts: list[str], languages: list[str], seed: int = 5, epochs: int = 12, rate: float = 0.5) -> ByteNetwork:
    """Train on one window from each text.  Half of them are shortened, so that short texts are learnt as well."""
    names = sorted(set(languages))
    network, random = ByteNetwork.untrained(names, seed), np.random.default_rng(seed)
    windows, first = to_windows(*text_bytes(pa.array(texts, pa.string())))
    windows, labels = windows[first[:-1]], np.searchsorted(names, languages)
    weights = (len(labels) / (len(names) * np.bincount(labels)))[labels].astype(np.float32)
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), -(-len(labels) // 32)):
            shown = windows[rows]
            length = np.where(random.random(len(rows)) < 0.5, random.integers(16, WINDOW, len(rows)), WINDOW)
            shown[np.arange(WINDOW) >= length[:, None]] = 0
            network.train_step(shown, labels[rows], weights[rows], rate * (1 - epoch / epochs))
    return network


def train_on_documents(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", order: str = "doc_id",
                       per_language: int = 1000) -> ByteNetwork | None:
    """Train on documents where ``learn`` holds and ``lang`` is known; None if there are none with letters.

    The sample is bounded by ``per_language`` windows, one from a document, at a place and in an order that a
    hash of ``order`` gives.
    """
    chance = F.xxhash64(order, F.lit(17))
    start = 1 + F.pmod(chance, F.greatest(F.length(text) - WINDOW // 2, F.lit(1)))
    ranked = (docs.where(learn & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
              .select(F.substring(F.col(text), start.cast("int"), F.lit(WINDOW)).alias("part"), F.col(lang).alias("known"),
                      chance.alias("chance"))
              .withColumn("place", F.row_number().over(Window.partitionBy("known").orderBy("chance", "part"))))
    rows = ranked.where(F.col("place") <= per_language).orderBy("known", "place").select("part", "known").collect()
    return train([r.part for r in rows], [r.known for r in rows]) if rows else None


def _identify(network: ByteNetwork, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                windows, first = to_windows(*text_bytes(part.column("text")))
                each = np.concatenate([network.probabilities(network.pooled(windows[i:i + 32])[0])
                                       for i in range(0, len(windows), 32)])
                mean = np.add.reduceat(each, first[:-1], axis=0, dtype=np.float64) / np.diff(first)[:, None]
                best = mean.argmax(axis=1)
                yield pa.record_batch({c: part.column(c) for c in kept} | {
                    "lang_pred": pa.array(np.array(network.languages, object)[best], pa.string()),
                    "score": pa.array(np.minimum(mean[np.arange(len(best)), best], 1.0))})
    return run


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns ``keep``, from every whole text.

    NULL texts and texts without a letter get ``und`` with a score of 0, as does everything without a network.
    Equal probabilities go to the first language in alphabetical order.
    """
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    source = docs.select(*keep, F.col(text).alias("text"), lettered.alias("lettered"))
    if network is None:
        return source.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kept = [*keep, "lettered"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.select(*kept).schema)
    named = map_batches(source, _identify(network, kept), f"{schema}lang_pred string, score double")
    return named.select(*keep, F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
