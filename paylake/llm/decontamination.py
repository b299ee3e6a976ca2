"""Benchmark passages in documents, found by greedy string tiling.

Tiles are runs of words that a document shares with a benchmark item.  The longest run is marked first, then the
longest among words not yet marked, down to a least length.  What the tiles cover of the item decides, so a
passage is found when its sentences stand in another order.

Running (Karp-Rabin) hashes of all windows of the least length are the seeds.  A filter of bounded size, built
from the benchmark's seeds, drops nearly all of a document's windows where they are read; the rest meet the
benchmark in a join.  Only pairs whose shared seeds could cover enough of the item are tiled.  A tile is a chain of
seeds that advance together, so no text is needed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.batches import map_batches, slices
from paylake.llm.words import NOT_ALPHANUMERIC, text_bytes, window_hashes, word_hashes
from paylake.plans.staging import StagingArea, stage

TILE = 5
"""Words in the shortest tile, and in a seed."""
FILTER_BITS = 27
"""The seed filter has at most 2**27 bits (16 MB); with more seeds it lets more through, which the join drops."""


def _seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of TILE words, each text's first window's index, and each text's number of words."""
    words, first = word_hashes(*text_bytes(batch.column("text")), NOT_ALPHANUMERIC, unspaced=True)
    seeds, begin = window_hashes(words, first, TILE)
    return seeds.view(np.int64), begin, np.diff(first)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            seeds, begin, words = _seeds(part)
            yield pa.record_batch({"item": part.column("item"), "item_words": pa.array(words, pa.int64()),
                                   "seeds": pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(seeds))})


def _filter_places(seeds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that a seed sets."""
    mask = np.int64((1 << bits) - 1)
    return seeds & mask, (seeds >> np.int64(32)) & mask


def _short_seeds(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first place of each run of ``width`` words: the text, the place and the run's hash."""
    words, first = word_hashes(*text_bytes(batch.column("text")), NOT_ALPHANUMERIC, unspaced=True)
    seeds, begin = window_hashes(words, first, width)
    seeds, text = seeds.view(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(begin))
    order = np.lexsort((seeds, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (np.diff(seeds[order]) != 0)
    kept = order[new & (np.diff(first)[text[order]] >= width)]
    return text[kept], kept - begin[text[kept]], seeds[kept]


def _document_seeds(filled: np.ndarray, bits: int, short: list[int]):
    """Arrow function: the places and hashes of the windows that pass the filter.

    ``short`` lists the lengths of items with fewer than TILE words; these are looked for as whole runs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << bits, bool)
        flags[filled] = True
        for batch in batches:
            for part in slices(batch, "text"):
                seeds, begin, words = _seeds(part)
                a, b = _filter_places(seeds, bits)
                hits = np.flatnonzero(flags[a] & flags[b])
                text = np.searchsorted(begin, hits, "right") - 1
                long = words[text] >= TILE
                hits, text = hits[long], text[long]
                yield _by_document(part, TILE, text, hits - begin[text], seeds[hits])
                for width in short:
                    text, at, seeds = _short_seeds(part, width)
                    a, b = _filter_places(seeds, bits)
                    hit = flags[a] & flags[b]
                    order = np.lexsort((at[hit], text[hit]))
                    yield _by_document(part, width, text[hit][order], at[hit][order], seeds[hit][order])
    return run


def _by_document(batch: pa.RecordBatch, width: int, text: np.ndarray, at: np.ndarray, seeds: np.ndarray) -> pa.RecordBatch:
    """A row for each text that has seeds, with their places and hashes in order."""
    texts, first = np.unique(text, return_index=True)
    offsets = pa.array(np.append(first, len(text)), pa.int32())
    return pa.record_batch({"row_key": batch.column("row_key").take(pa.array(texts)), "width": pa.array(np.full(len(texts), width), pa.int64()),
                            "at": pa.ListArray.from_arrays(offsets, pa.array(at, pa.int64())), "found": pa.ListArray.from_arrays(offsets, pa.array(seeds))})


def _longest_tiles(at: np.ndarray, seeds: np.ndarray, item_at: np.ndarray, item_seeds: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The longest tiles, all of one length, that don't overlap: those first in the document, then in the item.

    One pass over the document's seeds keeps the length of the chain that ends at each place of the item, so memory
    grows with both texts' lengths and not with the number of matches.
    """
    order = np.argsort(item_seeds, kind="stable")
    low, high = (np.searchsorted(item_seeds[order], seeds, side).tolist() for side in ("left", "right"))
    chains = np.zeros(item_at[-1] + 3, np.int64)  # at q + 1: seeds in the chain that ends at the item's place q
    taken = np.zeros(item_at[-1] + least, bool)
    last, longest, end, found = -2, 0, 0, []
    for place, a, b in [*zip(at.tolist(), low, high), (-1, 0, 0)]:
        here = item_at[order[a:b]] + 1
        grown = np.zeros_like(chains)
        follows = place == last + 1
        grown[here] = chains[here - 1] + 1 if follows else 1
        ended = np.flatnonzero(chains[:-1] * (grown[1:] == 0) if follows else chains)
        sizes = chains[ended]
        if len(ended) and sizes.max() >= longest:
            if sizes.max() > longest:
                longest, end, found = int(sizes.max()), 0, []
                taken[:] = False
            words, start = longest + least - 1, last - longest + 1
            starts = ended[sizes == longest] - longest
            free = starts[~(taken[starts] | taken[starts + words - 1])]
            if start >= end and len(free):
                found.append((words, start, int(free[0])))
                taken[free[0]:free[0] + words] = True
                end = start + words
        chains, last = grown, place
    return found


def tiles(at: np.ndarray, seeds: np.ndarray, item_seeds: np.ndarray, least: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling of a document and an item: length and places (in document and item) of each tile.

    Seeds are hashes of ``least`` words; ``at`` has the places of the document's, in order.  The longest tile is taken
    first; among equals, the first in the document, then in the item.
    """
    item_at, found = np.arange(len(item_seeds)), []
    while len(at) and len(item_at):
        longest = _longest_tiles(at, seeds, item_at, item_seeds[item_at], least)
        if not longest:
            break
        found += longest
        covered, item_covered = np.zeros(at[-1] + least, bool), np.zeros(len(item_seeds) + least, bool)
        for words, p, q in longest:  # no later tile may hold a seed that reaches into these
            covered[max(p - least + 1, 0):p + words] = True
            item_covered[max(q - least + 1, 0):q + words] = True
        left = ~covered[at]
        at, seeds, item_at = at[left], seeds[left], item_at[~item_covered[item_at]]
    return found


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function over pairs of a document and an item: what the tiles cover of the item."""
    for batch in batches:
        at, seeds, item_seeds = (batch.column(c) for c in ("at", "found", "seeds"))
        found = [tiles(*(column[i].values.to_numpy() for column in (at, seeds, item_seeds)), width)
                 for i, width in enumerate(batch.column("width").to_pylist())]
        yield pa.record_batch({c: batch.column(c) for c in ("row_key", "item", "item_words")} | {
            "n_tiles": pa.array([len(f) for f in found], pa.int64()), "covered": pa.array([sum(t[0] for t in f) for f in found], pa.int64())})


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Documents that hold ``least`` or more of a benchmark item's words in tiles.

    Returns a row for each such document and item: ``id``, ``row_key`` (hash of id and text), ``item_id``,
    ``item_words``, ``covered`` (words in tiles) and ``n_tiles``.  Words are runs of letters and digits, lower-cased
    (A-Z); in scripts without spaces, such as Chinese, each character is a word.
    Items of fewer than five words match where a document has all their words in a row.  NULL and empty texts hold nothing.
    Repeated rows of ``docs`` share a row_key and give one row; repeated items are one item.
    """
    area = StagingArea(spark)
    items = (benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
             .withColumn("item", F.xxhash64("item_id", "text")).dropDuplicates(["item"]))
    sequences = stage(spark, map_batches(items.select("item", "text"), _item_seeds, "item bigint, item_words bigint, seeds array<bigint>")
                      .withColumn("width", F.least("item_words", F.lit(TILE).cast("long"))), "item-seeds", area)
    seeds = sequences.select("item", "item_words", "width", F.posexplode("seeds").alias("item_at", "seed"))
    short = sorted(r.item_words for r in sequences.where(F.col("item_words") < TILE).select("item_words").distinct().collect())
    bits = min(FILTER_BITS, max(10, (64 * seeds.count()).bit_length()))
    mask = (1 << bits) - 1
    filled = (seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(mask), F.shiftright("seed", 32).bitwiseAND(mask))).alias("bit"))
              .groupBy(F.shiftright("bit", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 31 AS INT)))").alias("flags")))
    packed = filled.toPandas()  # 2**22 rows at most
    places = np.flatnonzero((packed["flags"].to_numpy(np.int64)[:, None] >> np.arange(32)) & 1)
    places = packed["word"].to_numpy(np.int64)[places // 32] * 32 + places % 32

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("row_key", F.xxhash64("id", "text"))
    hits = stage(spark, map_batches(source.select("row_key", "text"), _document_seeds(places, bits, short),
                                    "row_key bigint, width bigint, at array<bigint>, found array<bigint>"), "hits", area)
    shared = hits.select("row_key", "width", F.explode(F.array_distinct("found")).alias("seed")).join(seeds, ["seed", "width"])
    reached = F.size(F.array_distinct(F.flatten(F.transform(F.collect_set("item_at"), lambda q: F.sequence(q, q + F.col("width") - 1)))))
    pairs = (shared.groupBy("row_key", "item", "width", "item_words").agg(reached.alias("reached"))
             .where(F.col("reached") * least.denominator >= F.col("item_words") * least.numerator).select("row_key", "item"))
    together = pairs.join(sequences, "item").join(hits, ["row_key", "width"])
    covered = stage(spark, map_batches(together, _tile, "row_key bigint, item bigint, item_words bigint, n_tiles bigint, covered bigint")
                    .where(F.col("covered") * least.denominator >= F.col("item_words") * least.numerator)
                    .dropDuplicates(["row_key", "item"]), "covered", area)
    ids = source.select("id", "row_key").join(covered.select("row_key").distinct(), "row_key", "left_semi").distinct()
    result = stage(spark, covered.join(ids, "row_key").join(items.select("item", "item_id"), "item")
                   .select("id", "row_key", "item_id", "item_words", "covered", "n_tiles"), "overlaps")
    area.clear()
    return result
