"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct word shingles.  Two documents are linked when their sets' Jaccard
similarity reaches the threshold, and linked documents, directly or through others, form one group.

1. Two permutations make the whole signature: the first scatters the shingles over a ring of 2**32 places, the
   second is shifted by one place for each further coordinate (C-MinHash).  Bands of coordinates give buckets.
2. Every bucket has a leader, its smallest set.  Sets that share a bucket share its leader, so the groups
   around the leaders hold every candidate pair, with far fewer rows than the buckets.
3. Members are compared with their leader on full sets.  Those that it links need no further look at each other;
   the others are compared with the rest of the group in blocks, by one matrix product for all pairs of a block.
   Tasks return the links that connect a block, never its pairs.
4. Connected components of the links are the groups.

A pair at a similarity of exactly 0.8 shares none of the 30 bands of 4 coordinates with a probability of 2e-7.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.batches import map_batches, slices
from paylake.llm.components import connected_components
from paylake.llm.words import mix, text_bytes, window_hashes, word_hashes
from paylake.plans.staging import StagingArea, stage

BANDS, ROWS = 30, 4
BLOCK = 256
"""Sets of a group that are compared with each other in one piece of work."""
SKETCH_BYTES = 1 << 17


def permute(places: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 32-bit numbers, in place (each step can be undone)."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B), (16, 1)):
        np.right_shift(places, shift, out=scratch)
        np.bitwise_xor(places, scratch, out=places)
        np.multiply(places, np.uint32(factor), out=places)
    return places


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of each non-empty set of 64-bit hashes, one row for each set."""
    ring = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shifted, scratch = np.empty_like(ring), np.empty_like(ring)
    ring = permute(ring ^ np.uint32(0x5BD1E995), scratch)
    lowest = np.empty((coordinates, len(sets)), np.uint32)
    for k in range(coordinates):
        np.add(ring, np.uint32(k), out=shifted)
        lowest[k] = np.minimum.reduceat(permute(shifted, scratch), starts)
    return lowest.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each signature."""
    bands = signature.reshape(len(signature), -1, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, j])
    return keys.view(np.int64)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    windows, first = window_hashes(*word_hashes(*text_bytes(column)), width)
    return [np.unique(windows[a:b]) for a, b in zip(first[:-1], first[1:])]


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(width: int):
    """Arrow function: row_key, id, text to row_key, id, n_shingles, node (digest of the set) and band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SKETCH_BYTES):
                sets = shingle_sets(part.column("text"), width)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full, BANDS * ROWS)) if full else ())
                yield pa.record_batch({
                    "row_key": part.column("row_key"), "id": part.column("id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "node": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))})
    return run


def _sets(width: int):
    """Arrow function: text to node and the set itself, as the bytes of its sorted hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                yield pa.record_batch({"node": pa.array(map(_digest, sets), pa.binary()),
                                       "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return run


def _hashes(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint64) for v in values]


def _with_leader(least: Fraction):
    """Arrow function: whether each member's full set is linked with its leader's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(_hashes(batch.column("shingles")), _hashes(batch.column("leading"))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(common * least.denominator >= least.numerator * (len(a) + len(b) - common))
            yield pa.record_batch({"leader": batch.column("leader"), "node": batch.column("node"),
                                   "linked": pa.array(linked, pa.bool_())})
    return run


def block_links(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, least: Fraction) -> list[tuple[int, int]]:
    """Links between ``sets[rows]`` and ``sets[columns]`` that connect all that any of their links connect.

    A 0/1 matrix over the shingles that occur more than once gives all common counts in one product.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, at = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(at) > 1
    place = np.cumsum(shared) - 1
    owner, keep = np.repeat(np.arange(len(sets)), sizes), shared[at]
    owner, at = owner[keep], place[at[keep]]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for begin in range(0, int(shared.sum()), 4096):
        inside = (at >= begin) & (at < begin + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[inside], at[inside] - begin] = 1
        common += has[rows] @ has[columns].T
    union = sizes[rows][:, None] + sizes[columns][None, :] - common
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    links = []
    for i, j in np.argwhere(common.astype(np.int64) * least.denominator >= least.numerator * union.astype(np.int64)):
        a, b = int(rows[i]), int(columns[j])
        if root(a) != root(b):
            group[root(a)] = root(b)
            links.append((a, b))
    return links


def _compare_blocks(least: Fraction):
    """Arrow function over rows sorted by group and pair of blocks: the links between the two blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in slices(batch, "shingles")
                for row in zip(*(part.column(c).to_pylist() for c in ("leader", "left", "right", "side", "node", "shingles"))))
        for _, members in groupby(rows, key=lambda row: row[:3]):
            members = list(members)
            side = np.array([row[3] for row in members])
            left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
            if len(left) and len(right) and len(members) > 1:
                links = block_links([np.frombuffer(row[5], np.uint64) for row in members], left, right, least)
                yield pa.record_batch({"a": pa.array([members[i][4] for i, _ in links], pa.binary()),
                                       "b": pa.array([members[j][4] for _, j in links], pa.binary())})
    return run


def _links_beside_leaders(members: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Compare members that their leader doesn't link (``linked`` false) with all others of the group.

    Both kinds are dealt by hash into blocks of about ``BLOCK``.  Pairs of blocks are formed between the
    unlinked ones, and from them to the linked ones; two linked members are in one group already.
    """
    blocks = (members.groupBy("leader")
              .agg(F.count_if(~F.col("linked")).alias("loose"), F.count_if("linked").alias("tied"))
              .where("loose > 0 AND loose + tied > 1")
              .select("leader", F.ceil(F.col("loose") / BLOCK).cast("int").alias("loose_blocks"),
                      F.ceil(F.col("tied") / BLOCK).cast("int").alias("tied_blocks")))
    mine = F.pmod(F.xxhash64("node"), F.when(F.col("linked"), F.col("tied_blocks")).otherwise(F.col("loose_blocks"))).cast("int")
    # A linked block is numbered below zero, so it is always the left one; equal blocks have one side, 2.
    pairs = F.when(F.col("linked"), F.transform(F.sequence(F.lit(0), F.col("loose_blocks") - 1), lambda j: F.struct(
        (-1 - F.col("mine")).alias("left"), j.alias("right"), F.lit(0).alias("side")))).otherwise(F.transform(
            F.sequence(-F.col("tied_blocks"), F.col("loose_blocks") - 1), lambda j: F.struct(
                F.least(j, F.col("mine")).alias("left"), F.greatest(j, F.col("mine")).alias("right"),
                F.when(j == F.col("mine"), 2).when(j > F.col("mine"), 0).otherwise(1).alias("side"))))
    dealt = (members.join(blocks, "leader").withColumn("mine", mine)
             .select("leader", "node", F.inline(pairs)).join(sets, "node")
             .select("leader", "left", "right", "side", "node", "shingles"))
    together = dealt.repartition("leader", "left", "right").sortWithinPartitions("leader", "left", "right")
    return map_batches(together, _compare_blocks(least), "a binary, b binary")


def near_duplicates(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5,
                    threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns a row for each row of ``docs``: ``id``, ``row_key`` (hash of id and text), ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``keeper`` (true for the one row that stands for the
    group: smallest id, then smallest row_key).  Words are lower-cased (A-Z) and cut at ASCII white space.

    A document without words (NULL, empty, blank) has no shingles, is linked with nothing and is its own group.
    With fewer words than ``width`` the whole sequence is the one shingle.  NULL ids sort last; a group of
    NULL ids only has a NULL ``component_id``.  Exactly repeated rows share a row_key and so are all keepers or none.
    """
    area = StagingArea(spark)
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumn("row_key", F.xxhash64("id", "text"))
    sketches = stage(spark, map_batches(keyed, _sketch(width), f"row_key bigint, id {docs.schema[id].dataType.simpleString()}, "
                                        "n_shingles bigint, node binary, bands array<bigint>"), "sketches")
    nodes = (sketches.where("node IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands")))
    buckets = stage(spark, nodes.select("node", F.explode("bands").alias("bucket")), "buckets", area)
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = stage(spark, buckets.join(leaders.drop("last"), "bucket").where("node != leader")
                    .select("leader", "node").distinct(), "members", area)

    wanted = members.select("node").union(members.select("leader")).distinct()
    source = sketches.join(wanted, "node").groupBy("node").agg(F.min("row_key").alias("row_key")).select("row_key")
    texts = keyed.join(source, "row_key", "left_semi").dropDuplicates(["row_key"]).select("text")
    sets = stage(spark, map_batches(texts, _sets(width), "node binary, shingles binary"), "sets", area)
    leading = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("leading"))
    checked = stage(spark, map_batches(members.join(sets, "node").join(leading, "leader"), _with_leader(threshold),
                                       "leader binary, node binary, linked boolean"), "checked", area)
    links = stage(spark, checked.where("linked").select(F.col("leader").alias("a"), F.col("node").alias("b"))
                  .union(_links_beside_leaders(checked, sets, threshold)), "links", area)

    roots = connected_components(spark, links)
    rooted = (sketches.drop("bands").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node", F.encode(F.concat_ws(" ", "id", "row_key"), "UTF-8"))))
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first"))
    result = rooted.join(first, "root").select(
        "id", "row_key", "n_shingles", F.col("first.id").alias("component_id"),
        (F.col("row_key") == F.col("first.row_key")).alias("keeper"))
    result = stage(spark, result, "groups")
    area.clear()
    return result
