"""Log-probabilities of texts under an n-gram model of the corpus, as a weighted automaton with failure arcs.

The states of the automaton are the runs of tokens (shorter than ``order``) that occur in the training texts.  From a
state, an arc for each token that followed it there carries the smoothed probability of that token; for any other token
a failure arc leads to the state without the oldest token, at the price of that state's backoff weight.  A text is read
once from left to right.  Probabilities are smoothed towards those of the shorter state, in proportion to ``PRIOR``:

    p(w | state) = (count(state w) + PRIOR * p(w | shorter state)) / (count(state) + PRIOR)

so all that a text needs to know of the corpus are the counts of its own runs.  Documents are dealt into blocks of
bounded size.  Each block asks for the counts of its distinct runs, hashed and sorted; the runs of all blocks meet by
ranges of the hash, where they are added up and sent back.  No task holds the whole model, however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.batches import on_executors, slices
from paylake.llm.words import mix, text_bytes, word_hashes
from paylake.plans.staging import stage

PRIOR = 8.0
"""How many occurrences of a state the probabilities of the shorter state are worth."""
BLOCK_BYTES = 8 << 20
END = np.uint64(0x2545F4914F6CDD1D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with an end after each text, and each text's first token's index."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in table.to_batches():
        for part in slices(batch, "text"):
            found, first = word_hashes(*text_bytes(part.column("text")))
            words.append(np.insert(found, first[1:], END))
            counts.append(np.diff(first) + 1)
    return np.concatenate(words), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def _runs(tokens: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """``[n - 1, i]``: the hash of the n tokens up to token i, with n in its lowest three bits; 0 where the text has fewer."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    runs, longer = np.zeros((order, len(tokens)), np.uint64), tokens
    for n in range(1, order + 1):
        if n > 1:
            longer = np.concatenate((longer[:1], mix(longer[:-1] * _FACTOR + tokens[1:])))
        runs[n - 1] = np.where(place >= n - 1, longer & ~np.uint64(7) | np.uint64(n), 0)
    return runs


def _pack(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones: high bytes of small values compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _ask(order: int, ranges: int):
    """Each block's distinct runs and their counts in its training texts, by range of the hash."""
    def run(key: tuple, block: pa.Table) -> pa.Table:
        tokens, first = _tokens(block)
        learn = np.repeat(block.column("learn").to_numpy(), np.diff(first))
        distinct, at = np.unique(_runs(tokens, first, order), return_inverse=True)
        counts = np.bincount(at.reshape(order, -1)[:, learn].ravel(), minlength=len(distinct))
        target = ((distinct >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(target)) + 1).tolist(), len(target)]
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"range": pa.array([int(target[p.start]) for p in parts], pa.int64()),
                         "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         "runs": pa.array([_pack(np.diff(distinct[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                         "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary())})
    return run


def _answer(key: tuple, asked: pa.Table) -> pa.Table:
    """Counts over all blocks for one range: a row for each block, and one without a block for the range's tokens."""
    runs = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in asked.column("runs").to_pylist()]
    distinct, at = np.unique(np.concatenate(runs), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, at, np.concatenate([_unpack(x, np.int64) for x in asked.column("counts").to_pylist()]))
    totals[distinct == 0] = 0
    words = totals[distinct & np.uint64(7) == 1]
    cuts = np.cumsum([0, *(len(r) for r in runs)])
    return pa.table({"block": pa.array([*asked.column("block").to_pylist(), None], pa.int64()),
                     "range": pa.array([key[0].as_py()] * (len(runs) + 1), pa.int64()),
                     "counts": pa.array([*(_pack(totals[at[a:b]]) for a, b in zip(cuts, cuts[1:])), None], pa.binary()),
                     "tokens": pa.array([*[0] * len(runs), int(words.sum())], pa.int64()),
                     "known": pa.array([*[0] * len(runs), int((words > 0).sum())], pa.int64())})


def traverse(arcs: np.ndarray, failures: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Read all texts from left to right, one token of each at a step, and add up their arcs.

    ``counts[n, i]``, ``arcs[n, i]`` and ``failures[n, i]`` belong to token i read in a state of n tokens: how often the
    token followed it in training, the log-probability of its arc, and the weight of the state's failure arc.
    """
    length, top = np.diff(first), len(arcs) - 1
    longest = np.argsort(-length, kind="stable")
    reading = np.searchsorted(-length[longest], -np.arange(length.max(initial=0)))  # texts longer than each step
    step = np.arange(len(counts[0])) - np.repeat(first[:-1], length)
    rank = np.empty(len(length), np.int64)
    rank[longest] = np.arange(len(length))
    side_by_side = np.lexsort((np.repeat(rank, length), step))
    arcs, failures, counts = arcs[:, side_by_side], failures[:, side_by_side], counts[:, side_by_side]
    state, total, begin = np.zeros(len(length), np.int64), np.zeros(len(length)), 0
    for n in reading.tolist():
        at, now = np.arange(begin, begin + n), state[:n]
        while len(fail := np.flatnonzero((now > 0) & (counts[now, at] == 0))):
            total[fail] += failures[now[fail], at[fail]]
            now[fail] -= 1
        total[:n] += arcs[now, at]
        state[:n] = np.where(counts[now, at] > 0, np.minimum(now + 1, top), 0)
        begin += n
    scores = np.empty(len(length))
    scores[longest] = total
    return scores


def _score(order: int, tokens_learnt: int, words_learnt: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = _tokens(block)
        _, at = np.unique(_runs(tokens, first, order), return_inverse=True)
        told = answers.sort_by("range").column("counts").to_pylist()
        counts = np.concatenate([np.zeros(0, np.int64), *(_unpack(x, np.int64) for x in told)])[at.reshape(order, -1)]
        chance = (counts[0] + 1) / (tokens_learnt + words_learnt + 1)
        arcs, failures = np.log10(chance)[None].repeat(order, 0), np.zeros((order, len(tokens)))
        base = arcs[0]
        for n in range(1, order):
            state = np.concatenate(([0], counts[n - 1][:-1]))
            chance = (counts[n] + PRIOR * chance) / (state + PRIOR)
            arcs[n], failures[n] = np.log10(chance), np.log10(PRIOR / (state + PRIOR))
        added = lambda values: np.add.reduceat(values, first[:-1])
        return pa.table({"id": block.column("id"), "learn": block.column("learn"), "n_tokens": pa.array(np.diff(first)),
                         "n_known": pa.array(added((counts[0] > 0).astype(np.int64))),
                         "base_score": pa.array(added(base)), "score": pa.array(traverse(arcs, failures, counts, first))})
    return run


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", order: int = 2,
                spread: Column | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10-probability of every text under the ``order``-gram model of the texts where ``learn`` holds.

    Tokens are words between blanks with A-Z lower-cased, and one end after each text.  Returns ``id``, ``learn``,
    ``n_tokens``, ``n_known`` (tokens known from training), ``train_tokens``, ``base_score`` (each token by itself, one
    added to each count) and ``score`` (with backoff).

    NULL and empty texts consist of the end alone.  A NULL in ``learn`` counts as false.  Each repeated row is learnt and
    scored by itself.  Without training texts every token has the same probability; an empty table gives an empty result.

    ``spread`` deals the rows into blocks.  Its value for a row must not change when the row is read again; the default,
    id and text, puts rows repeated in full into one block, so name the row's place in its file where these are many.
    """
    size = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    blocks = 1 + ((size[0] or 0) + size[1]) // block_bytes
    where = F.pmod(F.xxhash64(spread if spread is not None else F.struct(id, text)), F.lit(blocks))
    source = on_executors(docs.select(where.alias("block"), F.col(id).alias("id"), F.col(text).alias("text"),
                                      F.coalesce(learn, F.lit(False)).alias("learn")))
    asked = source.select("block", "text", "learn").groupBy("block").applyInArrow(
        _ask(order, blocks), "range long, block long, runs binary, counts binary")
    answers = stage(spark, asked.groupBy("range").applyInArrow(
        _answer, "block long, range long, counts binary, tokens long, known long"), "run-counts")
    tokens, known = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    told = answers.where("block IS NOT NULL").select("block", "range", "counts")
    scored = source.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _score(order, tokens, known),
        f"id {source.schema['id'].dataType.simpleString()}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
