"""Logged conversations as training texts, without the snapshots that longer logs repeat.

Chat services log the whole conversation again after each turn.  A hash of every prefix of turns shows which logs are the
start of another; an anti-join leaves the maximal ones, and only these are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
"""Turns that are worked on, and rendered, in one piece; longer conversations have several."""
_HASH = ["h1", "h2"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """The hash of all turns up to each turn, for (log, turn, h1, h2, n): running totals in blocks and over the blocks.

    A turn's hash holds its number, so that the exclusive or of the turns tells their order too.
    """
    measures = {**{h: F.bit_xor for h in _HASH}, "n": F.sum}
    blocks = turns.withColumn("block", F.floor(F.col("turn") / BLOCK))
    inside = Window.partitionBy("log", "block").orderBy("turn")
    earlier = Window.partitionBy("log").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("log", "block").agg(*(f(c).alias(c) for c, f in measures.items()))
    before = totals.select("log", "block", *(F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c, f in measures.items()))
    running = blocks.select("log", "block", *(f(c).over(inside).alias(c) for c, f in measures.items())).join(before, ["log", "block"])
    return running.select("log", *(F.col(h).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in _HASH), (F.col("n") + F.col("before_n")).alias("n"))


def chatml(role: Column, text: Column) -> Column:
    """One turn in ChatML.  Markers inside a turn are broken up, so that no text can end its turn."""
    plain = lambda part, otherwise: F.replace(F.coalesce(part, F.lit(otherwise)), F.lit("<|im_"), F.lit("< |im_"))
    return F.concat(F.lit("<|im_start|>"), plain(role, "unknown"), F.lit("\n"), plain(text, ""), F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """Render the conversations in ``turns`` (id, turn, role, text) that are no part of a longer one.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text`` in ChatML.  A conversation has one part for each 256 turn
    numbers, to be read in order.  Turns are numbered from the same start in all logs.  Of equal conversations the
    one with the smallest id is kept.  Repeated rows count once; turns with equal numbers stand in the order of role and
    text; turns with a NULL number come first, and rows with a NULL id form one conversation.
    """
    rows = turns.select(F.coalesce(F.col(id).cast("string"), F.lit("")).alias("log"), F.col(id).alias("id"),
                        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text")
    hashed = rows.select("log", "id", "turn", F.xxhash64("turn", "role", "text", F.isnull("text")).alias("h1"),
                         F.xxhash64(F.lit("second"), "text", "role", "turn").alias("h2")).distinct()
    whole = hashed.groupBy("log", "id").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("n"))
    numbered = hashed.groupBy("log", "turn").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("n"))
    longer = (_prefixes(numbered).join(whole.select("log", F.col("n").alias("all")), "log").where(F.col("n") < F.col("all"))
              .select(*_HASH, "n").distinct())
    kept = (whole.groupBy(*_HASH, "n").agg(F.min(F.struct("id", "log")).alias("first"))
            .join(longer, [*_HASH, "n"], "left_anti").select("first.log"))
    rendered = (rows.join(kept, "log", "left_semi").distinct().withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / BLOCK))
                .groupBy("id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    return rendered.select(F.col("id").alias("conv_id"), "part", F.size("turns").cast("long").alias("n_turns"),
                           F.array_join(F.transform("turns", lambda t: chatml(t.role, t.text)), "").alias("text"))
