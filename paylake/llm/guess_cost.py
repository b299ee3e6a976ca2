"""How many guesses a password takes: the cheapest way to put it together from guessable parts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.batches import map_batches, slices
from paylake.plans.staging import StagingArea, stage

#: Passwords and parts of them that guessers try first, commonest first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "secret", "changeme", "default", "test", "example", "user",
    "root", "guest", "master", "dragon", "monkey", "sunshine", "princess", "football", "iloveyou", "shadow", "hello",
    "summer", "winter", "spring", "autumn", "pass", "token", "key", "none", "null", "true", "false", "your", "here")
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LONGEST = 40
"""Characters in the longest part that is looked up; a longer repeat or walk counts as several."""
MERGE_ROWS = 1_000_000
"""Counted words that a task holds before it merges equal ones."""

_WALKS = {row[i:i + 2][::step] for row in KEYBOARD_ROWS for i in range(len(row) - 1) for step in (1, -1)}


def _character_cost(character: str) -> float:
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


class Dictionary:
    """Words by how soon a guesser tries them, and how predictable a letter is after the two before it."""

    def __init__(self, words: Iterable[str]):
        """``words`` come commonest first; well-known passwords go before them."""
        self.ranks = {word: log10(2 + rank) for rank, word in enumerate(dict.fromkeys((*COMMON_WORDS, *words)))}
        seen = np.zeros((27, 27, 27))
        for word in self.ranks:
            codes = self.codes(word)
            np.add.at(seen, (codes[:-2], codes[1:-1], codes[2:]), 1)
        seen[:, :, 0] = 0
        shorter = seen.sum(axis=0)
        pair = (shorter + 3 / 26) / (shorter.sum(axis=1, keepdims=True) + 3)
        self.letters = (-np.log10((seen + 3 * pair) / (seen.sum(axis=2, keepdims=True) + 3))).tolist()

    @staticmethod
    def codes(word: str) -> np.ndarray:
        """Two zeros for the word's begin, then 1 to 26 for a to z; other letters are zeros too."""
        return np.array([0, 0, *(ord(c) - 96 if "a" <= c <= "z" else 0 for c in word)])

    def cost(self, word: str) -> float:
        """The word's own cost, or for an unknown word that of its letters one after another."""
        if word in self.ranks:
            return self.ranks[word]
        if not (word.isascii() and word.isalpha()):
            return inf
        a = b = total = 0
        for c in map(ord, word):
            total += self.letters[a][b][c - 96]
            a, b = b, c - 96
        return total + log10(len(word))


@cache
def english() -> Dictionary:
    """The words of Python's own documentation, for use without a corpus."""
    from pydoc_data.topics import topics

    counts = Counter(re.findall("[a-z]{3,}", " ".join(topics.values()).lower()))
    return Dictionary(word for word, _ in counts.most_common())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the words of a task's texts and how often they occur, merged while they fit in memory."""
    merged = lambda parts: pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
    held, rows = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = pc.list_flatten(pc.split_pattern_regex(pc.utf8_lower(part.column("text")), r"[^\pL]+")).drop_null()
            length = pc.utf8_length(words)
            counts = pc.value_counts(words.filter(pc.and_(pc.greater(length, 2), pc.less_equal(length, LONGEST))))
            held.append(pa.table({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")}))
            rows += held[-1].num_rows
            if rows > MERGE_ROWS:
                held = [merged(held)]
                rows = held[0].num_rows
                if rows > MERGE_ROWS // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
    if held:
        yield from merged(held).to_batches()


def learn_words(docs: DataFrame, text: str = "text", size: int = 50_000) -> Dictionary:
    """A dictionary of the ``size`` commonest words (3 letters or more) of all texts; equally common ones in alphabetical order."""
    counts = map_batches(docs.select(F.col(text).alias("text")), _count_words, "word string, n long")
    area = StagingArea(docs.sparkSession)
    counts = stage(docs.sparkSession, counts.groupBy("word").agg(F.sum("n").alias("n")), "words", area)
    # A rough count that few more than `size` words reach, so that no task sends `size` words of its own.
    level, least, found = F.floor(4 * F.log2("n")), 0, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        least, found = row.level, found + row.words
        if found >= size:
            break
    common = counts.where(level >= least).orderBy(F.desc("n"), "word").limit(size).collect()
    area.clear()
    return Dictionary(row.word for row in common)


def part_cost(value: str, start: int, end: int, words: Dictionary) -> float:
    """Guesses for one part of a value, as a power of ten.

    The cheapest of word, date, repeat, keyboard walk, copy of the part right before, and brute force.
    """
    part = value[start:end]
    low = part.lower()
    cost = sum(map(_character_cost, part))
    cost = min(cost, words.cost(low))
    if DATE.fullmatch(part):
        cost = min(cost, log10(120 * (1 if len(part) == 4 else 365)))
    if len(part) >= 3 and len(set(part)) == 1:
        cost = min(cost, _character_cost(part[0]) + log10(len(part)))
    if len(part) >= 3 and all(low[i:i + 2] in _WALKS for i in range(len(low) - 1)):
        cost = min(cost, log10(40 * len(part)))
    if part != low:
        cost += log10(2 if part.istitle() or part.isupper() else 2 + sum(c.isupper() for c in part))
    if part == value[max(0, 2 * start - end):start]:
        cost = min(cost, log10(1 + len(part)))
    return cost


def guess_cost(value: str, enough: float = inf, words: Dictionary | None = None) -> float:
    """Guesses for a whole value, as a power of ten: the cheapest of all ways to cut it into parts.

    ``cheapest[i]`` is the cost of the first i characters; each further part doubles the guesses.  Once all places where
    the next part can start cost ``enough``, so does the whole value, and the cost up to there is returned.
    """
    words, cheapest = words or english(), [0.0]
    for end in range(1, len(value) + 1):
        cheapest.append(min(cheapest[start] + part_cost(value, start, end, words) + (log10(2) if start else 0)
                            for start in range(max(0, end - LONGEST), end)))
        if min(cheapest[-LONGEST:]) >= enough:
            break
    return cheapest[-1]
