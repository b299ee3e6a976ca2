"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a property that makes it a table lookup: the encoding of a text's prefix, cut before its
last token, is the encoding of that shorter prefix.  So each prefix has one last token.  It is the one vocabulary
entry that ends there (an automaton finds all entries ending at a position) and that merging would leave apart
from the last token before it.  Following these last tokens back from the end gives the exact ids, in time
proportional to the text, with no merge queue.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paylake.llm.batches import map_batches, slices

#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED = 400_000
"""Encoded words that a Python worker remembers; it forgets them all when they are more."""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Spaced(Exception):
    """A word that touches more white space than the single space it was cut at."""


class _Words(dict):
    """Ids of words, as bytes, encoded when first asked for."""

    def __init__(self, encoder: "PrefixEncoder", before: str):
        super().__init__()
        self.encoder, self.before = encoder, before

    def __missing__(self, word: str) -> bytes:
        if word[-1:].isspace() or self.before and (not word or word[0].isspace()):
            raise _Spaced
        if len(self) >= CACHED:
            self.clear()
        ids = self[word] = self.encoder.encode_pieces(self.before + word)
        return ids


class PrefixEncoder:
    """Encodes and decodes with the byte-level BPE vocabulary of a tokenizer file (its JSON text)."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocabulary, to_byte = spec["model"]["vocab"], byte_characters()
        self.merges, self.parts = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            if whole in self.parts or any(self.parts.get(t, (-1,))[0] >= rank for t in pair):
                raise ValueError(f"merge {rank} repeats a token or comes before its parts; prefixes would not be unique")
            self.merges[pair], self.parts[whole] = rank, (rank, *pair)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.automaton = ahocorasick.Automaton()
        for i, text in self.texts.items():
            if i not in self.parts or self.first_merge_across(*self.parts[i][1:]) == self.parts[i][0]:
                self.automaton.add_word(text.decode("latin-1"), (len(text), i))
        self.automaton.make_automaton()
        self.texts |= {i: text.encode() for text, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.apart: dict[tuple[int, int], bool] = {}
        self.first, self.later = _Words(self, ""), _Words(self, " ")
        self.sizes = np.zeros(max(self.texts) + 1, np.int64)
        for i, text in self.texts.items():
            self.sizes[i] = len(text)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.texts.get(i, b"") for i in range(len(self.sizes))), np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it is built, each with the rank of the merge that takes it in."""
        chain, until = [(token, inf)], inf
        while token in self.parts:
            until, token = self.parts[token][0], self.parts[token][side]
            chain.append((token, until))
        return chain[::-1]

    def first_merge_across(self, left: int, right: int) -> int | None:
        """Rank of the first merge that would join two neighbours while both are being built, if any.

        Merges run by rank, equal ones from left to right.
        """
        lefts, rights, i, j = self._edge(left, 2), self._edge(right, 1), 0, 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank = self.merges.get((a, b), inf)
            if rank < a_until and rank <= b_until and rank < inf:
                return rank
            if a_until == b_until == inf:
                return None
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_bytes(self, piece: bytes) -> list[int]:
        """Ids of one piece: the last token of each prefix, then back from the end."""
        last: list[tuple[int, int] | None] = [None] * (len(piece) + 1)
        apart = self.apart
        for end, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            start = end + 1 - size
            if last[end + 1] is None and (start == 0 or last[start] is not None):
                if start:
                    pair = last[start][1], token
                    if pair not in apart:
                        if len(apart) >= CACHED:
                            apart.clear()
                        apart[pair] = self.first_merge_across(*pair) is None
                    if not apart[pair]:
                        continue
                last[end + 1] = size, token
        ids, at = [], len(piece)
        while at:
            size, token = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def encode_pieces(self, text: str) -> bytes:
        return np.array([i for piece in PIECES.findall(text) for i in self.encode_bytes(piece.encode())], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers.  Special tokens' strings become those tokens.

        Pieces never reach across a single space between words, so words are encoded once and looked up afterwards.
        """
        if self.special and self.specials.search(text):
            return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self.encode(part)
                            for part in self.specials.split(text))
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except _Spaced:
            return self.encode_pieces(text)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts of several id sequences; sequence i is ``ids[first[i]:first[i + 1]]``."""
        sizes = self.sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        joined = self.bytes[np.repeat(self.places[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        return [joined[a:b].decode("utf-8", "replace") for a, b in zip(ends[first[:-1]], ends[first[1:]])]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> PrefixEncoder:
    return PrefixEncoder(tokenizer)


def _encode(tokenizer: str, text: str, kept: list[str], decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text):
                each = [np.frombuffer(encoder.encode(t or ""), np.int32) for t in part.column(text).to_pylist()]
                first, ids = np.cumsum([0, *map(len, each)]), np.concatenate(each)
                out = {c: part.column(c) for c in kept}
                out["ids"] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
                if decoded:
                    out["decoded"] = pa.array(encoder.decode(ids, first), pa.string())
                yield pa.record_batch(out)
    return run


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 decoded: bool = False) -> DataFrame:
    """Encode every whole text of ``docs`` with the byte-level BPE tokenizer file ``tokenizer``.

    Returns the columns ``keep`` and ``ids`` (array of int), one row for each row; with ``decoded`` also the
    text decoded from the ids, which equals the input.  A NULL or empty text has no ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return map_batches(docs.select(*dict.fromkeys((*keep, text))), _encode(spec, text, list(keep), decoded),
                       f"{kept}ids array<int>" + ", decoded string" * decoded)
