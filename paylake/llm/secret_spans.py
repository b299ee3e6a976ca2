"""Secrets in texts: known formats, and values in credential contexts that are hard to guess."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paylake.llm.batches import map_batches, slices
from paylake.llm.guess_cost import Dictionary, guess_cost
from paylake.llm.words import text_bytes

#: Formats of known secrets, in the order of their kinds, with the group that must have the least length.
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "guess")
LEAST = {"assign": 6, "access": 20, "hex": 24}

#: A credential's name, a sign of assignment, and a value in one piece.
CONTEXT = re.compile(r"""(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_ -]?key|access[_ -]?key|credentials?)["']?\s*+(?::|=>?)\s*+["'`]?([^\s"'`<>|,;]{8,}+)""")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "api", "access", "credential")
#: Values that name where a secret comes from, or say that one belongs here.
REFERENCE = re.compile(r"""(?ai:(?:process|os|sys|env|environ|config|settings|self|this|args|options|params|secrets|vault)(?:\.\w+)+(?:[\[(].*)?"""
                       r"""|[$%]?\{.*|\$\(?\w+\)?|%\w+%|(?:your|my|some|the)[-_.]?\w*[-_.]\w+|.*(?:example|placeholder|changeme|redacted|xxxx|\*\*\*\*).*|\w+[-_]here)""")
HARD = 10.0
"""Values that take 10**10 guesses or more are secrets; fewer is a placeholder or a word."""

_HEX_BYTE = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))


def _long_hex(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a run of hexadecimal digits that is long enough."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _HEX_BYTE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]  # runs end where their text ends
    begins[cut], ends[cut - 1] = inside[cut + 1], inside[cut]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    found = np.zeros(len(offsets) - 1, bool)
    found[np.searchsorted(offsets, begin[end - begin >= LEAST["hex"]], "right") - 1] = True
    return found


def secret_spans(text: str, hex_too: bool = True, words: Dictionary | None = None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each secret in code points, by start, then in the order of ``KINDS``."""
    low, spans = text.lower(), []
    if any(word in low for word in CONTEXT_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
        known = [span[1:] for span in spans]
        # A known format may end inside a value; the rest belongs to the same secret, however easy the value is to guess.
        spans += [("guess", *m.span(1)) for m in CONTEXT.finditer(text)
                  if not any(a <= m.start(1) and m.end(1) <= b for a, b in known)
                  and (any(a < m.end(1) and m.start(1) < b for a, b in known) or not REFERENCE.fullmatch(m[1]) and guess_cost(m[1], HARD, words) >= HARD)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    if hex_too:
        spans += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """Replace what the spans cover; spans that overlap are replaced together."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(kept: list[str], redacted: bool, words: Dictionary | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                texts = column.to_pylist()
                found = [secret_spans(t or "", h, words) for t, h in zip(texts, _long_hex(*text_bytes(column)))]
                out = {c: part.column(c) for c in kept}
                out["spans"] = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], SPANS)
                if redacted:
                    out["redacted"] = pa.array([redact(t, s) if s else t for t, s in zip(texts, found)], pa.string())
                yield pa.record_batch(out)
    return run


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), redacted: bool = False,
                 words: Dictionary | None = None) -> DataFrame:
    """Find secrets in every whole text.

    Returns the columns ``keep`` and ``spans``, an array of (kind, start, end) in code points, one row for each
    row; with ``redacted`` also the text with its secrets replaced.  Kinds are ``assign`` (a value given to a
    credential's name), ``access`` (cloud access key ids), ``hex`` (long hexadecimal strings) and ``guess`` (other
    values in a credential context that take many guesses, and those that ``assign`` covers only in part).  ``words`` tells
    which words are easy to guess; without it, common English ones are.  References to variables and placeholders are
    no secrets.  Repeated rows are scanned each, and an empty table gives an empty result.  NULL and empty texts have no spans and stay as they are.
    """
    source = docs.select(*[c for c in keep if c != "text"], docs[text].alias("text"))
    kept = [c for c in keep if c != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.select(*kept).schema)
    return map_batches(source, _scan(kept, redacted, words),
                       f"{schema}spans array<struct<kind:string,start:bigint,end:bigint>>" + ", redacted string" * redacted)
