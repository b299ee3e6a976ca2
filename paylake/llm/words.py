"""Words and word windows of UTF-8 texts as 64-bit hashes, for whole Arrow batches at once.

The Arrow-batched operators of this package see a column of texts as one byte buffer plus offsets.
Splitting, lower-casing and hashing run over that buffer with numpy, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paylake.llm.batches import SLICE_BYTES

_BYTE = np.arange(256)
SPACES = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
"""Separators that leave punctuation inside the words."""

NOT_ALPHANUMERIC = (_BYTE < 0x80) & ~np.array([chr(b).isalnum() for b in _BYTE])
"""Separators that drop ASCII punctuation too; bytes of non-ASCII letters stay in the words."""

#: Characters (first, and the one after the last) of scripts without spaces between words: Thai, Lao, Tibetan, Burmese,
#: Khmer, Japanese and Chinese.
UNSPACED = ((0x0E01, 0x0E4F), (0x0E50, 0x0E5A), (0x0E81, 0x0EE0), (0x0F20, 0x0F34), (0x0F40, 0x0FBD), (0x1000, 0x104A),
            (0x1050, 0x10A0), (0x1780, 0x17D4), (0x17DC, 0x17EA), (0x3005, 0x3008), (0x3041, 0x30A0), (0x30A1, 0x30FB),
            (0x30FC, 0x3100), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0),
            (0x20000, 0x40000))
#: Punctuation and spaces that stand in texts of these scripts.
WIDE_PUNCTUATION = ((0x0E4F, 0x0E50), (0x0E5A, 0x0E5C), (0x0F01, 0x0F15), (0x104A, 0x1050), (0x17D4, 0x17DB), (0x2000, 0x200C),
                    (0x2010, 0x2070), (0x3000, 0x3004), (0x3008, 0x3021), (0x30A0, 0x30A1), (0x30FB, 0x30FC), (0xFF01, 0xFF10),
                    (0xFF1A, 0xFF21), (0xFF3B, 0xFF41), (0xFF5B, 0xFF66))

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTE + 32 * ((_BYTE >= ord("A")) & (_BYTE <= ord("Z")))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them; NULL counts as empty."""
    column = column.cast(pa.large_string())
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit reaches every output bit (the splitmix64 finisher)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the hash's base, and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _powers


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces begin and end, and the bytes of wide punctuation."""
    at = np.flatnonzero(data >= 0xE0)  # characters of three or four bytes
    byte = lambda i: data[np.minimum(at + i, len(data) - 1)].astype(np.int64) & 0x3F
    code = (data[at].astype(np.int64) & 0x0F) << 12 | byte(1) << 6 | byte(2)
    four = data[at] >= 0xF0
    code = np.where(four, code << 6 | byte(3), code)
    among = lambda ranges: np.searchsorted(np.ravel(ranges), code, "right") % 2 == 1
    alone, marks = among(UNSPACED), at[among(WIDE_PUNCTUATION)]
    return np.concatenate((at[alone], (at + 3 + four)[alone])), np.concatenate((marks, marks + 1, marks + 2))


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES,
                unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every lower-cased (A-Z) word: its 64-bit hash in reading order, and each text's first word's index.

    The second array has one entry more than there are texts, so text i has words ``first[i]:first[i + 1]``.
    With ``unspaced``, each character of a script without spaces is a word, and wide punctuation separates words too.
    A word's hash is a running polynomial of its bytes: two prefix sums subtracted and shifted to position 0.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = offsets
    if unspaced:
        around, marks = _wide_characters(data)
        inside[marks + 1] = False
        cut = np.concatenate((offsets, around))
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = cut[(cut > 0) & (cut < len(data))]  # words end where their text ends
    begins[cut], ends[cut - 1] = inside[cut + 1], inside[cut]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _base_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[_LOWER][data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start]), np.searchsorted(start, offsets)


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``width`` words of one text: the hashes, and each text's first window's index.

    A text with fewer words, one at least, has its whole sequence as its single window.
    """
    count = np.diff(first)
    windows = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(windows)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], windows)
    length = np.repeat(np.minimum(count, width), windows)
    folded = length.astype(np.uint64)
    for j in range(width):
        if len(count) and count[count > 0].min(initial=width) > j:
            folded = folded * np.uint64(_BASE) + words[at + j]
        else:
            go = length > j
            folded[go] = folded[go] * np.uint64(_BASE) + words[at[go] + j]
    return mix(folded), bounds
