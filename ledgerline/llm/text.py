"""Vectorized kernels over batches of UTF-8 texts.

The operators of this package run inside ``mapInArrow`` tasks.  They share one
representation: the bytes of many texts laid end to end, with offsets where
each text starts, as Arrow already stores them.  Words, windows of words and
byte windows are then NumPy arrays, so no Python code runs per word.

Strings are compared through 64-bit hashes.  A hash of the span ``[a, b)`` is
``sum(code[x_i] * M**(i - a))`` modulo 2**64, taken from one running sum, and
then mixed so that all bits are usable.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds the
#: working memory of a task; a longer text forms a slice of its own.
SLICE_BYTES = 2 << 20
#: The same for operators that handle each text by itself and so gain nothing
#: from more texts at once.  The kernels take tens of bytes for each byte of
#: text, and a task process keeps what it once took.
SHORT_SLICE_BYTES = 256 << 10

_MULTIPLIER = 0x9E3779B97F4A7C15 ^ 0b110  # odd, and 3 modulo 8
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Alphabet(NamedTuple):
    """How bytes form words: which belong to words, and the code of each."""

    in_word: np.ndarray
    code: np.ndarray


def alphabet(separators: bytes, lower: bool = False) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``lower`` folds A-Z."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += np.uint64(32)
    return Alphabet(in_word, mix(byte + np.uint64(1)))


WHITE_SPACE = b" \t\n\v\f\r"
#: Words between ASCII white space, as they are or with A-Z folded.
PLAIN = alphabet(WHITE_SPACE)
FOLDED = alphabet(WHITE_SPACE, lower=True)
#: Runs of ASCII letters and digits and of all other characters, A-Z folded.
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class Texts(NamedTuple):
    """Bytes of all texts end to end; text ``i`` is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words; text ``i`` has words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part have about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(total, total[a] + limit, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b


def texts(column: pa.Array) -> Texts:
    """The bytes behind a string column; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        at = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return Texts(data, at - at[0])


def words(t: Texts, of: Alphabet) -> Words:
    """Find the words of every text; a word never runs into the next text."""
    inside = np.zeros(len(t.data) + 2, bool)
    inside[1:-1] = of.in_word[t.data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    edges = t.at[(t.at > 0) & (t.at < len(t.data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(here & ~before)
    return Words(start, np.flatnonzero(here & ~after) + 1, np.searchsorted(start, t.at))


def _power(of: int, n: int) -> np.ndarray:
    known = _powers[of]
    if len(known) < n:
        grown = np.full(max(n, 2 * len(known)), of, np.uint64)
        grown[0] = 1
        known = _powers[of] = np.multiply.accumulate(grown)
    return known[:n]


def running(codes: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hash` takes the hash of any span."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_MULTIPLIER, len(codes)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)`` of what ``sums`` was made from."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


def word_hash(t: Texts, w: Words, of: Alphabet) -> np.ndarray:
    """A hash of each word."""
    return span_hash(running(of.code[t.data]), w.start, w.end)


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """Starts of all windows of ``size`` items that stay within one text."""
    n = int(first[-1])
    if n < size:
        return np.empty(0, np.int64)
    ok = np.ones(n - size + 1, bool)
    edges = first[1:-1]
    for back in range(1, size):
        at = edges - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return np.flatnonzero(ok)


def window_hash(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` items that begin at ``starts``."""
    return span_hash(running(hashes), starts, starts + size)


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` items lie in any of the windows at ``starts``."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + size, -1)
    return np.cumsum(depth[:-1]) > 0


def count_in(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each of the ranges between ``at``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]
