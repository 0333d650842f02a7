"""Word and shingle hashes of whole texts, computed for an Arrow batch at a time.

Words are runs of characters other than blank and U+0009 to U+000D, with A to Z lower-cased.
A word's 64-bit hash is a polynomial over its UTF-8 bytes, so the hashes of all words of a
batch come from one running sum instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + texts - 1`` of a batch, in text order.

    ``text`` is each word's text (counted from ``first``), ``code`` its hash, and ``counts``
    the number of words of each text. Word ``i`` is ``data[begin[i]:end[i]]``, as written.
    """

    first: int
    texts: int
    text: np.ndarray
    code: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, dtype=_U64)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_powers: dict[str, np.ndarray] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least ``length`` places."""
    if not _powers or len(_powers["up"]) < length:
        size = max(CHUNK_BYTES + 1, length)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=_U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=_U64)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), bounds


def words(column: pa.Array) -> Iterator[Words]:
    """The words of every text of a string column, in chunks of about ``CHUNK_BYTES``."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _chunk_words(data[bounds[first] : bounds[last]], bounds[first : last + 1], first)
        first = last


def _chunk_words(data: np.ndarray, bounds: np.ndarray, first: int) -> Words:
    texts = len(bounds) - 1
    starts = bounds - bounds[0]
    lowered = LOWER[data]
    inside = ~IS_BLANK[lowered]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    begin = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_BYTE_CODES[lowered] * up[: len(data)], dtype=_U64, out=sums[1:])
    code = mix((sums[end] - sums[begin]) * down[begin])
    text = np.searchsorted(starts, begin, side="right") - 1
    return Words(first, texts, text, code, np.bincount(text, minlength=texts), data, begin, end)


def shingles(chunk: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the text of each.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    long = np.array([], dtype=np.int64)
    if len(chunk.code) >= size:
        place = np.arange(len(chunk.code) - size + 1)
        long = place[chunk.text[place] == chunk.text[place + size - 1]]
    texts, codes = [chunk.text[long]], [_sequence(chunk.code, long, size)]
    begins = np.cumsum(chunk.counts) - chunk.counts
    for length in range(1, size):
        short = np.flatnonzero(chunk.counts == length)
        texts.append(short)
        codes.append(_sequence(chunk.code, begins[short], length))
    return np.concatenate(texts), np.concatenate(codes)


def _sequence(code: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    total = np.full(len(begin), length, dtype=_U64)
    for step in range(length):
        total = mix(total * _U64(_BASE) + code[begin + step])
    return total


def distinct_by_text(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of each text, ordered by text and code."""
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    return text[new], code[new]


def lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """An Arrow list column with the values of each text; ``text`` must be in ascending order."""
    offsets = np.zeros(texts + 1, dtype=np.int32)
    np.cumsum(np.bincount(text, minlength=texts), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
