"""Document fingerprints made of improbable features.

Every 16-byte window of a text has an entropy, and some entropies are rare in the corpus.
Windows with rare entropies are a text's landmarks: of each run of neighbouring windows the
rarest wins, and windows that win often enough are the text's features. They go into Bloom
filters of 160 features each, chained to a digest as long as the text needs, so two texts
that share passages share bits whatever surrounds the passages.

Texts are compared as UTF-8 bytes. A null text counts as empty. An empty text has no features
and the fingerprint ``0:``; a text shorter than a window is a feature of its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rivulet.llm.textcodes import CHUNK_BYTES, mix, text_bytes

WINDOW = 16
# Neighbouring windows that compete, and the wins that make a window a feature.
RUN = 32
WINS = 8
LEVELS = 256

FILTER_BYTES = 256
FILTER_FEATURES = 160
_FILTER_BITS = 8 * FILTER_BYTES
_HASHES = 5

_BLOCK = 1 << 18
_COUNTS = np.arange(WINDOW + 1)
_REPETITION = np.round(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int32)
_STEP = np.diff(_REPETITION)
_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def _levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``data``: 0 for one repeated byte, higher for more variety.

    A window's entropy falls with the sum of n log n over its bytes' counts n. When the window
    moves on by one byte, that sum changes by what the byte it gains and the byte it loses add,
    which depends on how often each occurs in the rest of the window.
    """
    before = np.zeros(len(data), dtype=np.uint8)
    behind = np.zeros(len(data), dtype=np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += same
        behind[:-step] += same
    gained = np.cumsum(_STEP[before], dtype=np.int64)
    lost = np.cumsum(_STEP[behind], dtype=np.int64)
    sums = gained[WINDOW - 1 :]
    sums[1:] -= lost[: len(sums) - 1]
    return (LEVELS - 1) - sums * (LEVELS - 1) // _REPETITION[WINDOW]


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, bytes and text bounds of runs of texts of about ``CHUNK_BYTES``."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def _left_in_text(bounds: np.ndarray, start: int, size: int) -> np.ndarray:
    """For each of ``size`` bytes from ``start`` on, the bytes from it to the end of its text."""
    place = np.arange(start, start + size)
    first, last = np.searchsorted(bounds, [start, start + size - 1], side="right") - 1
    ends = bounds[first + 1 : last + 2]
    lengths = np.diff(np.concatenate(([start], np.minimum(ends, start + size))))
    return np.repeat(ends, lengths) - place


def entropy_rarity(texts: DataFrame, column: str = "text") -> list[int]:
    """How many windows of the corpus have each entropy level, over all texts of ``column``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in _chunks(batch.column(0)):
                for start in range(0, len(data) - WINDOW + 1, _BLOCK):
                    levels = _levels(data[start : start + _BLOCK + WINDOW - 1])
                    whole = _left_in_text(bounds, start, len(levels)) >= WINDOW
                    windows += np.bincount(levels[whole], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "windows": windows})

    counted = texts.select(column).mapInArrow(count, "level long, windows long")
    found = dict(counted.groupBy("level").agg(F.sum("windows")).collect())
    return [found.get(level, 0) for level in range(LEVELS)]


def _features(data: np.ndarray, bounds: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Positions of the windows that are features, in order.

    A text whose windows all fit into one filter has all of them as features.
    """
    wins = np.zeros(len(data), dtype=np.uint8)
    for start in range(0, len(data) - WINDOW - RUN + 2, _BLOCK):
        levels = _levels(data[start : start + _BLOCK + WINDOW + RUN - 2])
        best = (rank[levels] << 20) | np.arange(len(levels), dtype=np.int32)
        reach = 1
        while reach < RUN:
            best = np.minimum(best[:-reach], best[reach:])
            reach *= 2
        whole = _left_in_text(bounds, start, len(best)) >= WINDOW + RUN - 1
        won = np.bincount(best[whole] & 0xFFFFF, minlength=len(levels))
        wins[start : start + len(levels)] += won.astype(np.uint8)
    chosen = [np.flatnonzero(wins >= WINS)]
    lengths = np.diff(bounds)
    for text in np.flatnonzero((lengths > 0) & (lengths < WINDOW + FILTER_FEATURES)):
        chosen.append(np.arange(bounds[text], bounds[text] + max(1, lengths[text] - WINDOW + 1)))
    return np.unique(np.concatenate(chosen))


def _codes(data: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the window at each position; bytes past the text's end count as none."""
    end = bounds[np.searchsorted(bounds, at, side="right")]
    total = np.zeros(len(at), dtype=np.uint64)
    for step in range(WINDOW):
        inside = at + step < end
        value = data[np.minimum(at + step, len(data) - 1)].astype(np.uint64) + np.uint64(1)
        total += np.where(inside, mix(value * _FACTORS[step]), np.uint64(0))
    return mix(total)


def _digests(data: np.ndarray, bounds: np.ndarray, rank: np.ndarray) -> list[str]:
    at = _features(data, bounds, rank)
    code = _codes(data, bounds, at)
    text = np.searchsorted(bounds, at, side="right") - 1
    # A feature that a text repeats goes into its filters once.
    order = np.lexsort((at, code, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (code[order][1:] != code[order][:-1]) | (text[order][1:] != text[order][:-1])
    kept = np.sort(order[new])
    text, code = text[kept], code[kept]

    features = np.bincount(text, minlength=len(bounds) - 1)
    filters = -(-features // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    nth = np.arange(len(text)) - (np.cumsum(features) - features)[text]
    bits = np.zeros(int(filters.sum()) * _FILTER_BITS, dtype=np.uint8)
    for number in range(_HASHES):
        bit = (code >> np.uint64(11 * number)).astype(np.int64) % _FILTER_BITS
        bits[(first[text] + nth // FILTER_FEATURES) * _FILTER_BITS + bit] = 1
    packed = np.packbits(bits)
    return [
        f"{n}:{base64.b64encode(packed[a * FILTER_BYTES : (a + k) * FILTER_BYTES]).decode()}"
        for n, a, k in zip(features.tolist(), first.tolist(), filters.tolist())
    ]


def fingerprint(text: Column | str, rarity: list[int]) -> Column:
    """The fingerprint of each text: the number of features, a colon, and the filters in base 64.

    Fingerprints compare only when made with the same ``rarity`` (see ``entropy_rarity``), so
    keep it beside stored fingerprints.
    """
    rank = np.argsort(np.argsort(rarity, kind="stable"), kind="stable").astype(np.int32)

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, bounds in _chunks(texts):
            found.extend(_digests(data, bounds, rank))
        return pa.array(found, pa.string())

    return digest(text)


def _filters(digest: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter as 64-bit words, its number of set bits and its number of features."""
    count, _, packed = digest.partition(":")
    words = np.frombuffer(base64.b64decode(packed), dtype=np.uint64).reshape(-1, FILTER_BYTES // 8)
    features = np.full(len(words), FILTER_FEATURES)
    if len(words):
        features[-1] = int(count) - FILTER_FEATURES * (len(words) - 1)
    return words, np.bitwise_count(words).sum(axis=1, dtype=np.int64), features


def digest_likeness(a: str, b: str) -> float:
    """How much of the smaller of two fingerprints is in the other, from 0 to 1.

    Each filter of the smaller one takes its best counterpart. Their common bits count as far as
    they exceed what chance gives two filters with so many bits, over the most there could be;
    an excess within three standard deviations of chance counts as none.
    """
    if a == b:
        return 1.0
    small, large = sorted((_filters(a), _filters(b)), key=lambda digest: digest[2].sum())
    if not len(small[0]):
        return 0.0
    likeness = 0.0
    for word, ones, features in zip(*small):
        common = np.bitwise_count(large[0] & word).sum(axis=1, dtype=np.int64)
        share = large[1] / _FILTER_BITS
        chance = ones * share
        real = common > chance + 3 * np.sqrt(chance * (1 - share))
        most = np.maximum(np.minimum(ones, large[1]) - chance, 1e-9)
        likeness += features * min(1.0, float(np.max(np.where(real, (common - chance) / most, 0.0))))
    return float(likeness / small[2].sum())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """``digest_likeness`` of two columns of fingerprints; null where one is null."""
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([None if x is None or y is None else digest_likeness(x, y) for x, y in pairs], pa.float64())
