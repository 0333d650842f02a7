"""Quality by importance resampling: documents drawn in proportion to how target-like they are.

Two generative models are counted over hashed n-grams of word shapes (letter case, digits,
symbols, length, repetition of the word before): one of the target text, documents labelled as
good, and one of all raw text. A document's importance is the ratio of its probabilities under
the two. Gumbel top-k sampling then draws documents without replacement with probabilities
proportional to importance: each log importance gets Gumbel noise seeded by a hash, and the k
largest sums are kept.

Unless given, k is the number of documents that are more target-like than the split which best
separates labelled good from labelled bad documents, so text that is good throughout is kept
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.labelled import labelled_texts
from rivulet.llm.selection import kth_largest
from rivulet.llm.tables import stored
from rivulet.llm.textcodes import Words, mix, words
from rivulet.sources.tables import read_table

BUCKETS = 1 << 14
# Labelled documents of each label that the target model and the split are learnt from.
TARGET_DOCUMENTS = 5000
_SMOOTHING = 0.5

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "symbol": (_BYTES > 32) & (_BYTES < 127) & ~np.array([chr(b).isalnum() for b in range(256)]),
}


def _ngrams(chunk: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of the shapes of single words and of neighbouring words."""
    length = chunk.end - chunk.begin

    def count(kind: str, most: int) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(_KINDS[kind][chunk.data])))
        return np.minimum(sums[chunk.end] - sums[chunk.begin], most)

    repeated = np.zeros(len(length), dtype=np.int64)
    repeated[1:] = (chunk.code[1:] == chunk.code[:-1]) & (chunk.text[1:] == chunk.text[:-1])
    shape = count("upper", 3) + 4 * (count("digit", 2) + 3 * (count("symbol", 4) + 5 * (np.minimum(length // 4, 4) + 5 * repeated)))
    code = mix(shape.astype(np.uint64) + np.uint64(1))
    pair = np.flatnonzero(chunk.text[1:] == chunk.text[:-1])
    both = mix(code[pair] * np.uint64(31) + code[pair + 1]) if len(pair) else code[:0]
    buckets = np.concatenate((code, both)) % np.uint64(BUCKETS)
    return np.concatenate((chunk.text, chunk.text[pair])), buckets.astype(np.int64)


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all ``text`` of a table; ``BUCKETS`` numbers."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in parts:
            for chunk in words(part.column(0)):
                total += np.bincount(_ngrams(chunk)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _log_importance(texts: pa.Array, ratio: np.ndarray) -> np.ndarray:
    total = np.zeros(len(texts))
    for chunk in words(texts):
        owner, bucket = _ngrams(chunk)
        total[chunk.first : chunk.first + chunk.texts] = np.bincount(owner, weights=ratio[bucket], minlength=chunk.texts)
    return total


def _best_split(good: np.ndarray, bad: np.ndarray) -> float:
    """Middle of the gap between two scores that leaves the fewest labels on the wrong side."""
    if not len(bad):
        return -np.inf
    score = np.concatenate((good, bad))
    is_good = np.arange(len(score)) < len(good)
    order = np.argsort(score, kind="stable")
    score, is_good = score[order], is_good[order]
    wrong = np.concatenate(([(~is_good).sum()], (~is_good).sum() + np.cumsum(np.where(is_good, 1, -1))))
    edges = np.concatenate(([-np.inf], (score[1:] + score[:-1]) / 2, [np.inf]))
    return float(edges[int(np.argmin(wrong))])


def uniform(*parts: Column | str, seed: int) -> Column:
    """A number between 0 and 1, both excluded, that is a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def importance_keys(docs: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[Column, Column, float]:
    """Columns for log importance and for its sum with Gumbel noise, and the good/bad split.

    The raw model counts every text of ``docs``; the target model the labelled good ones, at
    most ``TARGET_DOCUMENTS``. Without good labels every importance is 1. Null and empty texts
    have importance 1. Noise depends on doc_id and text alone, so repeated rows share it.
    """
    sample = stored(labelled_texts(docs, labels, "quality", TARGET_DOCUMENTS), "labelled-texts")
    target, raw = _bucket_counts(sample.where("label = 1")), _bucket_counts(docs)
    ratio = np.log(target + _SMOOTHING) - np.log(raw + _SMOOTHING)
    ratio -= np.log(target.sum() + _SMOOTHING * BUCKETS) - np.log(raw.sum() + _SMOOTHING * BUCKETS)
    if not target.any():
        ratio[:] = 0

    @F.arrow_udf("double")
    def log_importance(texts: pa.Array) -> pa.Array:
        return pa.array(_log_importance(texts, ratio))

    scored = np.array([tuple(row) for row in sample.select("label", log_importance("text")).collect()]).reshape(-1, 2)
    split = _best_split(scored[scored[:, 0] == 1, 1], scored[scored[:, 0] == 0, 1])
    weight = log_importance(F.col("text"))
    noise = -F.log(-F.log(uniform("doc_id", "text", seed=seed)))
    return weight, noise, split


def sampled(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> tuple[DataFrame, Column, float]:
    """A stored table of doc_id, log_importance and key for every row, the key's column
    expression over ``docs``, and the smallest key that is drawn.

    Rows that tie with the k-th largest key are all drawn.
    """
    weight, noise, split = importance_keys(docs, labels, seed)
    keys = stored(
        docs.select("doc_id", weight.alias("log_importance"), noise.alias("noise")).select(
            "doc_id", "log_importance", (F.col("log_importance") + F.col("noise")).alias("key")
        ),
        "importance",
    )
    wanted = keys.where(F.col("log_importance") >= split).count() if k is None else k
    return keys, weight + noise, kth_largest(keys, "key", wanted)


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, with all their columns."""
    _, key, least = sampled(docs, labels, k, seed)
    return docs.where(key >= F.lit(least))


def document_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log importance of every document and whether resampling keeps it.

    Returns doc_id, log_importance, key (with Gumbel noise) and kept.
    """
    docs = read_table(spark, base_dir, "documents")
    keys, _, least = sampled(docs, read_table(spark, base_dir, "labels"))
    return keys.withColumn("kept", F.col("key") >= F.lit(least))
