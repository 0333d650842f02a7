"""Mixing sources to target weights by Poisson replication.

A source whose share of the text is below its target weight is repeated, one above it thinned
out. Each document gets a number of copies from the Poisson distribution whose mean is its
source's repetition rate: a hash of the document is taken as the uniform number at which the
distribution is inverted, so a rerun or a recomputed partition draws the same copies. Copies
are then dealt to partitions and ordered within them by another hash, a global shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rivulet.llm.importance import uniform
from rivulet.llm.tables import stored
from rivulet.operators.joins import lookup_join
from rivulet.sources.tables import read_table

# Exponent that flattens source sizes into target weights where none are given.
FLATTENING = 0.7


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, total: float = 1.0) -> DataFrame:
    """(source, rate): how often each source is repeated on average.

    ``weights`` are the shares of the mixture's characters that sources shall have, in any unit;
    a source it does not name gets 0. By default a source weighs its number of characters to the
    power ``FLATTENING``. ``total`` is the mixture's size as a multiple of the input's. Documents
    without a source form a source of their own, named None. A source without text has rate
    ``total``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    sizes = stored(sizes, "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("weights must not be negative")
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    sums = weighted.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    scale = total * (sums[0] or 0.0) / sums[1] if sums[1] else 0.0
    rate = F.when(F.col("size") > 0, F.col("weight") * F.lit(scale) / F.col("size")).otherwise(F.lit(float(total)))
    return weighted.select("source", rate.alias("rate"))


def _invert(rate: float, chance: np.ndarray) -> np.ndarray:
    """For each chance, the smallest count whose cumulative Poisson probability reaches it."""
    reach = 12 * np.sqrt(rate) + 40
    counts = np.arange(max(0, int(rate - reach)), int(rate + reach) + 1)
    steps = np.log(rate) - np.log(np.maximum(counts, 1))
    steps[0] = 0
    logs = np.cumsum(steps)
    shares = np.exp(logs - logs.max())
    return counts[np.minimum(np.searchsorted(np.cumsum(shares) / shares.sum(), chance), len(counts) - 1)]


@F.arrow_udf(IntegerType())
def poisson_count(rate: pa.Array, chance: pa.Array) -> pa.Array:
    """Poisson counts with the means ``rate``, at the cumulative probabilities ``chance``."""
    rates, chances = rate.to_numpy(zero_copy_only=False), chance.to_numpy(zero_copy_only=False)
    counts = np.zeros(len(rates), dtype=np.int32)
    for value in np.unique(rates[rates > 0]):
        same = rates == value
        counts[same] = _invert(value, chances[same])
    return pa.array(counts)


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, total: float = 1.0, seed: int = 0
) -> DataFrame:
    """``docs`` repeated or thinned out to the target weights, in random order.

    All columns stay and ``copy`` counts a document's copies from 1 (a column of that name is
    replaced). Rows that agree in doc_id and text are drawn alike. See ``repetition_rates`` for
    the weights.
    """
    rates = repetition_rates(docs, weights, total)
    code = rates.select(F.xxhash64("source").alias("_source"), F.col("source").isNull().alias("_none"), F.col("rate").alias("_rate"))
    named = docs.drop("copy").withColumns({"_source": F.xxhash64("source"), "_none": F.col("source").isNull()})
    count: Column = poisson_count("_rate", uniform("doc_id", "text", seed=seed))
    copies = (
        lookup_join(named, code, ["_source", "_none"], "inner")
        .withColumn("_count", count)
        .where("_count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "_count")))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", F.length("text"), "copy"))
    )
    return copies.repartition("_order").sortWithinPartitions("_order").drop("_source", "_none", "_rate", "_count", "_order")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed to flattened source weights, in random order, with ``copy`` numbers."""
    return mix_sources(read_table(spark, base_dir, "documents"))
