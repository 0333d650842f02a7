"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column | None = None
) -> DataFrame:
    """(text, label) of at most ``per_class`` labelled documents of label 1 and as many of label 0.

    The sample is the smallest hashes of doc_id, so it is the same in every run and whatever
    the partitioning. ``usable`` restricts it, as a condition on doc_id. Documents with a null
    or contradictory label are left out, as are null texts.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label in (0, 1)")
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("high")).where("label = high")
    picked = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).select("doc_id", "label")
        for value in (0, 1)
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * per_class rows
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    return texts.dropDuplicates(["doc_id"]).select("text", "label")
