"""A training corpus from raw documents: filter, de-duplicate, decontaminate and mix.

Each stage is a function of (spark, docs, base_dir) that returns the documents it keeps; its
result is written to the shared checkpoint folder and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.decontamination import drop_contaminated
from rivulet.llm.importance import resample
from rivulet.llm.jaccard import drop_near_duplicates
from rivulet.llm.mixing import mix_sources
from rivulet.llm.tables import stored
from rivulet.llm.toxicity import drop_toxic
from rivulet.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that importance resampling draws as good text."""
    return resample(docs, read_table(spark, base_dir, "labels"))


def keep_harmless(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic(docs, read_table(spark, base_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more in five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix_to_source_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or thinned out to flattened source weights, shuffled."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_source_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
