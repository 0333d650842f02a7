"""Landed tables: one Parquet file (or directory) per table under a base folder.

``read_table`` gives a batch DataFrame; ``stream_table`` reads the same table as a file
stream, so a streaming job can be replayed over rows that were already landed. Files already
present are read by the first micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``base_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


# A file moved into place keeps its old modification time, so no file is too old to be read.
ANY_AGE = "36500d"

# Files per micro-batch when a stored table is replayed through handlers that persist their
# raw micro-batch, so that each persisted micro-batch stays bounded however large the table.
REPLAY_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``, with the schema taken from the stored file.

    A file source cannot watch a single file, so the folder is watched with a glob that
    selects this table's file(s) only. With ``max_files_per_trigger`` at most that many files
    form one micro-batch; without it the stored files form the first micro-batch, which suits
    handlers whose per-batch results must not depend on how files are cut into batches.
    """
    path = table_path(base_dir, name).rstrip("/")
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, file_name = path.rsplit("/", 1)
    single_file = all(f.rstrip("/").rsplit("/", 1)[-1] == file_name for f in stored.inputFiles())
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
