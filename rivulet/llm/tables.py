"""Intermediate tables of a run, written to the cluster's shared checkpoint folder.

A written table cuts a long lineage: when an executor is lost, later steps reread the table
instead of repeating everything before it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming.checkpoints import new_run_folder

# Settings under which an intermediate table is written.
_WRITING = {
    # Documents are long, so the usual 10,000 rows at once take Python much memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextlib.contextmanager
def _writing(spark: SparkSession) -> Iterator[None]:
    usual = {key: spark.conf.get(key) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)


def stored(table: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``table`` written as Parquet to a fresh shared folder and read back from there.

    Readers hold up to thousands of rows of a row group in memory. Where single rows are very
    long, ``rows_at_once`` limits the rows of a row group.
    """
    spark = table.sparkSession
    folder = new_run_folder(spark, name)
    writer = table.write
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    with _writing(spark):
        writer.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
