"""Shared fixtures: one local Spark session and the stored table sets.

The folder holding sf0.001, sf0.01, sf0.1 and odd is given by TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rivulet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    context = session.sparkContext
    if not (context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")):
        context.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def rows_of(df) -> list[tuple]:
    """Rows as tuples, sorted so that results compare as multisets."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
