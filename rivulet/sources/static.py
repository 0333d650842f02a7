"""Small lookup tables built from literal values, e.g. a blocklist kept in configuration.

Any batch DataFrame with the same columns works in their place (a table, a file); these
helpers only save writing the schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

FLAG_SCHEMA = "key STRING, blocked BOOLEAN"


def flag_table(spark: SparkSession, keys: Iterable[str], flag: bool = True) -> DataFrame:
    """``key, blocked`` with every key flagged ``flag``: a blocklist from a list of names."""
    return spark.createDataFrame([(key, flag) for key in keys], FLAG_SCHEMA)
