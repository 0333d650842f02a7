"""A search index of landed text files: which files hold a word, and how much it marks them.

The stored index is cut into folders by a hash of the word and sorted by word inside, so looking
a word up reads one folder and, there, only the row groups whose range holds the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.files import distinct_lines
from rivulet.operators.words import tokens

POSTING = "word STRING, file_name STRING, counts BIGINT, first_line INT, score DOUBLE"
FOLDERS = 256


def word_postings(lines: DataFrame) -> DataFrame:
    """``word, file_name, counts, first_line, score`` for every word of every file in ``lines``.

    The score is the word's count times the logarithm of how many files there are for each that
    holds it: 0 for a word in every file. The empty token is left out.
    """
    once = distinct_lines(lines)
    postings = (
        tokens(once, keep=["file_name", "line_no"])
        .where("word <> ''")
        .groupBy("word", "file_name")
        .agg(F.count(F.lit(1)).alias("counts"), F.min("line_no").cast("int").alias("first_line"))
    )
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.agg(F.count_distinct("file_name")).scalar()
    score = F.col("counts") * F.log(all_files / F.col("files"))
    return postings.join(holding, "word").select("word", "file_name", "counts", "first_line", score.alias("score"))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(postings: DataFrame, path: str) -> None:
    """Store ``postings`` at ``path``, replacing an index that is there."""
    placed = postings.withColumn("folder", _folder(F.col("word")))
    in_folders = placed.repartition("folder").sortWithinPartitions("folder", "word", "file_name")
    in_folders.write.mode("overwrite").partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All postings of the index at ``path``."""
    return spark.read.schema(f"{POSTING}, folder INT").parquet(path).drop("folder")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word``, from the index at ``path``; order by ``score`` for the best."""
    index = spark.read.schema(f"{POSTING}, folder INT").parquet(path)
    return index.where((F.col("folder") == _folder(F.lit(word))) & (F.col("word") == word)).drop("folder")
