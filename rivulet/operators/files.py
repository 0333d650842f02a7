"""Landed text files, seen as rows ``file_name, arrived_at, line_no, line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import utc_date

LINE_ID = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a repeated delivery of a line counts once."""
    return lines.dropDuplicates(LINE_ID)


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: landing time, distinct lines, repeated rows, and whether it landed late.

    A file is late when the UTC date it landed is after the ``yyyy-MM-dd`` date in the second
    segment of its path; a segment that is not such a date never makes it late.
    """
    segment = F.get(F.split("file_name", "/"), 1)
    path_date = F.when(
        segment.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(segment, "yyyy-MM-dd")
    )
    per_file = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.first(path_date, ignorenulls=True).alias("path_date"),
    )
    return per_file.select(
        "file_name",
        "arrived_at",
        "lines",
        (F.col("rows") - F.col("lines")).alias("repeated"),
        F.coalesce(utc_date("arrived_at") > F.col("path_date"), F.lit(False)).alias("late"),
    )


CONTENT = ["n_pairs", "h1", "h2"]


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """``file_name, n_pairs, h1, h2``: the size of each file's set of (line_no, line) pairs and two
    independent 64-bit XOR hashes over it. The shuffles carry hashes, not text."""
    hashed = lines.select(
        "file_name",
        "line_no",
        F.xxhash64("line_no", "line").alias("h1"),
        F.xxhash64(F.lit("content"), "line", "line_no").alias("h2"),
    ).dropDuplicates(LINE_ID)
    return hashed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.bit_xor("h1").alias("h1"),
        F.bit_xor("h2").alias("h2"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """``file_name, original`` for each file whose content equals an earlier file's.

    A file's content is its set of (line_no, line) pairs; rows repeating a (file_name,
    line_no) are copies. Files are grouped by fingerprint (``content_fingerprints``), and each
    later file is checked line by line against its group's first file, so the answer is exact
    even if fingerprints were to collide. No file is collected into one row, and only (copy,
    original) pairs are formed, never all pairs of a group.
    """
    fingerprints = content_fingerprints(lines)
    arrivals = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    files = fingerprints.join(arrivals, "file_name")
    firsts = files.groupBy(*CONTENT).agg(
        F.min(F.struct("arrived_at", "file_name")).getField("file_name").alias("original")
    )
    candidates = files.join(firsts, CONTENT).where(F.col("file_name") != F.col("original"))

    # Only lines of copies and their originals move with their text.
    involved = (
        candidates.select("file_name")
        .union(candidates.select(F.col("original").alias("file_name")))
        .distinct()
    )
    # The candidate set is computed, so its size is checked at run time: adaptive execution
    # broadcasts it when the shuffled side is small and keeps a sort-merge join otherwise.
    pairs = distinct_lines(
        lines.select("file_name", "line_no", "line").join(involved, "file_name", "left_semi")
    )
    copy_pairs = pairs.join(candidates.select("file_name", "original", "n_pairs"), "file_name")
    original_pairs = pairs.join(
        candidates.select(F.col("original").alias("file_name")).distinct(), "file_name", "left_semi"
    ).withColumnRenamed("file_name", "original")
    matched = (
        copy_pairs.join(original_pairs, ["original", "line_no", "line"])
        .groupBy("file_name", "original", "n_pairs")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return matched.where(F.col("matched") == F.col("n_pairs")).select("file_name", "original")
