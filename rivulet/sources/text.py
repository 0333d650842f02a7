"""Line sources: a watched directory of text files, a TCP socket, and landed log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import ANY_AGE


def directory_lines(
    spark: SparkSession,
    directory: str,
    since: str | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    with_blocks: bool = False,
) -> DataFrame:
    """Stream ``file_name, arrived_at, line`` from each new file of ``directory``, read once.

    Files already present are read by the first micro-batch; pass ``since`` (a timestamp
    string) to skip files modified before it. ``arrived_at`` is the file's modification
    time. Spark skips names starting with '_' or '.' and reads no subdirectories unless the
    glob reaches into them. ``with_blocks`` adds ``block_start`` for ``number_lines``.
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    columns = [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    ]
    if with_blocks:
        # Start of each file split, so that micro-batches can number lines (number_lines).
        columns.insert(2, F.col("_metadata.file_block_start").alias("block_start"))
    lines = reader.load(directory).select(*columns)
    if since is not None:
        lines = lines.where(F.col("arrived_at") >= F.lit(since).cast("timestamp"))
    return lines


def numbered_lines(spark: SparkSession, directory: str, glob: str | None = None) -> DataFrame:
    """Batch read of the text files under ``directory`` as ``file_name, arrived_at, line_no, line``.

    Line numbers (1-based) are exact and computed in parallel: a large file is read as several
    splits; inside a split rows keep file order and ``monotonically_increasing_id`` is
    consecutive, and each split's first line number is the sum of the line counts of the
    earlier splits of its file (a small table, one row per split). No file is gathered into
    one task or row.
    """
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(
        reader.load(directory).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``file_name, arrived_at, block_start, line`` rows straight off a scan."""
    rows = lines.withColumn("row_id", F.monotonically_increasing_id())
    splits = rows.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("split_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)))
    return rows.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        "arrived_at",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).cast("int").alias("line_no"),
        "line",
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``arrived_at, line`` from a TCP socket (read on the driver; not replayable).

    For scale and replay, land the feed as files and use ``directory_lines``.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
        .select(F.col("timestamp").alias("arrived_at"), F.col("value").alias("line"))
    )
