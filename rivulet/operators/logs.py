"""Application log lines: parsing into typed records, quarantine of the rest, and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.logs import parse_log_line
from rivulet.functions.text import window_start
from rivulet.operators.joins import lookup_join

LOG_FIELDS = ["ts", "thread", "logger", "level", "message"]

# Levels that count as errors, compared upper-cased.
ERROR_LEVELS = ["ERROR", "FATAL"]

# Lines of a Java stack trace: a frame ("\tat pkg.Class.method(File.java:12)"), an exception
# header ("java.io.IOException: message"), a "Caused by:" line, or "... 12 more".
TRACE_LINE_PATTERN = (
    r"^(\s+at \S|Caused by: |\s*\.\.\. [0-9]+ more|"
    r"[A-Za-z_$][\w$]*(\.[A-Za-z_$][\w$]*)+(Exception|Error|Throwable)(: .*)?$)"
)


def with_parsed(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add struct column ``parsed`` (null when the line does not parse)."""
    return df.withColumn("parsed", parse_log_line(line_col))


def parsed_entries(df: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """The ``keep`` columns plus ``ts, thread, logger, level, message`` of lines that parse."""
    p = with_parsed(df, line_col)
    return p.where(F.col("parsed").isNotNull()).select(
        *keep, *[F.col(f"parsed.{f}").alias(f) for f in LOG_FIELDS]
    )


def unparsed_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Input rows whose line does not parse (the quarantine)."""
    return with_parsed(df, line_col).where(F.col("parsed").isNull()).drop("parsed")


def level_counts(entries: DataFrame, seconds: int = 60) -> DataFrame:
    """``minute_start, level, entries``: parsed entries per window and upper-cased level."""
    return entries.groupBy(
        window_start("ts", seconds).alias("minute_start"), F.upper("level").alias("level")
    ).agg(F.count(F.lit(1)).alias("entries"))


def errors_by_logger(entries: DataFrame, seconds: int = 3600) -> DataFrame:
    """``hour_start, logger, entries, errors, error_share`` of parsed entries."""
    is_error = F.upper("level").isin(ERROR_LEVELS)
    return (
        entries.groupBy(window_start("ts", seconds).alias("hour_start"), "logger")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_error).alias("errors"))
        .withColumn("error_share", (F.col("errors") / F.col("entries")).cast("double"))
    )


def parse_failures(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``file_name, lines, failed`` for every file, including files without failures."""
    return with_parsed(df, line_col).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("parsed").isNull()).alias("failed")
    )


def stack_traces(lines: DataFrame, bucket_lines: int = 1 << 16) -> DataFrame:
    """Parsed entries with the stack-trace lines that follow them in their file.

    Returns ``file_name, line_no, ts, logger, level, trace_lines``. A trace line belongs to
    the nearest parsed entry above it in the same file (by line number); trace lines above a
    file's first entry belong to none. Repeated deliveries of a (file_name, line_no) count
    once. The owner of each line is a prefix maximum over entries, computed in two
    levels (inside buckets of ``bucket_lines`` lines, then across buckets) so no task holds
    a whole file.
    """
    rows = with_parsed(lines.dropDuplicates(["file_name", "line_no"])).select(
        "file_name",
        "line_no",
        F.when(
            F.col("parsed").isNotNull(), F.struct("line_no", "parsed.ts", "parsed.logger", "parsed.level")
        ).alias("entry"),
        (F.col("parsed").isNull() & F.col("line").rlike(TRACE_LINE_PATTERN)).alias("is_trace"),
        F.floor(F.col("line_no") / F.lit(bucket_lines)).alias("bucket"),
    )
    in_buckets = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = (
        rows.groupBy("file_name", "bucket")
        .agg(F.max("entry").alias("last"))
        .select("file_name", "bucket", F.max("last").over(in_buckets).alias("before"))
    )
    so_far = Window.partitionBy("file_name", "bucket").orderBy("line_no")
    owned = (
        rows.where("is_trace or entry is not null")
        .withColumn("within", F.max("entry").over(so_far))
        .join(before_bucket, ["file_name", "bucket"])
        .withColumn("owner", F.coalesce("within", "before"))
    )
    return (
        owned.where("owner is not null")
        .groupBy("file_name", "owner")
        .agg(F.count_if("is_trace").alias("trace_lines"))
        .select("file_name", "owner.*", "trace_lines")
    )


def traces_by_logger(entries_with_traces: DataFrame, seconds: int = 3600) -> DataFrame:
    """``hour_start, logger, entries, entries_with_trace, trace_lines`` per window and logger."""
    return entries_with_traces.groupBy(
        window_start("ts", seconds).alias("hour_start"), "logger"
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("trace_lines") > 0).alias("entries_with_trace"),
        F.sum("trace_lines").cast("long").alias("trace_lines"),
    )


def entries_per_run(entries: DataFrame, runs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """``runs`` (``batch_id, started_at, completed_at``) with the ``entries`` and ``errors`` logged in each.

    A run holds the times after its start up to its completion. Runs are listed under each
    ``bucket_seconds`` stretch of time that they touch, so an entry meets only the runs of its own
    stretch instead of all.
    """

    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000))

    listed = runs.select("*", F.explode(F.sequence(bucket("started_at"), bucket("completed_at"))).alias("bucket"))
    counted = (
        lookup_join(entries.select("ts", "level", bucket("ts").alias("bucket")), listed, "bucket", "inner")
        .where("ts > started_at and ts <= completed_at")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.upper("level").isin(ERROR_LEVELS)).alias("errors"))
    )
    return runs.join(counted, "batch_id", "left").fillna(0, ["entries", "errors"])
