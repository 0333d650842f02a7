"""The offset ledger: ``batch_id, topic, partition, from_offset, until_offset, written_at`` rows
a consumer appends after each batch's output, so that a restart can resume after them.

The ledger has one row per batch and topic partition, so it stays small next to the records;
joins against its per-partition resume points use a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import utc_date
from rivulet.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join
from rivulet.operators.kafka import distinct_records, format_range

SPAN = ["topic", "partition", "from_offset", "until_offset"]
RANGE_COLUMNS = ["batch_id", *SPAN]


def range_lines(ledger: DataFrame) -> DataFrame:
    """``batch_id, range_line`` for every ledger row, e.g. 'app-logs 10 1166289 1166374'."""
    return format_range(ledger).select("batch_id", "range_line")


def resume_points(ledger: DataFrame) -> DataFrame:
    """``topic, partition, resume_offset``: the largest recorded ``until_offset`` per partition.

    Replayed batches record the same range again and do not move the point.
    """
    return ledger.groupBy("topic", "partition").agg(F.max("until_offset").alias("resume_offset"))


def pending_records(
    records: DataFrame,
    ledger: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    deduplicate: bool = True,
) -> DataFrame:
    """Records at or after the resume point of their partition, each offset once.

    Partitions absent from the ledger start at the latest offset, so none of their stored
    records are returned (an inner join against the resume points, one row per partition).
    ``records`` may be a stream (a stream-static join); pass ``deduplicate=False`` there and
    drop copies per batch instead.
    """
    points = resume_points(ledger)
    joined = lookup_join(records, points, ["topic", "partition"], "inner", max_broadcast_rows)
    pending = joined.where(F.col("offset") >= F.col("resume_offset")).drop("resume_offset")
    return distinct_records(pending) if deduplicate else pending


def consumer_lag(
    records: DataFrame,
    ledger: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per stored topic partition: committed position, end offset and distinct offsets pending."""
    points = resume_points(ledger).withColumnRenamed("resume_offset", "committed")
    joined = lookup_join(records.select("topic", "partition", "offset"), points,
                         ["topic", "partition"], "left", max_broadcast_rows)
    pending = F.when(
        F.col("committed").isNull() | (F.col("offset") >= F.col("committed")), F.col("offset")
    )
    return joined.groupBy("topic", "partition").agg(
        F.max("committed").alias("committed"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct(pending).alias("pending"),
    )


def ledger_consistency(ledger: DataFrame) -> DataFrame:
    """Per topic partition: batches, first and last offsets, and whether ranges are contiguous.

    Identical rows are one range (a replay). Ranges are contiguous when, in batch order,
    each starts at the previous one's ``until_offset`` and no batch has two different ranges.
    """
    ranges = ledger.select(*RANGE_COLUMNS).distinct()
    part = ["topic", "partition"]
    in_order = Window.partitionBy(*part).orderBy("batch_id", "from_offset", "until_offset")
    steps = ranges.withColumn("prev_until", F.lag("until_offset").over(in_order)).withColumn(
        "prev_batch", F.lag("batch_id").over(in_order)
    )
    broken = (F.col("prev_batch") == F.col("batch_id")) | (
        F.col("prev_until").isNotNull() & (F.col("prev_until") != F.col("from_offset"))
    )
    return steps.groupBy(*part).agg(
        F.count_distinct("batch_id").alias("batches"),
        F.min_by("from_offset", "batch_id").alias("first_offset"),
        F.max_by("until_offset", "batch_id").alias("last_offset"),
        (F.count_if(broken) == 0).alias("contiguous"),
    )


def unbooked_spans(ledger: DataFrame) -> DataFrame:
    """``topic, partition, span_from, span_until``: offsets below a partition's resume point that no
    recorded range covers. Repeated and overlapping ranges count once."""
    in_order = Window.partitionBy("topic", "partition").orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = ledger.withColumn("span_from", F.coalesce(reached, F.lit(0).cast("long")))
    return spans.where("from_offset > span_from").select(
        "topic", "partition", "span_from", F.col("from_offset").alias("span_until")
    )


def missed_records(
    records: DataFrame, ledger: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Stored records that a restart from the ledger would never read, each offset once.

    These are the records in ``unbooked_spans``, and all records of partitions that the ledger
    lacks, since a restart reads those from the latest offset on. The result has ``span_from``,
    the start of the span that a record lies in.
    """
    part = ["topic", "partition"]
    absent = records.select(*part).distinct().join(ledger.select(*part).distinct(), part, "left_anti")
    whole = absent.select(*part, F.lit(0).cast("long").alias("span_from"), F.lit(2**63 - 1).alias("span_until"))
    spans = unbooked_spans(ledger).unionByName(whole)
    inside = lookup_join(records, spans, part, "inner", max_broadcast_rows).where(
        "offset >= span_from and offset < span_until"
    )
    return distinct_records(inside.drop("span_until"))


def batch_runs(ledger: DataFrame) -> DataFrame:
    """``batch_id, started_at, completed_at`` of every batch but the first to complete.

    A batch completes when its first ledger row is written, and runs from the completion before
    it. That completion is looked up within the day, and for a day's first batch among the
    days' last ones.
    """
    completed = ledger.groupBy("batch_id").agg(F.min("written_at").alias("completed_at")).withColumn(
        "day", utc_date("completed_at")
    )
    within_day = Window.partitionBy("day").orderBy("completed_at", "batch_id")
    days = completed.groupBy("day").agg(F.max("completed_at").alias("last")).select(
        "day", F.lag("last").over(Window.orderBy("day")).alias("day_before")
    )
    return (
        completed.withColumn("before", F.lag("completed_at").over(within_day))
        .join(days, "day")
        .select("batch_id", F.coalesce("before", "day_before").alias("started_at"), "completed_at")
        .where("started_at is not null")
    )
