"""Offset bookkeeping for Kafka consumption: per-batch ranges, the ledger, resume points.

Spark's Kafka source tracks offsets in the query checkpoint and commits nothing to the
broker. To resume without that checkpoint (or to let other tools see progress), each
batch's ranges are appended to a ledger *after* the batch's output, and a new run starts
from the largest recorded ``until_offset`` of each partition.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.kafka import offset_ranges
from rivulet.operators.ledger import resume_points


LEDGER_ROW = (
    "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, records BIGINT, "
    "written_at TIMESTAMP"
)


def batch_ranges(
    batch: DataFrame, batch_id: int, committed: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Ledger rows for one batch: ``batch_id, topic, partition, from_offset, until_offset``,
    the number of distinct new offsets read (``records``) and ``written_at``.

    Taken from the records before any projection, so every partition read is reported.
    With ``committed`` (``committed_positions`` of the ledger so far), a partition's range
    starts at its committed position and only offsets at or past it count, so successive
    ranges are contiguous and never overlap, and a copy of an offset delivered again in a later
    batch is not counted twice. An offset below all that the ledger covers cannot be such a
    copy: the partition was not read in order, and the batch fails instead of losing records.
    Without it, ``by`` may name columns whose values get ranges of their own.
    """
    if committed is not None:
        unread = F.raise_error(
            F.format_string("offset %d of %s-%d lies before the ledger's first position", "offset", "topic", "partition")
        )
        new = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
        batch = batch.join(committed, ["topic", "partition"], "left").where(
            F.when(F.col("offset") < F.col("first"), unread.cast("boolean")).otherwise(new)
        )
        ranges = offset_ranges(batch, by=["committed"]).withColumn(
            "from_offset", F.coalesce("committed", "from_offset")
        )
    else:
        ranges = offset_ranges(batch, by)
    return ranges.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        "topic",
        "partition",
        "from_offset",
        "until_offset",
        "records",
        F.current_timestamp().alias("written_at"),
    )


def committed_positions(ledger: DataFrame) -> DataFrame:
    """``topic, partition, first, committed``: the smallest recorded ``from_offset`` and the
    largest ``until_offset`` of each partition."""
    return ledger.groupBy("topic", "partition").agg(
        F.min("from_offset").alias("first"), F.max("until_offset").alias("committed")
    )


# Kafka's mark for a partition's latest offset in ``startingOffsets``.
LATEST_OFFSET = -1


def starting_offsets(ledger: DataFrame, partitions: dict[str, int] | None = None) -> str:
    """``startingOffsets`` JSON for the Kafka source from a ledger's resume points.

    The source wants every partition of the subscribed topics to be named. ``partitions`` gives
    each topic's number of partitions; those that the ledger lacks start at the latest offset.
    The ledger holds one resume point per topic partition, a bounded set, so it is
    collected to the driver to build the reader option.
    """
    spec: dict[str, dict[str, int]] = {
        topic: {str(number): LATEST_OFFSET for number in range(count)} for topic, count in (partitions or {}).items()
    }
    for row in resume_points(ledger).collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["resume_offset"])
    return json.dumps(spec, sort_keys=True)
