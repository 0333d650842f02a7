"""Kafka records in Spark's Kafka source schema
(``key, value, topic, partition, offset, timestamp, timestampType``).

Keys and values are bytes; they are decoded as UTF-8 with invalid sequences replaced, as
the Java string deserializer does. A record is identified by ``(topic, partition, offset)``;
redelivered copies are identical rows, so de-duplicating on that identity is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, window_start

RECORD_ID = ["topic", "partition", "offset"]


def of_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Rows of the given topics: what a subscription to them delivers."""
    return records.where(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), dropping redelivered copies."""
    return records.dropDuplicates(RECORD_ID)


def record_values(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, line``: the decoded value; null stays null, no trimming."""
    return records.select(*RECORD_ID, decode_utf8("value").alias("line"))


def record_key_values(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value`` with both decoded; nulls stay null."""
    return records.select(
        *RECORD_ID, decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def landed_records(records: DataFrame) -> DataFrame:
    """Decoded records, one per offset, with their producer time: the landing table's rows."""
    return decoded(distinct_records(records))


def decoded(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``records`` with key and value as text, and the ``keep`` columns."""
    return records.select(
        *RECORD_ID,
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
        "timestampType",
        *keep,
    )


# Columns of the newest record of each key.
KEYED_RECORD = "topic STRING, partition INT, key STRING, offset BIGINT, value STRING, timestamp TIMESTAMP"


def newest_by_key(records: DataFrame) -> DataFrame:
    """The decoded record with the largest offset of each topic, partition and key.

    Deletions (null values) stay, so that an older record that comes later cannot undo them;
    ``without_deleted`` drops them. Records without a key are left out.
    """
    rest = F.struct("offset", "value", "timestamp")
    newest = (
        records.where("key IS NOT NULL")
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(rest, "offset").alias("newest"))
    )
    return newest.select("topic", "partition", "key", "newest.*")


def without_deleted(newest: DataFrame) -> DataFrame:
    """What a reader of a compacted topic sees: keys whose newest record has a value."""
    return newest.where("value IS NOT NULL")


def records_per_window(records: DataFrame, seconds: int = 10) -> DataFrame:
    """``window_start, topic, counts``: rows per topic in epoch-aligned windows of ``timestamp``."""
    return records.groupBy(window_start("timestamp", seconds).alias("window_start"), "topic").agg(
        F.count(F.lit(1)).alias("counts")
    )


def topic_throughput(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Records, value bytes, null values and null keys per topic and ``seconds`` window."""
    return records.groupBy(
        window_start("timestamp", seconds).alias("minute_start"), "topic"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


def hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys (compared as raw bytes) holding at least ``min_share`` of their topic's rows.

    Counting per (topic, key) first is a partial aggregate, so a key holding a third of the
    data is not a hot spot; topic totals need the topic column alone. The
    totals (one row per topic) are computed, so their size is checked at run time: adaptive
    execution broadcasts them when small and keeps a shuffle join otherwise.
    """
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))
    joined = per_key.where(F.col("key").isNotNull()).join(totals, "topic")
    share = F.col("records") / F.col("topic_records")
    return joined.where(share >= F.lit(min_share)).select(
        "topic",
        decode_utf8("key").alias("key"),
        "records",
        share.cast("double").alias("share"),
    )


def partition_skew(records: DataFrame, seconds: int = 3600) -> DataFrame:
    """Records and value bytes per topic partition and window, with the partition's share of
    its topic's records in that window (to find hot partitions)."""
    window = window_start("timestamp", seconds).alias("hour_start")
    per_partition = records.groupBy(window, "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )
    per_topic = per_partition.groupBy("hour_start", "topic").agg(
        F.sum("records").alias("topic_records")
    )
    return per_partition.join(per_topic, ["hour_start", "topic"]).select(
        "hour_start", "topic", "partition", "records", "value_bytes",
        (F.col("records") / F.col("topic_records")).cast("double").alias("share"),
    )


def offset_ranges(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Half-open offset range and distinct record count per (``by``..., topic, partition).

    ``count_distinct`` is planned as an aggregate over (group, offset) first, so copies
    of one offset collapse before the per-partition count.
    """
    return records.groupBy(*by, "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )


def format_range(df: DataFrame) -> DataFrame:
    """Add ``range_line``: topic, partition, from_offset and until_offset joined by spaces."""
    return df.withColumn(
        "range_line",
        F.concat_ws(
            " ",
            F.col("topic"),
            F.col("partition").cast("string"),
            F.col("from_offset").cast("string"),
            F.col("until_offset").cast("string"),
        ),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: first and last stored offset, distinct offsets, and offsets missing."""
    r = offset_ranges(records)
    return r.select(
        "topic",
        "partition",
        F.col("from_offset").alias("first_offset"),
        (F.col("until_offset") - 1).alias("last_offset"),
        "records",
        (F.col("until_offset") - F.col("from_offset") - F.col("records")).alias("missing"),
    )


def late_records(
    records: DataFrame,
    threshold_seconds: int = 60,
    bucket_offsets: int = 1 << 20,
) -> DataFrame:
    """Create-time records whose timestamp trails an earlier offset's by more than the threshold.

    ``ahead`` is the largest timestamp among smaller offsets of the same topic partition, a
    prefix maximum. It is computed in two levels so no task holds a whole partition: offsets
    are cut into buckets of ``bucket_offsets``; a running max inside each bucket is combined
    with the max of all earlier buckets, taken over the small per-bucket table.
    """
    recs = (
        records.where(F.col("timestampType") == 0)
        .select(*RECORD_ID, "timestamp")
        .dropDuplicates(RECORD_ID)
        .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket_offsets)))
    )
    part = ["topic", "partition"]
    before_bucket = (
        recs.groupBy(*part, "bucket")
        .agg(F.max("timestamp").alias("bucket_max"))
        .withColumn(
            "before_bucket",
            F.max("bucket_max").over(
                Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("bucket_max")
    )
    within = recs.withColumn(
        "within_bucket",
        F.max("timestamp").over(
            Window.partitionBy(*part, "bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    ahead = F.greatest("within_bucket", "before_bucket")
    lag_us = F.unix_micros(ahead) - F.unix_micros("timestamp")
    return (
        within.join(before_bucket, [*part, "bucket"])
        .where(lag_us > F.lit(threshold_seconds * 1_000_000))
        .select(*RECORD_ID, "timestamp", (lag_us / 1000).cast("long").alias("lateness_ms"))
    )
