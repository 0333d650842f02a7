"""Jobs over Kafka records (table ``kafka_records``) and the offset ledger (``offset_ledger``).

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables and serve as an
independent check where no byte decoding is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import access, kafka, ledger, logs, words
from rivulet.sources.tables import read_table

# Topics of the feed: text lines, user access records and application logs.
WORD_TOPIC = "word-lines"
ACCESS_TOPIC = "user-access"
LOG_TOPIC = "app-logs"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kafka_records")


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_ledger")


def kafka_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's decoded value: ``topic, partition, offset, line``."""
    return kafka.record_values(_records(spark, base_dir))


def kafka_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded key and value of every record of the access and text topics."""
    subscribed = kafka.of_topics(_records(spark, base_dir), [ACCESS_TOPIC, WORD_TOPIC])
    return kafka.record_key_values(subscribed)


def kafka_latest_records_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest record of each key that is not deleted, from the whole table at once."""
    newest = kafka.newest_by_key(kafka.decoded(_records(spark, base_dir)))
    return kafka.without_deleted(newest)


def kafka_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text topic, each delivered record counting: ``word, counts``."""
    lines = kafka.record_values(kafka.of_topics(_records(spark, base_dir), [WORD_TOPIC]))
    return words.word_counts(lines)


def exactly_once_kafka_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text topic with each (topic, partition, offset) counted once."""
    topic = kafka.distinct_records(kafka.of_topics(_records(spark, base_dir), [WORD_TOPIC]))
    return words.word_counts(kafka.record_values(topic))


def interval_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic in 10-second windows of record time."""
    return kafka.records_per_window(_records(spark, base_dir), 10)


INTERVAL_COUNTS_SQL = """
SELECT to_timestamp((epoch_us("timestamp") // 10000000) * 10) AS window_start, topic,
       CAST(count(*) AS BIGINT) AS counts
FROM kafka_records GROUP BY ALL
"""


def kafka_topic_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, value bytes, tombstones and null keys per topic and minute."""
    return kafka.topic_throughput(_records(spark, base_dir), 60)


KAFKA_TOPIC_THROUGHPUT_SQL = """
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute_start, topic,
       CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes,
       CAST(count(*) FILTER (WHERE "value" IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE "key" IS NULL) AS BIGINT) AS null_keys
FROM kafka_records GROUP BY ALL
"""


def kafka_hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer keys carrying at least 1 % of their topic's records."""
    return kafka.hot_keys(_records(spark, base_dir), 0.01)


def kafka_partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, bytes and share of the topic per topic partition and hour."""
    return kafka.partition_skew(_records(spark, base_dir), 3600)


KAFKA_PARTITION_SKEW_SQL = """
WITH p AS (
  SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour_start, topic,
         "partition", count(*) AS records, coalesce(sum(octet_length("value")), 0) AS value_bytes
  FROM kafka_records GROUP BY ALL
)
SELECT hour_start, topic, "partition", CAST(records AS BIGINT) AS records,
       CAST(value_bytes AS BIGINT) AS value_bytes,
       records / sum(records) OVER (PARTITION BY hour_start, topic) AS share
FROM p
"""


def kafka_offset_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-open offset range, distinct records and a printable line per topic partition."""
    ranges = kafka.format_range(kafka.offset_ranges(_records(spark, base_dir)))
    return ranges.select("topic", "partition", "from_offset", "until_offset", "records",
                         "range_line")


KAFKA_OFFSET_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       concat_ws(' ', topic, "partition", min("offset"), max("offset") + 1) AS range_line
FROM kafka_records GROUP BY topic, "partition"
"""


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offsets missing between the first and last stored record, per topic partition."""
    return kafka.offset_gaps(_records(spark, base_dir))


OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing
FROM kafka_records GROUP BY topic, "partition"
"""


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-time records more than 60 s behind an earlier offset of their partition."""
    return kafka.late_records(_records(spark, base_dir), 60)


LATE_RECORD_REPORT_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM kafka_records
  WHERE "timestampType" = 0
),
ahead AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM recs
)
SELECT topic, "partition", "offset", "timestamp",
       CAST((epoch_us(ahead) - epoch_us("timestamp")) // 1000 AS BIGINT) AS lateness_ms
FROM ahead WHERE epoch_us(ahead) - epoch_us("timestamp") > 60000000
"""


def consumer_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the recorded consumer position trails the newest stored offset, per partition."""
    return ledger.consumer_lag(_records(spark, base_dir), _ledger(spark, base_dir))


CONSUMER_LAG_REPORT_SQL = """
WITH points AS (
  SELECT topic, "partition", max(until_offset) AS committed FROM offset_ledger GROUP BY ALL
)
SELECT r.topic, r."partition", max(p.committed) AS committed, max(r."offset") + 1 AS end_offset,
       CAST(count(DISTINCT r."offset") FILTER (WHERE p.committed IS NULL
                                               OR r."offset" >= p.committed) AS BIGINT) AS pending
FROM kafka_records r LEFT JOIN points p ON r.topic = p.topic AND r."partition" = p."partition"
GROUP BY r.topic, r."partition"
"""


def offset_range_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ledger row as a printable range line: ``batch_id, range_line``."""
    return ledger.range_lines(_ledger(spark, base_dir))


OFFSET_RANGE_LINES_SQL = """
SELECT batch_id, concat_ws(' ', topic, "partition", from_offset, until_offset) AS range_line
FROM offset_ledger
"""


def ledger_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each partition's recorded ranges are contiguous, replays repeating one range."""
    return ledger.ledger_consistency(_ledger(spark, base_dir))


LEDGER_CONSISTENCY_CHECK_SQL = """
WITH ranges AS (
  SELECT DISTINCT batch_id, topic, "partition", from_offset, until_offset FROM offset_ledger
),
steps AS (
  SELECT *, lag(until_offset) OVER w AS prev_until, lag(batch_id) OVER w AS prev_batch
  FROM ranges
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY batch_id, from_offset, until_offset)
)
SELECT topic, "partition", CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       arg_min(from_offset, batch_id) AS first_offset,
       arg_max(until_offset, batch_id) AS last_offset,
       count(*) FILTER (WHERE prev_batch = batch_id
                        OR (prev_until IS NOT NULL AND prev_until <> from_offset)) = 0 AS contiguous
FROM steps GROUP BY ALL
"""


def offset_ledger_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records still to process after the ledger's resume points, each offset once."""
    pending = ledger.pending_records(_records(spark, base_dir), _ledger(spark, base_dir))
    return pending.select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "timestamp",
    )


def kafka_landing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All topics' records, one per offset, decoded: the landing table's content."""
    return kafka.landed_records(_records(spark, base_dir))


def kafka_blocklist_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-topic records whose user is not blocked: ``topic, partition, offset, line``."""
    lines = kafka.record_values(kafka.of_topics(_records(spark, base_dir), [ACCESS_TOPIC]))
    kept = access.drop_blocked(access.key_lines(lines), read_table(spark, base_dir, "blocklist"))
    return kept.select("topic", "partition", "offset", "line")


def kafka_log_ingest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed log records of the log topic: ``partition, offset, ts, thread, ...``."""
    lines = kafka.record_values(kafka.of_topics(_records(spark, base_dir), [LOG_TOPIC]))
    return logs.parsed_entries(lines, keep=["partition", "offset"])
