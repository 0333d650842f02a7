"""Jobs over Flume events landed in spool files (table ``flume_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import flume, words
from rivulet.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flume_events")


def decode_event_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event as a trimmed text line: ``spool_file, landed_at, line``."""
    return flume.event_lines(_events(spark, base_dir))


def flume_push_word_count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 10-second batch of landing time."""
    lines = flume.event_lines(_events(spark, base_dir))
    return words.batch_word_counts(lines, 10, ts_col="landed_at")


def flume_spool_word_count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per spool file: ``spool_file, word, counts``."""
    lines = flume.event_lines(_events(spark, base_dir))
    return words.count_words(words.tokens(lines, keep=["spool_file"]), by=["spool_file"])


def flume_delivery_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, mean and largest delivery delay per hour of landing."""
    return flume.delay_per_window(flume.delivery_delays(_events(spark, base_dir)), 3600)


FLUME_DELIVERY_DELAY_SQL = r"""
WITH delays AS (
  SELECT landed_at,
         CAST(trunc((epoch_us(landed_at) - TRY_CAST(headers['timestamp'] AS BIGINT) * 1000) / 1000)
              AS BIGINT) AS delay_ms
  FROM flume_events
  WHERE regexp_full_match(headers['timestamp'], '-?[0-9]+')
    AND TRY_CAST(headers['timestamp'] AS BIGINT) IS NOT NULL
)
SELECT to_timestamp((epoch_us(landed_at) // 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS events, avg(delay_ms) AS avg_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM delays GROUP BY ALL
"""


def approx_delivery_delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of delivery delay per hour, within 0.01 % rank error."""
    return flume.delay_percentiles(flume.delivery_delays(_events(spark, base_dir)), 3600)


def flume_host_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per sending host and hour of landing."""
    return flume.host_counts(_events(spark, base_dir), 3600)


FLUME_HOST_COUNTS_SQL = """
SELECT to_timestamp((epoch_us(landed_at) // 3600000000) * 3600) AS hour_start,
       headers['host'] AS host, CAST(count(*) AS BIGINT) AS events
FROM flume_events GROUP BY ALL
"""
