"""Jobs against their DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import datetime

import duckdb
import pytest

from rivulet.plans import (
    access_jobs,
    file_jobs,
    flume_jobs,
    kafka_jobs,
    log_jobs,
    stream_jobs,
    word_jobs,
)
from tests.conftest import table_set

TABLES = [
    "stream_lines", "access_lines", "kafka_records", "flume_events", "app_log_lines",
    "offset_ledger", "blocklist", "blocklist_versions", "word_totals",
]

BATCH_JOBS = [
    (word_jobs.word_count, word_jobs.WORD_COUNT_SQL),
    (word_jobs.batch_preview, word_jobs.BATCH_PREVIEW_SQL),
    (word_jobs.top_words_per_hour, word_jobs.TOP_WORDS_PER_HOUR_SQL),
    (word_jobs.running_word_changes, word_jobs.RUNNING_WORD_CHANGES_SQL),
    (word_jobs.new_words_per_batch, word_jobs.NEW_WORDS_PER_BATCH_SQL),
    (word_jobs.word_totals_merge, word_jobs.WORD_TOTALS_MERGE_SQL),
    (word_jobs.directory_word_count, word_jobs.DIRECTORY_WORD_COUNT_SQL),
    (access_jobs.access_line_keys, access_jobs.ACCESS_LINE_KEYS_SQL),
    (access_jobs.blocklist_rejects, access_jobs.BLOCKLIST_REJECTS_SQL),
    (access_jobs.blocklist_flag, access_jobs.BLOCKLIST_FLAG_SQL),
    (access_jobs.blocklist_filter_rows, access_jobs.BLOCKLIST_FILTER_SQL),
    (access_jobs.blocklist_broadcast_rows, access_jobs.BLOCKLIST_BROADCAST_FILTER_SQL),
    (access_jobs.blocklist_batch_summary, access_jobs.BLOCKLIST_BATCH_SUMMARY_SQL),
    (access_jobs.blocklist_hit_counts, access_jobs.BLOCKLIST_HIT_COUNTS_SQL),
    (access_jobs.user_activity_per_hour, access_jobs.USER_ACTIVITY_PER_HOUR_SQL),
    (access_jobs.distinct_users_per_hour, access_jobs.DISTINCT_USERS_PER_HOUR_SQL),
    (access_jobs.user_first_seen, access_jobs.USER_FIRST_SEEN_SQL),
    (access_jobs.keyed_state_fold_rows, access_jobs.KEYED_STATE_FOLD_SQL),
    (kafka_jobs.interval_counts, kafka_jobs.INTERVAL_COUNTS_SQL),
    (kafka_jobs.kafka_topic_throughput, kafka_jobs.KAFKA_TOPIC_THROUGHPUT_SQL),
    (kafka_jobs.kafka_offset_report, kafka_jobs.KAFKA_OFFSET_REPORT_SQL),
    (kafka_jobs.kafka_partition_skew, kafka_jobs.KAFKA_PARTITION_SKEW_SQL),
    (kafka_jobs.offset_gap_report, kafka_jobs.OFFSET_GAP_REPORT_SQL),
    (kafka_jobs.late_record_report, kafka_jobs.LATE_RECORD_REPORT_SQL),
    (kafka_jobs.consumer_lag_report, kafka_jobs.CONSUMER_LAG_REPORT_SQL),
    (kafka_jobs.offset_range_lines, kafka_jobs.OFFSET_RANGE_LINES_SQL),
    (file_jobs.file_arrival_summary, file_jobs.FILE_ARRIVAL_SUMMARY_SQL),
    (log_jobs.log_ingest_rows, log_jobs.LOG_INGEST_SQL),
    (log_jobs.log_quarantine_lines, log_jobs.LOG_QUARANTINE_LINES_SQL),
    (log_jobs.log_level_counts, log_jobs.LOG_LEVEL_COUNTS_SQL),
    (log_jobs.log_errors_by_logger, log_jobs.LOG_ERRORS_BY_LOGGER_SQL),
    (log_jobs.log_parse_failures, log_jobs.LOG_PARSE_FAILURES_SQL),
    (flume_jobs.flume_delivery_delay, flume_jobs.FLUME_DELIVERY_DELAY_SQL),
    (flume_jobs.flume_host_counts, flume_jobs.FLUME_HOST_COUNTS_SQL),
    (word_jobs.tokenize_lines, word_jobs.TOKENIZE_LINES_SQL),
    (file_jobs.duplicate_file_detection, file_jobs.DUPLICATE_FILE_DETECTION_SQL),
    (log_jobs.log_message_word_count, log_jobs.LOG_MESSAGE_WORD_COUNT_SQL),
    (log_jobs.log_stack_traces, log_jobs.LOG_STACK_TRACES_SQL),
    (access_jobs.blocklist_audit, access_jobs.BLOCKLIST_AUDIT_SQL),
    (kafka_jobs.ledger_consistency_check, kafka_jobs.LEDGER_CONSISTENCY_CHECK_SQL),
    (word_jobs.word_pairs, word_jobs.WORD_PAIRS_SQL),
    (access_jobs.blocklist_evasion, access_jobs.BLOCKLIST_EVASION_SQL),
    (word_jobs.trending_words, word_jobs.TRENDING_WORDS_SQL),
    (file_jobs.file_search_index, file_jobs.FILE_SEARCH_INDEX_SQL),
    (file_jobs.line_archive, file_jobs.LINE_ARCHIVE_SQL),
    (log_jobs.log_errors_by_batch, log_jobs.LOG_ERRORS_BY_BATCH_SQL),
]

STREAM_JOBS = [
    (stream_jobs.running_word_count, stream_jobs.RUNNING_WORD_COUNT_SQL),
    (stream_jobs.socket_word_count, stream_jobs.SOCKET_WORD_COUNT_SQL),
    (stream_jobs.idempotent_batch_sink, stream_jobs.IDEMPOTENT_BATCH_SINK_SQL),
    (stream_jobs.batch_sql_word_count, stream_jobs.BATCH_SQL_WORD_COUNT_SQL),
    (stream_jobs.directory_word_count, stream_jobs.DIRECTORY_WORD_COUNT_SQL),
    (stream_jobs.blocklist_filter, stream_jobs.BLOCKLIST_FILTER_SQL),
    (stream_jobs.blocklist_broadcast_filter, stream_jobs.BLOCKLIST_BROADCAST_FILTER_SQL),
    (stream_jobs.keyed_state_fold, stream_jobs.KEYED_STATE_FOLD_SQL),
    (stream_jobs.kafka_offset_report, stream_jobs.KAFKA_OFFSET_REPORT_SQL),
    (stream_jobs.log_ingest, stream_jobs.LOG_INGEST_SQL),
    (stream_jobs.running_word_changes, stream_jobs.RUNNING_WORD_CHANGES_SQL),
    (stream_jobs.new_words_per_batch, stream_jobs.NEW_WORDS_PER_BATCH_SQL),
    (stream_jobs.word_count_to_database, stream_jobs.WORD_COUNT_TO_DATABASE_SQL),
    (stream_jobs.partition_writer, stream_jobs.PARTITION_WRITER_SQL),
    (stream_jobs.user_sessions, stream_jobs.USER_SESSIONS_SQL),
    (stream_jobs.blocklist_refresh, stream_jobs.BLOCKLIST_REFRESH_SQL),
]


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = table_set(request.param)
    return folder, _duck(folder)


def _check(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    got = _sorted(df.collect())
    expected = _sorted(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("job,sql", BATCH_JOBS, ids=[j.__name__ for j, _ in BATCH_JOBS])
def test_batch_job_matches_reference_sql(spark, tables, job, sql):
    _check(spark, tables, job, sql)


@pytest.mark.parametrize("job,sql", STREAM_JOBS, ids=[j.__name__ for j, _ in STREAM_JOBS])
def test_stream_job_matches_reference_sql(spark, tables, job, sql):
    _check(spark, tables, job, sql)
