"""Every job by name, for the command line and for scheduling tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import (
    access_jobs,
    file_jobs,
    flume_jobs,
    kafka_jobs,
    log_jobs,
    stream_jobs,
    word_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Word counts over landed lines and the other text sources.
    "word_count": word_jobs.word_count,
    "tokenize_lines": word_jobs.tokenize_lines,
    "batch_preview": word_jobs.batch_preview,
    "top_words_per_hour": word_jobs.top_words_per_hour,
    "running_word_changes": stream_jobs.running_word_changes,
    "new_words_per_batch": stream_jobs.new_words_per_batch,
    "word_totals_merge": word_jobs.word_totals_merge,
    "trending_words": word_jobs.trending_words,
    "word_pairs": word_jobs.word_pairs,
    "all_sources_word_count": word_jobs.all_sources_word_count,
    "word_count_by_source": word_jobs.word_count_by_source,
    "approx_distinct_words_per_hour": word_jobs.approx_distinct_words_per_hour,
    "approx_heavy_hitter_words": word_jobs.approx_heavy_hitter_words,
    "socket_word_count": stream_jobs.socket_word_count,
    "directory_word_count": stream_jobs.directory_word_count,
    "word_count_to_database": stream_jobs.word_count_to_database,
    "idempotent_batch_sink": stream_jobs.idempotent_batch_sink,
    "batch_sql_word_count": stream_jobs.batch_sql_word_count,
    "running_word_count": stream_jobs.running_word_count,
    # Access records and the blocklist.
    "access_line_keys": access_jobs.access_line_keys,
    "blocklist_rejects": access_jobs.blocklist_rejects,
    "blocklist_flag": access_jobs.blocklist_flag,
    "blocklist_filter": stream_jobs.blocklist_filter,
    "blocklist_broadcast_filter": stream_jobs.blocklist_broadcast_filter,
    "blocklist_batch_summary": access_jobs.blocklist_batch_summary,
    "blocklist_hit_counts": access_jobs.blocklist_hit_counts,
    "blocklist_audit": access_jobs.blocklist_audit,
    "blocklist_evasion": access_jobs.blocklist_evasion,
    "user_activity_per_hour": access_jobs.user_activity_per_hour,
    "distinct_users_per_hour": access_jobs.distinct_users_per_hour,
    "approx_distinct_users_per_hour": access_jobs.approx_distinct_users_per_hour,
    "approx_distinct_users_per_day": access_jobs.approx_distinct_users_per_day,
    "user_first_seen": access_jobs.user_first_seen,
    "keyed_state_fold": stream_jobs.keyed_state_fold,
    "user_sessions": stream_jobs.user_sessions,
    "blocklist_refresh": stream_jobs.blocklist_refresh,
    "access_feed_reconciliation": access_jobs.access_feed_reconciliation,
    "partition_writer": stream_jobs.partition_writer,
    # Kafka records and the offset ledger.
    "kafka_values": kafka_jobs.kafka_values,
    "kafka_key_value": kafka_jobs.kafka_key_value,
    "kafka_word_count": stream_jobs.kafka_word_count,
    "exactly_once_kafka_word_count": stream_jobs.exactly_once_kafka_word_count,
    "kafka_word_count_with_ledger": stream_jobs.kafka_word_count_with_ledger,
    "kafka_offset_report": stream_jobs.kafka_offset_report,
    "kafka_landing": stream_jobs.kafka_landing,
    "kafka_latest_records": stream_jobs.kafka_latest_records,
    "kafka_blocklist_filter": stream_jobs.kafka_blocklist_filter,
    "kafka_log_ingest": stream_jobs.kafka_log_ingest,
    "interval_counts": kafka_jobs.interval_counts,
    "kafka_topic_throughput": kafka_jobs.kafka_topic_throughput,
    "kafka_partition_skew": kafka_jobs.kafka_partition_skew,
    "kafka_hot_keys": kafka_jobs.kafka_hot_keys,
    "offset_gap_report": kafka_jobs.offset_gap_report,
    "late_record_report": kafka_jobs.late_record_report,
    "consumer_lag_report": kafka_jobs.consumer_lag_report,
    "offset_range_lines": kafka_jobs.offset_range_lines,
    "ledger_consistency_check": kafka_jobs.ledger_consistency_check,
    "offset_ledger_resume": stream_jobs.offset_ledger_resume,
    "ledger_gap_backfill": stream_jobs.ledger_gap_backfill,
    # Application logs.
    "log_ingest": stream_jobs.log_ingest,
    "log_quarantine_lines": log_jobs.log_quarantine_lines,
    "log_stack_traces": log_jobs.log_stack_traces,
    "log_level_counts": log_jobs.log_level_counts,
    "log_errors_by_logger": log_jobs.log_errors_by_logger,
    "log_parse_failures": log_jobs.log_parse_failures,
    "log_message_word_count": log_jobs.log_message_word_count,
    "log_errors_by_batch": log_jobs.log_errors_by_batch,
    # Flume events.
    "decode_event_bodies": flume_jobs.decode_event_bodies,
    "flume_push_word_count": stream_jobs.flume_push_word_count,
    "flume_delivery_delay": flume_jobs.flume_delivery_delay,
    "approx_delivery_delay_percentiles": flume_jobs.approx_delivery_delay_percentiles,
    "flume_host_counts": flume_jobs.flume_host_counts,
    # Landed files.
    "file_arrival_summary": file_jobs.file_arrival_summary,
    "duplicate_file_detection": file_jobs.duplicate_file_detection,
    "line_archive": file_jobs.line_archive,
    "file_search_index": file_jobs.file_search_index,
}
