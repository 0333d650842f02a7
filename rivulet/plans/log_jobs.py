"""Jobs over application log lines landed as files (table ``app_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import ledger, logs, words
from rivulet.sources.tables import read_table


# DuckDB: each app_log_lines row with its parsed fields (ts is null when the line does not
# parse: layout mismatch or an impossible calendar time).
PARSED_CTE = r"""
matched AS (
  SELECT file_name, line_no, arrived_at, line,
         regexp_full_match(line, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}'
                                 || '\[[^\]]+\] \[[^\]]+\] \[[^\]]+\] - .*') AS layout_ok
  FROM app_log_lines
),
parsed AS (
  SELECT file_name, line_no, arrived_at, line,
         CASE WHEN layout_ok
              THEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC'
         END AS ts,
         regexp_extract(line, '(?s)^.{23}\[([^\]]+)\] \[([^\]]+)\] \[([^\]]+)\] - (.*)$',
                        ['thread', 'logger', 'level', 'message']) AS f
  FROM matched
)"""


def _log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_log_lines")


def log_ingest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of the lines that parse: ``file_name, line_no, ts, thread, ...``."""
    return logs.parsed_entries(_log_lines(spark, base_dir), keep=["file_name", "line_no"])


LOG_INGEST_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, line_no, ts, f.thread, f.logger, f.level, f.message FROM parsed
WHERE ts IS NOT NULL
"""


def log_quarantine_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not parse (stack traces, truncated lines, impossible dates), with their
    file, line number and landing time: ``file_name, line_no, arrived_at, line``."""
    return logs.unparsed_lines(_log_lines(spark, base_dir)).select(
        "file_name", "line_no", "arrived_at", "line"
    )


LOG_QUARANTINE_LINES_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, line_no, arrived_at, line FROM parsed WHERE ts IS NULL
"""


def log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed entries per minute and upper-cased level."""
    return logs.level_counts(log_ingest_rows(spark, base_dir), 60)


LOG_LEVEL_COUNTS_SQL = f"""
WITH {PARSED_CTE}
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute_start, upper(f.level) AS level,
       CAST(count(*) AS BIGINT) AS entries
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""


def log_errors_by_logger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries, errors and error share per logger and hour."""
    return logs.errors_by_logger(log_ingest_rows(spark, base_dir), 3600)


LOG_ERRORS_BY_LOGGER_SQL = f"""
WITH {PARSED_CTE}
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, f.logger AS logger,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE upper(f.level) IN ('ERROR', 'FATAL')) AS BIGINT) AS errors,
       count(*) FILTER (WHERE upper(f.level) IN ('ERROR', 'FATAL')) / count(*) AS error_share
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""


def log_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and unparsed rows per landed log file."""
    return logs.parse_failures(_log_lines(spark, base_dir))


LOG_PARSE_FAILURES_SQL = f"""
WITH {PARSED_CTE}
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS failed
FROM parsed GROUP BY file_name
"""


def log_message_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over the messages of parsed entries."""
    return words.word_counts(log_ingest_rows(spark, base_dir), "message")


def log_stack_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logger and hour: parsed entries, entries followed by a stack trace, and trace lines.

    Stack-trace lines (frames, exception headers) belong to the nearest parsed entry above
    them in the same file.
    """
    return logs.traces_by_logger(logs.stack_traces(_log_lines(spark, base_dir)), 3600)


LOG_MESSAGE_WORD_COUNT_SQL = f"""
WITH {PARSED_CTE},
tokens AS (
  SELECT unnest(CASE WHEN f.message = '' THEN ['']
                     WHEN rtrim(f.message, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(f.message, ' '), ' ') END) AS word
  FROM parsed WHERE ts IS NOT NULL
)
SELECT word, CAST(count(*) AS BIGINT) AS counts FROM tokens GROUP BY word
"""

LOG_STACK_TRACES_SQL = f"""
WITH {PARSED_CTE},
lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM parsed),
owned AS (
  SELECT *,
         max(CASE WHEN ts IS NOT NULL THEN line_no END) OVER (
           PARTITION BY file_name ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS owner,
         ts IS NULL AND regexp_matches(line, '{logs.TRACE_LINE_PATTERN}') AS is_trace
  FROM lines
),
traces AS (
  SELECT file_name, owner AS line_no, count(*) AS n FROM owned
  WHERE is_trace AND owner IS NOT NULL GROUP BY ALL
),
entries AS (
  SELECT l.ts, l.f.logger AS logger, coalesce(t.n, 0) AS n
  FROM lines l LEFT JOIN traces t USING (file_name, line_no) WHERE l.ts IS NOT NULL
)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, logger,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS entries_with_trace,
       CAST(sum(n) AS BIGINT) AS trace_lines
FROM entries GROUP BY ALL
"""


def log_errors_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log entries and errors written while each Kafka batch of the offset ledger was processed."""
    runs = ledger.batch_runs(read_table(spark, base_dir, "offset_ledger"))
    return logs.entries_per_run(logs.parsed_entries(_log_lines(spark, base_dir)), runs)


LOG_ERRORS_BY_BATCH_SQL = f"""
WITH {PARSED_CTE},
completed AS (SELECT batch_id, min(written_at) AS completed_at FROM offset_ledger GROUP BY batch_id),
runs AS (
  SELECT batch_id, lag(completed_at) OVER (ORDER BY completed_at, batch_id) AS started_at, completed_at FROM completed
)
SELECT batch_id, started_at, completed_at, CAST(count(p.ts) AS BIGINT) AS entries,
       CAST(count(p.ts) FILTER (WHERE upper(p.f.level) IN ('ERROR', 'FATAL')) AS BIGINT) AS errors
FROM runs LEFT JOIN parsed p ON p.ts > started_at AND p.ts <= completed_at
WHERE started_at IS NOT NULL GROUP BY ALL
"""
