"""Jobs over user access records (table ``access_lines``) and the blocklist (table ``blocklist``).

A record's user is the second ':'-delimited field of its line. The ``*_SQL`` constants state
the same results in DuckDB SQL over the tables and serve as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import access, kafka
from rivulet.sources.tables import read_table

# DuckDB: the user of each access line, null where Java's split(":")(1) would throw.
KEYED_CTE = """
keyed AS (
  SELECT arrived_at, line, string_split(rtrim(line, ':'), ':')[2] AS "key" FROM access_lines
),
blocked_keys AS (SELECT DISTINCT "key" FROM blocklist WHERE blocked)"""


def _keyed(spark: SparkSession, base_dir: str, delimiter: str = ":") -> DataFrame:
    return access.key_lines(read_table(spark, base_dir, "access_lines"), delimiter=delimiter)


def _blocklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "blocklist")


def access_line_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access row with its user key (null when the line has no user field)."""
    return _keyed(spark, base_dir).select("arrived_at", "line", "key")


ACCESS_LINE_KEYS_SQL = f"WITH {KEYED_CTE} SELECT arrived_at, line, \"key\" FROM keyed"


def blocklist_rejects(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Access rows without a user field, set aside instead of failing; ``strict`` raises."""
    keyed = _keyed(spark, base_dir)
    if strict:
        access.check_no_rejects(keyed)
    return access.rejected_rows(keyed).select("arrived_at", "line")


BLOCKLIST_REJECTS_SQL = f"WITH {KEYED_CTE} SELECT arrived_at, line FROM keyed WHERE \"key\" IS NULL"


def blocklist_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed rows left-joined to the blocklist: ``arrived_at, line, key, blocked``."""
    flagged = access.flag_lines(_keyed(spark, base_dir), _blocklist(spark, base_dir))
    return flagged.select("arrived_at", "line", "key", "blocked")


BLOCKLIST_FLAG_SQL = f"""
WITH {KEYED_CTE}
SELECT k.arrived_at, k.line, k."key", b.blocked
FROM keyed k LEFT JOIN blocklist b ON k."key" = b."key"
WHERE k."key" IS NOT NULL
"""


def blocklist_filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access rows whose user is not blocked, repeats kept: ``arrived_at, line``."""
    kept = access.drop_blocked(_keyed(spark, base_dir), _blocklist(spark, base_dir))
    return kept.select("arrived_at", "line")


BLOCKLIST_FILTER_SQL = f"""
WITH {KEYED_CTE}
SELECT arrived_at, line FROM keyed
WHERE "key" IS NOT NULL AND "key" NOT IN (SELECT "key" FROM blocked_keys)
"""


def blocklist_broadcast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``blocklist_filter_rows`` for ','-delimited lines, with the blocklist broadcast."""
    kept = access.drop_blocked(_keyed(spark, base_dir, ","), _blocklist(spark, base_dir))
    return kept.select("arrived_at", "line")


BLOCKLIST_BROADCAST_FILTER_SQL = BLOCKLIST_FILTER_SQL.replace(
    "rtrim(line, ':'), ':')", "rtrim(line, ','), ',')"
)


def blocklist_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept, blocked and rejected rows per 5-second batch."""
    return access.batch_outcomes(_keyed(spark, base_dir), _blocklist(spark, base_dir), 5)


BLOCKLIST_BATCH_SUMMARY_SQL = f"""
WITH {KEYED_CTE}
SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS batch_start,
       CAST(count(*) FILTER (WHERE "key" IS NOT NULL
                             AND "key" NOT IN (SELECT "key" FROM blocked_keys)) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE "key" IN (SELECT "key" FROM blocked_keys)) AS BIGINT) AS blocked,
       CAST(count(*) FILTER (WHERE "key" IS NULL) AS BIGINT) AS rejected
FROM keyed GROUP BY 1
"""


def blocklist_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed per blocked user: ``key, removed``."""
    return access.blocked_hits(_keyed(spark, base_dir), _blocklist(spark, base_dir))


BLOCKLIST_HIT_COUNTS_SQL = f"""
WITH {KEYED_CTE}
SELECT "key", CAST(count(*) AS BIGINT) AS removed FROM keyed
WHERE "key" IN (SELECT "key" FROM blocked_keys) GROUP BY "key"
"""


def blocklist_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated, conflicting and near-duplicate blocklist entries per key."""
    return access.audit_blocklist(_blocklist(spark, base_dir))


BLOCKLIST_AUDIT_SQL = r"""
WITH per_key AS (
  SELECT "key", count(*) AS entries, coalesce(bool_or(blocked), false) AS blocked,
         bool_or(blocked IS NOT TRUE) AS has_unblocked,
         lower(regexp_replace("key", '^\s+|\s+$', '', 'g')) AS normal
  FROM blocklist GROUP BY "key"
),
variants AS (SELECT normal, count(*) AS n FROM per_key GROUP BY normal)
SELECT p."key", CAST(p.entries AS BIGINT) AS entries, p.blocked,
       p.blocked AND p.has_unblocked AS conflicting, v.n > 1 AS similar
FROM per_key p JOIN variants v USING (normal)
"""


def blocklist_evasion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who pass the blocklist though their handle is at most one character, letter case or
    outer spaces away from a blocked one: ``key, blocked_key, edits, lines``."""
    return access.near_blocked(_keyed(spark, base_dir), _blocklist(spark, base_dir))


# DuckDB: its edit distance counts bytes, so this holds for handles in ASCII only.
BLOCKLIST_EVASION_SQL = f"""
WITH {KEYED_CTE},
users AS (
  SELECT "key", count(*) AS lines FROM keyed
  WHERE "key" IS NOT NULL AND "key" NOT IN (SELECT "key" FROM blocked_keys) GROUP BY ALL
),
compared AS (
  SELECT u."key", b."key" AS blocked_key, u.lines,
         levenshtein(lower(trim(u."key", ' ')), lower(trim(b."key", ' '))) AS edits
  FROM users u, (SELECT DISTINCT "key" FROM blocked_keys) b
)
SELECT "key", blocked_key, CAST(edits AS INTEGER), CAST(lines AS BIGINT) FROM compared WHERE edits <= 1
"""


def user_activity_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access rows per user and hour: ``hour_start, key, lines``."""
    return access.activity_per_window(_keyed(spark, base_dir), 3600)


USER_ACTIVITY_PER_HOUR_SQL = f"""
WITH {KEYED_CTE}
SELECT to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour_start, "key",
       CAST(count(*) AS BIGINT) AS lines
FROM keyed WHERE "key" IS NOT NULL GROUP BY ALL
"""


def distinct_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per hour: ``hour_start, users``."""
    return access.distinct_keys_per_window(_keyed(spark, base_dir), 3600)


DISTINCT_USERS_PER_HOUR_SQL = f"""
WITH {KEYED_CTE}
SELECT to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour_start,
       CAST(count(DISTINCT "key") AS BIGINT) AS users
FROM keyed WHERE "key" IS NOT NULL GROUP BY ALL
"""


def approx_distinct_users_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per hour, estimated with HyperLogLog++ at 1 % relative standard error."""
    return access.distinct_keys_per_window(_keyed(spark, base_dir), 3600, approx_rsd=0.01)


def approx_distinct_users_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per day from hourly HyperLogLog sketches: ``day_start, users``.

    The hourly sketches are what a dashboard would store; days (or weeks) are unions of them,
    so longer spans never reread the access records.
    """
    hourly = access.distinct_key_sketches(_keyed(spark, base_dir), 3600)
    daily = access.distinct_keys_from_sketches(hourly, 86400)
    return daily.select(F.col("window_start").alias("day_start"), "users")


def user_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival and row count per user: ``key, first_seen, lines``."""
    return access.first_seen(_keyed(spark, base_dir))


USER_FIRST_SEEN_SQL = f"""
WITH {KEYED_CTE}
SELECT "key", min(arrived_at) AS first_seen, CAST(count(*) AS BIGINT) AS lines
FROM keyed WHERE "key" IS NOT NULL GROUP BY "key"
"""


def keyed_state_fold_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-second batch and user in it, the user's rows so far: ``batch_start, key, total``."""
    return access.running_key_counts(_keyed(spark, base_dir), 5)


KEYED_STATE_FOLD_SQL = f"""
WITH {KEYED_CTE},
counted AS (
  SELECT to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS batch_start, "key",
         count(*) AS n
  FROM keyed WHERE "key" IS NOT NULL GROUP BY ALL
)
SELECT batch_start, "key",
       CAST(sum(n) OVER (PARTITION BY "key" ORDER BY batch_start) AS BIGINT) AS total
FROM counted
"""


# DuckDB: a user's row starts a session when over 30 minutes lie between it and the row before.
USER_SESSIONS_SQL = f"""
WITH {KEYED_CTE},
steps AS (
  SELECT "key", arrived_at,
         coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY "key" ORDER BY arrived_at) > INTERVAL 30 MINUTE, true) AS starts
  FROM keyed WHERE "key" IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts)
            OVER (PARTITION BY "key" ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS session
  FROM steps
)
SELECT "key", min(arrived_at) AS session_start, max(arrived_at) AS session_end, CAST(count(*) AS BIGINT) AS lines
FROM numbered GROUP BY "key", session
"""

# DuckDB: a row stays unless one of its user's latest versions at the batch's start blocks.
BLOCKLIST_REFRESH_SQL = f"""
WITH {KEYED_CTE},
batches AS (
  SELECT DISTINCT "key", to_timestamp((epoch_us(arrived_at) // 5000000) * 5) AS batch_start FROM keyed
),
latest AS (
  SELECT b."key", b.batch_start, max(v.valid_from) AS valid_from
  FROM batches b JOIN blocklist_versions v ON v."key" = b."key" AND v.valid_from <= b.batch_start GROUP BY ALL
),
blocked_batches AS (
  SELECT DISTINCT l."key", l.batch_start FROM latest l
  JOIN blocklist_versions v ON v."key" = l."key" AND v.valid_from = l.valid_from AND v.blocked
)
SELECT arrived_at, line FROM keyed k
WHERE "key" IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM blocked_batches b
  WHERE b."key" = k."key" AND b.batch_start = to_timestamp((epoch_us(k.arrived_at) // 5000000) * 5)
)
"""


def access_feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that the socket feed and the Kafka access topic hold unequally often."""
    records = kafka.of_topics(read_table(spark, base_dir, "kafka_records"), ["user-access"])
    kafka_lines = kafka.record_values(kafka.distinct_records(records))
    return access.compare_feeds(read_table(spark, base_dir, "access_lines"), kafka_lines)
