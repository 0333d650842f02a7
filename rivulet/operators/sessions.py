"""Sessions: runs of a key's rows in which no gap is longer than a limit.

Rows within one gap-long stretch of the clock always belong together, so they are first counted
per key and stretch, before any shuffle. Spans join where the gap between them is within the
limit; joining spans, or sessions made earlier, gives the same sessions however the rows were
dealt over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 1800
SESSION = "key STRING, session_start TIMESTAMP, session_end TIMESTAMP, lines BIGINT"


def session_spans(keyed: DataFrame, gap_seconds: int = GAP_SECONDS, ts_col: str = "arrived_at") -> DataFrame:
    """``key, session_start, session_end, lines`` of keyed rows per stretch of ``gap_seconds``."""
    stretch = F.floor(F.unix_micros(ts_col) / (gap_seconds * 1_000_000))
    return (
        keyed.where(F.col("key").isNotNull())
        .groupBy("key", stretch.alias("stretch"))
        .agg(
            F.min(ts_col).alias("session_start"),
            F.max(ts_col).alias("session_end"),
            F.count(F.lit(1)).alias("lines"),
        )
        .drop("stretch")
    )


def join_spans(spans: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Spans of a key joined into sessions where at most ``gap_seconds`` lie between them.

    A span that starts later than that after everything before it begins a session. A key has
    at most one span a stretch and source here, so even a very busy one is few rows.
    """
    in_order = Window.partitionBy("key").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(reached)
    begins = F.when(gap <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return (
        numbered.groupBy("key", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("lines").alias("lines"),
        )
        .drop("session")
    )


def still_open(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``sessions`` with ``open``: whether a row after the newest of all could still belong to it."""
    newest = sessions.agg(F.max(F.unix_micros("session_end"))).scalar()
    return sessions.withColumn("open", F.unix_micros("session_end") >= newest - gap_seconds * 1_000_000)
