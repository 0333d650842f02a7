"""User access records (``year:user`` lines) and the blocklist filter.

A line's key is its second delimited field (``field_at``). Lines without that field are
*rejects*: they are set aside instead of failing the batch, and a ``strict`` caller can ask
for an error instead. A key is blocked when some blocklist row with exactly that key has
``blocked = true``; false or null flags do not block and repeated rows change nothing.

The blocklist is reduced to its distinct blocked keys before any join, so the lookup side
holds one row per key and never multiplies access rows; it is broadcast only after its
size is checked (``lookup_join``).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import field_at, window_start
from rivulet.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast, lookup_join
from rivulet.operators.words import running_totals


class RejectedLinesError(ValueError):
    """Raised in strict mode when access lines have no key field."""


def key_lines(
    df: DataFrame, line_col: str = "line", delimiter: str = ":", index: int = 1
) -> DataFrame:
    """Add ``key``: the ``index`` field of the line split at ``delimiter``; null when missing."""
    return df.withColumn("key", field_at(line_col, delimiter, index))


def keyed_rows(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("key").isNotNull())


def rejected_rows(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("key").isNull())


def check_no_rejects(keyed: DataFrame) -> None:
    """Strict mode: raise if any line lacks its key field."""
    bad = rejected_rows(keyed).limit(1).count()
    if bad:
        raise RejectedLinesError("access lines without a user field were found")


def blocked_keys(blocklist: DataFrame) -> DataFrame:
    """Distinct keys with at least one ``blocked = true`` row (column ``key``)."""
    return blocklist.where(F.col("blocked") == F.lit(True)).select("key").distinct()


def drop_blocked(
    keyed: DataFrame,
    blocklist: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keyed rows whose key is not blocked; repeated lines all survive (an anti join)."""
    return lookup_join(
        keyed_rows(keyed), blocked_keys(blocklist), "key", "left_anti", max_broadcast_rows
    )


def _handle(key: str) -> Column:
    """A key as people read it: without outer spaces, A to Z in lower case."""
    return F.translate(F.trim(key), string.ascii_uppercase, string.ascii_lowercase)


def _with_variants(handles: DataFrame) -> DataFrame:
    """One row per ``handle`` and hash of it or of it with one character left out (``variant``).

    Of two handles at most one edit apart, one variant is always the same.
    """
    places = F.sequence(F.lit(0), F.length("handle"))  # place 0 leaves out nothing
    shortened = F.transform(
        places,
        lambda place: F.xxhash64(
            F.concat(
                F.substring("handle", F.lit(1), F.greatest(place - 1, F.lit(0))),
                F.substring("handle", place + 1, F.length("handle")),
            )
        ),
    )
    return handles.withColumn("variant", F.explode(F.array_distinct(shortened)))


def near_blocked(keyed: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``key, blocked_key, edits, lines``: users whose handle nearly equals a blocked one.

    Handles are compared without case and outer spaces; ``edits`` is 0 or 1 character inserted,
    deleted or replaced. Users who are blocked themselves are left out.
    """
    blocked = blocked_keys(blocklist).select(
        F.col("key").alias("blocked_key"), _handle("key").alias("handle")
    )
    # A handle much longer than all blocked ones is near none of them, and costs most to vary.
    longest = blocked.agg(F.max(F.length("handle"))).scalar()
    users = (
        keyed_rows(keyed)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(blocked_keys(blocklist), "key", "left_anti")
        .withColumn("handle", _handle("key"))
        .where(F.length("handle") <= longest + 1)
    )
    edits = F.levenshtein("user.handle", "entry.handle", 1)
    return (
        _with_variants(users)
        .alias("user")
        .join(_with_variants(blocked).alias("entry"), "variant")
        .select("key", "blocked_key", edits.alias("edits"), "lines")
        .where("edits >= 0")  # -1: further apart
        .distinct()
    )


def blocked_spans(versions: DataFrame) -> DataFrame:
    """``key, from_time, until_time``: when each key was blocked, from the list's ``versions``.

    A version (``key, blocked, valid_from``) holds until the key's next one; the last has no end
    (null). Of several with one key and time, one with ``blocked = true`` blocks.
    """
    by_time = versions.groupBy("key", "valid_from").agg(
        F.coalesce(F.bool_or("blocked"), F.lit(False)).alias("blocked")
    )
    following = F.lead("valid_from").over(Window.partitionBy("key").orderBy("valid_from"))
    return by_time.withColumn("until_time", following).where("blocked").select(
        "key", F.col("valid_from").alias("from_time"), "until_time"
    )


def drop_blocked_as_of(
    keyed: DataFrame,
    versions: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    seconds: int = 5,
    ts_col: str = "arrived_at",
) -> DataFrame:
    """Keyed rows whose key was not blocked when their ``seconds`` batch of ``ts_col`` started."""
    spans = blocked_spans(versions)
    if fits_broadcast(spans, max_broadcast_rows):
        spans = F.broadcast(spans)
    rows = keyed_rows(keyed).withColumn("batch_start", window_start(ts_col, seconds)).alias("row")
    spans = spans.alias("span")
    blocked = (
        (F.col("row.key") == F.col("span.key"))
        & (F.col("row.batch_start") >= F.col("span.from_time"))
        & (F.col("span.until_time").isNull() | (F.col("row.batch_start") < F.col("span.until_time")))
    )
    return rows.join(spans, blocked, "left_anti").drop("batch_start")


def flag_lines(
    keyed: DataFrame,
    blocklist: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join of keyed rows to every blocklist row with an equal key (flag may be null).

    A key listed twice gives two rows, as a left outer join does; rows without a match get
    a null ``blocked``.
    """
    return lookup_join(
        keyed_rows(keyed), blocklist.select("key", "blocked"), "key", "left", max_broadcast_rows
    )


def classify(
    keyed: DataFrame,
    blocklist: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``outcome``: 'rejected' (no key), 'blocked' or 'kept', for every input row."""
    marks = blocked_keys(blocklist).withColumn("is_blocked", F.lit(True))
    joined = lookup_join(keyed, marks, "key", "left", max_broadcast_rows)
    return joined.withColumn(
        "outcome",
        F.when(F.col("key").isNull(), F.lit("rejected"))
        .when(F.col("is_blocked"), F.lit("blocked"))
        .otherwise(F.lit("kept")),
    ).drop("is_blocked")


def batch_outcomes(
    keyed: DataFrame,
    blocklist: DataFrame,
    seconds: int = 5,
    ts_col: str = "arrived_at",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per ``seconds`` batch of ``ts_col``: how many rows were kept, blocked and rejected."""
    outcome = F.col("outcome")
    return (
        classify(keyed, blocklist, max_broadcast_rows)
        .groupBy(window_start(ts_col, seconds).alias("batch_start"))
        .agg(
            F.count_if(outcome == "kept").alias("kept"),
            F.count_if(outcome == "blocked").alias("blocked"),
            F.count_if(outcome == "rejected").alias("rejected"),
        )
    )


def blocked_hits(
    keyed: DataFrame,
    blocklist: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``key, removed``: rows removed per blocked key.

    Rows are counted per key first (partial aggregation absorbs a hot key), and only the
    per-key counts meet the blocklist.
    """
    per_key = keyed_rows(keyed).groupBy("key").agg(F.count(F.lit(1)).alias("removed"))
    return lookup_join(per_key, blocked_keys(blocklist), "key", "left_semi", max_broadcast_rows)


def audit_blocklist(blocklist: DataFrame) -> DataFrame:
    """Per distinct key: rows, effective flag, conflicting flags, and near-duplicate keys.

    ``similar`` is true when another distinct key equals this one once white space at both
    ends is removed and both are lower-cased.
    """
    per_key = blocklist.groupBy("key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.max(F.col("blocked") == F.lit(True)), F.lit(False)).alias("blocked"),
        F.max(F.coalesce(~F.col("blocked"), F.lit(True))).alias("has_unblocked"),
    )
    normal = F.lower(F.regexp_replace("key", r"(?U)^\s+|\s+$", ""))
    per_key = per_key.withColumn("normal", normal)
    variants = per_key.groupBy("normal").agg(F.count(F.lit(1)).alias("variants"))
    return per_key.join(variants, "normal").select(
        "key",
        "entries",
        "blocked",
        (F.col("blocked") & F.col("has_unblocked")).alias("conflicting"),
        (F.col("variants") > 1).alias("similar"),
    )


def activity_per_window(
    keyed: DataFrame, seconds: int = 3600, ts_col: str = "arrived_at"
) -> DataFrame:
    """``hour_start, key, lines`` for keyed rows (window length ``seconds``)."""
    return (
        keyed_rows(keyed)
        .groupBy(window_start(ts_col, seconds).alias("hour_start"), "key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def distinct_keys_per_window(
    keyed: DataFrame,
    seconds: int = 3600,
    ts_col: str = "arrived_at",
    approx_rsd: float | None = None,
) -> DataFrame:
    """``hour_start, users``: distinct keys per window; HyperLogLog++ when ``approx_rsd`` is set."""
    key = F.col("key")
    users = F.approx_count_distinct(key, approx_rsd) if approx_rsd else F.count_distinct(key)
    return (
        keyed_rows(keyed)
        .groupBy(window_start(ts_col, seconds).alias("hour_start"))
        .agg(users.alias("users"))
    )


def first_seen(keyed: DataFrame, ts_col: str = "arrived_at") -> DataFrame:
    """``key, first_seen, lines`` for keyed rows."""
    return keyed_rows(keyed).groupBy("key").agg(
        F.min(ts_col).alias("first_seen"), F.count(F.lit(1)).alias("lines")
    )


def running_key_counts(
    keyed: DataFrame, seconds: int = 5, ts_col: str = "arrived_at"
) -> DataFrame:
    """``batch_start, key, total``: per batch and key in it, the key's rows so far.

    Rows are first counted per (batch, key), so a hot key contributes one row per batch to
    the per-key running sum.
    """
    per_batch = (
        keyed_rows(keyed)
        .groupBy(window_start(ts_col, seconds).alias("batch_start"), F.col("key").alias("word"))
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    return running_totals(per_batch).select(
        "batch_start", F.col("word").alias("key"), F.col("counts").alias("total")
    )


# HyperLogLog sketch size (log2 of buckets): relative standard error about 1.04 / 2^(lg_k/2),
# here under 1 %.
SKETCH_LG_K = 14


def distinct_key_sketches(
    keyed: DataFrame, seconds: int = 3600, ts_col: str = "arrived_at", lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """``window_start, sketch``: a mergeable HyperLogLog sketch of the keys in each window.

    Sketches can be stored and later unioned into longer spans without rereading the rows.
    """
    return keyed_rows(keyed).groupBy(window_start(ts_col, seconds).alias("window_start")).agg(
        F.hll_sketch_agg("key", lg_k).alias("sketch")
    )


def distinct_keys_from_sketches(sketches: DataFrame, seconds: int = 86400) -> DataFrame:
    """``window_start, users``: distinct keys per longer window from stored shorter sketches."""
    return sketches.groupBy(window_start("window_start", seconds).alias("window_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    )


def compare_feeds(socket_lines: DataFrame, kafka_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``line, socket_lines, kafka_lines`` for each distinct line that the feeds hold unequally often.

    Both feeds are counted in one aggregate, so a line that makes up much of them costs one row
    a task. Null lines are left out.
    """
    counted = socket_lines.select(line_col, F.lit(1).alias("socket"), F.lit(0).alias("kafka")).unionAll(
        kafka_lines.select(line_col, F.lit(0), F.lit(1))
    )
    totals = counted.where(F.col(line_col).isNotNull()).groupBy(line_col).agg(
        F.sum("socket").alias("socket_lines"), F.sum("kafka").alias("kafka_lines")
    )
    return totals.where("socket_lines <> kafka_lines")
