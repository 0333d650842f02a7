"""Word counting: tokens, per-batch and total counts, top-k, running totals, first sightings.

All counting goes through ``groupBy(...).agg(count)``, which Spark runs as a partial
aggregate before the shuffle, so a very frequent word costs one row per map task, not one
row per occurrence. Batches of a stored stream are tumbling windows of its arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens, window_start


def tokens(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``line_col`` (column ``word``), carrying the ``keep`` columns.

    Null lines give no rows.
    """
    return df.select(*keep, F.explode(split_tokens(line_col)).alias("word"))


def tokens_with_position(
    df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``tokens`` with the zero-based position ``pos`` of each token; column ``token``."""
    return df.select(
        *keep, F.posexplode(split_tokens(line_col)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each ``word`` (per ``by`` group) as a 64-bit ``counts``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("counts"))


def word_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, counts`` over every line of ``df``."""
    return count_words(tokens(df, line_col))


def word_pairs(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``first_word, second_word, counts, lift``: which words follow each other in a line.

    ``lift`` is how many times more often the pair occurs than it would if its words were
    placed independently: high values mark phrases. An empty token keeps its neighbours apart.
    """
    found = split_tokens(line_col)
    # The last token has no follower: its pair ends in null and is dropped with the empty ones.
    following = F.arrays_zip(found.alias("first"), F.slice(found, 2, F.size(found)).alias("second"))
    pairs = (
        df.select(F.explode(following).alias("pair"))
        .select(F.col("pair.first").alias("first_word"), F.col("pair.second").alias("second_word"))
        .where("first_word <> '' and second_word <> ''")
        .groupBy("first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    firsts = pairs.groupBy("first_word").agg(F.sum("counts").alias("as_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("counts").alias("as_second"))
    total = pairs.agg(F.sum("counts").cast("double")).scalar()
    lift = F.col("counts") * total / (F.col("as_first").cast("double") * F.col("as_second"))
    return pairs.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "counts", lift.alias("lift")
    )


def batch_word_counts(
    df: DataFrame,
    seconds: int,
    ts_col: str = "arrived_at",
    line_col: str = "line",
    batch_col: str = "batch_start",
) -> DataFrame:
    """``batch_start, word, counts`` with batches as epoch-aligned ``seconds`` windows of ``ts_col``."""
    stamped = df.select(window_start(ts_col, seconds).alias(batch_col), line_col)
    return count_words(tokens(stamped, line_col, keep=[batch_col]), by=[batch_col])


def top_words(
    counts: DataFrame, group_col: str, k: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """First ``k`` words per group by ``counts`` descending, ties by word in code-point order.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    exchange, so each task ships at most ``k`` rows per group.
    """
    order = Window.partitionBy(group_col).orderBy(F.col("counts").desc(), F.col("word").asc())
    return (
        counts.withColumn(rank_col, F.row_number().over(order).cast("int"))
        .where(F.col(rank_col) <= k)
        .select(group_col, rank_col, "word", "counts")
    )


def running_totals(batch_counts: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """For each batch and word in it, the word's occurrences in that batch and all earlier ones.

    Input is ``batch_col, word, counts`` with one row per batch and word; each word's
    window holds one row per batch it occurs in, so a frequent word stays small here.
    """
    so_far = (
        Window.partitionBy("word")
        .orderBy(batch_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return batch_counts.select(batch_col, "word", F.sum("counts").over(so_far).alias("counts"))


def first_occurrences(batch_counts: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """Each word once, in the first batch it occurs in, with its count in that batch."""
    return batch_counts.groupBy("word").agg(
        F.min(batch_col).alias(batch_col),
        F.min_by("counts", batch_col).alias("counts"),
    ).select(batch_col, "word", "counts")


# Frequent-items sketch size: a merged sketch's count error is at most about 3.5 / size of
# all tokens (DataSketches frequent items), here about 0.02 %.
SKETCH_ITEMS = 16_384
# Groups in the first merge level: each merges the sketches of about (map tasks / groups)
# tasks, so the last merge combines at most this many sketches.
SKETCH_FAN_IN = 1024


def heavy_hitters(
    words: DataFrame,
    report_share: float,
    items: int = SKETCH_ITEMS,
    fan_in: int = SKETCH_FAN_IN,
) -> DataFrame:
    """``word, counts`` for words whose estimated count is at least ``report_share`` of all tokens.

    Each map task summarises its tokens in a fixed-size frequent-items sketch; sketches are
    merged in ``fan_in`` groups keyed by task and then combined once, so only sketches cross
    the network and no task holds the vocabulary. The total token count is exact. Estimates
    err by at most about ``3.5 / items`` of the total, so a word at ``report_share`` plus that
    error is always reported and one below ``report_share`` minus it never is.
    """
    per_task = words.groupBy((F.spark_partition_id() % F.lit(fan_in)).alias("task_group")).agg(
        F.call_function("approx_top_k_accumulate", F.col("word"), F.lit(items)).alias("sketch"),
        F.count(F.lit(1)).alias("tokens"),
    )
    # Grouped by a constant, so that no tokens give no row instead of a missing sketch.
    merged = per_task.groupBy(F.lit("all").alias("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(items)).alias("sketch"),
        F.sum("tokens").alias("tokens"),
    )
    # At most 1 / report_share words can reach the share.
    k = int(1 / report_share) + 1
    top = merged.select(
        "tokens",
        F.explode(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))).alias("t"),
    )
    return top.where(F.col("t.count") >= F.col("tokens") * F.lit(report_share)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("counts")
    )


def merge_totals(
    totals: DataFrame, counts: DataFrame, updated_at_col: str = "updated_at"
) -> DataFrame:
    """Upsert ``counts`` (``word, counts``) into ``totals`` (``word, counts, updated_at``).

    A word in both gets the sum; a new word is inserted; a word only in ``totals`` keeps its
    row. Changed rows get the current timestamp. Both sides hold one row per word, so the
    full outer join on ``word`` has no hot key.
    """
    t = totals.select("word", F.col("counts").alias("old"), F.col(updated_at_col).alias("old_at"))
    c = counts.select("word", F.col("counts").alias("new"))
    merged = t.join(c, "word", "full_outer")
    return merged.select(
        "word",
        (F.coalesce("old", F.lit(0)) + F.coalesce("new", F.lit(0))).cast("long").alias("counts"),
        F.when(F.col("new").isNotNull(), F.current_timestamp())
        .otherwise(F.col("old_at"))
        .alias(updated_at_col),
    )


def trending_words(hourly: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` words of each hour whose count rose most above their average over ``hours`` before.

    ``hourly`` has ``hour_start, word, counts``. Hours with less history than that are left out.
    Ranks compare ``hours * counts - day_before``, which is exact; ties go to the smaller word.
    """
    numbered = hourly.withColumn("hour", F.floor(F.unix_seconds("hour_start") / 3600))
    before = Window.partitionBy("word").orderBy("hour").rangeBetween(-hours, -1)
    first = numbered.agg(F.min("hour")).scalar()
    excess = F.lit(hours) * F.col("counts") - F.col("day_before")
    risen = (
        numbered.withColumn("day_before", F.coalesce(F.sum("counts").over(before), F.lit(0)))
        .where(F.col("hour") >= first + hours)
        .withColumn("excess", excess)
        .where("excess > 0")
    )
    order = Window.partitionBy("hour_start").orderBy(F.desc("excess"), "word")
    return (
        risen.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("hour_start", "rank", "word", "counts", "day_before", (F.col("excess") / hours).alias("rise"))
    )
