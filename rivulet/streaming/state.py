"""Checkpointed state across micro-batches.

- ``running_counts``: Spark's streaming aggregate. Every batch folds its partial counts
  into the state store (partial aggregate, exchange, state merge); in ``complete`` mode each
  trigger emits a snapshot of every key ever seen, in ``update`` mode only changed keys.
  Keys never expire; the stream jobs keep their state on RocksDB.
- ``running_changes``: the same aggregate for ``update`` mode, emitting only changed keys.
- ``fold_running_counts``: a caller-style fold per key with ``applyInPandasWithState``;
  it is called only for keys with new rows, and emits one row per (batch window, key) with
  the key's running total (or its first window only). It costs a Python call per active
  key, so it suits user keys, not words (sums over words stay on the aggregates above).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.text import window_start
from rivulet.streaming.shipping import ship_package_code


def running_counts(words: DataFrame, key: str = "word", value: str = "counts") -> DataFrame:
    """Streaming ``key, counts``: occurrences so far, as 64-bit totals held in the state store."""
    return words.groupBy(key).agg(F.count(F.lit(1)).alias(value))


FOLD_STATE = "total BIGINT"


def _counted(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` counted into ``n`` per value of ``by`` before they are shuffled.

    Each Arrow batch of a task is counted on its own, so a hot key sends a few rows per task.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = pa.Table.from_batches([part]).group_by(list(by)).aggregate([([], "count_all")])
            yield from counts.select([*by, "count_all"]).rename_columns([*by, "n"]).to_batches()

    fields = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in by)
    return rows.select(*by).mapInArrow(count, f"{fields}, n BIGINT")


def _fold_running(key_name: str, first_only: bool):
    """Per-key fold: running totals per batch window, or only the key's first window."""

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        previous = state.get[0] if state.exists else 0
        # Chunks arrive as Arrow batches; only per-window counts are kept, so a key holding a
        # large share of a micro-batch needs memory for its windows, not its rows.
        per_batch = None
        for chunk in batches:
            counts = chunk.groupby("batch_start")["n"].sum()
            per_batch = counts if per_batch is None else per_batch.add(counts, fill_value=0)
        if per_batch is None or per_batch.empty:
            return
        per_batch = per_batch.sort_index().astype("int64")
        totals = per_batch.cumsum() + previous
        state.update((int(totals.iloc[-1]),))
        if first_only:
            if previous:
                return
            per_batch = per_batch.iloc[:1]
            values = per_batch.to_numpy(dtype="int64")
        else:
            values = totals.to_numpy(dtype="int64")
        yield pd.DataFrame({"batch_start": per_batch.index, key_name: key[0], "counts": values})

    return fold


def fold_running_counts(
    keyed: DataFrame,
    key_col: str = "key",
    seconds: int = 5,
    ts_col: str = "arrived_at",
    first_only: bool = False,
) -> DataFrame:
    """Streaming ``batch_start, <key_col>, counts`` with a running count kept per key.

    For each batch window and key occurring in it, ``counts`` is the key's rows in that
    window and all earlier ones (``first_only=False``), or, for a key never seen before, its
    rows in the window where it first occurs (``first_only=True``). Rows are grouped into
    ``seconds`` windows of ``ts_col`` inside each micro-batch, so the result is the same
    however arrivals are cut into micro-batches, provided windows arrive in order. Null keys
    must be removed first.
    """
    ship_package_code()
    # Batch starts travel as epoch seconds: pandas would see them in local time, where two
    # batches can share a reading when clocks are set back.
    batched = keyed.select(F.unix_seconds(window_start(ts_col, seconds)).alias("batch_start"), key_col)
    output = f"batch_start BIGINT, {key_col} STRING, counts BIGINT"
    return _counted(batched, "batch_start", key_col).groupBy(key_col).applyInPandasWithState(
        _fold_running(key_col, first_only), output, FOLD_STATE, "append",
        GroupStateTimeout.NoTimeout,
    ).withColumn("batch_start", F.timestamp_seconds("batch_start"))


def fold_running_key_counts(
    keyed: DataFrame, seconds: int = 5, ts_col: str = "arrived_at"
) -> DataFrame:
    """Streaming ``batch_start, key, total``: each key's running row count per batch window."""
    folded = fold_running_counts(keyed, "key", seconds, ts_col)
    return folded.withColumnRenamed("counts", "total")


def running_changes(words: DataFrame, ts_col: str = "arrived_at") -> DataFrame:
    """Streaming ``word, counts, last_seen`` for ``update`` output mode.

    Each trigger emits only the words whose totals changed, with their new totals and the
    latest arrival time, all held in the state store (no Python). With a live source
    triggered every batch interval, ``window_start(last_seen, n)`` is the batch the change
    happened in; ``fold_running_counts`` gives per-window rows when a trigger spans several
    windows, at the cost of a Python call per key.
    """
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("counts"), F.max(ts_col).alias("last_seen")
    )


# State of one word bucket: its words and their running totals, in matching order.
BUCKET_STATE = "words ARRAY<STRING>, totals ARRAY<BIGINT>"
# Word buckets for the bucketed fold: Python runs once per bucket per micro-batch.
WORD_BUCKETS = 1024


def _fold_bucket(first_only: bool):
    """Running word totals for one bucket of words, vectorised with pandas."""

    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counts = None
        for chunk in batches:
            part = chunk.groupby(["word", "batch_start"])["n"].sum()
            counts = part if counts is None else counts.add(part, fill_value=0)
        if counts is None or counts.empty:
            return
        rows = counts.astype("int64").sort_index().rename("n").reset_index()
        if state.exists:
            words, totals = state.get
            previous = pd.Series(list(totals), index=list(words), dtype="int64")
        else:
            previous = pd.Series(dtype="int64")
        before = rows["word"].map(previous).fillna(0).astype("int64")
        rows["total"] = rows.groupby("word")["n"].cumsum() + before
        latest = rows.groupby("word")["total"].last()
        kept = previous[~previous.index.isin(latest.index)]
        merged = pd.concat([kept, latest])
        state.update((merged.index.tolist(), [int(v) for v in merged.to_numpy()]))
        if first_only:
            new = rows[before == 0].groupby("word").head(1)
            yield pd.DataFrame(
                {"batch_start": new["batch_start"], "word": new["word"], "counts": new["n"]}
            )
        else:
            yield pd.DataFrame(
                {"batch_start": rows["batch_start"], "word": rows["word"], "counts": rows["total"]}
            )

    return fold


def fold_running_word_counts(
    words: DataFrame,
    seconds: int = 5,
    ts_col: str = "arrived_at",
    first_only: bool = False,
    buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Streaming ``batch_start, word, counts`` with running word totals kept in state.

    Like ``fold_running_counts`` keyed by word, but words are grouped into ``buckets`` hash
    buckets: Python runs once per bucket and micro-batch over all its words at once, and each
    bucket's state holds its words' totals. ``first_only`` emits each word once, in its first
    window, with its count there. Windows must arrive in order across micro-batches.
    """
    ship_package_code()
    stamped = words.select(
        F.unix_seconds(window_start(ts_col, seconds)).alias("batch_start"),
        "word",
        F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"),
    )
    return _counted(stamped, "batch_start", "word", "bucket").groupBy("bucket").applyInPandasWithState(
        _fold_bucket(first_only),
        "batch_start BIGINT, word STRING, counts BIGINT",
        BUCKET_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    ).withColumn("batch_start", F.timestamp_seconds("batch_start"))
