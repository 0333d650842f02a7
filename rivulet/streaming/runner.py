"""Run a per-batch function over a stream: the ``foreachBatch`` runner shared by the jobs.

A handler receives each micro-batch as a plain DataFrame with its ``batch_id``, so the
batch operators (which aggregate, join, sort and limit) apply to it unchanged. The
checkpoint records which input each batch covered; after a failure, Spark replays the same
batch with the same ``batch_id``, so handlers should write idempotently or accept
at-least-once output.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


class StreamFailed(RuntimeError):
    """A stream stopped with an error; its checkpoint lets a restart replay the failed batch."""


def default_state_partitions(spark) -> int:
    """State partitions for a new stateful query: one per core of the cluster (or, without a
    local SparkContext, the session's shuffle partitions)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def grouped_where_read(batch: DataFrame) -> DataFrame:
    """``batch``, marked as a single partition if one task reads all of it.

    Spark then groups a small batch in that task instead of shuffling it first, which takes longer
    than the grouping itself. A batch of several partitions is shuffled as usual.
    """
    try:
        partitions = batch.rdd.getNumPartitions()
    except PySparkException:  # Spark Connect does not tell
        return batch
    return batch.coalesce(1) if partitions == 1 else batch


# Keeps state on disk and writes only what a batch changed, so keys that never expire fit.
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def state_settings(spark, partitions: int | None) -> Iterator[None]:
    """Start a stateful query with ``partitions`` state partitions on RocksDB (None: not stateful).

    A query copies the session's settings when it starts and keeps its number of state
    partitions and its state store in its checkpoint for good, so the settings are changed only
    while the query starts and restored at once; later restarts use the checkpointed ones.
    """
    if not partitions:
        yield
        return
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_micro_batches(
    stream: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    *,
    interval_seconds: int | None = None,
    query_name: str | None = None,
    output_mode: str | None = None,
    stateful_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle`` per micro-batch.

    With ``interval_seconds`` the query fires every that many seconds on arrival time (a live
    stream); without it, it processes everything available and stops (a replay or backfill).
    A stream with stateful operators can be given ``stateful_partitions`` state partitions;
    they apply when its checkpoint is new.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if interval_seconds:
        writer = writer.trigger(processingTime=f"{int(interval_seconds)} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with state_settings(stream.sparkSession, stateful_partitions):
        return writer.start()


def run_available(
    stream: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    *,
    timeout_seconds: float | None = None,
    query_name: str | None = None,
    output_mode: str | None = None,
    stateful_partitions: int | None = None,
) -> None:
    """Process all input available now through ``handle``, then stop; errors are raised."""
    query = start_micro_batches(
        stream, handle, checkpoint, query_name=query_name, output_mode=output_mode,
        stateful_partitions=stateful_partitions,
    )
    finish(query, timeout_seconds)


def finish(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until ``query`` has processed what there is; errors are raised."""
    try:
        finished = (
            query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
        )
    except StreamingQueryException as error:
        raise StreamFailed(str(error)) from error
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise StreamFailed(str(error))
