"""Per-batch handlers for the stream jobs, to pass to ``run_available`` / ``start_micro_batches``.

Each handler applies the batch operators to one micro-batch and writes the result to its
sinks. Batches of the original jobs are tumbling windows of arrival time: with a live
source triggered every ``seconds`` each micro-batch is one such window; when stored
arrivals are replayed, windows are taken inside each micro-batch, so results do not depend
on how the replay was cut as long as a window is not split across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import window_start
from rivulet.operators import access, kafka, logs, words
from rivulet.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from rivulet.operators.sessions import GAP_SECONDS, SESSION, join_spans, session_spans, still_open
from rivulet.streaming.offsets import LEDGER_ROW, batch_ranges, committed_positions
from rivulet.streaming.runner import BatchHandler
from rivulet.streaming.sinks import AlternatingSnapshots, BatchSink, IdempotentTableSink, fan_out, preview


class Preview:
    """A sink that prints up to ``rows`` rows of each batch."""

    def __init__(self, rows: int = 10, order: Sequence[str] = ()):
        self.rows = rows
        self.order = list(order)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        preview(batch, batch_id, self.rows, self.order)


def word_counts_per_batch(
    sinks: Sequence[BatchSink],
    seconds: int,
    ts_col: str = "arrived_at",
    line_col: str = "line",
    columns: Sequence[str] = ("batch_start", "word", "counts"),
    preview_rows: int = 10,
) -> BatchHandler:
    """Count words per ``seconds`` window of each micro-batch and write ``columns`` to the sinks.

    Empty micro-batches write nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        counts = words.batch_word_counts(batch, seconds, ts_col, line_col).select(*columns)
        fan_out(counts, batch_id, [*sinks, Preview(preview_rows)])

    return handle


def word_counts_of_batch(sinks: Sequence[BatchSink], line_col: str = "line", preview_rows: int = 10) -> BatchHandler:
    """Count the words of each micro-batch as a whole and write ``word, counts`` to the sinks."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fan_out(words.word_counts(batch, line_col), batch_id, [*sinks, Preview(preview_rows)])

    return handle


def snapshot_per_batch(snapshots: AlternatingSnapshots, preview_rows: int = 10) -> BatchHandler:
    """For complete-mode aggregates: each trigger's full result replaces the snapshot before."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            snapshots.write(batch, batch_id)
            preview(batch, batch_id, preview_rows)
        finally:
            batch.unpersist()

    return handle


# The default query over each batch's ``wordcount`` view.
DEFAULT_BATCH_SQL = (
    "SELECT batch_start, word, count(*) AS counts FROM wordcount GROUP BY batch_start, word"
)


def sql_per_batch(
    sinks: Sequence[BatchSink],
    query: str = DEFAULT_BATCH_SQL,
    view: str = "wordcount",
    seconds: int | None = 30,
    ts_col: str = "arrived_at",
    line_col: str = "line",
    show_rows: int = 20,
) -> BatchHandler:
    """Expose each batch's words as view ``view`` (``batch_start, word``) and run ``query`` on it.

    With ``seconds`` None a micro-batch is one batch, as on a live trigger, and the view has the
    single column ``word``.
    The view is registered on the micro-batch's own session (the outer session cannot see
    it) and replaced every batch; the result is shown and written to the sinks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if seconds is None:
            words.tokens(batch, line_col).createOrReplaceTempView(view)
        else:
            stamped = batch.select(window_start(ts_col, seconds).alias("batch_start"), line_col)
            words.tokens(stamped, line_col, keep=["batch_start"]).createOrReplaceTempView(view)
        result = batch.sparkSession.sql(query)
        fan_out(result, batch_id, [*sinks, Preview(show_rows)])

    return handle


def blocklist_per_batch(
    read_blocklist,
    kept_sinks: Sequence[BatchSink],
    quarantine: BatchSink,
    delimiter: str = ":",
    line_col: str = "line",
    keep_columns: Sequence[str] = ("arrived_at", "line"),
    strict: bool = False,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    drop: Callable[[DataFrame, DataFrame, int], DataFrame] = access.drop_blocked,
) -> BatchHandler:
    """Drop records of blocked users; kept rows go to ``kept_sinks``, keyless ones to quarantine.

    ``read_blocklist(spark)`` is called every batch, so an updated blocklist table is seen
    by the next batch. In ``strict`` mode a batch with keyless lines fails instead. ``drop`` says
    how keyed rows meet the list (``access.drop_blocked_as_of`` for a list of versions).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        keyed = access.key_lines(batch, line_col, delimiter)
        keyed.persist()
        try:
            if strict:
                access.check_no_rejects(keyed)
            blocklist = read_blocklist(batch.sparkSession)
            kept = drop(keyed, blocklist, max_broadcast_rows)
            fan_out(kept.select(*keep_columns), batch_id, kept_sinks)
            quarantine.write(access.rejected_rows(keyed).drop("key"), batch_id)
        finally:
            keyed.unpersist()

    return handle


def log_lines_per_batch(
    parsed_sink: BatchSink,
    quarantine: BatchSink,
    keep: Sequence[str] = ("file_name", "line_no"),
    line_col: str = "line",
) -> BatchHandler:
    """Parse log lines; typed records to ``parsed_sink``, the rest (with their ids) to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = logs.with_parsed(batch, line_col)
        parsed.persist()
        try:
            ok = parsed.where(F.col("parsed").isNotNull()).select(
                *keep, *[F.col(f"parsed.{f}").alias(f) for f in logs.LOG_FIELDS]
            )
            parsed_sink.write(ok, batch_id)
            quarantine.write(parsed.where(F.col("parsed").isNull()).drop("parsed"), batch_id)
        finally:
            parsed.unpersist()

    return handle


def _ledger_rows(batch: DataFrame, batch_id: int, ledger_sink: BatchSink) -> DataFrame:
    """This batch's ranges, continuing from what ``ledger_sink`` (if a table) already holds."""
    committed = None
    read = getattr(ledger_sink, "read", None)
    if read is not None:
        ledger = read(batch.sparkSession, LEDGER_ROW).where(F.col("batch_id") < batch_id)
        committed = committed_positions(ledger)
    return batch_ranges(batch, batch_id, committed)


def counts_with_ledger(
    counts_sink: BatchSink,
    ledger_sink: BatchSink,
    line_col: str = "line",
    preview_rows: int = 10,
) -> BatchHandler:
    """Kafka records → per-batch ``word, counts`` to ``counts_sink``, then the batch's offset
    ranges to ``ledger_sink``. Ranges are taken from the records before projection, and are
    written only after the counts, so a ledger row means its batch's output exists.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # The offsets are read again: keeping them would mean keeping whole records.
        counts = words.word_counts(kafka.record_values(batch), line_col)
        fan_out(counts, batch_id, [counts_sink, Preview(preview_rows)])
        ledger_sink.write(_ledger_rows(batch, batch_id, ledger_sink), batch_id)

    return handle


def offsets_after_output(ledger_sink: BatchSink, preview_rows: int = 10) -> BatchHandler:
    """Print each batch's record values, then record its offset ranges (the commit)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        preview(kafka.record_values(batch).select("line"), batch_id, preview_rows)
        ledger_sink.write(_ledger_rows(batch, batch_id, ledger_sink), batch_id)

    return handle


# Topic partitions per batch up to which earlier copies are looked up with literal
# predicates (folder pruning and Parquet statistics); beyond it, with a broadcast range join.
LITERAL_SPANS = 256


def _already_landed(
    spark: SparkSession, sink: IdempotentTableSink, ranges: DataFrame, batch_id: int
) -> DataFrame | None:
    """Record ids landed by earlier batches within this batch's offset ranges.

    The ranges have one row per topic partition read by the batch (a bounded set). With up to
    ``LITERAL_SPANS`` of them, only the landing folders of these partitions are opened, and literal
    predicates let Parquet statistics skip files outside the offsets; more become a range join,
    where dynamic partition pruning still restricts the folders read.
    """
    schema = "topic STRING, partition INT, offset BIGINT"
    spans = ranges.limit(LITERAL_SPANS + 1).collect()
    if not spans:
        return None
    if len(spans) > LITERAL_SPANS:
        earlier = sink.read(spark, schema).where(F.col("batch_id") != batch_id).select(*kafka.RECORD_ID)
        return (
            earlier.join(ranges, ["topic", "partition"])
            .where(F.col("offset").between(F.col("from_offset"), F.col("until_offset") - 1))
            .select(*kafka.RECORD_ID)
        )
    folders = [f"topic={span['topic']}/partition={span['partition']}" for span in spans]
    earlier = sink.read(spark, schema, folders).where(F.col("batch_id") != batch_id)
    in_span = [
        (F.col("topic") == span["topic"])
        & (F.col("partition") == span["partition"])
        & F.col("offset").between(span["from_offset"], span["until_offset"] - 1)
        for span in spans
    ]
    return earlier.where(reduce(or_, in_span)).select(*kafka.RECORD_ID)


def land_records_once(
    landing: IdempotentTableSink,
    counts_sink: IdempotentTableSink | None = None,
    ledger_sink: BatchSink | None = None,
) -> BatchHandler:
    """Land each (topic, partition, offset) once, however often it was delivered.

    Copies inside a batch are dropped; copies of records landed by earlier batches are found
    by an anti join against the landing table, restricted to the batch's own offset ranges
    (one row per topic partition) so it reads only the matching slice. With ``counts_sink``,
    the word counts of the newly landed values are written too (exactly once per batch);
    with ``ledger_sink``, the batch's offset ranges are appended after its output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        candidates = kafka.landed_records(batch).persist()
        try:
            ranges = kafka.offset_ranges(candidates).select(
                "topic", "partition", "from_offset", "until_offset"
            )
            seen = _already_landed(spark, landing, ranges, batch_id)
            fresh = candidates if seen is None else candidates.join(seen, kafka.RECORD_ID, "left_anti")
            landing.write(fresh, batch_id)
            if counts_sink is not None:
                counts_sink.write(words.word_counts(fresh, "value"), batch_id)
            if ledger_sink is not None:
                ledger_sink.write(_ledger_rows(batch, batch_id, ledger_sink), batch_id)
        finally:
            candidates.unpersist()

    return handle


def newest_records_per_batch(table: AlternatingSnapshots) -> BatchHandler:
    """Bring ``table`` up to date with each batch: the newest record of every key, deletions included.

    A batch is reduced to one record per key before it meets the table. The table is rewritten
    as a whole, so a batch costs as much as there are keys, however long the topic is; give a
    topic with very many keys longer intervals.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = table.before(batch.sparkSession, batch_id)
        arrived = kafka.newest_by_key(kafka.decoded(batch))
        table.write(kafka.newest_by_key(known.unionByName(arrived)), batch_id)

    return handle


def sessions_per_batch(
    closed: IdempotentTableSink, opened: AlternatingSnapshots, gap_seconds: int = GAP_SECONDS
) -> BatchHandler:
    """Carry each key's open session from batch to batch and write it to ``closed`` once it ended.

    ``opened`` keeps the sessions that later rows may still extend, so it grows with the keys
    active within one gap and not with the stream. See ``all_sessions`` for reading both.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spans = session_spans(access.key_lines(batch), gap_seconds)
        carried = opened.before(batch.sparkSession, batch_id)
        now = join_spans(carried.unionByName(spans), gap_seconds).persist()
        try:
            marked = still_open(now, gap_seconds)
            closed.write(marked.where("not open").drop("open"), batch_id)
            opened.write(marked.where("open").drop("open"), batch_id)
        finally:
            now.unpersist()

    return handle


def all_sessions(
    spark: SparkSession, closed: IdempotentTableSink, opened: AlternatingSnapshots, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Ended and open sessions so far. Rows that came after their session had been closed, because
    a source delivered them out of order, are joined to it here."""
    ended = closed.read(spark, SESSION).drop("query_id", "batch_id")
    return join_spans(ended.unionByName(opened.latest(spark)), gap_seconds)
