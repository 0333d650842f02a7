"""Stream jobs, run as real Structured Streaming queries over the landed tables.

Each function of ``(spark, base_dir)`` reads a stored table as a file stream (files already
present are processed by the first micro-batch), runs the job's handler with a checkpoint
in a fresh folder under ``spark.checkpoint.dir``, stops once the input is consumed, and
returns what the job's sink holds. Pointed at a live source with
``start_micro_batches(..., interval_seconds=n)``, the same handlers run continuously.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import access, kafka, words
from rivulet.operators.ledger import SPAN, missed_records, pending_records
from rivulet.operators.sessions import GAP_SECONDS, SESSION
from rivulet.plans import access_jobs, kafka_jobs, log_jobs, word_jobs
from rivulet.sources.tables import REPLAY_FILES_PER_TRIGGER, read_table, stream_table
from rivulet.streaming import handlers
from rivulet.streaming.checkpoints import new_run_folder
from rivulet.streaming.offsets import LEDGER_ROW, batch_ranges
from rivulet.streaming.runner import (
    default_state_partitions,
    finish,
    grouped_where_read,
    run_available,
    start_micro_batches,
)
from rivulet.streaming.sinks import (
    AlternatingSnapshots,
    BatchSink,
    IdempotentTableSink,
    PartitionWriterSink,
    read_if_written,
)
from rivulet.streaming.state import (
    fold_running_key_counts,
    fold_running_word_counts,
    running_counts,
)


WORD_TOPIC = "word-lines"
ACCESS_TOPIC = "user-access"
LOG_TOPIC = "app-logs"

# DuckDB reference SQL for the final results of the stream jobs below.
RUNNING_WORD_COUNT_SQL = word_jobs.WORD_COUNT_SQL
SOCKET_WORD_COUNT_SQL = word_jobs.SOCKET_WORD_COUNT_SQL
IDEMPOTENT_BATCH_SINK_SQL = word_jobs.SOCKET_WORD_COUNT_SQL
BATCH_SQL_WORD_COUNT_SQL = word_jobs.BATCH_SQL_WORD_COUNT_SQL
DIRECTORY_WORD_COUNT_SQL = word_jobs.DIRECTORY_WORD_COUNT_SQL
BLOCKLIST_FILTER_SQL = access_jobs.BLOCKLIST_FILTER_SQL
BLOCKLIST_BROADCAST_FILTER_SQL = access_jobs.BLOCKLIST_BROADCAST_FILTER_SQL
USER_SESSIONS_SQL = access_jobs.USER_SESSIONS_SQL
BLOCKLIST_REFRESH_SQL = access_jobs.BLOCKLIST_REFRESH_SQL
KEYED_STATE_FOLD_SQL = access_jobs.KEYED_STATE_FOLD_SQL
KAFKA_OFFSET_REPORT_SQL = kafka_jobs.KAFKA_OFFSET_REPORT_SQL
LOG_INGEST_SQL = log_jobs.LOG_INGEST_SQL
RUNNING_WORD_CHANGES_SQL = word_jobs.RUNNING_WORD_CHANGES_SQL
PARTITION_WRITER_SQL = "SELECT arrived_at, line FROM access_lines"
WORD_COUNT_TO_DATABASE_SQL = (
    "SELECT word, counts FROM (" + word_jobs.SOCKET_WORD_COUNT_SQL + ") AS per_batch"
)
NEW_WORDS_PER_BATCH_SQL = word_jobs.NEW_WORDS_PER_BATCH_SQL

BATCH_COUNTS = "batch_start TIMESTAMP, word STRING, counts BIGINT"
WORD_COUNTS = "word STRING, counts BIGINT"


def _replay(spark, stream, handle, run: str, stateful_partitions: int | None = None) -> None:
    run_available(stream, handle, f"{run}/checkpoint", stateful_partitions=stateful_partitions)


def _once(run: str, name: str) -> IdempotentTableSink:
    """The table ``name`` of a run, to which a replayed batch adds nothing."""
    return IdempotentTableSink(f"{run}/{name}", query_id=name)


def _rows(sink: IdempotentTableSink, spark: SparkSession, schema: str, batch_id: int | None = None) -> DataFrame:
    """What ``sink`` holds, of one batch or all."""
    rows = sink.read(spark, schema)
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") == batch_id)
    return rows.drop("query_id", "batch_id")


def _windowed_counts(sink: IdempotentTableSink, spark: SparkSession, key: str = "batch_start") -> DataFrame:
    """Per-window counts from a sink of per-micro-batch rows (a window split across
    micro-batches is summed back together)."""
    rows = sink.read(spark, BATCH_COUNTS.replace("batch_start", key))
    return rows.groupBy(key, "word").agg(F.sum("counts").cast("long").alias("counts"))


def append_word_counts(
    lines: DataFrame, sinks: list[BatchSink], checkpoint: str, interval_seconds: int | None = 10
) -> StreamingQuery:
    """Append the word counts of every batch of a live stream to ``sinks``, e.g. a ``JdbcSink``.

    ``lines`` is a stream with a column ``line`` (a socket, Kafka values, a watched folder).
    Without ``interval_seconds`` what is there now is processed and the query stops.
    """
    handle = handlers.word_counts_of_batch(sinks)
    return start_micro_batches(lines, handle, checkpoint, interval_seconds=interval_seconds)


def query_word_batches(
    lines: DataFrame, query: str, sinks: list[BatchSink], checkpoint: str, interval_seconds: int | None = 30
) -> StreamingQuery:
    """Run ``query`` on every batch of a live stream, whose words are the view ``wordcount(word)``.

    The result is shown and written to ``sinks``; see ``append_word_counts`` for the rest.
    """
    handle = handlers.sql_per_batch(sinks, query, seconds=None)
    return start_micro_batches(lines, handle, checkpoint, interval_seconds=interval_seconds)


def socket_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 10-second arrival batch, printing up to 10 rows of each batch."""
    run = new_run_folder(spark, "socket_word_count")
    sink = _once(run, "counts")
    handle = handlers.word_counts_per_batch([sink], seconds=10)
    _replay(spark, stream_table(spark, base_dir, "stream_lines"), handle, run)
    return _windowed_counts(sink, spark)


def directory_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second batch of landed files, each (file, line) read once.

    The lines seen so far are checkpointed state, so a line delivered again counts once also
    when it comes in a later micro-batch.
    """
    run = new_run_folder(spark, "directory_word_count")
    sink = _once(run, "counts")
    handle = handlers.word_counts_per_batch([sink], seconds=5)
    lines = stream_table(spark, base_dir, "stream_lines").dropDuplicates(["file_name", "line_no"])
    _replay(spark, lines, handle, run, stateful_partitions=default_state_partitions(spark))
    return _windowed_counts(sink, spark)


def word_count_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows appended to table ``wordcount``: one ``(word, counts)`` per 10-second batch and word.

    The table here is a Parquet table under the run folder; ``JdbcSink`` appends the same
    rows to a database table with caller-supplied credentials.
    """
    run = new_run_folder(spark, "word_count_to_database")
    wordcount = _once(run, "wordcount")
    handle = handlers.word_counts_per_batch([wordcount], seconds=10, columns=["word", "counts"])
    _replay(spark, stream_table(spark, base_dir, "stream_lines"), handle, run)
    return _rows(wordcount, spark, WORD_COUNTS)


def idempotent_batch_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 10-second batch written exactly once, even when a batch is replayed."""
    run = new_run_folder(spark, "idempotent_batch_sink")
    sink = _once(run, "wordcount")
    handle = handlers.word_counts_per_batch([sink], seconds=10)
    _replay(spark, stream_table(spark, base_dir, "stream_lines"), handle, run)
    rows = sink.read(spark, BATCH_COUNTS)
    return rows.groupBy("batch_start", "word").agg(F.sum("counts").cast("long").alias("counts"))


def batch_sql_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each 30-second batch's words as view ``wordcount``, queried with SQL and shown."""
    run = new_run_folder(spark, "batch_sql_word_count")
    sink = _once(run, "result")
    handle = handlers.sql_per_batch([sink], seconds=30)
    _replay(spark, stream_table(spark, base_dir, "stream_lines"), handle, run)
    return _windowed_counts(sink, spark)


def running_word_count(spark: SparkSession, base_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Running word totals in checkpointed state; the snapshot after the last batch.

    Every batch emits (and prints part of) a snapshot of all words seen so far. Pass the
    same ``checkpoint`` folder to resume a stopped run.
    """
    run = checkpoint or new_run_folder(spark, "running_word_count")
    lines = stream_table(spark, base_dir, "stream_lines")
    return run_running_word_count(spark, lines, run)


def run_running_word_count(
    spark: SparkSession, lines: DataFrame, run: str, state_partitions: int | None = None
) -> DataFrame:
    """Run the running word count of ``lines`` with state and snapshot under ``run``.

    Every trigger replaces the snapshot with all words seen so far (complete mode) and
    prints part of it. ``state_partitions`` (default: one per core of the cluster) applies
    when ``run`` holds no checkpoint yet.
    """
    totals = running_counts(words.tokens(lines))
    snapshots = AlternatingSnapshots(f"{run}/snapshot", WORD_COUNTS)
    run_available(
        totals, handlers.snapshot_per_batch(snapshots), f"{run}/checkpoint",
        output_mode="complete",
        stateful_partitions=state_partitions or default_state_partitions(spark),
    )
    return snapshots.latest(spark)


def running_word_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-second batch, the words that occur in it with their running totals so far.

    Totals live in checkpointed state (``fold_running_word_counts``), so a restarted run goes
    on from where it stopped. The stored lines are one micro-batch, keeping windows in order.
    """
    return _word_fold(spark, base_dir, "running_word_changes", first_only=False)


def new_words_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word once, in the 5-second batch where the stream first shows it, with its count
    there; the words seen so far live in checkpointed state."""
    return _word_fold(spark, base_dir, "new_words_per_batch", first_only=True)


def _word_fold(spark: SparkSession, base_dir: str, name: str, first_only: bool) -> DataFrame:
    run = new_run_folder(spark, name)
    toks = words.tokens(stream_table(spark, base_dir, "stream_lines"), keep=["arrived_at"])
    sink = _once(run, "changes")
    run_available(
        fold_running_word_counts(toks, 5, first_only=first_only), sink.write,
        f"{run}/checkpoint",
        stateful_partitions=default_state_partitions(spark),
    )
    return _rows(sink, spark, BATCH_COUNTS)


def blocklist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access records of users not blocked; kept lines appended to ``blocksname``, keyless
    lines quarantined with their arrival time. Returns the kept ``arrived_at, line`` rows."""
    return _blocklist_job(spark, base_dir, "blocklist_filter", ":")


def blocklist_broadcast_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``blocklist_filter`` for ','-delimited records, the blocklist copied to every worker
    (after its size is checked)."""
    return _blocklist_job(spark, base_dir, "blocklist_broadcast_filter", ",")


def _blocklist_job(spark: SparkSession, base_dir: str, name: str, delimiter: str) -> DataFrame:
    run = new_run_folder(spark, name)
    kept = _once(run, "kept")
    blocksname = _ProjectedSink(_once(run, "blocksname"), ["line"])
    quarantine = _once(run, "quarantine")
    handle = handlers.blocklist_per_batch(
        lambda s: read_table(s, base_dir, "blocklist"), [kept, blocksname], quarantine,
        delimiter=delimiter,
    )
    lines = stream_table(spark, base_dir, "access_lines", REPLAY_FILES_PER_TRIGGER)
    _replay(spark, lines, handle, run)
    return _rows(kept, spark, "arrived_at TIMESTAMP, line STRING")


class _ProjectedSink:
    """Write only some columns of each batch to another sink."""

    def __init__(self, sink, columns):
        self.sink = sink
        self.columns = list(columns)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.sink.write(batch.select(*self.columns), batch_id)


def kafka_blocklist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access-topic records of users not blocked; null values and keyless lines quarantined."""
    run = new_run_folder(spark, "kafka_blocklist_filter")
    kept = _once(run, "kept")
    blocksname = _ProjectedSink(_once(run, "blocksname"), ["line"])
    quarantine = _once(run, "quarantine")
    handle = handlers.blocklist_per_batch(
        lambda s: read_table(s, base_dir, "blocklist"), [kept, blocksname], quarantine,
        keep_columns=["topic", "partition", "offset", "line"],
    )
    records = kafka.record_values(
        kafka.of_topics(
            stream_table(spark, base_dir, "kafka_records", REPLAY_FILES_PER_TRIGGER), [ACCESS_TOPIC]
        )
    )
    _replay(spark, records, handle, run)
    return _rows(kept, spark, "topic STRING, partition INT, offset BIGINT, line STRING")


def keyed_state_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 5-second batch and user in it, the user's running record count (state per user)."""
    run = new_run_folder(spark, "keyed_state_fold")
    keyed = access.keyed_rows(access.key_lines(stream_table(spark, base_dir, "access_lines")))
    sink = _once(run, "totals")
    folded = fold_running_key_counts(keyed, seconds=5)
    run_available(folded, sink.write, f"{run}/checkpoint",
                  stateful_partitions=default_state_partitions(spark))
    return _rows(sink, spark, "batch_start TIMESTAMP, key STRING, total BIGINT")


def _utc_text(value):
    """Datetimes as ISO-8601 text in UTC (Spark hands them over in the worker's local time)."""
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).isoformat()
    return value


class JsonLinesWriter:
    """Example partition writer: one JSON-lines file per partition and batch in a folder.

    Rows are streamed to an in-progress file as they arrive (memory does not grow with the
    partition) and the file is published under its final name only when the partition
    succeeded; after an error the writer removes its own in-progress file. Files are written
    through Arrow's file systems, so the folder may be local, HDFS or an object store URI.
    """

    def __init__(self, folder: str):
        self.folder = folder.removeprefix("file:")
        self.filesystem = None
        self.out = None
        self.name = ""
        self.partial = ""

    def open(self, partition_id: int, batch_id: int) -> None:
        from pyarrow import fs
        from pyspark import TaskContext

        self.name = f"{self.folder}/batch-{batch_id}-part-{partition_id:05d}.jsonl"
        if "://" in self.name:
            self.filesystem, self.name = fs.FileSystem.from_uri(self.name)
        else:
            self.filesystem = fs.LocalFileSystem()
        folder, base = self.name.rsplit("/", 1)
        self.filesystem.create_dir(folder, recursive=True)
        # Readers skip names starting with '_', so a file left by a crash is never read. Attempts
        # of one task that run at the same time each write a file of their own.
        self.partial = f"{folder}/_{base}.{TaskContext.get().taskAttemptId()}.inprogress"
        self.out = self.filesystem.open_output_stream(self.partial)

    def process(self, row) -> None:
        record = {k: _utc_text(v) for k, v in row.asDict().items()}
        self.out.write((json.dumps(record, ensure_ascii=False) + "\n").encode())

    def close(self, error) -> None:
        self.out.close()
        if error is None:
            self.filesystem.move(self.partial, self.name)
        else:
            self.filesystem.delete_file(self.partial)


def partition_writer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access row handed to a caller's writer, one writer per non-empty partition."""
    run = new_run_folder(spark, "partition_writer")
    folder = f"{run}/written"
    sink = PartitionWriterSink(lambda: JsonLinesWriter(folder))
    _replay(spark, stream_table(spark, base_dir, "access_lines"), sink.write, run)
    written = read_if_written(spark.read, folder, "arrived_at STRING, line STRING", "json")
    return written.select(F.to_timestamp("arrived_at").alias("arrived_at"), "line")


def flume_push_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 10-second batch of landed Flume events, bodies decoded and trimmed."""
    from rivulet.operators.flume import event_line

    run = new_run_folder(spark, "flume_push_word_count")
    sink = _once(run, "counts")
    events = stream_table(spark, base_dir, "flume_events").select(
        "landed_at", event_line().alias("line")
    )
    handle = handlers.word_counts_per_batch([sink], seconds=10, ts_col="landed_at")
    _replay(spark, events, handle, run)
    return _windowed_counts(sink, spark)


def kafka_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text topic per micro-batch; the result sums the batches."""
    run = new_run_folder(spark, "kafka_word_count")
    sink = _once(run, "counts")
    lines = kafka.record_values(
        kafka.of_topics(stream_table(spark, base_dir, "kafka_records"), [WORD_TOPIC])
    )
    _replay(spark, lines, handlers.word_counts_of_batch([sink]), run)
    return sink.read(spark, WORD_COUNTS).groupBy("word").agg(
        F.sum("counts").cast("long").alias("counts")
    )


def kafka_word_count_with_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch counts appended to ``wordcount``, each batch's offset ranges to the ledger after.

    Returns the appended counts summed per word.
    """
    run = new_run_folder(spark, "kafka_word_count_with_ledger")
    wordcount = _once(run, "wordcount")
    ledger = _once(run, "offset_ledger")
    records = kafka.of_topics(
        stream_table(spark, base_dir, "kafka_records"), [WORD_TOPIC]
    )
    _replay(spark, records, handlers.counts_with_ledger(wordcount, ledger), run)
    return wordcount.read(spark, WORD_COUNTS).groupBy("word").agg(
        F.sum("counts").cast("long").alias("counts")
    )


def kafka_offset_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consume all topics, print values, and commit each batch's ranges to the ledger after
    its output; returns the ranges per topic partition over the run."""
    run = new_run_folder(spark, "kafka_offset_report")
    ledger = _once(run, "offset_ledger")
    _replay(spark, stream_table(spark, base_dir, "kafka_records"),
            handlers.offsets_after_output(ledger), run)
    ranges = ledger.read(spark, LEDGER_ROW).groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("records").cast("long").alias("records"),
    )
    return kafka.format_range(ranges)


LANDED_RECORD = (
    "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)


def kafka_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All topics landed into a table exactly once per (topic, partition, offset)."""
    run = new_run_folder(spark, "kafka_landing")
    landing = IdempotentTableSink(f"{run}/landed", query_id="kafka_landing",
                                  partition_by=["topic", "partition"])
    _replay(spark, stream_table(spark, base_dir, "kafka_records", REPLAY_FILES_PER_TRIGGER),
            handlers.land_records_once(landing), run)
    landed = landing.read(spark, LANDED_RECORD)
    return landed.select(*kafka.RECORD_ID, "key", "value", "timestamp", "timestampType")


def keep_latest_records(records: DataFrame, run: str, interval_seconds: int | None = 5) -> StreamingQuery:
    """Keep the newest record of each key of a stream in Kafka's schema, as a compacted topic does.

    The table and the checkpoint lie under ``run``; started again with the same folder, the job
    goes on where it stopped. ``latest_records_so_far`` reads the table.
    """
    table = AlternatingSnapshots(f"{run}/latest", kafka.KEYED_RECORD)
    return start_micro_batches(
        records, handlers.newest_records_per_batch(table), f"{run}/checkpoint", interval_seconds=interval_seconds
    )


def latest_records_so_far(spark: SparkSession, run: str) -> DataFrame:
    """The newest record of each key that is not deleted, as ``keep_latest_records`` left them."""
    return kafka.without_deleted(AlternatingSnapshots(f"{run}/latest", kafka.KEYED_RECORD).latest(spark))


def kafka_latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest record of each key of all topics, deleted keys left out."""
    run = new_run_folder(spark, "kafka_latest_records")
    records = stream_table(spark, base_dir, "kafka_records", REPLAY_FILES_PER_TRIGGER)
    finish(keep_latest_records(records, run, interval_seconds=None))
    return latest_records_so_far(spark, run)


def offset_ledger_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume consumption after the offsets recorded in the ledger.

    Each topic partition in the ledger restarts at its largest ``until_offset`` (partitions
    absent from it start at the latest offset, so nothing stored is read); each offset lands
    once, and every batch's ranges are appended to a new ledger after its output. With a live
    Kafka source the same resume points become ``startingOffsets``
    (``streaming.offsets.starting_offsets``). Returns the records the resumed run processed.
    """
    run = new_run_folder(spark, "offset_ledger_resume")
    landing = IdempotentTableSink(f"{run}/records", query_id="offset_ledger_resume",
                                  partition_by=["topic", "partition"])
    ledger = _once(run, "offset_ledger")
    records = pending_records(
        stream_table(spark, base_dir, "kafka_records"),
        read_table(spark, base_dir, "offset_ledger"),
        deduplicate=False,
    )
    _replay(spark, records, handlers.land_records_once(landing, ledger_sink=ledger), run)
    return landing.read(spark, LANDED_RECORD).select(*kafka.RECORD_ID, "key", "value", "timestamp")


def exactly_once_kafka_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text topic, each record counted once however often delivered."""
    run = new_run_folder(spark, "exactly_once_kafka_word_count")
    landing = IdempotentTableSink(f"{run}/landed", query_id="exactly_once_kafka_word_count",
                                  partition_by=["topic", "partition"])
    counts = IdempotentTableSink(f"{run}/counts", query_id="exactly_once_kafka_word_count")
    records = kafka.of_topics(
        stream_table(spark, base_dir, "kafka_records", REPLAY_FILES_PER_TRIGGER), [WORD_TOPIC]
    )
    _replay(spark, records, handlers.land_records_once(landing, counts), run)
    return counts.read(spark, WORD_COUNTS).groupBy("word").agg(F.sum("counts").cast("long").alias("counts"))


LOG_RECORD = (
    "file_name STRING, line_no INT, ts TIMESTAMP, thread STRING, logger STRING, level STRING, "
    "message STRING"
)


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed log lines parsed into typed records; unparsed lines quarantined with their ids."""
    run = new_run_folder(spark, "log_ingest")
    parsed = _once(run, "records")
    quarantine = _once(run, "quarantine")
    _replay(spark, stream_table(spark, base_dir, "app_log_lines", REPLAY_FILES_PER_TRIGGER),
            handlers.log_lines_per_batch(parsed, quarantine), run)
    return _rows(parsed, spark, LOG_RECORD)


def kafka_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-topic values parsed into typed records; values that do not parse quarantined."""
    run = new_run_folder(spark, "kafka_log_ingest")
    parsed = _once(run, "records")
    quarantine = _once(run, "quarantine")
    values = kafka.record_values(
        kafka.of_topics(
            stream_table(spark, base_dir, "kafka_records", REPLAY_FILES_PER_TRIGGER), [LOG_TOPIC]
        )
    )
    _replay(spark, values, handlers.log_lines_per_batch(parsed, quarantine,
                                                        keep=["partition", "offset"]), run)
    record = LOG_RECORD.replace("file_name STRING, line_no INT", "partition INT, offset BIGINT")
    return _rows(parsed, spark, record)


def drain_spool(events: DataFrame, run: str, attempt: int = 1, after: Sequence[BatchSink] = ()) -> None:
    """Count the words of a spool of event files under ``run``, one file per batch.

    ``events`` is an event-file stream read with ``maxFilesPerTrigger=1`` (see
    ``sources.flume.event_files``) carrying ``spool_file, headers, body``. A file counts as
    consumed once its batch's counts, and what ``after`` does with them, are written (the
    checkpoint is the acknowledgement). A drain that broke off is restarted with the same ``run``:
    it replaces the counts of the file it broke off in. ``attempt`` is stored with the counts, so
    each file shows which attempt acknowledged it.
    """
    from rivulet.operators.flume import event_line

    # Part of the stream, so that it is put together once and not for every file.
    found = words.tokens(events.select("spool_file", event_line().alias("line")), keep=["spool_file"])
    sink = _once(run, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = words.count_words(grouped_where_read(batch), by=["spool_file"])
        stored = sink.written(counts.withColumn("run", F.lit(attempt)), batch_id)
        for further in (handlers.Preview(10), *after):
            further.write(stored, batch_id)

    run_available(found, handle, f"{run}/checkpoint")


def spool_counts(spark: SparkSession, run: str) -> DataFrame:
    """``spool_file, word, counts, run`` of the files that ``drain_spool`` has counted under ``run``."""
    return _rows(_once(run, "counts"), spark, "spool_file STRING, word STRING, counts BIGINT, run INT")


def spool_word_count(spark: SparkSession, events: DataFrame, run: str) -> DataFrame:
    """Drain a spool of event files (see ``drain_spool``); returns ``spool_file, word, counts``."""
    drain_spool(events, run)
    return spool_counts(spark, run).drop("run")


def log_directory_ingest(spark: SparkSession, directory: str, run: str) -> DataFrame:
    """Parse log files landing in ``directory``; each file is read once.

    Every micro-batch numbers its files' lines (``sources.text.number_lines``), writes typed
    records to ``<run>/records`` and quarantines lines that do not parse, with file name and
    line number, in ``<run>/quarantine``. Returns the typed records written so far.
    """
    from rivulet.sources.text import directory_lines, number_lines

    parsed = _once(run, "records")
    quarantine = _once(run, "quarantine")
    parse = handlers.log_lines_per_batch(parsed, quarantine)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parse(number_lines(batch), batch_id)

    _replay(spark, directory_lines(spark, directory, with_blocks=True), handle, run)
    return _rows(parsed, spark, LOG_RECORD)


def keep_sessions(
    lines: DataFrame, run: str, gap_seconds: int = GAP_SECONDS, interval_seconds: int | None = 5
) -> StreamingQuery:
    """Keep the sessions of the users in a stream of access ``lines`` (``arrived_at, line``).

    Open sessions, ended sessions and the checkpoint are kept under ``run``; started again with
    the same folder, the job goes on where it stopped. ``sessions_so_far`` reads the result.
    """
    handle = handlers.sessions_per_batch(*_session_tables(run), gap_seconds)
    return start_micro_batches(lines, handle, f"{run}/checkpoint", interval_seconds=interval_seconds)


def _session_tables(run: str) -> tuple[IdempotentTableSink, AlternatingSnapshots]:
    return _once(run, "ended"), AlternatingSnapshots(f"{run}/open", SESSION)


def sessions_so_far(spark: SparkSession, run: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``key, session_start, session_end, lines`` of all sessions that ``keep_sessions`` has under ``run``."""
    return handlers.all_sessions(spark, *_session_tables(run), gap_seconds)


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's access records in sessions that end after 30 minutes without a record."""
    run = new_run_folder(spark, "user_sessions")
    finish(keep_sessions(stream_table(spark, base_dir, "access_lines"), run, interval_seconds=None))
    return sessions_so_far(spark, run)


def filter_by_current_blocklist(
    lines: DataFrame,
    read_versions: Callable[[SparkSession], DataFrame],
    run: str,
    interval_seconds: int | None = 5,
) -> StreamingQuery:
    """Drop the records of users who are blocked when their batch starts, while the list changes.

    ``read_versions(spark)`` is called for every batch of ``lines`` (``arrived_at, line``), so a
    change to the list takes effect without a restart. Under ``run``, kept lines go to
    ``blocksname`` (``line``) and, with their arrival time, to ``kept``; lines without a user go
    to ``quarantine``.
    """
    handle = handlers.blocklist_per_batch(
        read_versions, [_once(run, "kept"), _ProjectedSink(_once(run, "blocksname"), ["line"])],
        _once(run, "quarantine"), drop=access.drop_blocked_as_of,
    )
    return start_micro_batches(lines, handle, f"{run}/checkpoint", interval_seconds=interval_seconds)


def blocklist_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Access records of users not blocked at the start of their 5-second batch, by the versions
    of the blocklist."""
    run = new_run_folder(spark, "blocklist_refresh")
    lines = stream_table(spark, base_dir, "access_lines", REPLAY_FILES_PER_TRIGGER)
    finish(filter_by_current_blocklist(
        lines, lambda s: read_table(s, base_dir, "blocklist_versions"), run, interval_seconds=None
    ))
    return _rows(_once(run, "kept"), spark, "arrived_at TIMESTAMP, line STRING")


def recover_missed_records(records: DataFrame, ledger_rows: DataFrame, run: str) -> DataFrame:
    """Write the records that a restart from the ledger would never read, then book their ranges.

    ``ledger_rows`` is the ledger an earlier run left. Recovered records go to ``records`` under
    ``run`` and their ranges, after them, to ``offset_ledger`` there, which counts as part of the
    ledger: called again, the job finds nothing more. Returns what this call recovered.
    """
    spark = records.sparkSession
    out, booked = _once(run, "records"), _once(run, "offset_ledger")
    known = ledger_rows.select("batch_id", *SPAN).unionByName(
        booked.read(spark, LEDGER_ROW).select("batch_id", *SPAN)
    )
    batch = (known.agg(F.max("batch_id")).first()[0] or 0) + 1
    out.write(kafka.decoded(missed_records(records, known), keep=["span_from"]), batch)
    recovered = _rows(out, spark, f"{LANDED_RECORD}, span_from BIGINT", batch)
    booked.write(batch_ranges(recovered, batch, by=["span_from"]), batch)
    return recovered.select(*kafka.RECORD_ID, "key", "value", "timestamp")


def ledger_gap_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kafka records that the stored offset ledger skips, recovered and booked."""
    run = new_run_folder(spark, "ledger_gap_backfill")
    tables = (read_table(spark, base_dir, name) for name in ("kafka_records", "offset_ledger"))
    return recover_missed_records(*tables, run)
