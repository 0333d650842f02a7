"""Streams replayed from files: checkpoints, restarts, replays and per-partition writers."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.plans import stream_jobs
from rivulet.sources.kafka import kafka_options
from rivulet.sources.text import directory_lines
from rivulet.streaming import handlers
from rivulet.streaming.checkpoints import checkpoint_root, new_run_folder
from rivulet.streaming.offsets import starting_offsets
from rivulet.streaming.runner import StreamFailed, run_available
from rivulet.streaming.sinks import IdempotentTableSink, PartitionWriterSink, TableSink
from rivulet.streaming.state import fold_running_key_counts
from tests.conftest import rows_of

UTC = datetime.timezone.utc
LINES = "arrived_at TIMESTAMP, line STRING"


def ts(seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def land(spark, rows, folder, schema=LINES):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(folder)


def stream_of(spark, landing, schema=LINES, max_files=None):
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark)
    assert new_run_folder(spark, "x") != new_run_folder(spark, "x")


def test_running_count_survives_restart(spark):
    run = new_run_folder(spark, "resume-test")
    landing = f"{run}/landing"
    land(spark, [(ts(0), "a b a")], f"{landing}/1")
    first = stream_jobs.run_running_word_count(spark, stream_of(spark, landing), run)
    assert rows_of(first) == [("a", 2), ("b", 1)]
    land(spark, [(ts(5), "b c"), (ts(10), "a")], f"{landing}/2")
    second = stream_jobs.run_running_word_count(spark, stream_of(spark, landing), run)
    assert rows_of(second) == [("a", 3), ("b", 2), ("c", 1)]


def test_per_batch_counts_are_independent_of_micro_batch_cuts(spark):
    run = new_run_folder(spark, "cuts-test")
    landing = f"{run}/landing"
    # One file per 10-second window, read one file per micro-batch.
    land(spark, [(ts(0), "a b"), (ts(3), "a")], f"{landing}/1")
    land(spark, [(ts(12), "a  b")], f"{landing}/2")
    sink = TableSink(f"{run}/counts")
    run_available(stream_of(spark, landing, max_files=1),
                  handlers.word_counts_per_batch([sink], seconds=10), f"{run}/checkpoint")
    assert rows_of(sink.read(spark)) == sorted(
        [(ts(0), "a", 2), (ts(0), "b", 1), (ts(10), "a", 1), (ts(10), "", 1), (ts(10), "b", 1)],
        key=repr,
    )


def test_idempotent_sink_ignores_replayed_batches(spark):
    run = new_run_folder(spark, "idempotent-test")
    sink = IdempotentTableSink(f"{run}/table", query_id="q")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, counts BIGINT")
    sink.write(batch, 0)
    sink.write(batch, 0)  # replay after the commit
    sink.write(batch.limit(1), 1)
    assert rows_of(sink.read(spark).select("batch_id", "word", "counts")) == [
        (0, "a", 1), (0, "b", 2), (1, "a", 1)
    ]


def test_uncommitted_batch_replay_overwrites_its_rows(spark):
    run = new_run_folder(spark, "overwrite-test")
    sink = IdempotentTableSink(f"{run}/table", query_id="q")
    batch = spark.createDataFrame([("a", 1)], "word STRING, counts BIGINT")
    # A first attempt wrote rows but failed before its marker.
    batch.withColumn("query_id", F.lit("q")).withColumn("batch_id", F.lit(0).cast("long")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "query_id", "batch_id").parquet(sink.path)
    sink.write(batch, 0)
    assert spark.read.parquet(sink.path).count() == 1
    assert sink.read(spark).count() == 1


def test_failed_batch_is_replayed_after_restart(spark):
    run = new_run_folder(spark, "failure-test")
    landing = f"{run}/landing"
    land(spark, [(ts(0), "a b")], f"{landing}/1")
    land(spark, [(ts(30), "b")], f"{landing}/2")
    sink = IdempotentTableSink(f"{run}/table", query_id="q")
    inner = handlers.word_counts_per_batch([sink], seconds=10)
    attempts = []

    def failing(batch, batch_id):
        attempts.append(batch_id)
        inner(batch, batch_id)
        if batch_id == 1 and attempts.count(1) == 1:
            raise RuntimeError("made-up failure after writing batch 1")

    with pytest.raises(StreamFailed):
        run_available(stream_of(spark, landing, max_files=1), failing, f"{run}/checkpoint")
    run_available(stream_of(spark, landing, max_files=1), failing, f"{run}/checkpoint")
    assert attempts == [0, 1, 1]
    assert rows_of(sink.read(spark).select("batch_start", "word", "counts")) == [
        (ts(0), "a", 1), (ts(0), "b", 1), (ts(30), "b", 1)
    ]


def test_keyed_fold_over_several_micro_batches(spark):
    run = new_run_folder(spark, "fold-test")
    landing = f"{run}/landing"
    land(spark, [(ts(0), "1:u"), (ts(1), "2:u"), (ts(2), "3:v")], f"{landing}/1")
    land(spark, [(ts(7), "4:u"), (ts(8), "5:")], f"{landing}/2")
    from rivulet.operators import access

    keyed = access.keyed_rows(access.key_lines(stream_of(spark, landing, max_files=1)))
    sink = TableSink(f"{run}/out")
    run_available(fold_running_key_counts(keyed, 5), sink.write, f"{run}/checkpoint")
    assert rows_of(sink.read(spark)) == [(ts(0), "u", 2), (ts(0), "v", 1), (ts(5), "u", 3)]


class RecordingWriter:
    """Partition writer that records its calls in a folder (one file per partition)."""

    def __init__(self, folder):
        self.folder = folder
        self.rows = []

    def open(self, partition_id, batch_id):
        self.name = os.path.join(self.folder, f"{batch_id}-{partition_id}.json")

    def process(self, row):
        self.rows.append(row.line)

    def close(self, error):
        with open(self.name, "w") as out:
            json.dump({"rows": self.rows, "error": error is not None}, out)


def test_partition_writer_skips_empty_partitions(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "line STRING").repartition(6)
    PartitionWriterSink(lambda: RecordingWriter(str(tmp_path))).write(df, 7)
    written = [json.load(open(tmp_path / name)) for name in os.listdir(tmp_path)]
    assert 1 <= len(written) <= 3
    assert sorted(line for w in written for line in w["rows"]) == ["a", "b", "c"]
    assert not any(w["error"] for w in written)


def test_directory_source_reads_existing_and_new_files(spark, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    (incoming / "one.txt").write_text("a b\nb\n")
    (incoming / "_skipped.txt").write_text("never read\n")
    run = new_run_folder(spark, "dir-test")
    sink = TableSink(f"{run}/lines")
    run_available(directory_lines(spark, str(incoming)), sink.write, f"{run}/checkpoint")
    (incoming / "two.txt").write_text("c\n")
    run_available(directory_lines(spark, str(incoming)), sink.write, f"{run}/checkpoint")
    got = sink.read(spark)
    assert sorted(r.line for r in got.collect()) == ["a b", "b", "c"]
    assert rows_of(words.word_counts(got)) == [("a", 1), ("b", 2), ("c", 1)]


def test_kafka_option_translation():
    # Made-up consumer settings in the classic client's spelling.
    opts = kafka_options(
        ["user-access", "word-lines"],
        {
            "bootstrap.servers": "broker-1:9092,broker-2:9092",
            "key.deserializer": "StringDeserializer",
            "value.deserializer": "StringDeserializer",
            "group.id": "g1",
            "auto.offset.reset": "latest",
            "enable.auto.commit": "false",
        },
        threads_per_topic=2,
    )
    assert opts == {
        "subscribe": "user-access,word-lines",
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "kafka.group.id": "g1",
        "startingOffsets": "latest",
        "minPartitions": "4",
    }
    legacy = kafka_options(["t"], {"metadata.broker.list": "b:9092", "auto.offset.reset": "smallest",
                                   "zookeeper.connect": "z:2181"})
    assert legacy == {"subscribe": "t", "kafka.bootstrap.servers": "b:9092", "startingOffsets": "earliest"}


def test_starting_offsets_from_ledger(spark):
    ledger = spark.createDataFrame(
        [(0, "t", 0, 0, 5), (1, "t", 0, 5, 9), (1, "t", 0, 5, 9), (0, "u", 2, 3, 3)],
        "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT",
    )
    assert json.loads(starting_offsets(ledger)) == {"t": {"0": 9}, "u": {"2": 3}}


def test_update_mode_emits_only_changed_words(spark):
    from rivulet.streaming.state import running_changes

    run = new_run_folder(spark, "update-test")
    landing = f"{run}/landing"
    land(spark, [(ts(0), "a b a")], f"{landing}/1")
    land(spark, [(ts(5), "b c")], f"{landing}/2")
    emitted = []

    def collect(batch, batch_id):
        emitted.append(sorted((r.word, r.counts, r.last_seen) for r in batch.collect()))

    toks = words.tokens(stream_of(spark, landing, max_files=1), keep=["arrived_at"])
    query = (
        running_changes(toks).writeStream.outputMode("update").foreachBatch(collect)
        .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination(120)
    assert emitted == [[("a", 2, ts(0)), ("b", 1, ts(0))], [("b", 2, ts(5)), ("c", 1, ts(5))]]


def test_first_sightings_fold(spark):
    from rivulet.streaming.state import fold_running_counts

    run = new_run_folder(spark, "first-test")
    landing = f"{run}/landing"
    land(spark, [(ts(0), "a b a"), (ts(5), "b c")], f"{landing}/1")
    land(spark, [(ts(10), "a d")], f"{landing}/2")
    toks = words.tokens(stream_of(spark, landing, max_files=1), keep=["arrived_at"])
    sink = TableSink(f"{run}/out")
    run_available(fold_running_counts(toks, "word", 5, first_only=True), sink.write, f"{run}/ck")
    assert rows_of(sink.read(spark)) == sorted(
        [(ts(0), "a", 2), (ts(0), "b", 1), (ts(5), "c", 1), (ts(10), "d", 1)], key=repr
    )


def test_resumed_stream_equals_pending_records(spark):
    from rivulet.plans import kafka_jobs
    from tests.conftest import table_set

    folder = table_set("sf0.01")
    resumed = stream_jobs.offset_ledger_resume(spark, folder)
    assert rows_of(resumed) == rows_of(kafka_jobs.offset_ledger_resume(spark, folder))


def test_appended_counts_sum_to_whole_table_counts(spark):
    from rivulet.plans import word_jobs
    from tests.conftest import table_set

    folder = table_set("sf0.01")
    with_repeats = stream_jobs.word_count_to_database(spark, folder)
    summed = with_repeats.groupBy("word").agg(F.sum("counts").cast("long").alias("counts"))
    assert rows_of(summed) == rows_of(word_jobs.word_count(spark, folder))
    assert with_repeats.count() > summed.count()


def test_replay_in_daily_micro_batches_equals_table_form(spark):
    from rivulet.sources.tables import read_table
    from tests.conftest import table_set

    folder = table_set("odd")
    run = new_run_folder(spark, "daily-replay")
    lines = read_table(spark, folder, "stream_lines")
    day = F.date_format(F.window("arrived_at", "86400 seconds")["start"], "yyyyMMdd")
    lines.withColumn("day", day).write.partitionBy("day").parquet(f"{run}/landing")
    stream = (
        spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(f"{run}/landing")
    )
    sink = TableSink(f"{run}/counts")
    run_available(stream, handlers.word_counts_per_batch([sink], seconds=10), f"{run}/checkpoint")
    assert rows_of(sink.read(spark)) == rows_of(words.batch_word_counts(lines, 10))


def test_blocklist_outcomes_cover_the_input(spark):
    from rivulet.operators import access
    from rivulet.sources.tables import read_table
    from tests.conftest import table_set

    folder = table_set("odd")
    kept = stream_jobs.blocklist_filter(spark, folder).count()
    keyed = access.key_lines(read_table(spark, folder, "access_lines"))
    outcomes = access.classify(keyed, read_table(spark, folder, "blocklist"))
    counted = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert counted["kept"] == kept
    assert sum(counted.values()) == read_table(spark, folder, "access_lines").count()


def test_stream_table_reads_a_table_folder(spark):
    from rivulet.sources.tables import stream_table

    run = new_run_folder(spark, "folder-table")
    base = f"{run}/tables"
    land(spark, [(ts(0), "a"), (ts(1), "b")], f"{base}/stream_lines.parquet")
    land(spark, [(ts(2), "c")], f"{base}/other.parquet")
    sink = TableSink(f"{run}/out")
    run_available(stream_table(spark, base, "stream_lines"), sink.write, f"{run}/checkpoint")
    assert sorted(r.line for r in sink.read(spark).collect()) == ["a", "b"]


def test_updated_blocklist_applies_from_the_next_batch(spark):
    run = new_run_folder(spark, "blocklist-refresh")
    landing = f"{run}/landing"
    # Two versions of a made-up blocklist; the job reads whichever is current.
    versions = {"current": f"{run}/blocklist-v1"}
    spark.createDataFrame([("zs", True)], "key STRING, blocked BOOLEAN").write.parquet(versions["current"])
    kept = TableSink(f"{run}/kept")
    quarantine = TableSink(f"{run}/quarantine")
    handle = handlers.blocklist_per_batch(
        lambda s: s.read.parquet(versions["current"]), [kept], quarantine
    )
    land(spark, [(ts(0), "1:zs"), (ts(1), "1:ls")], f"{landing}/1")
    run_available(stream_of(spark, landing), handle, f"{run}/checkpoint")
    versions["current"] = f"{run}/blocklist-v2"
    spark.createDataFrame([("ls", True)], "key STRING, blocked BOOLEAN").write.parquet(versions["current"])
    land(spark, [(ts(5), "2:zs"), (ts(6), "2:ls")], f"{landing}/2")
    run_available(stream_of(spark, landing), handle, f"{run}/checkpoint")
    assert sorted(r.line for r in kept.read(spark).collect()) == ["1:ls", "2:zs"]


def test_ledger_ranges_continue_from_the_committed_position(spark):
    run = new_run_folder(spark, "ledger-ranges")
    landing = f"{run}/landing"
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT"
    # Made-up records: batch 1 reads 5..7 with a gap at 6; batch 2 redelivers 7 and reads 9.
    land(spark, [(None, b"a", "t", 0, 5), (None, b"b", "t", 0, 7)], f"{landing}/1", schema)
    land(spark, [(None, b"b", "t", 0, 7), (None, b"c", "t", 0, 9), (None, b"d", "u", 1, 0)],
         f"{landing}/2", schema)
    ledger = TableSink(f"{run}/ledger")
    run_available(stream_of(spark, landing, schema, max_files=1),
                  handlers.offsets_after_output(ledger), f"{run}/checkpoint")
    got = rows_of(ledger.read(spark).select("batch_id", "topic", "partition", "from_offset",
                                            "until_offset", "records"))
    assert got == [(0, "t", 0, 5, 8, 2), (1, "t", 0, 8, 10, 1), (1, "u", 1, 0, 1, 1)]


def test_jdbc_sink_takes_credentials_from_the_caller_and_skips_empty_batches(spark):
    from rivulet.streaming.sinks import JdbcSink

    # Made-up connection settings; no database is contacted.
    sink = JdbcSink("jdbc:postgresql://db.invalid/stream", "wordcount", user="writer",
                    password="made-up", batch_size=500, num_partitions=4,
                    column_types="word VARCHAR(1024)")
    assert sink.properties == {
        "batchsize": "500", "user": "writer", "password": "made-up", "numPartitions": "4",
        "createTableColumnTypes": "word VARCHAR(1024)",
    }
    sink.write(spark.createDataFrame([], "word STRING, counts BIGINT"), 0)


def test_numbered_lines_across_file_splits(spark, tmp_path):
    from rivulet.sources.text import numbered_lines

    folder = tmp_path / "logs"
    folder.mkdir()
    expected = []
    for name, count in [("a.log", 3000), ("b.log", 7)]:
        text = [f"{name} line {i} " + "x" * (i % 17) for i in range(1, count + 1)]
        (folder / name).write_text("\n".join(text) + "\n")
        expected += [(name, i, t) for i, t in enumerate(text, start=1)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits per file
    try:
        got = numbered_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in got) == sorted(expected)


def test_log_directory_ingest_numbers_and_quarantines(spark, tmp_path):
    incoming = tmp_path / "logs"
    incoming.mkdir()
    # Made-up log file: two entries, a stack trace and a truncated line.
    (incoming / "app.log").write_text(
        "2024-05-07 04:38:45,258[main] [a.B] [INFO] - started\n"
        "\tat a.B.run(B.java:1)\n"
        "2024-05-07 04:39:20,331[worker-1] [a.C] [ERROR] - failed [x] - y\n"
        "2024-05-07 04:3\n"
    )
    run = new_run_folder(spark, "log-dir")
    records = stream_jobs.log_directory_ingest(spark, str(incoming), run)
    got = sorted((r.line_no, r.thread, r.level, r.message) for r in records.collect())
    assert got == [(1, "main", "INFO", "started"), (3, "worker-1", "ERROR", "failed [x] - y")]
    quarantined = spark.read.parquet(f"{run}/quarantine").collect()
    assert sorted(r.line_no for r in quarantined) == [2, 4]


@pytest.mark.parametrize("buckets", [1, 3])
def test_bucketed_word_fold_keeps_totals_across_restarts(spark, buckets):
    from rivulet.streaming.state import fold_running_word_counts

    run = new_run_folder(spark, "bucket-fold")
    landing = f"{run}/landing"
    sink = TableSink(f"{run}/out")

    def run_once():
        toks = words.tokens(stream_of(spark, landing, max_files=1), keep=["arrived_at"])
        run_available(fold_running_word_counts(toks, 5, buckets=buckets), sink.write,
                      f"{run}/checkpoint")

    land(spark, [(ts(0), "a b a"), (ts(5), "b  c")], f"{landing}/1")
    run_once()
    land(spark, [(ts(10), "a")], f"{landing}/2")
    run_once()
    assert rows_of(sink.read(spark)) == sorted(
        [(ts(0), "a", 2), (ts(0), "b", 1), (ts(5), "b", 2), (ts(5), "", 1), (ts(5), "c", 1),
         (ts(10), "a", 3)],
        key=repr,
    )


def test_kafka_stream_names_the_missing_connector(spark):
    from rivulet.sources.kafka import KafkaConnectorMissing, kafka_stream

    options = kafka_options(["word-lines"], {"bootstrap.servers": "broker.invalid:9092"})
    try:
        stream = kafka_stream(spark, options)
    except KafkaConnectorMissing as error:
        assert "spark-sql-kafka" in str(error)
    else:
        assert "offset" in stream.columns


@pytest.mark.parametrize("literal_spans", [256, 0])
def test_landing_drops_copies_delivered_in_later_batches(spark, monkeypatch, literal_spans):
    monkeypatch.setattr(handlers, "LITERAL_SPANS", literal_spans)
    run = new_run_folder(spark, "landing-copies")
    landing = f"{run}/landing"
    schema = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP, timestampType INT")
    # Made-up records: offset 1 is delivered in both batches, and twice in the second.
    land(spark, [(None, b"a", "t", 0, 0, ts(0), 0), (None, b"b", "t", 0, 1, ts(1), 0)],
         f"{landing}/1", schema)
    land(spark, [(None, b"b", "t", 0, 1, ts(1), 0), (None, b"b", "t", 0, 1, ts(1), 0),
                 (None, b"c", "t", 0, 2, ts(2), 0)], f"{landing}/2", schema)
    sink = IdempotentTableSink(f"{run}/landed", "q", partition_by=["topic", "partition"])
    run_available(stream_of(spark, landing, schema, max_files=1),
                  handlers.land_records_once(sink), f"{run}/checkpoint")
    got = rows_of(sink.read(spark).select("offset", "value", "batch_id"))
    assert got == [(0, "a", 0), (1, "b", 0), (2, "c", 1)]


def test_checkpoint_root_is_required():
    from rivulet.streaming.checkpoints import CheckpointDirMissing

    class NoCheckpoint:
        # A stand-in session whose context names no checkpoint folder.
        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

            @staticmethod
            def getConf():
                return {}

    with pytest.raises(CheckpointDirMissing):
        checkpoint_root(NoCheckpoint())
