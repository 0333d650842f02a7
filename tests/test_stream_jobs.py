"""Stream jobs against the same results computed from the whole tables, in one or several micro-batches."""

from __future__ import annotations

import pytest

from rivulet.plans import flume_jobs, kafka_jobs, log_jobs, stream_jobs, word_jobs
from rivulet.sources import tables
from rivulet.sources.text import socket_lines
from rivulet.streaming.checkpoints import new_run_folder
from rivulet.streaming.handlers import offsets_after_output
from rivulet.streaming.runner import StreamFailed, run_available
from rivulet.streaming.sinks import TableSink
from tests.conftest import rows_of, table_set
from tests.test_streaming import land, stream_of, ts

TABLE_FORMS = {
    stream_jobs.kafka_word_count: kafka_jobs.kafka_word_count,
    stream_jobs.exactly_once_kafka_word_count: kafka_jobs.exactly_once_kafka_word_count,
    stream_jobs.kafka_landing: kafka_jobs.kafka_landing_rows,
    stream_jobs.kafka_latest_records: kafka_jobs.kafka_latest_records_rows,
    stream_jobs.kafka_blocklist_filter: kafka_jobs.kafka_blocklist_rows,
    stream_jobs.kafka_log_ingest: kafka_jobs.kafka_log_ingest_rows,
    stream_jobs.flume_push_word_count: flume_jobs.flume_push_word_count_rows,
    stream_jobs.log_ingest: log_jobs.log_ingest_rows,
    stream_jobs.directory_word_count: word_jobs.directory_word_count,
}
JOBS = pytest.mark.parametrize("job", TABLE_FORMS, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def split_tables(spark):
    """The tables with odd rows, each cut into three files at random, so copies are apart."""
    folder = new_run_folder(spark, "split-tables")
    for name in ("kafka_records", "flume_events", "app_log_lines", "stream_lines", "blocklist"):
        table = tables.read_table(spark, table_set("odd"), name)
        table.repartition(3).write.parquet(tables.table_path(folder, name))
    return folder


@JOBS
def test_one_micro_batch(spark, job):
    folder = table_set("sf0.01")
    got = job(spark, folder)
    assert rows_of(got) == rows_of(TABLE_FORMS[job](spark, folder).select(*got.columns))


@JOBS
def test_several_micro_batches(spark, monkeypatch, split_tables, job):
    def one_file_each(spark, base_dir, name, max_files_per_trigger=None):
        return tables.stream_table(spark, base_dir, name, 1)

    monkeypatch.setattr(stream_jobs, "stream_table", one_file_each)
    got = job(spark, split_tables)
    assert rows_of(got) == rows_of(TABLE_FORMS[job](spark, split_tables).select(*got.columns))


def test_counts_with_ledger_equal_the_table_form(spark):
    folder = table_set("odd")
    got = stream_jobs.kafka_word_count_with_ledger(spark, folder)
    assert rows_of(got) == rows_of(kafka_jobs.kafka_word_count(spark, folder))


def test_callers_query_and_sink_on_each_live_batch(spark):
    run = new_run_folder(spark, "live-batches")
    land(spark, [(ts(0), "a b a")], f"{run}/landing/1")
    land(spark, [(ts(1), "a")], f"{run}/landing/2")
    lines = stream_of(spark, f"{run}/landing", max_files=1)
    counted, queried = TableSink(f"{run}/counted"), TableSink(f"{run}/queried")
    query = "select word, count(*) as total from wordcount group by word"
    stream_jobs.append_word_counts(lines, [counted], f"{run}/c1", None).awaitTermination()
    stream_jobs.query_word_batches(lines, query, [queried], f"{run}/c2", None).awaitTermination()
    assert rows_of(counted.read(spark)) == rows_of(queried.read(spark)) == [("a", 1), ("a", 2), ("b", 1)]


def test_offsets_before_the_ledger_stop_the_job(spark):
    run = new_run_folder(spark, "early-offsets")
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT"
    # Made-up records of a partition that is not read in order.
    land(spark, [(None, b"a", "t", 0, 5)], f"{run}/landing/1", schema)
    land(spark, [(None, b"b", "t", 0, 2)], f"{run}/landing/2", schema)
    records = stream_of(spark, f"{run}/landing", schema, max_files=1)
    with pytest.raises(StreamFailed, match="before the ledger's first position"):
        run_available(records, offsets_after_output(TableSink(f"{run}/ledger")), f"{run}/checkpoint")


def test_socket_lines_have_arrival_times(spark):
    lines = socket_lines(spark, "localhost", 9)  # connects only when a query starts
    assert lines.isStreaming and lines.schema.simpleString() == "struct<arrived_at:timestamp,line:string>"
