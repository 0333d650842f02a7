"""Jobs that build on what earlier batches or runs stored: sessions, changing blocklists, ledgers, archives."""

from __future__ import annotations

import datetime
from collections import Counter

import pandas as pd
import pytest

from rivulet.operators import access, files, search
from rivulet.operators.archive import LineArchive
from rivulet.plans import access_jobs, file_jobs, kafka_jobs, log_jobs, stream_jobs
from rivulet.sources.tables import read_table
from rivulet.streaming.checkpoints import new_run_folder
from rivulet.streaming.runner import StreamFailed, finish
from rivulet.streaming.sinks import AlternatingSnapshots, IdempotentTableSink
from tests.conftest import rows_of, table_set
from tests.test_streaming import land, stream_of, ts

MINUTE = 60


def test_sessions_go_on_across_batches_and_restarts(spark):
    run = new_run_folder(spark, "sessions")
    arrivals = [
        [(ts(0), "1:ann"), (ts(1), "1:bob"), (ts(2), "no user")],
        [(ts(30 * MINUTE), "1:ann"), (ts(31 * MINUTE + 1.000001), "1:bob")],
        [(ts(60 * MINUTE), "1:ann")],
        [(ts(300 * MINUTE), "1:cat")],
        [(ts(10 * MINUTE), "1:bob")],  # out of order, after both of its sessions ended
    ]
    for number, rows in enumerate(arrivals):
        land(spark, rows, f"{run}/landing/{number}")
        if number in (1, 4):  # started, stopped and started again
            finish(stream_jobs.keep_sessions(stream_of(spark, f"{run}/landing", max_files=1), run, interval_seconds=None))
        if number == 1:
            assert rows_of(stream_jobs.sessions_so_far(spark, run)) == [
                ("ann", ts(0), ts(30 * MINUTE), 2),
                ("bob", ts(1), ts(1), 1),
                ("bob", ts(31 * MINUTE + 1.000001), ts(31 * MINUTE + 1.000001), 1),
            ]
    assert rows_of(stream_jobs.sessions_so_far(spark, run)) == [
        ("ann", ts(0), ts(60 * MINUTE), 3),
        ("bob", ts(1), ts(31 * MINUTE + 1.000001), 3),
        ("cat", ts(300 * MINUTE), ts(300 * MINUTE), 1),
    ]
    still_kept = AlternatingSnapshots(f"{run}/open", "key STRING").latest(spark)
    assert rows_of(still_kept) == [("cat",)]


def test_latest_records_follow_deletions_redeliveries_and_restarts(spark):
    run = new_run_folder(spark, "latest")
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    batches = [
        [(b"a", b"1", 0, 5), (b"a", b"0", 0, 4), (b"A", b"", 0, 6), (None, b"x", 0, 7), (b"b", b"2", 0, 8), (b"a", b"9", 1, 1)],
        [(b"a", None, 0, 9), (b"b", None, 0, 10)],
        [(b"a", b"1", 0, 5), (b"b", b"3", 0, 11), (b"", b" \xff", 0, 12)],  # offset 5 comes a second time
    ]
    expected = [
        [("t", 0, "A", 6, ""), ("t", 0, "a", 5, "1"), ("t", 0, "b", 8, "2"), ("t", 1, "a", 1, "9")],
        [("t", 0, "A", 6, ""), ("t", 1, "a", 1, "9")],
        [("t", 0, "", 12, " \ufffd"), ("t", 0, "A", 6, ""), ("t", 0, "b", 11, "3"), ("t", 1, "a", 1, "9")],
    ]
    for number, (rows, latest) in enumerate(zip(batches, expected, strict=True)):
        made = [(key, value, "t", partition, offset, ts(100 - offset), 0) for key, value, partition, offset in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(f"{run}/landing/{number}")
        records = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{run}/landing")
        finish(stream_jobs.keep_latest_records(records, run, interval_seconds=None))
        found = stream_jobs.latest_records_so_far(spark, run)
        assert rows_of(found.drop("timestamp")) == latest
        assert all(row["timestamp"] == ts(100 - row["offset"]) for row in found.collect())


def test_near_blocked_handles_equal_comparing_all_pairs(spark):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
        return row[-1]

    users = ["", "a", "ab", "ba", "Ab ", "abc", "añb", "añ", "xñb", "abab", "baba", "aab", "long" * 50, "\tab", "😀b", "zzzz"]
    blocked = ["", "ab", " AB", "abcd", "anb", "aba", "b", "y"]
    keyed = spark.createDataFrame([(user,) for user in [*users, "ab", "abc", None]], "key STRING")
    entries = spark.createDataFrame([(key, True) for key in [*blocked, "y"]] + [("abc", False), ("a", None)], "key STRING, blocked BOOLEAN")
    plain = {key: key.strip(" ").lower() for key in [*users, *blocked]}
    want = [
        (user, key, edits(plain[user], plain[key]), 2 if user == "abc" else 1)
        for user in users for key in blocked if user not in blocked and edits(plain[user], plain[key]) <= 1
    ]
    assert rows_of(access.near_blocked(keyed, entries)) == sorted(want, key=repr)


def test_a_blocklist_change_takes_effect_in_the_next_batch(spark):
    run = new_run_folder(spark, "refresh")
    versions = [("ann", True, ts(0)), ("ann", None, ts(10)), ("bob", True, ts(5)), ("bob", False, ts(5)), ("cat", True, ts(6))]
    current = {"rows": versions[:1]}

    def read_versions(session):
        return session.createDataFrame(current["rows"], "key STRING, blocked BOOLEAN, valid_from TIMESTAMP")

    def start():
        finish(stream_jobs.filter_by_current_blocklist(stream_of(spark, f"{run}/landing"), read_versions, run, None))

    land(spark, [(ts(1), "1:ann"), (ts(6), "1:bob"), (ts(7), "nobody")], f"{run}/landing/1")
    start()
    current["rows"] = versions
    land(spark, [(ts(9), "2:bob"), (ts(9), "2:cat"), (ts(9), "2:ann"), (ts(12), "3:ann"), (ts(12), "3:cat")], f"{run}/landing/2")
    start()
    kept = IdempotentTableSink(f"{run}/kept", "kept").read(spark).select("arrived_at", "line")
    assert rows_of(kept) == sorted([(ts(6), "1:bob"), (ts(9), "2:cat"), (ts(12), "3:ann")], key=repr)
    assert rows_of(IdempotentTableSink(f"{run}/blocksname", "b").read(spark).select("line")) == [("1:bob",), ("2:cat",), ("3:ann",)]
    assert rows_of(IdempotentTableSink(f"{run}/quarantine", "q").read(spark).select("arrived_at", "line")) == [(ts(7), "nobody")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ledger_gaps_are_recovered_once(spark, name):
    folder = table_set(name)
    records, ledger = read_table(spark, folder, "kafka_records"), read_table(spark, folder, "offset_ledger")
    ranges = ledger.toPandas().groupby(["topic", "partition"])[["from_offset", "until_offset"]].apply(lambda g: g.values.tolist())
    missed = set()
    for topic, partition, offset in records.select("topic", "partition", "offset").distinct().collect():
        booked = ranges.get((topic, partition))
        if booked is None or offset < max(u for _, u in booked) and not any(f <= offset < u for f, u in booked):
            missed.add((topic, partition, offset))
    run = new_run_folder(spark, "backfill")
    recovered = stream_jobs.recover_missed_records(records, ledger, run).collect()
    assert missed and Counter((r["topic"], r["partition"], r["offset"]) for r in recovered) == Counter(missed)
    stored = {tuple(r[:3]): tuple(r) for r in kafka_jobs.kafka_landing_rows(spark, folder).drop("timestampType").collect()}
    assert all(stored[tuple(r[:3])] == tuple(r) for r in recovered)
    assert stream_jobs.recover_missed_records(records, ledger, run).collect() == []


def test_overlapping_ledger_ranges_leave_no_false_gaps(spark):
    ledger = spark.createDataFrame(
        [(0, "t", 0, 5, 20), (1, "t", 0, 8, 12), (1, "t", 0, 8, 12), (2, "t", 0, 20, 20), (3, "t", 0, 23, 23)],
        "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT",
    )
    from rivulet.operators.ledger import unbooked_spans

    assert rows_of(unbooked_spans(ledger)) == [("t", 0, 0, 5), ("t", 0, 20, 23)]


def test_entries_meet_only_the_runs_of_their_stretch(spark):
    plan = log_jobs.log_errors_by_batch(spark, table_set("sf0.01"))._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_a_word_is_looked_up_in_one_folder(spark):
    index = new_run_folder(spark, "index")
    whole = file_jobs.file_search_index(spark, table_set("odd"), index)
    word = whole.groupBy("word").count().orderBy("count", "word").first()["word"]
    found = search.look_up(spark, index, word)
    assert rows_of(found) == rows_of(whole.where(whole["word"] == word)) != []
    folders = found.select("_metadata.file_path").distinct().collect()
    assert len({path.rsplit("/", 2)[1] for (path,) in folders}) == 1
    assert "PartitionFilters: [isnotnull(folder" in found._jdf.queryExecution().toString()


def test_the_archive_takes_each_file_and_content_once(spark):
    columns = "file_name STRING, arrived_at TIMESTAMP, line_no INT, line STRING"
    day = datetime.datetime(2024, 5, 6, 23, 59)
    later = day + datetime.timedelta(minutes=5)
    archive = LineArchive(new_run_folder(spark, "archive"))
    archive.add(spark.createDataFrame([("b", day, 1, "x"), ("a", day, 1, "x"), ("c", later, 1, "x "), ("c", day, 1, "x ")], columns))
    first = [(datetime.date(2024, 5, 6), "a", 1, "x"), (datetime.date(2024, 5, 6), "c", 1, "x ")]
    assert rows_of(archive.read(spark)) == first
    archive.add(spark.createDataFrame([("b", day, 1, "x"), ("d", later, 1, "x "), ("e", later, 1, "x"), ("e", later, 2, "")], columns))
    new = [(datetime.date(2024, 5, 7), "e", 1, "x"), (datetime.date(2024, 5, 7), "e", 2, "")]
    assert rows_of(archive.read(spark)) == first + new


def test_archiving_the_same_files_again_adds_nothing(spark):
    archive = new_run_folder(spark, "archive")
    once = rows_of(file_jobs.line_archive(spark, table_set("odd"), archive))
    assert rows_of(file_jobs.line_archive(spark, table_set("odd"), archive)) == once


def test_lines_of_a_broken_off_run_are_not_archived(spark, monkeypatch):
    columns = "file_name STRING, arrived_at TIMESTAMP, line_no INT, line STRING"
    archive = LineArchive(new_run_folder(spark, "archive"))
    rows = spark.createDataFrame([("a", ts(0), 1, "x")], columns)
    write = IdempotentTableSink.write

    def broken(sink, batch, batch_id):
        if sink.path.endswith("/files"):
            raise StreamFailed("made-up failure between lines and files")
        write(sink, batch, batch_id)

    monkeypatch.setattr(IdempotentTableSink, "write", broken)
    with pytest.raises(StreamFailed):
        archive.add(rows)
    monkeypatch.undo()
    assert archive.read(spark).collect() == []
    archive.add(rows)
    assert len(archive.read(spark).collect()) == 1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_feeds_are_compared_line_by_line(spark, name):
    folder = table_set(name)
    socket = Counter(pd.read_parquet(f"{folder}/access_lines.parquet")["line"])
    records = pd.read_parquet(f"{folder}/kafka_records.parquet").query("topic == 'user-access'")
    once = records.drop_duplicates(["topic", "partition", "offset"])["value"].dropna()
    decoded = Counter(value.decode("utf-8", "replace") for value in once)
    expected = [(line, socket[line], decoded[line]) for line in socket | decoded if socket[line] != decoded[line]]
    found = rows_of(access_jobs.access_feed_reconciliation(spark, folder))
    assert found == sorted(expected, key=repr)
    assert sum(a - b for _, a, b in found) == socket.total() - decoded.total()


def test_files_keep_their_fingerprint_however_rows_are_ordered(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 2, "y"), ("b", 1, "x"), ("b", 1, "x"), ("c", 1, "y")]
    prints = {r[0]: tuple(r)[1:] for r in files.content_fingerprints(spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")).collect()}
    assert prints["a"] == prints["b"] != prints["c"]
