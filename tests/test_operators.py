"""Operators on small hand-built rows, and brute-force checks where no SQL states the result."""

from __future__ import annotations

import collections
import datetime
import math

import pytest
from pyspark.sql import functions as F

from rivulet.operators import access, files, kafka, ledger, words
from rivulet.plans import access_jobs, kafka_jobs, word_jobs
from tests.conftest import rows_of, table_set

UTC = datetime.timezone.utc


def ts(seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def test_per_batch_running_and_changed_counts(spark):
    # Three 5-second batches: 'a b a', then 'b c', then 'a'.
    lines = spark.createDataFrame(
        [(ts(0), "a b a"), (ts(5), "b c"), (ts(10), "a")], "arrived_at TIMESTAMP, line STRING"
    )
    per_batch = words.batch_word_counts(lines, 5)
    assert rows_of(per_batch.select("word", "counts")) == sorted(
        [("a", 2), ("b", 1), ("b", 1), ("c", 1), ("a", 1)], key=repr
    )
    changed = words.running_totals(per_batch)
    assert rows_of(changed) == sorted(
        [(ts(0), "a", 2), (ts(0), "b", 1), (ts(5), "b", 2), (ts(5), "c", 1), (ts(10), "a", 3)],
        key=repr,
    )
    first = words.first_occurrences(per_batch)
    assert rows_of(first) == sorted([(ts(0), "a", 2), (ts(0), "b", 1), (ts(5), "c", 1)], key=repr)


def test_top_words_rank_ties_by_code_point(spark):
    counts = spark.createDataFrame(
        [("g", "b", 2), ("g", "a", 2), ("g", "B", 2), ("g", "c", 1), ("h", "", 5)],
        "g STRING, word STRING, counts BIGINT",
    )
    top = words.top_words(counts, "g", k=3)
    assert rows_of(top) == sorted(
        [("g", 1, "B", 2), ("g", 2, "a", 2), ("g", 3, "b", 2), ("h", 1, "", 5)], key=repr
    )


def test_merge_totals_upserts_and_keeps_64_bit(spark):
    totals = spark.createDataFrame(
        [("big", 2**31 + 5, ts(0)), ("old", 3, ts(0))], "word STRING, counts BIGINT, updated_at TIMESTAMP"
    )
    counts = spark.createDataFrame([("big", 2**31), ("new", 1)], "word STRING, counts BIGINT")
    merged = {r.word: r for r in words.merge_totals(totals, counts).collect()}
    assert merged["big"].counts == 2**32 + 5
    assert merged["old"].counts == 3 and merged["old"].updated_at == ts(0)
    assert merged["new"].counts == 1 and merged["new"].updated_at > ts(0)


# Access lines made up for the test, with the blocklist 'zs', 'ls' and some odd entries.
ACCESS = [
    "2018:zs", "2018:ls", "2018:ww", "2018:ww", "2018:ZS", "2018: zs", "2018:zs:x", ":zs",
    "2018::x", "2018:", "2018,zs", "2018,ls", "2018,ww", "",
]
BLOCKLIST = [("zs", True), ("ls", True), ("ls", True), ("ww", False), ("ww", None), ("", None)]


@pytest.fixture()
def access_rows(spark):
    lines = spark.createDataFrame(
        [(ts(i), line) for i, line in enumerate(ACCESS)], "arrived_at TIMESTAMP, line STRING"
    )
    blocklist = spark.createDataFrame(BLOCKLIST, "key STRING, blocked BOOLEAN")
    return access.key_lines(lines), blocklist


def test_blocklist_filter_golden(access_rows):
    keyed, blocklist = access_rows
    kept = [r.line for r in access.drop_blocked(keyed, blocklist).collect()]
    assert sorted(kept) == sorted(["2018:ww", "2018:ww", "2018:ZS", "2018: zs", "2018::x"])
    rejects = [r.line for r in access.rejected_rows(keyed).collect()]
    assert sorted(rejects) == sorted(["2018:", "2018,zs", "2018,ls", "2018,ww", ""])


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_blocklist_filter_same_with_and_without_broadcast(access_rows, max_broadcast_rows):
    keyed, blocklist = access_rows
    kept = access.drop_blocked(keyed, blocklist, max_broadcast_rows)
    assert kept.count() == 5
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (max_broadcast_rows > 0)


def test_comma_blocklist_blocks_every_listed_key(access_rows, spark):
    keyed, blocklist = access_rows
    comma = access.key_lines(keyed.drop("key"), delimiter=",")
    kept = [r.line for r in access.drop_blocked(comma, blocklist).collect()]
    assert kept == ["2018,ww"]


def test_outcomes_sum_to_input(access_rows):
    keyed, blocklist = access_rows
    outcomes = collections.Counter(r.outcome for r in access.classify(keyed, blocklist).collect())
    assert outcomes == {"kept": 5, "blocked": 4, "rejected": 5}


def test_flag_join_repeats_for_listed_twice(access_rows):
    keyed, blocklist = access_rows
    flagged = access.flag_lines(keyed, blocklist)
    by_line = collections.Counter(r.line for r in flagged.collect())
    assert by_line["2018:ls"] == 2 and by_line["2018:ww"] == 4 and by_line["2018:ZS"] == 1


def test_strict_mode_raises_on_rejects(access_rows):
    keyed, _ = access_rows
    with pytest.raises(access.RejectedLinesError):
        access.check_no_rejects(keyed)


def test_blocklist_audit(spark):
    # Made-up blocklist: repeats, a conflict, null flags, case and blank variants.
    blocklist = spark.createDataFrame(
        [("zs", True), ("zs", True), ("ls", True), ("ls", False), ("ZS ", True), ("ww", None),
         ("Ww", None), ("solo", False)],
        "key STRING, blocked BOOLEAN",
    )
    got = {r.key: tuple(r)[1:] for r in access.audit_blocklist(blocklist).collect()}
    assert got == {
        "zs": (2, True, False, True),
        "ls": (2, True, True, False),
        "ZS ": (1, True, False, True),
        "ww": (1, False, False, True),
        "Ww": (1, False, False, True),
        "solo": (1, False, False, False),
    }


def test_kafka_offsets_and_counts_golden(spark):
    records = spark.createDataFrame(
        [(None, b"hello word", "t1", 0, 5), (b"k", b"hello spark", "t1", 0, 6),
         (b"k", None, "t1", 1, 0), (None, b"hello", "t2", 0, 9), (None, b"hello", "t2", 0, 9)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT",
    )
    ranges = kafka.format_range(kafka.offset_ranges(records)).select("range_line", "records")
    assert rows_of(ranges) == [("t1 0 5 7", 2), ("t1 1 0 1", 1), ("t2 0 9 10", 1)]
    counts = words.word_counts(kafka.record_values(kafka.distinct_records(records)))
    assert rows_of(counts) == [("hello", 3), ("spark", 1), ("word", 1)]


def _late_brute_force(rows, threshold_us=60_000_000):
    seen = {}
    for topic, part, off, t in rows:
        seen[(topic, part, off)] = t
    out = []
    for (topic, part, off), t in seen.items():
        earlier = [u for (tp, p, o), u in seen.items() if tp == topic and p == part and o < off]
        if earlier:
            lag = int((max(earlier) - t).total_seconds() * 1_000_000)
            if lag > threshold_us:
                out.append((topic, part, off, t, lag // 1000))
    return sorted(out, key=repr)


def test_late_records_against_brute_force_across_buckets(spark):
    # Timestamps jump back and forth across offsets; small buckets force the two-level scan.
    base = 1_700_000_000
    rows = []
    for off in range(60):
        jitter = [0, 400, -90, 30, -200, 5][off % 6]
        rows.append(("t", off % 2, off, ts(base + off * 10 + jitter)))
    rows.append(rows[7])  # a redelivered copy
    df = spark.createDataFrame(
        [(None, None, t, p, o, stamp, 0) for t, p, o, stamp in rows],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    got = rows_of(kafka.late_records(df, 60, bucket_offsets=4))
    assert got == _late_brute_force(rows)
    assert got


def test_ledger_consistency_cases(spark):
    rows = [
        (0, "a", 0, 0, 5), (1, "a", 0, 5, 9), (1, "a", 0, 5, 9),      # replay, same range
        (0, "a", 1, 0, 3), (2, "a", 1, 4, 6),                          # gap
        (0, "b", 0, 10, 12), (0, "b", 0, 10, 13), (1, "b", 0, 13, 14),  # batch with two ranges
    ]
    df = spark.createDataFrame(
        [(*r, ts(0)) for r in rows],
        "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, "
        "written_at TIMESTAMP",
    )
    got = {(r.topic, r.partition): tuple(r)[2:] for r in ledger.ledger_consistency(df).collect()}
    assert got[("a", 0)] == (2, 0, 9, True)
    assert got[("a", 1)] == (2, 0, 6, False)
    assert got[("b", 0)][0] == 2 and got[("b", 0)][3] is False


def test_duplicate_files_against_brute_force(spark):
    # Made-up files: c repeats a (rows in another order, one row delivered twice), d differs
    # from a by one line, e repeats b, f repeats a but lands earlier than c.
    content = {
        "a": [(1, "x"), (2, "y")], "b": [(1, "y"), (2, "x")], "c": [(2, "y"), (1, "x"), (1, "x")],
        "d": [(1, "x"), (2, "z")], "e": [(1, "y"), (2, "x")], "f": [(1, "x"), (2, "y")],
    }
    landed = {"a": 1, "b": 2, "c": 9, "d": 4, "e": 5, "f": 6}
    df = spark.createDataFrame(
        [(name, ts(landed[name]), n, line) for name, rows in content.items() for n, line in rows],
        "file_name STRING, arrived_at TIMESTAMP, line_no INT, line STRING",
    )
    got = rows_of(files.duplicate_files(df))
    assert got == [("c", "a"), ("e", "b"), ("f", "a")]


def test_hot_keys_share_of_topic(spark):
    rows = [(b"hot", "t")] * 50 + [(None, "t")] * 49 + [(b"cold", "t")] + [(b"x", "u")]
    df = spark.createDataFrame(rows, "key BINARY, topic STRING")
    got = rows_of(kafka.hot_keys(df, 0.01))
    assert got == [("t", "cold", 1, 0.01), ("t", "hot", 50, 0.5), ("u", "x", 1, 1.0)]


def test_approx_distinct_within_five_percent(spark):
    folder = table_set("sf0.01")
    exact = {r.hour_start: r.users for r in access_jobs.distinct_users_per_hour(spark, folder).collect()}
    approx = {r.hour_start: r.users for r in access_jobs.approx_distinct_users_per_hour(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    lines = word_jobs._lines(spark, folder)
    toks = words.tokens(
        lines.select(F.window("arrived_at", "3600 seconds")["start"].alias("h"), "line"), keep=["h"]
    )
    exact_words = {r.h: r.n for r in toks.groupBy("h").agg(F.count_distinct("word").alias("n")).collect()}
    approx_words = {
        r.hour_start: r.words for r in word_jobs.approx_distinct_words_per_hour(spark, folder).collect()
    }
    assert exact_words.keys() == approx_words.keys()
    assert all(abs(approx_words[h] - exact_words[h]) <= 0.05 * exact_words[h] for h in exact_words)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, tables):
    folder = table_set(tables)
    exact = {r.word: r.counts for r in word_jobs.word_count(spark, folder).collect()}
    total = sum(exact.values())
    got = {r.word: r.counts for r in word_jobs.approx_heavy_hitter_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.005 * total} <= got.keys()
    assert all(exact[w] >= 0.004 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * total for w in got)


def test_offset_ledger_resume_skips_and_repeats_nothing(spark):
    folder = table_set("sf0.01")
    pending = kafka_jobs.offset_ledger_resume(spark, folder)
    led = kafka_jobs._ledger(spark, folder)
    points = {(r.topic, r.partition): r.resume_offset for r in ledger.resume_points(led).collect()}
    got = pending.select("topic", "partition", "offset").collect()
    assert len(got) == len({tuple(r) for r in got})
    assert all((r.topic, r.partition) in points and r.offset >= points[(r.topic, r.partition)] for r in got)
    stored = kafka_jobs._records(spark, folder).select("topic", "partition", "offset").distinct()
    expected = [r for r in stored.collect() if (r.topic, r.partition) in points
                and r.offset >= points[(r.topic, r.partition)]]
    assert len(expected) == len(got)


def test_sources_sum_to_all_sources(spark):
    folder = table_set("sf0.01")
    per_source = word_jobs.word_count_by_source(spark, folder)
    summed = per_source.groupBy("word").agg(F.sum("counts").cast("long").alias("counts"))
    assert rows_of(summed) == rows_of(word_jobs.all_sources_word_count(spark, folder))
    assert {r.source for r in per_source.select("source").distinct().collect()} == {
        "landed", "flume", "kafka"
    }


def test_word_totals_merge_writes_updated_rows(spark):
    folder = table_set("sf0.01")
    merged = word_jobs.merged_word_totals(spark, folder)
    stored = {r.word: r for r in spark.read.parquet(f"{folder}/word_totals.parquet").collect()}
    counts = {r.word: r.counts for r in word_jobs.word_count(spark, folder).collect()}
    for r in merged.collect():
        before = stored[r.word].counts if r.word in stored else 0
        assert r.counts == before + counts.get(r.word, 0)
        if r.word in counts:
            assert r.word not in stored or r.updated_at > stored[r.word].updated_at
        else:
            assert r.updated_at == stored[r.word].updated_at
    assert rows_of(word_jobs.word_totals_merge(spark, folder)) == rows_of(merged.select("word", "counts"))


def test_log_quarantine_and_parsed_rows_cover_the_input(spark):
    from rivulet.plans import log_jobs

    folder = table_set("odd")
    total = log_jobs._log_lines(spark, folder).count()
    assert log_jobs.log_quarantine_lines(spark, folder).count() + log_jobs.log_ingest_rows(
        spark, folder).count() == total


def test_heavy_hitter_sketch_error_bound_when_it_overflows(spark):
    # Far more distinct words than the sketch tracks: 5 heavy words among 3000 rare ones.
    heavy = [(f"h{i}",) for i in range(5) for _ in range(400 + 100 * i)]
    rare = [(f"r{j}",) for j in range(3000) for _ in range(2)]
    df = spark.createDataFrame(heavy + rare, "word STRING").repartition(7)
    total = len(heavy) + len(rare)
    got = {r.word: r.counts for r in words.heavy_hitters(df, 0.045, items=64, fan_in=4).collect()}
    exact = collections.Counter(w for (w,) in heavy + rare)
    assert {w for w, c in exact.items() if c >= 0.05 * total} <= got.keys()
    assert all(abs(got[w] - exact[w]) <= 3.5 / 64 * total for w in got)


def test_blocklist_from_literal_names(spark):
    from rivulet.sources.static import flag_table

    lines = spark.createDataFrame(
        [(ts(0), "2018:zs"), (ts(1), "2018:ls"), (ts(2), "2018:ww")], "arrived_at TIMESTAMP, line STRING"
    )
    kept = access.drop_blocked(access.key_lines(lines), flag_table(spark, ["zs", "ls"]))
    assert [r.line for r in kept.collect()] == ["2018:ww"]


def test_stack_trace_owner_crosses_bucket_boundaries(spark):
    from rivulet.operators import logs

    # Made-up log file: entries at lines 1 and 6, trace lines after each, small buckets.
    entry = "2024-01-01 00:00:0{},000[main] [app] [ERROR] - failed"
    lines = [
        (1, entry.format(1)), (2, "java.io.IOException: boom"), (3, "\tat a.B.c(B.java:1)"),
        (4, "not a trace"), (5, "\tat a.B.d(B.java:2)"), (6, entry.format(6)),
        (7, "\t... 3 more"), (0, "\tat orphan.Frame(F.java:9)"),
    ]
    df = spark.createDataFrame(
        [("f", n, line) for n, line in lines], "file_name STRING, line_no INT, line STRING"
    )
    got = {r.line_no: r.trace_lines for r in logs.stack_traces(df, bucket_lines=2).collect()}
    assert got == {1: 3, 6: 1}


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from rivulet.operators.joins import fits_broadcast

    keys = spark.createDataFrame([("k" * 1000,), ("x",)], "key STRING")
    assert fits_broadcast(keys, max_rows=2, max_bytes=10_000)
    assert not fits_broadcast(keys, max_rows=1, max_bytes=10_000)
    assert not fits_broadcast(keys, max_rows=2, max_bytes=500)
    assert fits_broadcast(spark.createDataFrame([], "key STRING"), max_rows=0)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_distinct_users_from_hourly_sketches(spark, tables):
    folder = table_set(tables)
    keyed = access.keyed_rows(access.key_lines(spark.read.parquet(f"{folder}/access_lines.parquet")))
    exact = {
        r.day: r.users
        for r in keyed.groupBy(F.window("arrived_at", "86400 seconds")["start"].alias("day"))
        .agg(F.count_distinct("key").alias("users")).collect()
    }
    got = {r.day_start: r.users for r in access_jobs.approx_distinct_users_per_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
