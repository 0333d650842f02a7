"""Jobs without reference SQL against plain-Python versions computed from the stored files."""

from __future__ import annotations

import collections
import datetime
import re

import pandas as pd
import pytest

from rivulet.plans import access_jobs, file_jobs, flume_jobs, kafka_jobs, log_jobs, word_jobs
from tests.conftest import table_set

JAVA_TRIM = "".join(chr(c) for c in range(0x21))
LOG_LINE = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})"
    r"\[([^\]]+)\] \[([^\]]+)\] \[([^\]]+)\] - (.*)\Z",
    re.DOTALL,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return table_set(request.param)


def load(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    for col in df.columns:
        if isinstance(df[col].dtype, pd.DatetimeTZDtype):
            df[col] = df[col].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def py_value(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(py_value(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def java_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(data) -> str | None:
    return None if data is None else bytes(data).decode("utf-8", "replace")


def parse_log(line: str | None):
    if line is None:
        return None
    m = LOG_LINE.match(line)
    if not m:
        return None
    try:
        ts = datetime.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S,%f")
    except ValueError:
        return None
    return (ts, *m.groups()[1:])


def hour(ts: datetime.datetime) -> datetime.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def test_tokenize_lines(spark, folder):
    lines = load(folder, "stream_lines")
    expected = [
        (f, n, pos, tok)
        for f, n, line in zip(lines.file_name, lines.line_no, lines.line)
        for pos, tok in enumerate(java_tokens(line))
    ]
    assert spark_rows(word_jobs.tokenize_lines(spark, folder)) == rows(expected)


def test_all_sources_word_count(spark, folder):
    counts = collections.Counter()
    for line in load(folder, "stream_lines").line:
        counts.update(java_tokens(line))
    for body in load(folder, "flume_events").body:
        counts.update(java_tokens(decode(body).strip(JAVA_TRIM)))
    records = load(folder, "kafka_records")
    for value in records[records.topic == "word-lines"].value:
        if value is not None:
            counts.update(java_tokens(decode(value)))
    assert spark_rows(word_jobs.all_sources_word_count(spark, folder)) == rows(counts.items())


def test_decode_event_bodies(spark, folder):
    events = load(folder, "flume_events")
    expected = [
        (f, t.to_pydatetime(), decode(b).strip(JAVA_TRIM))
        for f, t, b in zip(events.spool_file, events.landed_at, events.body)
    ]
    assert spark_rows(flume_jobs.decode_event_bodies(spark, folder)) == rows(expected)


def test_kafka_values_and_key_values(spark, folder):
    records = load(folder, "kafka_records")
    expected = [
        (t, p, o, decode(v))
        for t, p, o, v in zip(records.topic, records.partition, records.offset, records.value)
    ]
    assert spark_rows(kafka_jobs.kafka_values(spark, folder)) == rows(expected)
    subscribed = records[records.topic.isin(["user-access", "word-lines"])]
    expected_kv = [
        (t, p, o, decode(k), decode(v))
        for t, p, o, k, v in zip(subscribed.topic, subscribed.partition, subscribed.offset,
                                 subscribed.key, subscribed.value)
    ]
    assert spark_rows(kafka_jobs.kafka_key_value(spark, folder)) == rows(expected_kv)


def test_log_jobs(spark, folder):
    logs = load(folder, "app_log_lines")
    parsed = [(f, n, parse_log(line)) for f, n, line in zip(logs.file_name, logs.line_no, logs.line)]
    entries = [(f, n, *p) for f, n, p in parsed if p is not None]
    assert spark_rows(log_jobs.log_ingest_rows(spark, folder)) == rows(entries)

    failures = collections.defaultdict(lambda: [0, 0])
    for f, _, p in parsed:
        failures[f][0] += 1
        failures[f][1] += p is None
    assert spark_rows(log_jobs.log_parse_failures(spark, folder)) == rows(
        (f, a, b) for f, (a, b) in failures.items()
    )

    levels = collections.Counter(
        (e[2].replace(second=0, microsecond=0), e[5].upper()) for e in entries
    )
    assert spark_rows(log_jobs.log_level_counts(spark, folder)) == rows(
        (m, lv, n) for (m, lv), n in levels.items()
    )

    per_logger = collections.defaultdict(lambda: [0, 0])
    for e in entries:
        key = (hour(e[2]), e[4])
        per_logger[key][0] += 1
        per_logger[key][1] += e[5].upper() in ("ERROR", "FATAL")
    expected = [(h, lg, a, b, b / a) for (h, lg), (a, b) in per_logger.items()]
    got = spark_rows(log_jobs.log_errors_by_logger(spark, folder))
    assert [r[:4] for r in got] == [r[:4] for r in rows(expected)]
    assert all(abs(g[4] - e[4]) < 1e-12 for g, e in zip(got, rows(expected)))


def _created_ms(headers):
    value = dict(headers or []).get("timestamp")
    if value is None or not re.fullmatch(r"-?[0-9]+", value):
        return None
    return int(value)


def test_flume_delay_and_hosts(spark, folder):
    events = load(folder, "flume_events")
    delays = collections.defaultdict(list)
    hosts = collections.Counter()
    for headers, landed in zip(events.headers, events.landed_at):
        landed = landed.to_pydatetime()
        hosts[(hour(landed), dict(headers or []).get("host"))] += 1
        created = _created_ms(headers)
        if created is None:
            continue
        landed_us = int((landed - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        diff = landed_us - created * 1000
        delays[hour(landed)].append(int(diff / 1000))
    got = spark_rows(flume_jobs.flume_delivery_delay(spark, folder))
    expected = rows((h, len(d), sum(d) / len(d), max(d)) for h, d in delays.items())
    assert [(g[0], g[1], g[3]) for g in got] == [(e[0], e[1], e[3]) for e in expected]
    assert all(abs(g[2] - e[2]) < 1e-6 for g, e in zip(got, expected))
    assert spark_rows(flume_jobs.flume_host_counts(spark, folder)) == rows(
        (h, host, n) for (h, host), n in hosts.items()
    )


def test_blocklist_audit(spark, folder):
    blocklist = load(folder, "blocklist")
    by_key = collections.defaultdict(list)
    for key, flag in zip(blocklist.key, blocklist.blocked):
        by_key[key].append(None if pd.isna(flag) else bool(flag))
    normal = collections.Counter(k.strip().lower() for k in by_key)
    expected = [
        (
            k,
            len(flags),
            any(f is True for f in flags),
            any(f is True for f in flags) and any(f is not True for f in flags),
            normal[k.strip().lower()] > 1,
        )
        for k, flags in by_key.items()
    ]
    assert spark_rows(access_jobs.blocklist_audit(spark, folder)) == rows(expected)


def test_ledger_consistency(spark, folder):
    ledger = load(folder, "offset_ledger")
    ranges = collections.defaultdict(set)
    for b, t, p, f, u in zip(ledger.batch_id, ledger.topic, ledger.partition, ledger.from_offset,
                             ledger.until_offset):
        ranges[(t, p)].add((b, f, u))
    expected = []
    for (t, p), rs in ranges.items():
        ordered = sorted(rs)
        batches = {b for b, _, _ in ordered}
        per_batch = collections.Counter(b for b, _, _ in ordered)
        contiguous = all(n == 1 for n in per_batch.values()) and all(
            ordered[i][1] == ordered[i - 1][2] for i in range(1, len(ordered))
        )
        first = [f for b, f, _ in ordered if b == min(batches)]
        last = [u for b, _, u in ordered if b == max(batches)]
        expected.append((t, p, len(batches), first[0] if len(first) == 1 else None,
                         last[0] if len(last) == 1 else None, contiguous))
    got = spark_rows(kafka_jobs.ledger_consistency_check(spark, folder))
    for g, e in zip(got, rows(expected)):
        assert g[:3] == e[:3] and g[5] == e[5]
        assert e[3] is None or g[3] == e[3]
        assert e[4] is None or g[4] == e[4]
    assert len(got) == len(expected)


def test_kafka_hot_keys(spark, folder):
    records = load(folder, "kafka_records")
    totals = collections.Counter(records.topic)
    per_key = collections.Counter(
        (t, bytes(k)) for t, k in zip(records.topic, records.key) if k is not None
    )
    expected = [
        (t, decode(k), n, n / totals[t]) for (t, k), n in per_key.items() if n >= 0.01 * totals[t]
    ]
    assert spark_rows(kafka_jobs.kafka_hot_keys(spark, folder)) == rows(expected)


def test_duplicate_files(spark, folder):
    lines = load(folder, "stream_lines")
    content = collections.defaultdict(set)
    arrived = {}
    for f, t, n, line in zip(lines.file_name, lines.arrived_at, lines.line_no, lines.line):
        content[f].add((n, line))
        arrived[f] = min(arrived.get(f, t), t)
    order = sorted(content, key=lambda f: (arrived[f], f))
    first = {}
    expected = []
    for f in order:
        key = frozenset(content[f])
        if key in first:
            expected.append((f, first[key]))
        else:
            first[key] = f
    assert spark_rows(file_jobs.duplicate_file_detection(spark, folder)) == rows(expected)


TRACE = re.compile(
    r"^(\s+at \S|Caused by: |\s*\.\.\. [0-9]+ more|"
    r"[A-Za-z_$][\w$]*(\.[A-Za-z_$][\w$]*)+(Exception|Error|Throwable)(: .*)?$)"
)


def test_log_stack_traces(spark, folder):
    logs = load(folder, "app_log_lines").drop_duplicates(["file_name", "line_no"])
    per_entry = {}
    for f, group in logs.sort_values(["file_name", "line_no"]).groupby("file_name"):
        owner = None
        for n, line in zip(group.line_no, group.line):
            p = parse_log(line)
            if p is not None:
                owner = (f, n)
                per_entry[owner] = [p, 0]
            elif owner is not None and TRACE.search(line):
                per_entry[owner][1] += 1
    stats = collections.defaultdict(lambda: [0, 0, 0])
    for p, traces in per_entry.values():
        key = (hour(p[0]), p[2])
        stats[key][0] += 1
        stats[key][1] += traces > 0
        stats[key][2] += traces
    expected = [(h, lg, a, b, c) for (h, lg), (a, b, c) in stats.items()]
    assert spark_rows(log_jobs.log_stack_traces(spark, folder)) == rows(expected)
    assert any(r[3] for r in expected)


def ten_seconds(ts: datetime.datetime) -> datetime.datetime:
    return ts.replace(second=ts.second - ts.second % 10, microsecond=0)


def test_flume_word_counts(spark, folder):
    events = load(folder, "flume_events")
    per_batch = collections.Counter()
    per_file = collections.Counter()
    for f, landed, body in zip(events.spool_file, events.landed_at, events.body):
        for tok in java_tokens(decode(body).strip(JAVA_TRIM)):
            per_batch[(ten_seconds(landed.to_pydatetime()), tok)] += 1
            per_file[(f, tok)] += 1
    assert spark_rows(flume_jobs.flume_push_word_count_rows(spark, folder)) == rows(
        (b, w, n) for (b, w), n in per_batch.items()
    )
    assert spark_rows(flume_jobs.flume_spool_word_count_rows(spark, folder)) == rows(
        (f, w, n) for (f, w), n in per_file.items()
    )


def test_kafka_word_counts(spark, folder):
    records = load(folder, "kafka_records")
    topic = records[records.topic == "word-lines"]
    every = collections.Counter()
    once = collections.Counter()
    seen = set()
    for p, o, v in zip(topic.partition, topic.offset, topic.value):
        if v is None:
            continue
        tokens = java_tokens(decode(v))
        every.update(tokens)
        if (p, o) not in seen:
            seen.add((p, o))
            once.update(tokens)
    assert spark_rows(kafka_jobs.kafka_word_count(spark, folder)) == rows(every.items())
    assert spark_rows(kafka_jobs.exactly_once_kafka_word_count(spark, folder)) == rows(once.items())


def test_log_message_word_count(spark, folder):
    counts = collections.Counter()
    for line in load(folder, "app_log_lines").line:
        parsed = parse_log(line)
        if parsed is not None:
            counts.update(java_tokens(parsed[4]))
    assert spark_rows(log_jobs.log_message_word_count(spark, folder)) == rows(counts.items())


def test_kafka_log_ingest_and_blocklist(spark, folder):
    records = load(folder, "kafka_records")
    logs_topic = records[records.topic == "app-logs"]
    expected = []
    for p, o, v in zip(logs_topic.partition, logs_topic.offset, logs_topic.value):
        parsed = parse_log(decode(v))
        if parsed is not None:
            expected.append((p, o, *parsed))
    assert spark_rows(kafka_jobs.kafka_log_ingest_rows(spark, folder)) == rows(expected)

    blocklist = load(folder, "blocklist")
    blocked = {k for k, b in zip(blocklist.key, blocklist.blocked) if b is True or b == 1.0}
    access_topic = records[records.topic == "user-access"]
    kept = []
    for t, p, o, v in zip(access_topic.topic, access_topic.partition, access_topic.offset,
                          access_topic.value):
        line = decode(v)
        if line is None:
            continue
        parts = line.split(":") if ":" in line else [line]
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) > 1 and parts[1] not in blocked:
            kept.append((t, p, o, line))
    assert spark_rows(kafka_jobs.kafka_blocklist_rows(spark, folder)) == rows(kept)
