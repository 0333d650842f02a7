"""Column functions against Java's string rules, checked by brute force and golden cases."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import (
    JAVA_TRIM_CHARS,
    decode_utf8,
    field_at,
    java_trim,
    parse_log_line,
    split_tokens,
)


def java_split(text: str, delimiter: str) -> list[str]:
    """Java's String.split(delimiter) for a literal delimiter: trailing empties removed,
    and a string without any match returned whole (so '' gives [''])."""
    if delimiter not in text:
        return [text]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_field(text: str, delimiter: str, index: int):
    parts = java_split(text, delimiter)
    return parts[index] if index < len(parts) else None


def _strings(alphabet: str, max_len: int) -> list[str]:
    out = []
    for n in range(max_len + 1):
        out.extend("".join(p) for p in itertools.product(alphabet, repeat=n))
    return out


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb", ["a\tb"]),
    ("A a a.", ["A", "a", "a."]),
    ("你好 it's", ["你好", "it's"]),
]


def test_tokenizer_golden_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "line STRING")
    got = {r.line: r.tokens for r in df.select("line", split_tokens("line").alias("tokens")).collect()}
    for text, expected in TOKEN_CASES:
        assert got[text] == expected, text


def test_tokenizer_matches_java_split_exhaustively(spark):
    # Every string of up to five characters over 'a', space and tab (364 strings).
    texts = _strings("a \t", 5)
    df = spark.createDataFrame([(t,) for t in texts], "line STRING")
    got = {r.line: r.tokens for r in df.select("line", split_tokens("line").alias("tokens")).collect()}
    mismatches = [t for t in texts if got[t] != java_split(t, " ")]
    assert not mismatches


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line STRING")
    assert df.select(F.explode(split_tokens("line"))).count() == 0


FIELD_CASES = [
    ("2018:zs", "zs"),
    ("2018:ls", "ls"),
    ("2018:ww", "ww"),
    ("2018:ZS", "ZS"),
    ("2018: zs", " zs"),
    ("2018:zs:x", "zs"),
    (":zs", "zs"),
    ("2018::x", ""),
    ("2018:", None),
    ("2018,zs", None),
    ("2018", None),
    ("", None),
    (":", None),
    ("2018::", None),
]


def test_field_golden_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in FIELD_CASES], "line STRING")
    got = {r.line: r.key for r in df.select("line", field_at("line").alias("key")).collect()}
    for text, expected in FIELD_CASES:
        assert got[text] == expected, text


@pytest.mark.parametrize("delimiter", [":", ",", ".", "|", "::"])
def test_field_matches_java_split_exhaustively(spark, delimiter):
    texts = _strings("a" + delimiter[0] + " ", 5)
    df = spark.createDataFrame([(t,) for t in texts], "line STRING")
    got = {
        r.line: r.key
        for r in df.select("line", field_at("line", delimiter, 1).alias("key")).collect()
    }
    mismatches = [t for t in texts if got[t] != java_field(t, delimiter, 1)]
    assert not mismatches


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=30))
def test_utf8_decoding_replaces_each_maximal_invalid_sequence(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "b BINARY")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in blobs]


FLUME_BODIES = [
    (bytes.fromhex("09206120620D0A"), "a b"),
    (bytes.fromhex("61FF62"), "a�b"),
    (bytes.fromhex("610A62"), "a\nb"),
    (bytes.fromhex("61C2A0"), "a "),
    (bytes.fromhex("2000"), ""),
]


def test_event_body_decoding_and_trim_golden(spark):
    df = spark.createDataFrame([(b,) for b, _ in FLUME_BODIES], "b BINARY")
    got = [r.s for r in df.select(java_trim(decode_utf8("b")).alias("s")).collect()]
    assert got == [line for _, line in FLUME_BODIES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="\x00\t\n\r \x1fa 　b", max_size=8), min_size=1, max_size=30))
def test_java_trim_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r.t for r in df.select(java_trim("s").alias("t")).collect()]
    assert got == [t.strip(JAVA_TRIM_CHARS) for t in texts]


LOG_CASES = [
    ("2024-01-01 00:00:05,007[main] [app] [INFO] - a [b] - c",
     ("2024-01-01 00:00:05.007", "main", "app", "INFO", "a [b] - c")),
    ("2024-05-07 04:39:20,331[x] [org.y.Z] [warn] - ", ("2024-05-07 04:39:20.331", "x", "org.y.Z", "warn", "")),
    ("2024-05-07 04:39:20,331[x] [y] [ERROR] - trailing CR\r",
     ("2024-05-07 04:39:20.331", "x", "y", "ERROR", "trailing CR\r")),
    ("2024-02-30 00:00:00,000[x] [y] [INFO] - impossible date", None),
    ("2024-01-01 24:00:00,000[x] [y] [INFO] - hour 24", None),
    ("2024-01-01 00:00:05,007 [main] [app] [INFO] - blank before bracket", None),
    ("2024-01-01 00:00:05,007[main] [app] [INFO]", None),
    ("\tat org.example.Thing.run(Thing.java:42)", None),
    ("2024-01-01 00:00:05,007[] [app] [INFO] - empty thread", None),
    ("2024-01-01 00:00:05,07[main] [app] [INFO] - short millis", None),
]


def test_log_line_parsing_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in LOG_CASES], "line STRING")
    got = {}
    for r in df.select("line", parse_log_line("line").alias("p")).collect():
        got[r.line] = None if r.p is None else (
            r.p.ts.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3],
            r.p.thread, r.p.logger, r.p.level, r.p.message,
        )
    for text, expected in LOG_CASES:
        assert got[text] == expected, text


def test_log_time_is_read_as_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:05,007[m] [a] [INFO] - x",)], "line STRING")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        micros = df.select(F.unix_micros(parse_log_line("line")["ts"])).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == 1704067205007000
