"""License detection by ordered signature rules.

A text's words are lower-cased and joined by single blanks, and rules (regular expressions) are
matched against that line. Only rules whose keywords occur in a text are tried on it. Rules are
ordered from specific to general; where detections overlap, one that lies within a detection of
an earlier rule is dropped, so ``apache license version 2 0`` is not also a mere ``apache
license``. The phrases in ``BASE_PHRASES`` are always reported, whatever other rules say.

Most rules follow from the tables of license names below: each name is recognised in the usual
ways to state a license (``licensed under the ... license``, ``spdx license identifier ...``).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Distinctive sentences of license texts, as words, with the label and the keyword that gates them.
TEXTS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3", "endorse", r"neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse"),
    ("bsd-2", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "confidential", r"(?:confidential and proprietary|proprietary and confidential)"),
]

# Licenses with versions: label, keywords of which one must occur, names, versions.
VERSIONED = [
    ("gpl", "gpl|general public license", r"(?:gnu )?(?:gpl|general public license)", "1 2 3"),
    ("lgpl", "lgpl|general public license", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", "2 2.1 3"),
    ("agpl", "agpl|affero", r"(?:gnu )?(?:agpl|affero general public license)", "1 3"),
    ("gfdl", "fdl|free documentation", r"(?:gnu )?(?:gfdl|fdl|free documentation license)", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software)?(?: license)?", "1 1.1 2"),
    ("mpl", " mpl|mozilla", r"(?:mpl|mozilla public license)", "1 1.1 2"),
    ("epl", " epl|eclipse", r"(?:epl|eclipse public license)", "1 2"),
    ("eupl", "eupl|european union", r"(?:eupl|european union public licence)", "1 1.1 1.2"),
    ("cddl", "cddl|common development", r"(?:cddl|common development and distribution license)", "1 1.1"),
    ("osl", " osl|open software", r"(?:osl|open software license)", "1 1.1 2 2.1 3"),
    ("afl", " afl|academic free", r"(?:afl|academic free license)", "1.1 1.2 2 2.1 3"),
    ("artistic", "artistic", r"(?:perl )?artistic(?: license)?", "1 2"),
    ("bsl", " bsl|boost", r"(?:bsl|boost software license)", "1"),
    ("busl", "busl|business source", r"(?:busl|business source license)", "1 1.1"),
    ("ofl", " ofl|open font", r"(?:ofl|(?:sil )?open font license)", "1 1.1"),
    ("lppl", "lppl|latex project", r"(?:lppl|latex project public license)", "1 1.1 1.2 1.3"),
    ("php", "php license", r"php license", "3 3.01"),
    ("python", "python", r"python(?: software foundation)? license", "2"),
    ("zpl", " zpl|zope", r"(?:zpl|zope public license)", "1.1 2 2.1"),
    ("sspl", "sspl|server side public", r"(?:sspl|server side public license)", "1"),
    ("elastic", "elastic license", r"elastic license", "1 2"),
    ("odbl", "odbl|open database", r"(?:odbl|open database license)", "1"),
]

# Licenses without versions: label and the words that name them.
UNVERSIONED = {
    "mit": "mit|expat|x11", "isc": "isc", "bsd-2": "(?:simplified|freebsd|2 clause) bsd|bsd 2(?: clause)?",
    "bsd-3": "(?:new|revised|modified|3 clause) bsd|bsd 3(?: clause)?", "bsd-4": "(?:original|4 clause) bsd|bsd 4(?: clause)?",
    "0bsd": "0bsd|zero clause bsd", "bsd": "bsd", "zlib": "zlib(?: libpng)?", "unlicense": "unlicense", "wtfpl": "wtfpl",
    "beerware": "beer ?ware", "postgresql": "postgresql", "openssl": "openssl", "ncsa": "ncsa", "curl": "curl", "vim": "vim",
    "ruby": "ruby", "json": "json", "ms-pl": "ms pl|microsoft public", "ms-rl": "ms rl|microsoft reciprocal",
}

# Parts of Creative Commons licenses: short form and long form.
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderiv(?:ative)?s", "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderiv(?:ative)?s",
}
CREATIVE_COMMONS_VERSIONS = "1 2 2.5 3 4"

# Ways to state a license, from specific to general, with keywords of which one must occur; {} is the license's name.
STATEMENTS = (
    ("spdx", "spdx license identifier {}(?: only| or later)?"),
    (
        "licensed under|released under|distributed under|published under|available under|provided under",
        "(?:licensed|released|distributed|published|available|provided|made available) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?",
    ),
    (" licen", "licen[sc]e (?:is )?(?:the )?{}"),
    (" licen", "(?:the )?{} licen[sc]e"),
)


class Rule(NamedTuple):
    """A rule's label, its pattern over words, and the keywords of which one of its name and one of its statement must occur."""

    label: str
    pattern: re.Pattern[str]
    name: frozenset[str]
    statement: frozenset[str]


class Detection(NamedTuple):
    """A license found in the words ``first`` to ``last`` of a text, by the rule of that number."""

    label: str
    first: int
    last: int
    rule: int


def _rule(label: str, keywords: str, words: str, statement: str = "") -> Rule:
    return Rule(label, re.compile(f"(?<= )(?:{words})(?= )"), frozenset(keywords.split("|")), frozenset(statement.split("|")))


def _literals(name: str) -> str:
    """The longest word of each alternative of a name, as keywords; what is optional splits words."""
    return "|".join(max(re.findall(r"\w+", part), key=len) for part in re.sub(r"\(\?:[^|)]*\)\?|.\?", " ", name).split("|"))


def _version(version: str) -> str:
    """A version after a license's name, with or without a blank: ``version 2.0``, ``v2``, ``2``."""
    return "(?: version)? ?v? ?" + version.replace(".", " ") + ("" if "." in version else "(?: 0)?")


_rules: list[Rule] = []
_keywords: set[str] = set()


def rules() -> list[Rule]:
    """All rules, earlier ones taking precedence; made once in each process."""
    if not _rules:
        _rules.extend(_make_rules())
        _keywords.update(*(rule.name | rule.statement for rule in _rules))
    return _rules


def _make_rules() -> list[Rule]:
    made = [_rule(*text) for text in TEXTS]
    for parts, long in reversed(CREATIVE_COMMONS.items()):
        name = f"(?:cc {parts.replace('-', ' ')}|creative commons {long})"
        for version in CREATIVE_COMMONS_VERSIONS.split():
            made.append(_rule(f"cc-{parts}-{version}", "cc by|creative commons", f"{name}(?: license)?{_version(version)}"))
        made.append(_rule(f"cc-{parts}", "cc by|creative commons", name))
    made.append(_rule("cc0", "cc0|cc zero|commons zero", "cc0(?: 1 0)?|cc zero|creative commons zero"))
    for needed, statement in STATEMENTS:
        for label, keyword, name, versions in VERSIONED:
            for version in reversed(versions.split()):
                made.append(_rule(f"{label}-{version}", keyword, statement.format(name + _version(version)), needed))
        made += [_rule(label, _literals(name), statement.format(f"(?:{name})"), needed) for label, name in UNVERSIONED.items()]
    for label, keyword, name, versions in VERSIONED:
        for version in reversed(versions.split()):
            made.append(_rule(f"{label}-{version}", keyword, name + _version(version)))
        made.append(_rule(label, keyword, rf"(?:licensed under|under the|the) {name}(?: license)?"))
    return made


_BASE = {phrase: re.compile(f"(?<= ){phrase}(?= )") for phrase in BASE_PHRASES}


def _spans(line: str, pattern: re.Pattern[str]) -> Iterator[tuple[int, int]]:
    """First and last word number of each match of ``pattern`` in ' word word ... ', in order."""
    first, counted = -1, 0
    for match in pattern.finditer(line):
        first += line.count(" ", counted, match.start())
        counted = match.start()
        yield first, first + match.group().count(" ")


def _outermost(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that lie within no other, in order; their ends ascend like their starts."""
    outer: list[tuple[int, int]] = []
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not outer or last > outer[-1][1]:
            outer.append((first, last))
    return outer


def _within(span: tuple[int, int], outer: list[tuple[int, int]]) -> bool:
    """Whether one of ``outer`` holds ``span``: of those that begin early enough, the latest reaches furthest."""
    place = bisect_right(outer, span[0], key=lambda held: held[0])
    return place > 0 and span[1] <= outer[place - 1][1]


def scan(text: str) -> tuple[int, list[Detection], list[Detection]]:
    """Number of words, the base phrases' places, and all detections that remain, in text order."""
    words = WORD.findall(text.encode("utf-8", "replace").lower().decode())  # bytes have A to Z lowered only
    line = f" {' '.join(words)} "
    base = [Detection(BASE_PHRASES[p], *span, -1) for p, pattern in _BASE.items() if p in line for span in _spans(line, pattern)]
    kept, known, covered = list(base), rules(), []
    held = {keyword for keyword in _keywords if keyword in line}
    for number, rule in enumerate(known):
        if not held.isdisjoint(rule.name) and not held.isdisjoint(rule.statement):
            # Matches of one rule do not overlap, so only earlier rules can hold them.
            if found := [span for span in _spans(line, rule.pattern) if not _within(span, covered)]:
                kept += [Detection(rule.label, *span, number) for span in found]
                covered = _outermost(covered + found)
    return len(words), sorted(base, key=lambda x: x.first), sorted(kept, key=lambda x: (x.first, x.rule))


_RESULT = (
    "doc_id {}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "detections array<struct<label: string, first: long, last: long>>"
)


def detect_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: word count, base phrases and all detections of its text.

    ``first_word`` and ``last_word`` are the smallest and the largest word number at which a base
    phrase starts, null without one. A null text counts as empty: no words, no detections.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
        for part in parts:
            found = [scan(text or "") for text in part.column(1).to_pylist()]
            starts = [[x.first for x in base] for _, base, _ in found]
            columns = [
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([len(x) for x in starts], pa.int64()),
                pa.array([min(x, default=None) for x in starts], pa.int64()),
                pa.array([max(x, default=None) for x in starts], pa.int64()),
                pa.array([",".join(sorted({x.label for x in base})) for _, base, _ in found], pa.string()),
                pa.array([[{"label": x.label, "first": x.first, "last": x.last} for x in kept] for _, _, kept in found], kind),
            ]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "detections"]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    return docs.select("doc_id", "text").mapInArrow(batches, _RESULT.format(docs.schema["doc_id"].dataType.simpleString()))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named in every document.

    ``labels`` are the distinct labels of all detections and ``score`` the share of words that
    detections cover, at least 0.5 where a license is named at all, and 0 elsewhere.
    """
    found = detect_licenses(read_table(spark, base_dir, "documents"))
    covered = F.aggregate("detections", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"] + 1)
    share = 0.5 + 0.5 * F.least(F.lit(1.0), covered / F.greatest(F.col("n_words"), F.lit(1)))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_join(F.array_sort(F.array_distinct("detections.label")), ",").alias("labels"),
        F.when(F.size("detections") > 0, share).otherwise(0.0).alias("score"),
    )
