"""Fingerprints against a plain reading of their definition, on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np

from rivulet.llm import fingerprints
from rivulet.llm.fingerprints import LEVELS, RUN, WINDOW, WINS, entropy_rarity, fingerprint, likeness


def prose(seed, words):
    choose = random.Random(seed)
    return " ".join("".join(choose.choice("abdeéiklmnoprstuü") for _ in range(choose.randrange(2, 9))) for _ in range(words))


def level(window):
    most = round(1024 * WINDOW * math.log2(WINDOW))
    return LEVELS - 1 - sum(round(1024 * n * math.log2(n)) for n in Counter(window).values()) * (LEVELS - 1) // most


def windows(text):
    data = text.encode()
    return [data[i : i + WINDOW] for i in range(len(data) - WINDOW + 1)]


def fingerprint_rows(spark, texts, rarity=None):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, level string")
    rarity = rarity or entropy_rarity(table)
    return rarity, [row[0] for row in table.select(fingerprint("text", rarity), "id").orderBy("id").collect()]


def test_rarity_counts_every_window_of_every_text(spark):
    texts = [prose(1, 300), None, "", "short", "a" * 40, prose(2, 3)]
    expected = Counter(level(w) for t in texts for w in windows(t or ""))
    rarity, _ = fingerprint_rows(spark, texts)
    assert rarity == [expected[x] for x in range(LEVELS)]


def test_features_are_the_windows_that_win_enough_runs(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK", 100)  # several blocks for one text
    text = prose(3, 200)
    rank = np.random.default_rng(1).permutation(LEVELS).astype(np.int32)
    ranks = [rank[level(w)] for w in windows(text)]
    wins = Counter(min(range(s, s + RUN), key=lambda i: (ranks[i], i)) for s in range(len(ranks) - RUN + 1))
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    found = fingerprints._features(data, np.array([0, len(data)]), rank)
    assert found.tolist() == sorted(i for i, n in wins.items() if n >= WINS)


def test_likeness_follows_shared_passages(spark):
    long, other = prose(4, 3000), prose(5, 3000)
    texts = [long, long, long[: len(long) * 2 // 3] + other[: len(other) // 3], other, "ab", "ab", "", None, "ba"]
    _, made = fingerprint_rows(spark, texts)
    assert made[0] == made[1] and made[4] == made[5] and made[6] == made[7] == "0:" and made[4] != made[8]
    pairs = [(made[0], made[1]), (made[0], made[2]), (made[0], made[3]), (made[0], made[6]), (made[6], made[7]), (made[0], None)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    same, edited, unlike, empty, both_empty, missing = [r[0] for r in table.select(likeness("a", "b"), "id").orderBy("id").collect()]
    assert (same, unlike, empty, both_empty, missing) == (1.0, 0.0, 0.0, 1.0, None)
    assert 0.5 < edited < 0.85


def test_repeated_lines_add_nothing(spark):
    line = prose(6, 40) + "\n"
    _, made = fingerprint_rows(spark, [line * 60])
    assert int(made[0].split(":")[0]) < len(line)


def test_no_rows(spark):
    rarity, made = fingerprint_rows(spark, [])
    assert sum(rarity) == 0 and made == []
