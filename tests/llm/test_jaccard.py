"""The Jaccard join against a brute-force comparison of all pairs."""

import random
import re

from rivulet.llm.jaccard import near_duplicate_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1)))


def expected(rows, size, percent):
    sets = [shingle_set(text, size) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            lowest[root(i)] = min(key, lowest.get(root(i), key))
    return [(key, len(s), lowest.get(root(i)) if s else key) for i, ((key, _), s) in enumerate(zip(rows, sets))]


def made_up_rows(seed):
    """Invented word lists with copies that differ in a few words, at many sizes."""
    choose = random.Random(seed)
    rows = []
    for size in [1, 2, 3, 5, 8, 12, 15, 20, 25, 30, 40, 60, 90, 150, 400] * 2:
        base = [f"w{choose.randrange(5000)}" for _ in range(size)]
        rows.append(base)
        for _ in range(7):
            copy = list(choose.choice(rows[-3:]))
            for _ in range(choose.choice([0, 1, 1, 2, 3, size // 40])):
                at = choose.randrange(len(copy) + 1)
                copy[at : at + choose.choice([0, 1])] = [f"w{choose.randrange(5000)}"] * choose.choice([0, 1])
            rows.append(copy or ["x"])
    rows = [" ".join(x).replace("w1", "W1") for x in rows]
    rows += [None, "", " \t\n", "One", "one", "one two", rows[0], rows[0]]
    choose.shuffle(rows)
    made = list(enumerate(rows))
    return made + [made[3], (None, made[4][1]), (None, "only without a key"), (7, "same key, other text")]


def check(spark, rows, size, percent):
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, component string")
    found = near_duplicate_components(docs, size=size, percent=percent).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows, size, percent), key=repr)


def test_three_word_shingles_at_ninety_percent(spark):
    check(spark, made_up_rows(1), 3, 90)


def test_five_word_shingles_at_eighty_percent(spark):
    check(spark, made_up_rows(2), 5, 80)


def test_low_similarity_of_sets_of_unequal_sizes(spark):
    words = [f"v{i}" for i in range(3000)]  # sizes whose bitmaps differ in length by up to eight times
    texts = [" ".join(words[:n]) for n in (200, 900, 1100, 2100, 3000)] + [" ".join(words[1500:])]
    check(spark, list(enumerate(texts)), 1, 30)
    check(spark, list(enumerate(texts)), 1, 80)


def test_no_rows(spark):
    check(spark, [], 3, 90)
