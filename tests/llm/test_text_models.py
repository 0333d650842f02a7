"""Quality, toxicity and language-model scores on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.llm.importance import resample
from rivulet.llm.katz import RELIABLE, good_turing, katz_scores
from rivulet.llm.selection import kth_largest
from rivulet.llm.tables import stored
from rivulet.llm.toxicity import fit_toxicity, toxicity_of, worst_word_scores

COLUMNS = "doc_id long, text string, source string, label int, key string"


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "s", 7, "k") for row in rows], COLUMNS)


def sentence(choose, size=30):
    return " ".join(choose.choice("river stone garden letter window morning paper bridge".split()) for _ in range(size)).capitalize() + "."


def test_resampling_keeps_good_text_and_all_columns(spark):
    choose = random.Random(1)
    rows = [(i, sentence(choose) if i % 4 else "BUY!! NOW!! $$$ " * 12) for i in range(120)] + [(None, sentence(choose)), (500, None), (501, ""), (1, sentence(choose))]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(60)] + [(None, 1, 0), (61, None, 0)], "doc_id long, quality int, toxic int")
    kept = resample(documents(spark, rows), labels)
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    ids = [row["doc_id"] for row in kept.collect()]
    assert {i for i in range(120) if i % 4} <= set(ids)
    assert not {i for i in range(120) if i % 4 == 0} & set(ids)
    assert resample(documents(spark, rows), labels, k=10).count() == 10


def test_kth_largest(spark):
    values = [float(i * 7919 % 1000) for i in range(1000)] + [5.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(table, "v", k) for k in (1, 17, 1000, 0, 9999)] == [999.0, 983.0, sorted(values)[50], math.inf, -math.inf]


def test_toxicity_finds_insults_with_inserted_characters(spark):
    choose = random.Random(2)
    insults = ["idiot", "moron", "loser"]  # examples of what the model is to flag
    sample = [(sentence(choose) + (" you " + choose.choice(insults) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    model = fit_toxicity(sample)
    texts = ["you i.d.i.o.t", "such a moroon", "IDIOT!!", "a garden letter", "", None]


    found = model.probability(worst_word_scores(pa.array(texts), model.table))
    assert (found[:3] >= 0.5).all() and (found[3:] < 0.5).all()
    rows = [*((i, text) for i, (text, _) in enumerate(sample)), (None, "idiot"), (999, None)]
    labels = spark.createDataFrame([(i, 1, label) for i, (_, label) in enumerate(sample)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows)
    scored = {row[0]: row[1] for row in docs.select("doc_id", toxicity_of(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(sample))
    assert scored[None] >= 0.5 > scored[999]


def brute_force_katz(train, text):
    """log10 probability of ``text`` under a Katz bigram model of the token lists ``train``."""
    single, pairs = Counter(t for x in train for t in x), Counter(p for x in train for p in zip(["<s>", *x], x))
    factors = good_turing(np.array([0.0] + [float(sum(c == r for c in pairs.values())) for r in range(1, RELIABLE + 2)]))
    tokens, places = sum(single.values()), sum(single.values()) + len(single) + 1

    def lower(word):
        return (single[word] + 1) / places

    def probability(before, word):
        seen = {b: c for (a, b), c in pairs.items() if a == before}
        if not seen:
            return lower(word)
        kept = {b: c * factors[min(c, RELIABLE + 1)] for b, c in seen.items()}
        whole = sum(seen.values()) + (sum(seen.values()) - sum(kept.values()) < 1e-9)
        if word in kept:
            return kept[word] / whole
        return (1 - sum(kept.values()) / whole) / (1 - sum(map(lower, seen))) * lower(word)

    everything = [*single, "never seen"]
    for before in ["<s>", *list(single)[:5]]:
        assert sum(probability(before, word) for word in everything) == pytest.approx(1)
    base = sum(math.log10(lower(t)) for t in text)
    return tokens, base, sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *text], text))


def test_katz_scores_equal_a_brute_force_model(spark):
    choose = random.Random(3)
    texts = [" ".join(choose.choices("a b c d e f g h".split(), [9, 7, 5, 3, 2, 1, 1, 1], k=choose.randrange(1, 40))) for _ in range(40)]
    rows = [*enumerate(texts), (40, "a b unseen B"), (41, None), (42, ""), (None, "a a"), (3, "repeated id")]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["</s>"] for _, text in rows]
    learnt = [i is not None and i % 4 != 0 for i, _ in rows]
    found = katz_scores(documents(spark, rows), F.col("doc_id") % 4 != 0).collect()
    train = [t for t, use in zip(tokens, learnt) if use]
    expected = [(i, use, len(t), *brute_force_katz(train, t)) for (i, _), t, use in zip(rows, tokens, learnt)]
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    for got, want in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert (got["doc_id"], got["training"], got["n_tokens"], got["train_tokens"]) == want[:4]
        assert (got["base_score"], got["score"]) == pytest.approx(want[4:])


def test_katz_counts_of_frequent_words_over_several_groups(spark):
    choose = random.Random(4)
    texts = [" ".join(choose.choices("a b c d".split(), [60, 20, 5, 1], k=choose.randrange(1, 90))) for _ in range(60)]
    docs = documents(spark, [*enumerate(texts)]).repartition(5)
    tokens = [[*text.split(), "</s>"] for text in texts]
    found = katz_scores(docs, F.col("doc_id") % 5 != 0).collect()
    train = [t for i, t in enumerate(tokens) if i % 5]
    for row in found:
        total, base, score = brute_force_katz(train, tokens[row["doc_id"]])
        assert row["train_tokens"] == total
        assert (row["base_score"], row["score"]) == pytest.approx((base, score))
    assert len(found) == len(texts)


def test_long_rows_are_stored_in_row_groups_of_their_own(spark):
    table = stored(spark.range(0, 6, 1, 2), "long-rows", rows_at_once=1)
    files = [pq.ParquetFile(path.removeprefix("file://")) for path in table.inputFiles()]
    assert [file.num_row_groups for file in files] == [3, 3]
    assert sorted(row.id for row in table.collect()) == [*range(6)]
