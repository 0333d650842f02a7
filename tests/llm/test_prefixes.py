"""The prefix trie against a dictionary of all prefixes, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from rivulet.llm import prefixes
from rivulet.llm.prefixes import Node, insert, prefix_nodes, tree_rows


def expected(conversations):
    """Every node of the trie of {conv_id: [(role, text), ...]}, each prefix taken on its own."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for opening, ids in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        inner = {o[:-1] for o in below if o}
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(opening))
        rows.append((
            ids[0], len(opening), members[opening[:-1]][0] if opening else None, len(ids),
            sum(o[:-1] == opening and o != () for o in members), sum(o not in inner for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(seed, count, texts):
    choose = random.Random(seed)
    made = {}
    for conv_id in range(count):
        base = made[choose.randrange(conv_id)] if conv_id and choose.random() < 0.7 else []
        turns = base[: choose.randrange(len(base) + 1)] + [
            (choose.choice(["user", "assistant", ""]), choose.choice(texts)) for _ in range(choose.choice([0, 0, 1, 2, 5]))
        ]
        made[conv_id] = turns
    return made


@pytest.mark.parametrize("tree_bytes", [1, 700, 1 << 24])
def test_nodes_of_made_up_conversations(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(prefixes, "TREE_BYTES", tree_bytes)
    conversations = made_up(3, 120, ["", "héllo", "a", "b" * 50, "ü"])
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)] + [(None, 1, "user", "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = sorted(map(tuple, prefix_nodes(turns, ids).collect()), key=str)
    assert found == expected(conversations)


def test_nulls_ties_and_turns_without_numbers(spark):
    rows = [(1, None, "user", None), (1, 2, None, "b"), (2, 5, "user", ""), (2, 9, "", "b"), (2, 9, "", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(map(tuple, prefix_nodes(turns).collect()), key=str)
    assert found == expected({1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b"), ("", "b")]})


def test_layouts_grow_with_the_number_of_children():
    root, layouts = Node(b""), set()
    for number in range(256):
        insert(root, bytes([number * 37 % 256]) + b"\0" * 19, number)
        layouts.add(root.layout)
        assert sorted(byte for byte, _ in root.items()) == sorted(n * 37 % 256 for n in range(number + 1))
    assert layouts == {4, 16, 48, 256}
    assert {row["depth"] for row in tree_rows(root, b"\0" * 20, b"\xff" + b"\0" * 19)} == {0, 1}


def test_a_very_long_conversation(spark):
    rows = [(c, i, "user", f"{i}") for c in (1, 2) for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    deepest = prefix_nodes(turns).orderBy("depth", ascending=False).first()
    assert tuple(deepest)[:7] == (1, 3000, 1, 2, 0, 1, 4)


def test_no_rows(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
