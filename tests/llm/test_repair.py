"""Conversation repair against trying all edits, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from rivulet.llm import repair
from rivulet.llm.repair import cheapest_repair, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns, inserts):
    """(cost, letters, roles) of every way to edit ``turns`` with up to ``inserts`` new turns a gap."""
    new = [[(5 * n, "I" * n, "".join(r))] for n in range(inserts + 1) for r in itertools.product("ua", repeat=n)]
    gap = [x[0] for x in new]
    steps = [gap]
    for turn in turns:
        stay = 5 if turn.isupper() else 0
        edits = [(2, "D", "")]
        if turn != "d":
            edits += [(stay, "K", turn.lower()), (1 + stay, "R", "u"), (1 + stay, "R", "a")]
        steps += [edits, gap]
    for path in itertools.product(*steps):
        roles = "".join(p[2] for p in path)
        if SOUND.fullmatch(roles):
            yield sum(p[0] for p in path), "".join(p[1] for p in path), roles


def roles_of(turns, result):
    return "".join(role[0] if role else turns[place].lower() for place, role in result)


@pytest.mark.parametrize("length, inserts", [(0, 2), (1, 2), (2, 2), (3, 1), (4, 1)])
def test_smallest_of_all_repairs(length, inserts):
    for turns in map("".join, itertools.product("suaxSUAd" if length < 4 else "suAd", repeat=length)):
        cost, audit, result = cheapest_repair(turns)
        assert (cost, audit, roles_of(turns, result)) == min(all_repairs(turns, inserts)), turns


def test_cheap_inserts_are_used(monkeypatch):
    monkeypatch.setattr(repair, "INSERT", 1)
    assert cheapest_repair("uu") == (1, "KR", [(0, None), (1, "assistant")])
    assert cheapest_repair("uaa") == (1, "KKIK", [(0, None), (1, None), (None, "user"), (2, None)])
    assert cheapest_repair("s") == (2, "D", [])


def test_blocks_change_nothing(monkeypatch):
    choose = random.Random(1)
    for length in range(1, 60):
        turns = "".join(choose.choice("suauauaxSUAd") for _ in range(length))
        for insert in (1, 5):
            monkeypatch.setattr(repair, "INSERT", insert)
            monkeypatch.setattr(repair, "BLOCK_TURNS", 1000)
            whole = cheapest_repair(turns)
            for size in (1, 2, 7):
                monkeypatch.setattr(repair, "BLOCK_TURNS", size)
                assert cheapest_repair(turns) == whole


def test_report_and_turns(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", " \t"),
        (1, 5, "user", "And this one breaks"), (1, 6, "assistant", "Yes! "), (1, None, "system", "Be kind."),
        (2, None, None, None), (2, None, "assistant", ""), (None, 1, "user", "Nobody's."),
        (3, 1, "user", "One."), (3, 2, "user", "Two."), (3, 2, "user", "Three."),
    ]
    turns = spark.createDataFrame([(*r, "mine") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 1, 2, 8, "KKDDDDK", sha("system:Be kind.\nuser:Hello?\nassistant:Yes! ")),
        2: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        3: (0, 0, 0, 0, 2, 3, "DKR", sha("user:Three.\nassistant:Two.")),
    }
    kept = sorted(map(tuple, repaired_turns(turns).where("conv_id = 3").collect()))
    assert kept == [(3, 0, "user", "Three."), (3, 1, "assistant", "Two.")]


def test_no_rows(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
