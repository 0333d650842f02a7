"""Repair of conversations: the cheapest edits that make turns alternate as they should.

A sound conversation has role initials ``(s?(ua)+)?``: perhaps a system turn, then pairs of a user
turn and an assistant turn. Blank turns and repeats of an earlier turn have to go; a turn that
breaks off without closing punctuation may stay, at a price. Each turn is kept (K), given
another role (R) or deleted (D), and turns without text may be inserted (I).

All ways to edit a conversation are the paths of a graph whose nodes are the turns left and the
role that came last. A path's weight is one integer: its cost in the high digits, then the
letters of its edits, one fixed-width digit each from the highest place down, and zeros after
the last. The smallest integer is therefore the cheapest repair and, of several, the one whose
letters come first in ASCII order, a shorter one before its continuations.

Turns of a conversation are taken by ``turn``, nulls first, then by role and text. A null text
is blank and a null role is none of the three. Rows without conv_id are left out.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.joined import joined_sha256
from rivulet.llm.tables import stored

KEEP, RENAME, DELETE, INSERT = 0, 1, 2, 5
# What an unfinished turn costs when it stays.
UNFINISHED = 5

BLANKS = " \t\n\x0b\x0c\r"
_START, _SYSTEM, _USER, _ANSWERED = range(4)
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ANSWERED}, {"u": _USER}]
# The role that a new or renamed turn takes after each state.
_WANTED = ["u", "u", "a", "u"]
_ROLES = {"u": "user", "a": "assistant"}
_LETTERS = " DIKR"
_BITS = 3
# Turns whose letters share one integer; what follows them is represented by its rank.
BLOCK_TURNS = 200
_NEVER = 1 << 60


def _choices(state: int, turn: str) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of ``turn``: an initial (``x``: another role), in
    upper case if the turn is unfinished, or ``d`` if it has to go."""
    choices = [("D", DELETE, state)]
    if turn != "d":
        stay = UNFINISHED if turn.isupper() else 0
        choices.append(("R", RENAME + stay, _NEXT[state][_WANTED[state]]))
        if turn.lower() in _NEXT[state]:
            choices.append(("K", KEEP + stay, _NEXT[state][turn.lower()]))
    return choices


def _block_weights(turns: str, rest: list[tuple[int, int]] | None) -> tuple[list[int], int]:
    """The smallest weight from each state to the end, and the bits of its letters.

    ``rest`` has the cost of what follows the block from each state, and the rank of its letters
    among the four; without it the conversation ends here. No conversation gains from more than
    three inserted turns in a row, since the states would repeat.
    """
    bits = _BITS * (4 * len(turns) + 4)

    def before(letter: str, cost: int, weight: int) -> int:
        letters = weight & ((1 << bits) - 1)
        return ((weight >> bits) + cost << bits) | (_LETTERS.index(letter) << bits - _BITS) | (letters >> _BITS)

    def with_inserts(own: list[int]) -> list[int]:
        best = own
        for _ in range(3):
            best = [min(w, before("I", INSERT, best[_NEXT[s][_WANTED[s]]])) for s, w in enumerate(own)]
        return best

    if rest is None:
        weights = with_inserts([0, _NEVER << bits, _NEVER << bits, 0])
    else:
        weights = [cost << bits | rank << bits - _BITS for cost, rank in rest]
    for turn in reversed(turns):
        own = [min(before(letter, cost, weights[after]) for letter, cost, after in _choices(s, turn)) for s in range(4)]
        weights = with_inserts(own)
    return weights, bits


def cheapest_repair(turns: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, letters and resulting turns of the best repair of ``turns`` (see ``_choices``).

    A resulting turn is its place among ``turns`` (None: inserted) and its new role (None: as it was).
    """
    blocks = [turns[i : i + BLOCK_TURNS] for i in range(0, len(turns), BLOCK_TURNS)] or [""]
    solved, rest = [], None
    for block in reversed(blocks):
        weights, bits = _block_weights(block, rest)
        letters = [weight & ((1 << bits) - 1) for weight in weights]
        ranks = {value: rank for rank, value in enumerate(sorted(set(letters)), 1)}
        rest = [(weight >> bits, ranks[value]) for weight, value in zip(weights, letters)]
        solved.append((letters, bits))

    state, place, audit, result = _START, 0, [], []
    for number, (letters, bits) in enumerate(reversed(solved)):
        last, end = number == len(blocks) - 1, place + len(blocks[number])
        value = letters[state]
        while last or place < end:
            bits -= _BITS
            letter = _LETTERS[value >> bits & 7]
            if letter == " ":
                break
            audit.append(letter)
            if letter == "K":
                result.append((place, None))
                state = _NEXT[state][turns[place].lower()]
            elif letter != "D":
                result.append((None if letter == "I" else place, _ROLES[_WANTED[state]]))
                state = _NEXT[state][_WANTED[state]]
            place += letter != "I"
    return rest[_START][0], "".join(audit), result


def _repair(turns: Column | str) -> Column:
    @F.arrow_udf("struct<cost: long, audit: string, turns: array<struct<place: int, new_role: string>>>")
    def plan(column: pa.Array) -> pa.Array:
        rows = []
        for value in column.to_pylist():
            cost, audit, result = cheapest_repair(value)
            rows.append({"cost": cost, "audit": audit, "turns": [{"place": p, "new_role": r} for p, r in result]})
        turn = pa.struct([("place", pa.int32()), ("new_role", pa.string())])
        return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))]))

    return plan(turns)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, role, text`` with each turn's first ``fault`` (blank, duplicate,
    truncated or null) and whether its role may not follow the one before (``illegal``)."""
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text")
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    placed = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", "text",
        (F.row_number().over(in_order) - 1).alias("place"),
        F.concat(F.lag(initial).over(in_order), initial).alias("pair"),
    )
    written = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (
        F.when(written == "", "blank")
        .when(F.col("place") > F.min("place").over(alike), "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    illegal = F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))
    return placed.select("conv_id", "turn", "place", "role", "text", fault.alias("fault"), illegal.alias("illegal"))


def _plans(faults: DataFrame) -> DataFrame:
    """One row per conversation: its faults counted, and its cheapest repair as ``plan``."""
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), "d")
        .when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )
    codes = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return (
        faults.groupBy("conv_id")
        .agg(
            F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
            *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
            F.count_if("illegal").alias("illegal"),
            F.array_join(F.transform(codes, lambda x: x["code"]), "").alias("codes"),
        )
        .withColumn("plan", _repair("codes"))
    )


def _repaired(faults: DataFrame, plans: DataFrame) -> DataFrame:
    wanted = plans.select("conv_id", F.posexplode("plan.turns").alias("position", "edit")).select(
        "conv_id", "position", F.col("edit.place").alias("place"), F.col("edit.new_role").alias("new_role")
    )
    return wanted.join(faults.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns``: ``conv_id, position, role, text``."""
    faults = stored(with_faults(turns), "turn-faults")
    return _repaired(faults, _plans(faults))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: turn numbers missing (``gaps``), turns by fault,
    ``illegal`` role pairs, the repair's ``cost`` and letters (``audit``), and the SHA-256 of the
    repaired ``role:text`` lines joined by newlines (``repaired_sha256``)."""
    faults = stored(with_faults(turns), "turn-faults")
    plans = stored(_plans(faults), "repair-plans")
    lines = _repaired(faults, plans).select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    hashes = joined_sha256(lines, "conv_id", ["position"], "line", "\n")
    return plans.join(hashes, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
