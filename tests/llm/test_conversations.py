"""Conversation repair against all possible edits.  The turns are made up for the tests."""

import re
from hashlib import sha256
from itertools import product

import pytest

from starwright.llm import conversations
from starwright.llm.conversations import digest_repairs, mark_faults, repair_conversations, summarise_faults

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """(cost, audit) of the best edits, found by trying all with up to two inserts in each gap."""
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for role, fault in turns:
        extra = fault == "truncated"
        stay = [] if fault in ("blank", "duplicate") else [("K", role[:1], extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
        choices.append([("D", "", 3), *stay])
    found = []
    for edits in product(*choices):
        for gaps in product(inserts, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(edit[1] + gap for edit, gap in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(edit[0] + "I" * len(gap) for edit, gap in zip(edits, gaps[1:]))
                found.append((sum(edit[2] for edit in edits) + 2 * sum(map(len, gaps)), audit))
    return min(found)


def repaired(spark, rows):
    marked = mark_faults(spark.createDataFrame(rows, SCHEMA))
    edits = repair_conversations(marked)
    return marked, edits, {r.conv_id: r for r in digest_repairs(edits).collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    kinds = [("user", "Go on."), ("assistant", "Done."), ("system", "Be kind."), ("user", " \t"), ("assistant", "and then"), ("tool", "4.")]
    cases = [[kinds[k] for k in case] for n in (1, 2, 3) for case in product(range(6), repeat=n)]
    rows = [(c, t, role, text if text in ("Go on.", " \t") else f"{t} {text}") for c, case in enumerate(cases) for t, (role, text) in enumerate(case)]
    marked, edits, found = repaired(spark, rows)
    faults = {}
    for r in marked.orderBy("conv_id", "turn").collect():
        faults.setdefault(r.conv_id, []).append((r.role, r.fault))
    stay = {}
    for r in edits.where("edit != 'delete'").orderBy("conv_id", "step").collect():
        stay.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id, turns in faults.items():
        assert (found[conv_id].cost, found[conv_id].audit) == cheapest(turns), turns
        assert found[conv_id].repaired_sha256 == sha256("\n".join(stay.get(conv_id, [])).encode()).hexdigest()


def test_long_conversations_are_read_in_chapters(monkeypatch):
    turns = [(["u", "a", "a", "u", "s"][k * k % 5], [None, "truncated", "blank"][k * k % 3]) for k in range(700)]

    def edits(chapter):
        monkeypatch.setattr(conversations, "CHAPTER", chapter)
        repair = conversations.Repair()
        for turn in turns:
            repair.read(*turn)
        return list(repair.finish())

    assert edits(7) == edits(1000) and edits(1) == edits(1000)


def test_faults_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 4, "user", "Hm."), (1, 4, "user", "Hm."), (1, 7, "assistant", "ok"), (1, 8, "assistant", "Ok. \n"),
            (2, 1, "user", "Why? " * 50_000), (2, 2, "assistant", "So!"), (None, 1, "user", "Lost.")]
    marked, _, found = repaired(spark, rows)
    counts = {r.conv_id: r[1:] for r in summarise_faults(marked).collect()}
    assert counts == {1: (2, 1, 1, 1, 3), 2: (0, 0, 0, 0, 0)}
    assert (found[1].cost, found[1].audit) == (9, "DKDDK") and (found[2].cost, found[2].audit) == (0, "KK")


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repaired(spark, [])[2] == {} and summarise_faults(mark_faults(empty)).count() == 0
    extra = spark.createDataFrame([(1, 1, "user", "Yes.", 3, "x")], SCHEMA + ", copy int, fault string")
    assert [r.edit for r in repair_conversations(mark_faults(extra)).collect()] == ["keep", "insert"]


@pytest.mark.parametrize("fault", ["blank", "duplicate"])
def test_all_turns_may_go(fault):
    repair = conversations.Repair()
    repair.read("u", fault)
    assert list(repair.finish()) == [(1, "delete", None)]
