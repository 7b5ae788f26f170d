"""Repair conversations whose turns were lost, cut short, repeated or given to the wrong speaker.

A conversation should be an optional system turn followed by pairs of a user and an assistant turn.
A generalised LR parser reads its turns and may keep, rerole or delete each one and insert new ones.
It follows all of these choices at once on stacks that share their lower parts; equal stacks merge and
keep their cheapest edits.  The parser reads a stream of sorted turns without their texts and keeps a few
bytes for each, so a conversation of many millions of turns fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: LR tables of the grammar  Talk: nothing | Pairs | s Pairs;  Pairs: Pair | Pairs Pair;  Pair: u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (4, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {6: ("Pair", 2), 3: ("Pairs", 1), 7: ("Pairs", 2)}
GOTO = {(0, "Pair"): 3, (1, "Pair"): 3, (4, "Pair"): 7, (5, "Pair"): 7, (0, "Pairs"): 4, (1, "Pairs"): 5}
COMPLETE = (0, 4, 5)
START = (0, None)

SPEAKERS = {"u": "user", "a": "assistant"}
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Any stack can go on like any other for this much more, so dearer stacks can't win.
CATCH_UP = 7
#: Turns after which the edits found so far are set aside, so that they aren't copied at every turn.
CHAPTER = 256
VISIBLE = r"[^\x20\x09-\x0D]"

@lru_cache(maxsize=None)  # the grammar has a dozen stacks
def shifted(stack: tuple, initial: str) -> tuple | None:
    """The stack after one more turn, or None where the grammar allows no such turn."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        phrase, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], phrase], stack)
    return stack


def next_speaker(stack: tuple) -> str:
    """The initial of the one speaker, user or assistant, whose turn may come next."""
    return "u" if shifted(stack, "u") else "a"


class Repair:
    """The cheapest edits of one conversation, found turn by turn.

    Each stack has the cost and the initials of its edits.  All but the latest edits are chapters in
    linked lists; ``past`` holds these lists in alphabetical order, and a stack names its own by position.
    """

    def __init__(self):
        self.stacks = {START: (0, 0, "")}  # stack: cost, position in the past, latest edits
        self.past, self.initials = [None], []

    @staticmethod
    def _offer(stacks: dict, stack: tuple | None, edits: tuple[int, int, str]) -> bool:
        if stack is None or (stack in stacks and stacks[stack] <= edits):
            return False
        stacks[stack] = edits
        return True

    def _insert(self) -> None:
        waiting = list(self.stacks)
        while waiting:
            stack = waiting.pop()
            cost, past, edits = self.stacks[stack]
            after = shifted(stack, next_speaker(stack))
            if self._offer(self.stacks, after, (cost + INSERT, past, edits + "I")):
                waiting.append(after)

    def read(self, initial: str, fault: str | None) -> None:
        """Take the next turn: the initial of its role, and what is wrong with it."""
        self._insert()
        extra, after = TRUNCATED * (fault == "truncated"), {}
        for stack, (cost, past, edits) in self.stacks.items():
            self._offer(after, stack, (cost + DELETE, past, edits + "D"))
            if fault not in ("blank", "duplicate"):
                self._offer(after, shifted(stack, initial), (cost + extra, past, edits + "K"))
                self._offer(after, shifted(stack, next_speaker(stack)), (cost + REROLE + extra, past, edits + "R"))
        limit = min(after.values())[0] + CATCH_UP
        self.stacks = {stack: best for stack, best in after.items() if best[0] <= limit}
        self.initials.append(initial)
        if len(self.initials) % CHAPTER == 0:
            # Every list now ends with the edit of the same turn, so none is the beginning of another.
            chapters = sorted({best[1:] for best in self.stacks.values()})
            self.stacks = {stack: (best[0], chapters.index(best[1:]), "") for stack, best in self.stacks.items()}
            self.past = [(self.past[past], edits) for past, edits in chapters]

    def finish(self) -> Iterator[tuple[int | None, str, str | None]]:
        """All edits in order: the turn's position from 1 (none if inserted), the edit, and any new role."""
        self._insert()
        _, past, edits = min(best for stack, best in self.stacks.items() if stack[0] in COMPLETE)
        chapters, before = [edits], self.past[past]
        while before:
            before, edits = before
            chapters.append(edits)
        stack, place = START, 0
        for edit in (edit for edits in reversed(chapters) for edit in edits):
            speaker = next_speaker(stack)
            place += edit != "I"
            if edit != "D":
                stack = shifted(stack, self.initials[place - 1] if edit == "K" else speaker)
            yield None if edit == "I" else place, EDITS[edit], SPEAKERS[speaker] if edit in "IR" else None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations of a partition whose turns come sorted."""
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("new_role", pa.string())])

    def edits() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
            repair = Repair()
            for _, initial, fault in turns:
                repair.read(initial, fault)
            yield from ((conv_id, step, *edit) for step, edit in enumerate(repair.finish()))

    yield from _batches(edits(), schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 4,096 rows, ended early where their text grows long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 4096 or size > chars:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), schema, strict=True)],
                                      schema=schema)


def mark_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, fault) of every turn that names its conversation.

    ``place`` counts a conversation's turns from 1 in the order of ``turn``, nulls first; equal numbers
    are ordered by role and text.  Null roles and texts become one space.  ``fault`` is the first that
    applies: ``blank`` (no visible character), ``duplicate`` (an earlier turn has the same role and text),
    ``truncated`` (the last visible character doesn't end a sentence), or null.
    """
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    number = F.col("turn").asc_nulls_first()
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(number))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(number, "role", "text")).cast("long")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("copy") > 1, "duplicate").when(~ended, "truncated"))
    return (filled.withColumn("copy", copy).withColumn("place", place)
            .select("conv_id", "place", "turn", "role", "text", fault.alias("fault")))


def summarise_faults(marked: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faulty turns by kind, and neighbours that can't follow each other.

    Takes the result of :func:`mark_faults`.
    """
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    return (marked.select("conv_id", "turn", "fault", before.alias("before"), F.concat(before, initial).alias("pair"))
            .groupBy("conv_id").agg(
                F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
                count("blank"), count("duplicate"), count("truncated"),
                F.count_if(F.col("before").isNotNull() & ~F.col("pair").isin("su", "ua", "au")).alias("illegal")))


def repair_conversations(marked: DataFrame) -> DataFrame:
    """The cheapest edits that bring every conversation into order, one row per edit.

    Takes the result of :func:`mark_faults` and returns conv_id, step (from 0), turn, edit, role, text,
    fault and cost.  ``keep`` costs nothing, ``rerole`` to user or assistant 2, ``delete`` 3 and
    ``insert`` of an empty user or assistant turn 2; a truncated turn that stays costs 1 more.  Blank
    and duplicate turns must go.  Of equally cheap repairs the one whose edits' initials (K, R, D, I)
    come first in ASCII order is taken.  All rows but the deleted ones are the repaired conversation.
    """
    edits = (marked.repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .select("conv_id", F.substring("role", 1, 1), "fault")
             .mapInArrow(_repair_sorted, "conv_id long, step long, place long, edit string, new_role string"))
    price = F.create_map(*[F.lit(x) for x in ("keep", 0, "rerole", REROLE, "delete", DELETE, "insert", INSERT)])
    late = F.when((F.col("fault") == "truncated") & (F.col("edit") != "delete"), TRUNCATED).otherwise(0)
    return edits.join(marked, ["conv_id", "place"], "left").select(
        "conv_id", "step", "turn", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "fault", (price[F.col("edit")] + late).cast("long").alias("cost"))


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digests() -> Iterator[tuple]:
        for conv_id, edits in groupby(_rows(batches), key=itemgetter(0)):
            cost, audit, seal, joint = 0, [], sha256(), ""
            for _, edit, role, text, price in edits:
                cost += price
                audit.append(edit[0].upper())
                if edit != "delete":
                    seal.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            yield conv_id, cost, "".join(audit), seal.hexdigest()

    yield from _batches(digests(), schema)


def digest_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation: the cost of its edits, their initials, and a digest of the repaired turns.

    ``repaired_sha256`` covers the lines ``role:text`` of all turns that stay, joined by newlines.
    """
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "edit", "role", "text", "cost")
            .mapInArrow(_digest_sorted, "conv_id long, cost long, audit string, repaired_sha256 string"))
