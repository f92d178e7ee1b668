"""Repair the order of speakers in conversations with as few edits as possible.

A repaired conversation is empty, or it has an optional system turn and then turns of user
and assistant by turns, ending with the assistant. A dynamic programme finds the cheapest
edits. Conversations are sorted by turn and streamed through it: the programme's state goes
on from one batch to the next, and each turn leaves one small number, the back pointer, from
which the edits are read when the conversation ends. Turns and back pointers of a very long
conversation wait in a temporary file that only its task reads; in memory a turn takes a few bytes.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
SPILL_BYTES = 32 << 20
_ROWS = 4096

# what the turns so far end with, and what may follow
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_EMPTY, "s"): _SYSTEM, (_EMPTY, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER,
          (_USER, "a"): _ASSISTANT}
_ROLES = {"u": "user", "a": "assistant"}
_INITIALS = frozenset("sua")
_IN_ORDER = {"su", "ua", "au"}
# no ending is worth more than another by this much: see Programme
_WORST = 15

# faults of a turn
_BLANK, _DUPLICATE, _CUT = 1, 2, 3


def _wanted(end: int) -> str:
    return "a" if end == _USER else "u"


class Step(NamedTuple):
    """What a turn does to the programme's state; ``back`` has the ending before and the edits, by ending."""

    state: int
    cost: int
    back: tuple[tuple[int, str] | None, ...]


class Programme:
    """The dynamic programme as a table of steps, which is the same for all conversations.

    A state has for every ending the cost of the cheapest edits that lead to it, above the
    least of them, and their rank in alphabetical order, which settles ties. An ending that
    costs over ``_WORST`` more is dropped: with two inserted turns, another one and a deleted
    system turn, any ending can take the place of any other for less. So there are few states.
    """

    def __init__(self) -> None:
        start = ((0, 0), None, None, None)
        self.states, self.steps, self.table = [start], [], []
        numbers = {start: 0}
        for state in self.states:  # grows meanwhile
            row = []
            for kind in range(9):
                after, cost, back = self._step(state, kind)
                if after not in numbers:
                    numbers[after] = len(self.states)
                    self.states.append(after)
                row.append(len(self.steps))
                self.steps.append(Step(numbers[after], cost, back))
            self.table.append(row)

    @staticmethod
    def _step(state: tuple, kind: int) -> tuple:
        best: list[tuple | None] = [None] * 4
        for end, known in enumerate(state):
            if known is None:
                continue
            at = end
            for inserted in range(3):
                edits = [("D", at, DELETE)]
                if kind:
                    role, extra = "sua-"[(kind - 1) // 2], (kind - 1) % 2 * TRUNCATED
                    edits.append(("R", _AFTER[at, _wanted(at)], RELABEL + extra))
                    if (at, role) in _AFTER:
                        edits.append(("K", _AFTER[at, role], extra))
                for edit, to, cost in edits:
                    way = (known[0] + INSERT * inserted + cost, known[1], "I" * inserted + edit, end)
                    best[to] = way if best[to] is None else min(best[to], way)
                at = _AFTER[at, _wanted(at)]
        least = min(x[0] for x in best if x)
        best = [x if x and x[0] - least <= _WORST else None for x in best]
        ranks = sorted(x[1:3] for x in best if x)
        return (tuple(x and (x[0] - least, ranks.index(x[1:3])) for x in best), least,
                tuple(x and (x[3], x[2]) for x in best))

    def finish(self, state: int) -> tuple[int, int, str]:
        """Cost, ending and last insertions of the cheapest way to end in this state."""
        last = {_EMPTY: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
        ways = [(x[0] + INSERT * len(last[end]), x[1], end) for end, x in enumerate(self.states[state]) if x]
        cost, _, end = min(ways)
        return cost, end, last[end]


programme = cache(Programme)


def _kind(role: str, fault: int) -> int:
    """0 for turns that have to go; else the role's initial and whether the text is cut off."""
    if fault in (_BLANK, _DUPLICATE):
        return 0
    initial = "sua-".index(role[:1] if role[:1] in _INITIALS else "-")
    return 1 + 2 * initial + (fault == _CUT)


class Conversation:
    """A conversation while it is read, and its repair once it has ended."""

    def __init__(self, key: str | None, spill_bytes: int = SPILL_BYTES) -> None:
        self.key, self.spill_bytes = key, spill_bytes
        self.faults = [0, 0, 0, 0]
        self.illegal = self.cost = self.state = self.turns = self.size = 0
        self.least = self.last = self.initial = None
        self.steps, self.said = array("H"), []
        self.file, self.blocks = None, []

    def add(self, turn: int, timed: bool, role: str, text: str, fault: int) -> None:
        if timed and turn != self.last:
            self.least = turn if self.least is None else self.least
            self.last, self.turns = turn, self.turns + 1
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in _IN_ORDER
        self.initial = role[:1]
        plan = programme()
        number = plan.table[self.state][_kind(role, fault)]
        step = plan.steps[number]
        self.state, self.cost = step.state, self.cost + step.cost
        self.steps.append(number)
        self.said.append((role, text if fault in (0, _CUT) else ""))
        self.size += len(self.said[-1][1]) + 100
        if self.size > self.spill_bytes:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            self.blocks.append([(self.file.tell(), pickle.dump(x, self.file))[0] for x in (self.steps, self.said)])
            self.steps, self.said, self.size = array("H"), [], 0

    def _blocks(self, which: int) -> Iterator[list]:
        """The back pointers (0), the last ones first, or the turns (1) in order."""
        if not which:
            yield self.steps
        for block in self.blocks if which else self.blocks[::-1]:
            self.file.seek(block[which])
            yield pickle.load(self.file)
        if which:
            yield self.said

    @property
    def gaps(self) -> int:
        return self.last - self.least + 1 - self.turns if self.turns else 0

    def end(self) -> None:
        """Choose the edits; ``edits`` has those of each turn, with the insertions before it."""
        steps = programme().steps
        cost, end, self.inserted_last = programme().finish(self.state)
        self.cost += cost
        self.edits = []
        for block in self._blocks(0):
            for number in reversed(block):
                end, edits = steps[number].back[end]
                self.edits.append(edits)
        self.edits.reverse()

    @property
    def audit(self) -> str:
        return "".join(self.edits) + self.inserted_last

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Role, text and edit of each turn that the repaired conversation has."""
        end = _EMPTY
        edits = iter(self.edits)
        for block in self._blocks(1):
            for role, text in block:
                for edit in next(edits):
                    if edit != "D":
                        said = role[0] if edit == "K" else _wanted(end)
                        end = _AFTER[end, said]
                        yield role if edit == "K" else _ROLES[said], "" if edit == "I" else text, edit
        for edit in self.inserted_last:
            said = _wanted(end)
            end = _AFTER[end, said]
            yield _ROLES[said], "", edit


def _stream(turns: DataFrame, names: tuple[str, str, str, str], schema: str,
            rows_of: Callable[[Conversation], Iterator[tuple]], spill_bytes: int) -> DataFrame:
    """Run every conversation through the programme; ``rows_of`` gives the rows that it returns."""
    key, turn, role, text = (F.col(f"`{n}`") for n in names)

    def spoken(column: Column) -> Column:
        return F.coalesce(column.cast("string"), F.lit(" "))

    rows = turns.select(key.cast("string").alias("key"), turn.cast("long").alias("turn"), spoken(role).alias("role"),
                        spoken(text).alias("text"))
    # spread by text, so that a long conversation is searched for repeats in many tasks
    copy = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), _BLANK).when(F.col("copy") > 1, _DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), _CUT).otherwise(0))
    rows = (rows.withColumn("copy", copy).withColumn("fault", fault)
            .repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text", "copy")
            .select("key", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("timed"),
                    "role", "text", "fault"))
    kind = turns.select(key.alias("key")).schema["key"].dataType.simpleString()
    columns = ["key", *(x.split()[0] for x in schema.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, out = None, []

        def ended() -> Iterator[pd.DataFrame]:
            now.end()
            for row in rows_of(now):
                out.append((now.key, *row))
                if len(out) == _ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out.clear()

        for batch in batches:
            for key, *said in zip(*(batch[c].tolist() for c in batch.columns), strict=True):
                if now is None or key != now.key:
                    if now:
                        yield from ended()
                    now = Conversation(key, spill_bytes)
                now.add(*said)
        if now:
            yield from ended()
        if out:
            yield pd.DataFrame(out, columns=columns)

    return rows.mapInPandas(run, f"key string, {schema}").withColumn("key", F.col("key").cast(kind)) \
        .withColumnRenamed("key", names[0])


def repair_conversations(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """The repaired conversations, a row for each turn: ``key``, ``place`` (from 0), ``role``, ``text``, ``edit``.

    Roles go by their initials: s, u and a. Keeping a turn costs nothing, giving it the role
    user or assistant 1, deleting it 2, and inserting an empty turn 5. Blank turns and turns
    whose role and text were seen before are deleted; a turn whose text does not end with
    ``.``, ``!`` or ``?`` costs 5 more unless it is deleted. Of equally cheap repairs the one
    is chosen whose edits, written as initials (D, I, K, R), come first in the alphabet.
    Turns without a number come first, and those of one number are ordered by role and
    text. Null roles and texts are one blank, and rows with null keys are one conversation.
    A conversation of which nothing is left has no rows. Other columns are left out.
    """
    return _stream(turns, (key, turn, role, text), "place long, role string, text string, edit string",
                   lambda c: ((i, *x) for i, x in enumerate(c.repaired())), spill_bytes)


def repair_reports(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """What is wrong with each conversation and how ``repair_conversations`` repairs it.

    Columns: ``key``; ``gaps``, the numbers missing between the first and the last turn;
    how many turns are ``blank``, ``duplicate`` and ``truncated``, by their first fault;
    ``illegal``, neighbours whose roles do not follow each other; the repair's ``cost`` and
    ``audit``, the initials of its edits; and ``repaired_sha256``, the checksum of its lines
    ``role:text``.
    """
    def report(c: Conversation) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for i, (said_by, said, _) in enumerate(c.repaired()):
            digest.update(f"{chr(10) if i else ''}{said_by}:{said}".encode())
        yield (c.gaps, c.faults[_BLANK], c.faults[_DUPLICATE], c.faults[_CUT], c.illegal, c.cost, c.audit,
               digest.hexdigest())

    return _stream(turns, (key, turn, role, text), "gaps long, blank long, duplicate long, truncated long, "
                   "illegal long, cost long, audit string, repaired_sha256 string", report, spill_bytes)
