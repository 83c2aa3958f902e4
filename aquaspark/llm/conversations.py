"""Repairing conversations so that user and assistant take turns, at the least cost.

A good conversation is empty, or has pairs of a user's and an assistant's turn, after one system turn at most. Turns are
aligned with the string of roles of each length that such a conversation can have, by edit distance in a band as wide as a plain repair's cost allows.
Of the cheapest alignments, the one whose list of edits comes first in ASCII order is taken. Edits are Keep, Rerole,
Delete and Insert.

Long conversations are aligned in sections, once for each role that a section can start after and end with. What the best
repairs so far have in common is final and given out, so a task's memory doesn't grow with a conversation's texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
#: Turns aligned at once.
SECTION = 128
BLANKS = " \t\n\x0b\x0c\r"
#: What a repair has given out so far: nothing, a system turn, or a user's or assistant's turn last.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 40

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
PART = ("conv_id long, part int, turns array<struct<role: string, text: string>>, "
        f"{', '.join(f'{c} long' for c in COUNTS)}, cost long, audit string, repaired_sha256 string")
PART_TYPES = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        *[(c, pa.int64()) for c in COUNTS], ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Alignment:
    """Edit distances between the ends of a section and the ends of an alternating string of roles.

    ``turns`` has each turn's initial, whether it has to go, and whether it is cut off. Row i, column k is the least cost of
    making turns i and later into the last k roles of a string that ends in ``last``. One table thus serves all lengths.
    """

    def __init__(self, turns: list[tuple[str, bool, bool]], last: str):
        self.turns, self.last = turns, last
        free = [0]
        for _, bad, _ in reversed(turns):
            free.append(free[-1] + (not bad))
        self.free = free[::-1]
        # A plain repair inserts what is missing between two turns, and gives other roles a new one. The
        # best is no dearer, and each turn more or less costs 2 at least, so only so many columns aside can matter.
        before, plain = last, 2 * INSERT
        for initial, bad, _ in turns:
            if not bad:
                wrong = initial != NEXT[before]
                plain += INSERT * wrong
                before = initial if initial in ROLES else NEXT[before]
        self.band = plain // 2
        self.rows = [None] * len(turns) + [(0, [INSERT * k for k in range(self.band + 1)])]
        for i in range(len(turns) - 1, -1, -1):
            self.rows[i] = self._row(i)

    def role(self, k: int) -> str:
        """The first of the last k roles."""
        return self.last if k % 2 else NEXT[self.last]

    def at(self, i: int, k: int) -> int:
        start, costs = self.rows[i]
        return costs[k - start] if 0 <= k - start < len(costs) else FAR

    def taken(self, i: int, k: int) -> int:
        """The cost of turn i as the first of the last k roles."""
        initial, bad, cut_off = self.turns[i]
        return FAR if bad or not k else (KEEP if initial == self.role(k) else REROLE) + CUT_OFF * cut_off

    def _row(self, i: int) -> tuple[int, list[int]]:
        start, costs = max(0, self.free[i] - self.band), []
        for k in range(start, self.free[i] + self.band + 1):
            inserted = costs[-1] + INSERT if costs else FAR
            costs.append(min(self.at(i + 1, k) + DELETE, inserted, self.taken(i, k) + (self.at(i + 1, k - 1) if k else FAR)))
        return start, costs

    def edits(self, i: int, k: int) -> str:
        """The cheapest edits from here on that come first in ASCII order."""
        out = []
        while i < len(self.turns) or k:
            cost = self.at(i, k)
            if i < len(self.turns) and self.at(i + 1, k) + DELETE == cost:
                out.append("D")
                i += 1
            elif k and self.at(i, k - 1) + INSERT == cost:
                out.append("I")
                k -= 1
            else:
                out.append("K" if self.turns[i][0] == self.role(k) else "R")
                i, k = i + 1, k - 1
        return "".join(out)

    def best(self, i: int, first: str, least: int) -> tuple[int, str]:
        """Cost and edits over all lengths from ``least`` on that start with role ``first``."""
        start, costs = self.rows[i]
        lengths = [k for k in range(max(start, least), start + len(costs)) if k == 0 or self.role(k) == first]
        cost = min((self.at(i, k) for k in lengths), default=FAR)
        return min(((cost, self.edits(i, k)) for k in lengths if self.at(i, k) == cost < FAR), default=(FAR, ""))


def align(turns: list[tuple[str, bool, bool]], starts: list[str], ends: list[str]) -> dict[tuple[str, str], tuple[int, str]]:
    """Cost and edits of the best repair of a section, for each of what stands before it and what it is to end with."""
    gone = (DELETE * len(turns), "D" * len(turns))
    found = {(p, p): gone for p in starts if p in ends}
    system = [i for i, (initial, bad, _) in enumerate(turns) if initial == SYSTEM and not bad] if NOTHING in starts else []

    def led(i: int, rest: tuple[int, str]) -> tuple[int, str]:
        """With system turn i kept and all before it deleted."""
        return DELETE * i + KEEP + CUT_OFF * turns[i][2] + rest[0], "D" * i + "K" + rest[1]

    if system and SYSTEM in ends:
        found[NOTHING, SYSTEM] = min(led(i, (DELETE * (len(turns) - i - 1), "D" * (len(turns) - i - 1))) for i in system)
    for end in (USER, ASSISTANT):
        if end in ends:
            table = Alignment(turns, end)
            for start in starts:
                # Where the section may add nothing, the length 0 is among those compared.
                found[start, end] = table.best(0, NEXT[start], 0 if start == end else 1)
            if system:
                found[NOTHING, end] = min(found[NOTHING, end], *(led(i, table.best(i + 1, USER, 1)) for i in system))
    return {k: v for k, v in found.items() if v[0] < FAR}


class Repair:
    """One conversation, taken in turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.part = conv_id, 0
        self.states = {NOTHING: (0, "")}
        self.section, self.waiting = [], []
        self.counts = dict.fromkeys(COUNTS, 0)
        self.turn = self.before = None
        self.audit, self.last, self.hash, self.empty = [], NOTHING, hashlib.sha256(), True

    def add(self, turn, role: str, text: str, seen: bool) -> Iterator[tuple]:
        if turn is not None:
            if self.turn is not None:
                self.counts["gaps"] += max(0, turn - self.turn - 1)
            self.turn = turn
        rest = text.rstrip(BLANKS)
        fault = "blank" if not rest else "duplicate" if seen else "truncated" if rest[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.section.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        self.waiting.append((role, text))
        if len(self.section) == SECTION:
            self._align([NOTHING, SYSTEM, USER, ASSISTANT])
            yield from self._settle()

    def _align(self, ends: list[str]) -> None:
        best: dict[str, tuple[int, str]] = {}
        for (start, end), (cost, edits) in align(self.section, list(self.states), ends).items():
            whole = (self.states[start][0] + cost, self.states[start][1] + edits)
            best[end] = min(best.get(end, whole), whole)
        # Any repair can go on as any other does if it first inserts a turn or deletes a system turn or both, so those further behind can't win.
        least = min(best.values())[0] + INSERT + DELETE
        self.states, self.section = {end: state for end, state in best.items() if state[0] <= least}, []

    def _settle(self) -> Iterator[tuple]:
        """Give out the turns whose edits all repairs share."""
        shared = os.path.commonprefix([edits for _, edits in self.states.values()])
        if shared:
            self.states = {end: (cost, edits[len(shared):]) for end, (cost, edits) in self.states.items()}
            yield (self.conv_id, self.part, self._apply(shared), *[None] * 8)
            self.part += 1

    def _apply(self, edits: str) -> list[tuple[str, str]]:
        out, at = [], 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting[at]
            at += edit != "I"
            if edit == "D":
                continue
            self.last = role[:1] if edit == "K" else NEXT[self.last]
            out.append((role if edit == "K" else ROLES[self.last], text))
        self.waiting = self.waiting[at:]
        self.audit.append(edits)
        for role, text in out:
            self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False
        return out

    def end(self) -> tuple:
        self._align([NOTHING, ASSISTANT])
        cost, edits = min(self.states.values())
        turns = self._apply(edits)
        return (self.conv_id, self.part, turns, *self.counts.values(), cost, "".join(self.audit), self.hash.hexdigest())


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(PART_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PART_TYPES)], schema=PART_TYPES)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        out = []
        for conv_id, turns in groupby(zip(*(column.to_pylist() for column in batch.columns)), lambda row: row[0]):
            if current is None or current.conv_id != conv_id:
                if current:
                    out.append(current.end())
                current = Repair(conv_id)
            for _, turn, role, text, seen, present in turns:
                if present:
                    out.extend(current.add(turn, role, text, seen))
        yield _parts(out)
    if current:
        yield _parts([current.end()])


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Repaired turns of each conversation, and in its last part what was wrong and what was done.

    Turns are taken by ``turn``, null first, then by role and text. A null role or text counts as one space. Blank turns, and
    those whose role and text came earlier, have to go. Turns that don't end in ``.``, ``!`` or ``?`` cost 1 more if they
    stay. Conversations of more than 128 turns may have several parts, numbered from 0; ``audit`` and the columns after ``turns``
    are null in all but the last. ``expected`` has the ``conv_id`` of conversations that get a row even
    if they have no turns. A null ``conv_id`` is a conversation too. An empty table gives an empty result; other columns are ignored.
    """
    told = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.lit(True).alias("present"))
    if expected is not None:
        named = expected.select("conv_id").distinct()
        told = told.unionByName(named.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(False).alias("present")))
    # The window and the sort keep this partitioning, so texts are shuffled once.
    again = Window.partitionBy("conv_id", "present", "role", "text").orderBy("turn")
    marked = told.repartition("conv_id").withColumn("seen", F.row_number().over(again) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
    return ordered.select("conv_id", "turn", "role", "text", "seen", "present").mapInArrow(_repaired, PART)


def audit_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a digest of the repaired turns."""
    return repair_conversations(turns, expected).where("audit is not null").drop("part", "turns")
