"""Repair of the structure of conversations: the cheapest edits that make their turns alternate.

A conversation is in order when it is empty, or an optional system turn is
followed by one or more pairs of a user and an assistant turn.  A turn may be
kept (cost 0), given the role user or assistant (``REROLE``), or deleted
(``DELETE``); blank and repeated turns must be deleted.  Empty user or
assistant turns may be inserted (``INSERT``).  A truncated turn that stays
costs ``TRUNCATED`` more.

Turns are dealt out by conversation and sorted, and stream through Python in
Arrow batches.  Per conversation only the cheapest way into each of four states
is carried on: its cost, its rank among equals, and a running hash of the
repaired turns.  The edits are found by walking back over one byte per turn and
state; for giant conversations these bytes are set down as rows of a table in
blocks, which a second pass walks through from the last to the first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tidewater.llm.frames import saved, slices

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# Conversations with more turns than this set down their ways in blocks of so many turns.
BLOCK_TURNS = 1 << 20

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_EDITS = ["D", "K", "R", "ID", "IK", "IR", "IID", "IIK", "IIR"]
_ENDS = ["", "I", "II"]

_SOLID = re.compile(r"[^\x20\x09-\x0D]")
_SPACES = " \t\n\v\f\r"


@lru_cache(maxsize=4096)
def _step(ways: tuple[tuple[int, int] | None, ...], initial: str, gone: bool, truncated: bool) -> tuple[tuple, bytes, tuple, int]:
    """Lead the cheapest ways past a turn.

    ``ways`` holds the cost and rank of the way into each state.  Returns the
    new ways, a byte per state (the state before and the edits since), the
    edits to carry out for each state, and the cost taken off all ways, which
    keeps the number of different steps small.
    """
    best: dict[int, tuple] = {}
    for state, way in enumerate(ways):
        if way is None:
            continue
        cost, rank, at = way[0], way[1], state
        for inserted in range(3):
            options = [("D", at, DELETE)]
            if not gone:
                options.append(("R", _NEXT[at][1], REROLE + TRUNCATED * truncated))
                if (at, initial) in _KEEP:
                    options.append(("K", _KEEP[at, initial], TRUNCATED * truncated))
            for edit, to, price in options:
                # Ways to different states part before they end, so rank and new edits order them as whole strings.
                found = (cost + inserted * INSERT + price, rank, "I" * inserted + edit, state)
                best[to] = min(best.get(to, found), found)
            at = _NEXT[at][1]
    order = sorted(best, key=lambda to: best[to][1:3])
    least = min(found[0] for found in best.values())
    new = tuple((best[to][0] - least, order.index(to)) if to in best else None for to in range(4))
    marks = bytes(best[to][3] * 16 + _EDITS.index(best[to][2]) if to in best else 255 for to in range(4))
    return new, marks, tuple((best[to][3], best[to][2]) if to in best else None for to in range(4)), least


def _walk_back(marks: bytes, state: int) -> tuple[str, int]:
    """The edits of a block of turns that lead to ``state``, and the state before them."""
    edits = []
    for at in range(len(marks) - 4, -1, -4):
        mark = marks[at + state]
        edits.append(_EDITS[mark % 16])
        state = mark // 16
    return "".join(reversed(edits)), state


@dataclass
class _Repair:
    """One conversation as its turns pass by."""

    ways: tuple = ((0, 0), None, None, None)
    cost: int = 0
    hashes: list = field(default_factory=lambda: [hashlib.sha256(), None, None, None])
    empty: list = field(default_factory=lambda: [True] * 4)
    marks: bytearray = field(default_factory=bytearray)
    blocks: int = 0
    counts: dict = field(default_factory=lambda: dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal"), 0))
    last: str | None = None

    def _write(self, state: int, edits: str, role: str, text: str) -> tuple:
        """The hash of the turns so far with those that ``edits`` add from ``state`` on."""
        digest, empty = self.hashes[state].copy(), self.empty[state]
        for edit in edits:
            if edit != "D":
                shown = f"{_NEXT[state][0]}:" if edit == "I" else f"{role if edit == 'K' else _NEXT[state][0]}:{text}"
                digest.update((shown if empty else "\n" + shown).encode())
                empty = False
                state = _KEEP[state, role[:1]] if edit == "K" else _NEXT[state][1]
        return digest, empty

    def add(self, role: str, text: str, seen: bool) -> None:
        blank = not _SOLID.search(text)
        fault = "blank" if blank else "duplicate" if seen else "truncated" if text.rstrip(_SPACES)[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        self.counts["illegal"] += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.counts["turns"] += 1
        self.last = initial
        self.ways, marks, edits, taken = _step(self.ways, initial, fault in ("blank", "duplicate"), fault == "truncated")
        written = [self._write(edit[0], edit[1], role, text) if edit else (None, True) for edit in edits]
        self.hashes, self.empty = [digest for digest, _ in written], [empty for _, empty in written]
        self.marks += marks
        self.cost += taken

    def finish(self) -> tuple:
        """The cost, the last edits, the state before them, and the hash of the repaired turns."""
        ends = [(way[0] + INSERT * extra, way[1], _ENDS[extra], state) for state, way in enumerate(self.ways) if way
                for extra in ((0,) if state in (START, ASSISTANT) else (1,) if state == USER else (2,))]
        cost, _, inserted, state = min(ends)
        digest, _ = self._write(state, inserted, "", "")
        edits, before = _walk_back(bytes(self.marks), state)
        return self.cost + cost, edits + inserted, before, digest.hexdigest()


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that put it in order.

    ``<id>, turns, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.  Turns are taken by number, null first, then role and
    text; a null role or text is empty.  ``gaps`` counts the numbers missing
    between the first and the last.  Each turn counts by its first fault:
    blank, duplicate (role and text occurred earlier), or truncated (the last
    character other than a space is none of ``.!?``).  ``illegal`` counts
    neighbours whose roles do not begin with su, ua or au.  ``audit`` lists the
    edits' initials (Keep, Rerole, Delete, Insert) in order; of equally cheap
    ones the first in the alphabet.  The hash is that of the repaired turns
    as ``role:text``, joined by line feeds.  Rows without an id form one
    conversation.
    """
    kind = turns.schema[id_col].dataType
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    # Repeated turns are told by a shuffle of their own, so that no task remembers a whole conversation's texts.
    repeats = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("seen", F.row_number().over(repeats) > 1)
    arranged = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
    counted = ["turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField("id", kind), T.StructField("block", T.LongType()), T.StructField("marks", T.BinaryType()),
                           *(T.StructField(name, T.LongType()) for name in counted), T.StructField("audit", T.StringType()),
                           T.StructField("before", T.IntegerType()), T.StructField("repaired_sha256", T.StringType())])
    block_turns = BLOCK_TURNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"block": pa.int64(), "marks": pa.binary(), **dict.fromkeys(counted, pa.int64()), "audit": pa.string(), "before": pa.int32(), "repaired_sha256": pa.string()}

        def batch_of(out: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in out], of) for name, of in kinds.items()], list(kinds))

        current, repair_now, first, last, numbers = None, None, None, None, 0

        def finished() -> dict:
            cost, audit, before, digest = repair_now.finish()
            gaps = last - first + 1 - numbers if numbers else 0
            return {"id": current, "block": repair_now.blocks, "gaps": gaps, **repair_now.counts, "cost": cost, "audit": audit, "before": before, "repaired_sha256": digest}

        for batch in slices(batches, "text"):
            kinds = {"id": batch.schema.field("id").type, **kinds}
            out = []
            for key, turn, role, text, seen in zip(*(batch.column(name).to_pylist() for name in ("id", "turn", "role", "text", "seen"))):
                if repair_now is None or key != current:
                    if repair_now is not None:
                        out.append(finished())
                    current, repair_now, first, last, numbers = key, _Repair(), None, None, 0
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                if len(repair_now.marks) == 4 * block_turns:
                    yield batch_of([{"id": current, "block": repair_now.blocks, "marks": bytes(repair_now.marks)}])
                    repair_now.marks.clear()
                    repair_now.blocks += 1
                repair_now.add(role, text, seen)
            if out:
                yield batch_of(out)
        if repair_now is not None:
            yield batch_of([finished()])

    found = saved(arranged.mapInArrow(run, schema), "repairs")
    done = found.where("marks is null")
    if not done.where("block > 0").isEmpty():
        edits = _edits_of_blocks(found, kind)
        done = (done.withColumnRenamed("audit", "tail").join(edits, done["id"].eqNullSafe(edits["giant"]), "left")
                .withColumn("audit", F.concat(F.coalesce("edits", F.lit("")), "tail")))
    return done.select(F.col("id").alias(id_col), *counted, "audit", "repaired_sha256")


def _edits_of_blocks(found: DataFrame, kind: T.DataType) -> DataFrame:
    """``giant, edits``: the edits of all blocks that giant conversations set down, in order."""
    rows = (found.where("block > 0 or marks is not null").select("id", "block", "marks", "before")
            .repartition("id").sortWithinPartitions("id", F.desc("block")))
    schema = T.StructType([T.StructField("giant", kind), T.StructField("block", T.LongType()), T.StructField("edits", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = START
        for batch in batches:
            id_type = batch.schema.field("id").type
            for row in batch.to_pylist():
                if row["marks"] is None:  # a conversation's end comes first
                    state = row["before"]
                    continue
                edits, state = _walk_back(row["marks"], state)
                yield pa.RecordBatch.from_arrays([pa.array([row["id"]], id_type), pa.array([row["block"]], pa.int64()), pa.array([edits])], schema.names)

    return rows.mapInArrow(run, schema).groupBy("giant").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "edits")))["edits"], "").alias("edits"))
