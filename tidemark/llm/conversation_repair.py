"""Repair damaged conversations with the fewest and lightest edits, whatever their length.

A conversation is whole if its roles read: perhaps a system turn, then user and assistant in turn, the
assistant last. A dynamic program finds the cheapest way there: for each role that may stand last it keeps
the best edits so far. These few survivors are paths through one tree of edits with reference counts. What
all survivors share can't change any more, so it is sent out at once and forgotten. Only the edits that
they disagree on stay in memory, and equally dear ones are compared over their whole length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import slices
from tidemark.session import prepare

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: No survivor that costs more than this beyond another can still win: where one goes on, another can follow
#: after two inserted turns at most, or after one and without a system turn that only the first may keep.
LEAD = 7
BLANKS = " \t\n\x0b\f\r"
#: Which role must follow the start, a system, a user and an assistant turn.
FOLLOWING = {"": "user", "s": "user", "u": "assistant", "a": "user"}
WHOLE = ("", "a")
_LEGAL = {"su", "ua", "au"}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None  # "blank", "duplicate", "truncated" or None


class _Edit:
    """An edit in the tree: ``uses`` counts the edits after it and the survivors that end with it."""

    __slots__ = ("before", "kind", "row", "role", "uses")

    def __init__(self, before: _Edit | None, kind: str, row: Turn | None, role: str):
        self.before, self.kind, self.row, self.role, self.uses = before, kind, row, role, 0
        if before:
            before.uses += 1


class _Way(NamedTuple):
    """Edits that lead from one last role to another: perhaps inserted turns, then an edit of a row."""

    cost: int
    kinds: str
    roles: tuple[str, ...]
    state: str


def _insertions(state: str) -> list[_Way]:
    """No, one or two inserted turns; two lead from any role to any other."""
    ways = [_Way(0, "", (), state)]
    for _ in range(2):
        last = ways[-1]
        role = FOLLOWING[last.state]
        ways.append(_Way(last.cost + COSTS[INSERT], last.kinds + INSERT, (*last.roles, role), role[0]))
    return ways


@cache
def _ways(state: str, initial: str, fault: str | None) -> list[_Way]:
    """All ways to deal with a row whose role has this initial, from ``state``."""
    out = []
    for cost, kinds, roles, last in _insertions(state):
        out.append(_Way(cost + COSTS[DELETE], kinds + DELETE, (*roles, ""), last))
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED_COST if fault == "truncated" else 0
        role = FOLLOWING[last]
        out.append(_Way(cost + COSTS[REROLE], kinds + REROLE, (*roles, role), role[0]))
        if initial == role[0] or initial == "s" and not last:
            out.append(_Way(cost + COSTS[KEEP], kinds + KEEP, (*roles, ""), initial))
    return out


class Repair:
    """The cheapest edits of one conversation; ``send`` gets each edit's kind, row and new role, in order.

    Of equally cheap ones the first in ASCII order wins. Survivors are kept in that order: none begins another, since all
    end with an edit of the same row, so their order decides between whatever follows them.
    """

    def __init__(self, send: Callable[[str, Turn | None, str], None]):
        self._send, self._root = send, _Edit(None, "", None, "")
        self._root.uses = 1
        self._best: list[tuple[int, str, _Edit]] = [(0, "", self._root)]
        self.cost = 0

    def _advance(self, ways_from: Callable[[str], list[_Way]], row: Turn | None) -> None:
        """Go on with the best way to each last role."""
        found: dict[str, tuple[int, int, str, _Way]] = {}
        for rank, (cost, state, _) in enumerate(self._best):
            for way in ways_from(state):
                offer = (cost + way.cost, rank, way.kinds, way)
                if way.state not in found or offer[:3] < found[way.state][:3]:
                    found[way.state] = offer
        after, most = [], min(offer[0] for offer in found.values()) + LEAD
        for cost, rank, _, way in sorted(found.values(), key=lambda offer: offer[1:3]):
            if cost > most:
                continue
            edit = self._best[rank][2]
            for kind, role in zip(way.kinds, way.roles):
                own = None if kind == INSERT else row
                edit = _Edit(edit, kind, own, row.role if kind == KEEP else role)
            edit.uses += 1
            after.append((cost, way.state, edit))
        self._replace(after)

    def _replace(self, after: list[tuple[int, str, _Edit]]) -> None:
        """Forget edits that no survivor has, and send out those that all have."""
        before, self._best = self._best, after
        for _, _, edit in before:
            edit.uses -= 1
            while not edit.uses and edit.before:
                edit = edit.before
                edit.uses -= 1
        ends = {id(edit) for _, _, edit in after}
        if self._root.uses > 1 or id(self._root) in ends:
            return
        path, edit = [], after[0][2]
        while edit is not self._root:
            path.append(edit)
            edit = edit.before
        while self._root.uses == 1 and id(self._root) not in ends:
            self._root = path.pop()
            self._root.before = None
            self._send(self._root.kind, self._root.row, self._root.role)

    def add(self, row: Turn) -> None:
        self._advance(lambda state: _ways(state, row.role[:1], row.fault), row)

    def finish(self) -> None:
        self._advance(_insertions, None)
        self.cost, _, last = min((e for e in self._best if e[1] in WHOLE), key=lambda e: e[0])
        last.uses += 1
        self._replace([(self.cost, "", last)])


def _in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows together and by turn, with ``fault``, and ``again`` where an equal row stands in the same turn.

    Where a turn's text stood earlier is found by an aggregate over digests, so no task holds a conversation's texts.
    """
    prepare(rows.sparkSession)
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    key = F.unhex(F.md5(F.to_json(F.struct(F.col("conv_id").isNull(), name, "role", "text")).cast("binary")))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    rows = rows.withColumn("key", key)
    first = rows.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(place > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    found = rows.join(first, "key", "left").select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), F.col("first").isNotNull().alias("again")
    )
    return found.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, object, Turn]]:
    """Whether a conversation begins, its id and a row of it."""
    before = None
    for part in slices(batches):
        for conv_id, turn, role, text, fault, again in zip(*(c.to_pylist() for c in part.columns)):
            now = (conv_id, turn, role, text)
            if again and now == before and fault != "blank":
                fault = "duplicate"
            yield before is None or before[0] != conv_id, conv_id, Turn(turn, role, text, fault)
            before = now


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= most or size >= most_bytes:
            yield batch()
            held, size = [], 0
    yield batch()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """All edits: ``conv_id``, ``place`` (from 0), ``edit``, ``turn`` and ``fault`` of the row, new ``role`` and ``text``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Edits are K (keep), R (give the
    other role), D (delete; role and text are null) and I (insert a turn with empty text); leave D out to get the repaired
    conversations. Blank rows and later copies of a turn are always deleted. Null roles and texts count as one space, so such texts
    are blank. Rows without ``conv_id`` are one conversation. Rows without ``turn`` come first, and rows of one turn in the order of role
    and text. An empty table gives no rows. A long conversation passes through one task, which holds only edits still open.
    """
    ordered = _in_order(rows)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    fields = [("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *fields])

        def edits() -> Iterator[tuple]:
            sent, current, place, owner = [], None, 0, None
            for begins, conv_id, row in _turns(_chained(first, batches)):
                if begins:
                    if current:
                        current.finish()
                        yield from _numbered(owner, place, sent)
                    sent.clear()
                    current, place, owner = Repair(lambda *edit: sent.append(edit)), 0, conv_id
                current.add(row)
                yield from _numbered(owner, place, sent)
                place += len(sent)
                sent.clear()
            if current:
                current.finish()
                yield from _numbered(owner, place, sent)

        yield from _record_batches(edits(), schema)

    return ordered.mapInArrow(
        repair, f"conv_id {kind}, place BIGINT, edit STRING, turn BIGINT, fault STRING, role STRING, text STRING"
    )


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _numbered(conv_id: object, place: int, edits: list[tuple]) -> Iterator[tuple]:
    for i, (kind, row, role) in enumerate(edits, place):
        text = None if kind == DELETE else row.text if row else ""
        yield conv_id, i, kind, row and row.turn, row and row.fault, role or None, text


class _Figures:
    """What ``describe_repairs`` tells of one conversation, gathered edit by edit."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.turns, self.low, self.high = 0, 0, None, None
        self.kinds, self.digest, self.any, self.role = [], sha256(), False, None
        self.repair = Repair(self._edited)

    def _edited(self, kind: str, row: Turn | None, role: str) -> None:
        self.kinds.append(kind)
        if kind != DELETE:
            self.digest.update(f"{chr(10) if self.any else ''}{role}:{row.text if row else ''}".encode())
            self.any = True

    def add(self, row: Turn) -> None:
        if row.fault:
            self.faults[row.fault] += 1
        if self.role is not None and self.role[:1] + row.role[:1] not in _LEGAL:
            self.illegal += 1
        self.role = row.role
        if row.turn is not None and row.turn != self.high:  # rows come by turn
            self.low, self.high, self.turns = row.turn if self.low is None else self.low, row.turn, self.turns + 1
        self.repair.add(row)

    def values(self) -> tuple:
        self.repair.finish()
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.repair.cost, "".join(self.kinds), self.digest.hexdigest()


def describe_repairs(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, and the cost, kinds and result of the edits that mend it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other, and ``blank``,
    ``duplicate`` and ``truncated`` rows by their first fault. ``audit`` lists the edits' letters, and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines. Odd rows are treated as in ``repair_conversations``. Each ``conv_id`` in ``ids`` gets
    a row even if ``rows`` has none of it: zeros, no edits and the digest of nothing.
    """
    ordered = _in_order(rows)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        fields = [(n, pa.int64()) for n in numbers] + [("audit", pa.string()), ("repaired_sha256", pa.string())]

        def figures() -> Iterator[tuple]:
            current, owner = None, None
            for begins, conv_id, row in _turns(_chained(first, batches)):
                if begins:
                    if current:
                        yield owner, *current.values()
                    current, owner = _Figures(), conv_id
                current.add(row)
            if current:
                yield owner, *current.values()

        yield from _record_batches(figures(), pa.schema([("conv_id", first.schema.field("conv_id").type), *fields]))

    found = ordered.mapInArrow(
        describe, f"conv_id {kind}, {', '.join(f'{n} BIGINT' for n in numbers)}, audit STRING, repaired_sha256 STRING"
    )
    if ids is None:
        return found
    nothing = {n: 0 for n in numbers} | {"audit": "", "repaired_sha256": sha256().hexdigest()}
    every = ids.select("conv_id").distinct().withColumnRenamed("conv_id", "id")
    joined = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    return joined.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items()))
