"""Repair of conversation structure by the cheapest edits.

A well-formed conversation is empty, or an optional system message followed by
user and assistant messages in turn.  Each message may be kept, given another
role or deleted, and empty messages may be inserted anywhere.  All ways to do so
form a lattice: its nodes are the messages read so far and the role written
last.  Two searches by cost, one from each end, meet in the middle; of the
cheapest edits the first in alphabetical order are taken.

A long conversation is cut into stretches, also across tasks.  Each stretch is
searched for every role that may precede and end it, and the cheapest chain
through all stretches is the answer for the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecs.llm.staging import staged
from adrecs.llm.words import slices

#: What was written last: nothing, a system, a user or an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: States that complete a conversation.
COMPLETE = (START, ASSISTANT)
#: The state after keeping a message whose role begins with a letter.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after an inserted message or a new role: the only one of user and assistant that may follow.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Messages searched at once.
STRETCH = 256

BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"

Message = tuple[str, str]  # the first letter of the role, and the fault or an empty text
Route = tuple[int, str]  # cost and edits


def _steps(message: Message, state: int) -> list[tuple[int, int, str]]:
    """The edits of a message after a state: next state, cost and initial."""
    initial, fault = message
    steps = [(state, DELETE_COST, "D")]
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        steps.append((NEXT[state], REROLE_COST + more, "R"))
        if (state, initial) in KEPT:
            steps.append((KEPT[state, initial], more, "K"))
    return steps


def cheapest_edits(messages: list[Message], start: int = START, ends: tuple[int, ...] = COMPLETE) -> Route | None:
    """The least cost, and the first in alphabetical order of the edits that have it, from one state to any of ``ends``."""
    n = len(messages)
    forward = [[(state, *step) for state in STATES for step in _steps(m, state)] for m in messages]
    best: tuple[dict, dict] = ({(0, start): (0, "")}, {(n, end): (0, "") for end in ends})
    done: tuple[set, set] = (set(), set())
    # By cost, then by distance from the search's own end: an edit without cost is followed before what it leads to is left.
    heaps = ([(0, 0, start)], [(0, 0, end) for end in ends])
    least = None

    while heaps[0] and heaps[1] and (least is None or heaps[0][0][0] + heaps[1][0][0] <= least):
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        _, far, state = heappop(heaps[side])
        at = n - far if side else far
        if (at, state) in done[side]:
            continue
        done[side].add((at, state))
        cost, edits = best[side][at, state]
        if side:
            found = [((at, before), INSERT_COST, "I") for before, after in NEXT.items() if after == state]
            if at:
                found += [((at - 1, before), c, edit) for before, after, c, edit in forward[at - 1] if after == state]
        else:
            found = [((at, NEXT[state]), INSERT_COST, "I")]
            if at < n:
                found += [((at + 1, after), c, edit) for before, after, c, edit in forward[at] if before == state]
        for node, more, edit in found:
            route = (cost + more, edit + edits if side else edits + edit)
            if node not in done[side] and (node not in best[side] or route < best[side][node]):
                best[side][node] = route
                heappush(heaps[side], (route[0], n - node[0] if side else node[0], node[1]))
        for node in [(at, state), *(node for node, _, _ in found)]:
            if node in best[0] and node in best[1]:
                total = best[0][node][0] + best[1][node][0]
                least = total if least is None else min(least, total)
    crossings = [best[0][node] + best[1][node] for node in done[0] if node in best[1]]
    return min(((a + b, first + rest) for a, first, b, rest in crossings), default=None)


def _chain(routes: list[Route | None], following: list[Route | None]) -> list[Route | None]:
    """The best routes to each state after one more stretch, given for each pair of states."""
    return [
        min(((r[0] + f[0], r[1] + f[1]) for r, f in zip(routes, following[end::4], strict=True) if r and f), default=None) for end in STATES
    ]


_NO_ROUTE = -1
_STRETCH = "conv_id long, part int, seq int, messages long, initials string, illegal long, turns long, first_turn long, last_turn long, costs array<long>, audits array<string>"


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of up to ``size`` messages of each conversation, from sorted messages."""
    part = TaskContext.get().partitionId()
    held: list[tuple] = []
    rows: list[tuple] = []
    seq, whole = 0, False

    def close(last: bool) -> None:
        """Search the held messages: from start to end if they are a whole conversation, else between all states."""
        messages = [(initial, fault) for _, _, initial, fault in held]
        if whole and last:
            routes = [cheapest_edits(messages)]
        else:
            routes = [cheapest_edits(messages, a, (b,)) for a in STATES for b in STATES]
        initials = [m[0] for m in messages]
        turns = [turn for _, turn, _, _ in held if turn is not None]
        rows.append((
            held[0][0], part, seq, len(held), "".join(x or " " for x in (initials[0], initials[-1])),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True)),
            len(set(turns)), turns[0] if turns else None, turns[-1] if turns else None,
            [r[0] if r else _NO_ROUTE for r in routes], [r[1] if r else "" for r in routes],
        ))

    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int32()), ("seq", pa.int32()), ("messages", pa.int64()), ("initials", pa.string()), ("illegal", pa.int64()),
        ("turns", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string())),
    ])
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")), strict=True):
            if held and row[0] != held[0][0]:
                close(True)
                held, seq, whole = [], 0, True
            elif len(held) == size:
                whole = False
                close(False)
                held, seq = [], seq + 1
            held.append(row)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            rows.clear()
    if held:  # the last conversation may go on in the next task
        whole = False
        close(False)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


class _Whole:
    """A conversation put together from its stretches, whose repaired messages are then hashed one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.illegal, self.turns = conv_id, 0, 0
        self.routes: list[Route | None] = [(0, ""), None, None, None]
        self.first_turn = self.last_turn = None
        self.before = ""
        self.edits = None
        self.digest, self.written = hashlib.sha256(), False

    def add(self, initials: str, illegal: int, turns: int, first_turn: int | None, last_turn: int | None, costs: list[int], audits: list[str]) -> None:
        self.illegal += illegal + (self.before != "" and self.before + initials[0] not in ("su", "ua", "au"))
        self.before = initials[1]
        if first_turn is not None:
            self.turns += turns - (first_turn == self.last_turn)
            self.first_turn = first_turn if self.first_turn is None else self.first_turn
            self.last_turn = last_turn
        found = [None if c == _NO_ROUTE else (c, a) for c, a in zip(costs, audits, strict=True)]
        self.routes = [found[0], None, None, None] if len(found) == 1 else _chain(self.routes, found)

    def _write(self, line: str) -> None:
        self.digest.update(("\n" + line if self.written else line).encode())
        self.written = True

    def _insert(self) -> None:
        while self.edits[self.at : self.at + 1] == "I":
            self.state, self.at = NEXT[self.state], self.at + 1
            self._write(ROLES[self.state] + ":")

    def message(self, role: str, text: str) -> None:
        """Apply the next edits to the next message, in order."""
        if self.edits is None:
            self.cost, self.edits = min(r for r in (self.routes[s] for s in COMPLETE) if r)
            self.at, self.state = 0, START
        self._insert()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "K":
            self.state = KEPT[self.state, role[:1]]
            self._write(f"{role}:{text}")
        elif edit == "R":
            self.state = NEXT[self.state]
            self._write(f"{ROLES[self.state]}:{text}")

    def result(self) -> dict:
        self._insert()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return {"conv_id": self.conv_id, "gaps": gaps, "illegal": self.illegal, "cost": self.cost, "audit": self.edits, "repaired_sha256": self.digest.hexdigest()}


_RESULT = "conv_id long, gaps long, illegal long, cost long, audit string, repaired_sha256 string"
_SUMMARY = ["initials", "illegal", "turns", "first_turn", "last_turn", "costs", "audits"]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its stretches followed by its messages."""
    whole = None
    schema = pa.schema([(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in _RESULT.split(", ")])
    for batch in (part for whole_batch in batches for part in slices(whole_batch, "text")):
        found = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "role", "text", *_SUMMARY)]
        for conv_id, role, text, *summary in zip(*columns, strict=True):
            if whole is None or conv_id != whole.conv_id:
                if whole:
                    found.append(whole.result())
                whole = _Whole(conv_id)
            if role is None:
                whole.add(*summary)
            else:
                whole.message(role, text)
        yield pa.RecordBatch.from_pylist(found, schema)
    if whole:
        yield pa.RecordBatch.from_pylist([whole.result()], schema)


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(" ")).alias(name)


def repair_conversations(messages: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that give it a well-formed structure.

    ``messages`` needs conv_id, turn (integers), role and text; other columns
    are ignored.  Messages are ordered by turn, those without one first, and
    within a turn by role.  A null role or text counts as one space, and rows
    without a conv_id are one conversation.  An empty table gives an empty
    result.  Columns:

    * gaps: turns missing between the first and the last;
    * blank, duplicate, truncated: messages by their first fault: without a
      character other than white space; with role and text of an earlier
      message; not ending in ``.``, ``!`` or ``?``;
    * illegal: neighbouring messages whose roles may not follow each other;
    * cost, audit: the edits' cost and initials in order: Keep (no cost), Rerole
      to user or assistant (2), Delete (3, required for blank and duplicate
      messages), Insert an empty message (2); a truncated message that is not
      deleted adds 1;
    * repaired_sha256: of the repaired messages as ``role:text``, one a line.

    Texts of one conversation pass through one task, as their hash needs them in
    order, but are not held there.
    """
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), _filled("role"), _filled("text"))
    rows = rows.withColumn("key", F.xxhash64("role", "text")).withColumn("key2", F.xxhash64("text", "role"))
    order = ["turn", "role", "key", "key2"]
    seen = "row_number() OVER (PARTITION BY conv_id, key, key2 ORDER BY turn) > 1"
    short = rows.select(
        "conv_id", *order, F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("empty"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")).alias("open"),
    )
    fault = F.when(F.col("empty"), BLANK).when(F.expr(seen), DUPLICATE).when(F.col("open"), TRUNCATED).otherwise("")
    judged = staged(short.withColumn("fault", fault).drop("empty", "open"), "conversation-messages")
    counts = judged.groupBy("conv_id").agg(
        *[F.count_if(F.col("fault") == letter).alias(name) for letter, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))]
    )
    # Of equal messages of one turn, the first is no duplicate.
    places = ["conv_id", *order, F.col("fault") == DUPLICATE]
    parts = judged.repartitionByRange(*places).sortWithinPartitions(*places)
    parts = staged(parts.select("conv_id", "turn", "initial", "fault").mapInArrow(partial(_stretches, size=stretch), _STRETCH), "conversation-stretches")
    # A conversation's stretches come first, in order, then its messages.
    stream = parts.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    stream = stream.sortWithinPartitions("conv_id", F.col("part").asc_nulls_last(), "seq", *order)
    repaired = stream.select("conv_id", "role", "text", *_SUMMARY).mapInArrow(_repair, _RESULT)
    return (
        repaired.withColumnRenamed("conv_id", "repaired_id")
        .join(counts, F.col("repaired_id").eqNullSafe(F.col("conv_id")))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    )
