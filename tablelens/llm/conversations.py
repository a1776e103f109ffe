"""Repair conversations into turns that alternate between user and assistant.

A repaired conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. Each turn is kept (0), given another role (3) or deleted (4), and empty
turns may be inserted anywhere (3). Blank and repeated turns must go; a turn that breaks off
costs 3 unless it is deleted. Among the cheapest repairs, the one whose edits (``K``, ``R``,
``D``, ``I``) spell the smallest string wins.

The search is depth first with a stack of its own. A node is dropped if its cost and the
least cost of the turns to come exceed the best complete repair, or if another node reached
the same place and role more cheaply.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns searched at once, since depth-first search grows faster than their number. Longer
#: conversations go on from the best way into each role.
SEGMENT = 16
RELABEL = INSERT = BROKEN = 3
DELETE = 4
_GAPS = " \t\n\v\f\r"

#: The role that may follow, by the role (initial) before it; "" is the start.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}


def fault_of(text: str, repeated: bool) -> str:
    """``blank``, ``duplicate``, ``truncated`` (no closing mark at its end) or nothing."""
    words = text.rstrip(_GAPS)
    if not words:
        return "blank"
    if repeated:
        return "duplicate"
    return "" if words[-1] in ".!?" else "truncated"


def search(turns: Sequence[tuple[str, str]], ways: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Extend ``ways`` over ``turns``, pairs of a role's initial and a fault.

    ``ways`` has the best (cost, edits) that end in each role. Returns the same after
    ``turns``; for the ``last`` ones only the best complete repair, under ``end``.
    """
    least = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        fault = turns[i][1]
        least[i] = least[i + 1] + (DELETE if fault in ("blank", "duplicate") else BROKEN if fault else 0)
    best: tuple[int, str] | None = None
    reached: list[dict[str, tuple[int, str]]] = [{} for _ in range(len(turns) + 1)]
    stack = [(0, role, cost, edits) for role, (cost, edits) in ways.items()]
    while stack:
        i, role, cost, edits = stack.pop()
        if best and cost + least[i] > best[0]:
            continue
        known = reached[i].get(role)
        if known and known <= (cost, edits):
            continue
        reached[i][role] = (cost, edits)
        wanted = _NEXT[role]
        if i == len(turns):
            if last and role in ("", "a"):
                best = min(best or (cost, edits), (cost, edits))
            elif last:
                stack.append((i, wanted, cost + INSERT, edits + "I"))
            continue
        initial, fault = turns[i]
        stack.append((i, wanted, cost + INSERT, edits + "I"))
        stack.append((i + 1, role, cost + DELETE, edits + "D"))
        if fault in ("blank", "duplicate"):
            continue
        more = BROKEN if fault else 0
        stack.append((i + 1, wanted, cost + RELABEL + more, edits + "R"))
        if initial == wanted or (initial == "s" and not role):
            stack.append((i + 1, initial, cost + more, edits + "K"))
    return {"end": best} if last else reached[-1]


@functools.lru_cache(1 << 16)
def _search_once(turns: tuple, ways: tuple, last: bool) -> dict[str, tuple[int, str]]:
    """``search``, remembered: most conversations are built like many others."""
    return search(turns, dict(ways), last)


class _Conversation:
    """One conversation while its turns stream by in order.

    Only turns whose edit is still open are held: what the best ways into all roles have in
    common is settled after each segment.
    """

    def __init__(self, key: int | None):
        self.key = key
        self.ways = {"": (0, "")}
        self.segment: list[tuple[str, str]] = []
        self.open: deque[tuple[str, str]] = deque()
        self.role = ""
        self.audit: list[str] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.before = self.low = self.high = None

    def add(self, turn: int | None, role: str, text: str, later: bool) -> Iterator[tuple[str, str, str]]:
        if len(self.segment) == SEGMENT:
            yield from self._search(last=False)
        fault = fault_of(text, later or self.before == (turn, role, text))
        if fault:
            self.faults[fault] += 1
        if self.before and self.before[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None:
            self.turns += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        self.before = (turn, role, text)
        self.segment.append((role[:1], fault))
        self.open.append((role, text))

    def finish(self) -> Iterator[tuple[str, str, str]]:
        yield from self._search(last=True)

    def _search(self, last: bool) -> Iterator[tuple[str, str, str]]:
        self.ways = _search_once(tuple(self.segment), tuple(self.ways.items()), last)
        self.segment = []
        settled = os.path.commonprefix([edits for _, edits in self.ways.values()])
        self.ways = {role: (cost, edits[len(settled) :]) for role, (cost, edits) in self.ways.items()}
        self.audit.append(settled)
        for edit in settled:
            role, text = ("", "") if edit == "I" else self.open.popleft()
            if edit == "D":
                continue
            if edit != "K":
                role = _ROLES[_NEXT[self.role]]
            self.role = role[:1]
            yield edit, role, text

    def report(self, digest: str) -> dict:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        cost = self.ways["end"][0]
        return {
            "id": self.key, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost,
            "audit": "".join(self.audit), "repaired_sha256": digest,
        }


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple[str, str, str] | None]]:
    """Each conversation with each of its repaired turns, and with None when it is over."""
    now = None
    for batch in batches:
        for key, turn, role, text, later in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.key != key:
                if now:
                    yield from ((now, repaired) for repaired in now.finish())
                    yield now, None
                now = _Conversation(key)
            yield from ((now, repaired) for repaired in now.add(turn, role, text, later))
    if now:
        yield from ((now, repaired) for repaired in now.finish())
        yield now, None


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_TURNS = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_REPORT = pa.schema(
    [("id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    place = 0
    for conversation, repaired in _conversations(batches):
        if repaired is None:
            place = 0
            continue
        edit, role, text = repaired
        yield {"id": conversation.key, "place": place, "edit": edit, "role": role, "text": text}
        place += 1


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    digest, gap = hashlib.sha256(), ""
    for conversation, repaired in _conversations(batches):
        if repaired is None:
            yield conversation.report(digest.hexdigest())
            digest, gap = hashlib.sha256(), ""
            continue
        digest.update(f"{gap}{repaired[1]}:{repaired[2]}".encode())
        gap = "\n"


def _write(batches: Iterator[pa.RecordBatch], rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return _batches(rows(batches), schema)


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's turns in order, with whether an equal turn came earlier (``later``).

    Where an equal turn came first is found on digests. Only repeated ones are joined to the
    texts, which are shuffled once.
    """
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    place = F.struct(F.col("turn").isNotNull().alias("given"), "turn")
    repeated = (
        rows.groupBy(F.col("id").alias("of"), F.col("role").alias("by"), F.md5("text").alias("digest"))
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.md5("text") == F.col("digest"))
    return (
        rows.join(repeated, same, "left")
        .select("id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("later"))
        .repartition("id")
        .sortWithinPartitions("id", "turn", "role", "text")
    )


def repaired_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns of the repaired conversations: ``id``, ``place`` (from 0), ``edit`` (``K``, ``R``
    or ``I``), ``role``, ``text``.

    A null role or text counts as one space. Turns without a number come first; turns that
    share one are ordered by role and text. Rows without an id form one conversation.
    Other columns are ignored. Conversations of which nothing is left give no row. A
    conversation passes through one task, a few turns at a time.
    """
    ordered = _in_order(turns, id_col, turn_col, role_col, text_col)
    return ordered.mapInArrow(functools.partial(_write, rows=_turn_rows, schema=_TURNS), "id long, place long, edit string, role string, text string")


def conversation_repairs(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: what was wrong, and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault; ``illegal`` counts neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` describe the repair, ``repaired_sha256`` its ``role:text`` lines.
    Odd rows are treated as by ``repaired_turns``.
    """
    ordered = _in_order(turns, id_col, turn_col, role_col, text_col)
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return ordered.mapInArrow(functools.partial(_write, rows=_report_rows, schema=_REPORT), f"id long, {counts}, audit string, repaired_sha256 string")
