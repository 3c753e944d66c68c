"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or it is an optional system turn and then pairs of a user's and an assistant's turn. A
repair edits the turns in order. Each turn is kept (K), given the role that its place asks for (R), or deleted (D), and
empty turns are inserted (I) anywhere. The letters of a repair are its audit. Of the cheapest repairs, the one whose audit
comes first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import table_of
from eventide.workers import ship_by_value

ship_by_value(__name__)

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns that are derived together.
SEGMENT = 256
#: What may follow the last turn's role initial; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Initials that a conversation may end with.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_SPACE = " \t\n\v\f\r"

_REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

Turn = tuple[str, str]


def faults(turns: list[Turn]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` (of an earlier turn), ``truncated`` (its text ends without
    a full stop, exclamation or question mark), or an empty string."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def derive(turns: list[Turn], found: list[str], entry: str) -> Iterator[tuple[int, str, str]]:
    """The lightest repairs of ``turns`` after a turn with initial ``entry``: (cost, audit, last initial), lightest first.

    An item (i, initial) says that i turns are repaired and the last one has this initial. Its weight is (cost, audit).
    Every edit deduces a heavier item from a lighter one, so an item is final when the agenda first yields it.
    """
    agenda, final = [(0, "", 0, entry)], set()
    while agenda:
        cost, audit, i, last = heappop(agenda)
        if (i, last) in final:
            continue
        final.add((i, last))
        asked = NEXT[last][-1]
        heappush(agenda, (cost + INSERT, audit + "I", i, asked))
        if i == len(turns):
            yield cost, audit, last
            continue
        heappush(agenda, (cost + DELETE, audit + "D", i + 1, last))
        if found[i] not in ("blank", "duplicate"):
            left = cost + (TRUNCATED if found[i] else 0)
            initial = turns[i][0][:1]
            if initial and initial in NEXT[last]:
                heappush(agenda, (left, audit + "K", i + 1, initial))
            heappush(agenda, (left + RELABEL, audit + "R", i + 1, asked))


def lightest_repair(turns: list[Turn], found: list[str]) -> tuple[int, str]:
    """Cost and audit of the repair.

    A long conversation is derived in segments: the lightest item up to a segment and the lightest repair of the
    segment together deduce an item up to its end. So the work grows with the conversation's length, not its square.
    """
    items = {"": (0, "")}
    for at in range(0, max(1, len(turns)), SEGMENT):
        own, last_one = slice(at, at + SEGMENT), at + SEGMENT >= len(turns)
        reached: dict[str, tuple[int, str]] = {}
        for entry, (before, audit) in items.items():
            for cost, letters, last in derive(turns[own], found[own], entry):
                if last_one and last not in ENDS:
                    continue
                item = (before + cost, audit + letters)
                reached[last] = min(item, reached.get(last, item))
                if last_one:
                    break
        items = reached
    return min(items.values())


def apply_audit(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns that an audit's edits lead to."""
    repaired, rest, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT[last][-1]]
        repaired.append((role, text))
        last = role[:1]
    return repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns come one after the other."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    out: dict[str, list] = {f.name: [] for f in _REPAIRED}
    size = 0
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        turns = [(role, text) for _, role, text in own]
        found = faults(turns)
        cost, audit = lightest_repair(turns, found)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        repaired = [{"role": role, "text": text} for role, text in apply_audit(turns, audit)]
        for name, value in zip(out, (conv_id, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                                     repaired), strict=True):
            out[name].append(value)
        size += len(turns)
        if size >= 5000:
            yield table_of(_REPAIRED, **out)
            out, size = {f.name: [] for f in _REPAIRED}, 0
    yield table_of(_REPAIRED, **out)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text); other columns are ignored.

    A conversation's rows are taken by ``turn``, null first, then by role and text. Null roles and texts count as one
    space; rows without an id form one conversation. One task holds a conversation at a time, since its repair is one row.

    Returns for each conversation the number of ``gaps`` in its turns, of ``blank``, ``duplicate`` and ``truncated``
    turns and of ``illegal`` changes of role, the repair's ``cost`` and ``audit``, and the repaired ``turns``.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    schema = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "turns array<struct<role:string,text:string>>")
    repaired = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                .select("conv_id", "role", "text").mapInArrow(_repair, schema))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy(F.col("conv_id").alias("_id")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    return (repaired.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id")))
            .select("conv_id", "gaps", *[c for c in repaired.columns if c != "conv_id"]))
