"""Repair of damaged conversations by the cheapest edits.

A conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant.  Turns that break this order are kept,
given another role or deleted, and missing turns are inserted.  The cheapest
edits are a shortest path over a lattice of turns and grammar states.  The
auction algorithm finds it: a path grows from its origin along arcs that match
the node prices, and shrinks while it raises the price of its last node.  Once it
arrives, every cheapest path consists of tight arcs, whose cost is the
difference of two prices, so the alphabetically first one can be read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdsense.llm.tables import map_batches

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: Turns that one auction covers; longer conversations are solved in sections, last one first.
SECTION = 64
#: Rows handed back to Spark at once, in bytes.
BATCH_BYTES = 4 << 20

#: Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
#: ``FOLLOWS`` has the state that each role leads to, ``DUE`` the role of an inserted or renamed turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
DUE = ("user", "user", "assistant", "user")
ENDS = (0, 3)

#: A turn's code is 4 times its condition plus the place of its role's initial, 3 for any other.
ROLES = "sua"
CONDITIONS = {"": 0, "truncated": 1, "blank": 2, "duplicate": 2}
SOUND, CUT, WORTHLESS = 0, 1, 2

Arc = tuple[str, int, int]  # edit, cost, next node


def _arcs(codes: bytes, node: int) -> Iterator[Arc]:
    """Edits at a node (4 x turn + state) in alphabetical order; past the last turn the path may end."""
    turn, state = divmod(node, 4)
    role = DUE[state][0]
    if turn == len(codes):
        if state in ENDS:
            yield "", 0, node + 4
        yield "I", INSERT, 4 * turn + FOLLOWS[state][role]
        return
    condition, initial = divmod(codes[turn], 4)
    yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * turn + FOLLOWS[state][role]
    if condition != WORTHLESS:
        more = TRUNCATED if condition == CUT else 0
        kept = FOLLOWS[state].get(ROLES[initial : initial + 1])
        if kept:
            yield "K", more, 4 * turn + 4 + kept
        yield "R", more + REROLE, 4 * turn + 4 + FOLLOWS[state][role]


class Section:
    """Prices of the nodes of turns ``low`` to ``high``, given exact ones at ``high``."""

    def __init__(self, codes: bytes, low: int, high: int, beyond: list[int]) -> None:
        self.low, self.end = 4 * low, 4 * high
        self.arcs = [list(_arcs(codes, node)) for node in range(self.end)[self.low :]]
        bound, bounds = min(beyond), []
        for turn in reversed(range(low, high)):  # a faulty turn costs a deletion at least
            bound += DELETE if turn < len(codes) and codes[turn] // 4 != SOUND else 0
            bounds.append(bound)
        self.price = [b for b in reversed(bounds) for _ in range(4)] + beyond

    def settle(self, state: int) -> int:
        """Raises prices until the path from ``state`` gets through; returns its exact cost."""
        low, price = self.low, self.price
        path = [low + state]
        while path[-1] < self.end:
            node = path[-1]
            least, following = min((cost + price[to - low], to) for _, cost, to in self.arcs[node - low])
            if price[node - low] == least:
                path.append(following)
            else:
                price[node - low] = least
                if len(path) > 1:
                    path.pop()
        return price[state]

    def first_edits(self, state: int) -> tuple[str, int]:
        """The alphabetically first cheapest edits from a settled ``state``, and the state they lead to."""
        low, price = self.low, self.price
        path, edits, dead = [low + state], [], set()
        while path[-1] < self.end:
            node = path[-1]
            for edit, cost, to in self.arcs[node - low]:
                if price[node - low] == cost + price[to - low] and to not in dead:
                    path.append(to)
                    edits.append(edit)
                    break
            else:  # its price is only a lower bound
                dead.add(path.pop())
                edits.pop()
        return "".join(edits), path[-1] % 4


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits: (D)elete, (I)nsert, (K)eep, (R)ename the role."""
    return _cheapest_edits(codes) if len(codes) > SECTION else _remembered(codes)


def _cheapest_edits(codes: bytes) -> tuple[int, str]:
    cuts = [*range(0, len(codes), SECTION), len(codes) + 1] if codes else [0, 1]
    beyond = [[0, 0, 0, 0]]  # only ends of the grammar get there
    for low, high in reversed(list(zip(cuts[1:-1], cuts[2:], strict=True))):
        section = Section(codes, low, high, beyond[-1])
        beyond.append([section.settle(state) for state in range(4)])
    total, state, edits = None, 0, []
    for low, high in zip(cuts, cuts[1:]):
        section = Section(codes, low, high, beyond.pop())
        cost = section.settle(state)
        total = cost if total is None else total
        piece, state = section.first_edits(state)
        edits.append(piece)
    return total, "".join(edits)


_remembered = lru_cache(maxsize=1 << 16)(_cheapest_edits)


class Report(NamedTuple):
    """Faults of one conversation, and what its repair costs and does."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
Turn = tuple[str, str | None, str | None]  # edit, role, text


def _faults(turns: Iterator[tuple]) -> tuple[Report, tuple | None]:
    """Reads the outline of a conversation, up to its first turn with text."""
    codes, count = bytearray(), dict.fromkeys(CONDITIONS, 0)
    illegal, distinct, first, last, before, following = 0, 0, None, None, None, None
    for row in turns:
        _, told, turn, role, _, fault = row
        if told:
            following = row
            break
        initial = role[:1]
        count[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            distinct, last = distinct + 1, turn
            first = turn if first is None else first
        codes.append(4 * CONDITIONS[fault] + (ROLES.index(initial) if initial and initial in ROLES else 3))
    cost, audit = cheapest_edits(bytes(codes))
    gaps = 0 if first is None else last - first + 1 - distinct
    return Report(gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit), following


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[Turn]:
    """Applies edits to turns as they pass; deleted turns come without role and text."""
    state = 0
    for edit in audit:
        role = text = None
        if edit != "I":
            _, _, _, role, text, _ = next(turns)
        if edit == "D":
            yield edit, None, None
            continue
        if edit != "K":
            role = DUE[state]
        state = FOLLOWS[state][role[0]]
        yield edit, role, text or ""


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Report, Iterator[Turn]]]:
    """Each conversation with its report and its edited turns, which must be used up before the next one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conversation, turns in groupby(rows, itemgetter(0)):
        report, first = _faults(turns)
        yield conversation, report, _edited(report.audit, chain([first], turns))


def _outlined(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order, twice: first their outline without text, then with it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    rows = rows.withColumn("key", F.sha2("text", 256))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "key").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(earlier, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    views = F.explode(F.array(F.lit(False), F.lit(True)))
    return (
        rows.withColumn("fault", fault).select("*", views.alias("told"))
        .sortWithinPartitions("conv_id", "told", F.col("turn").asc_nulls_first(), "role", "key")
        .select("conv_id", "told", "turn", "role", F.when(F.col("told"), F.col("text")).alias("text"), "fault")
    )


def _mapped(conversations: DataFrame, columns: str, run: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    schema = StructType([conversations.schema["conv_id"], *StructType.fromDDL(columns)])
    rows = _outlined(conversations)
    kinds = to_arrow_schema(schema)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in chain(run(batches), [None]):
            if row is None or size > BATCH_BYTES:
                columns = zip(*held, strict=True) if held else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.types, strict=True)], schema=kinds)
                held, size = [], 0
            if row:
                held.append(row)
                size += 100 + sum(len(value) for value in row if isinstance(value, str))

    return map_batches(rows, over, schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, step, edit, role and text of each repaired turn, and of each deleted one without role and text.

    Takes conv_id, turn, role and text, and orders turns as ``audit_conversations`` does.
    """

    def run(batches):
        for conversation, _, turns in _repairs(batches):
            for step, turn in enumerate(turns):
                yield conversation, step, *turn

    return _mapped(conversations, "step long, edit string, role string, text string", run)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the repaired text's SHA-256 for each conversation (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and text.  A null
    role or text counts as empty, and a repeated row is a duplicate turn.  Rows
    without an id form one conversation.  More columns are ignored; an empty
    table gives an empty result.

    A digest reads a conversation from start to end, so each conversation is
    one task's work.  Turns stream through it from sorts that spill to disk;
    what stays in memory is a few bytes per turn, like the audit itself.
    """

    def run(batches):
        for conversation, report, turns in _repairs(batches):
            digest, joint = hashlib.sha256(), ""
            for edit, role, text in turns:
                if edit != "D":
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            yield conversation, *report, digest.hexdigest()

    return _mapped(conversations, f"{REPORT}, repaired_sha256 string", run)
