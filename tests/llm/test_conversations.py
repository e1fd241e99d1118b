"""Conversation repair against exhaustive search over edits, on turns made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from herdsense.llm.conversations import audit_conversations, cheapest_edits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, key string, fault string, told boolean"
ORDER = re.compile(r"(s?(ua)+)?")


def best_edits(codes):
    """Least (cost, edits) over all edits, by recursion over turns and the initials written so far."""

    @lru_cache(maxsize=None)
    def rest(i, state):
        found = []
        due = "a" if state == "u" else "u"
        if i == len(codes):
            if state in ("", "a"):
                found.append((0, ""))
            else:
                cost, edits = rest(i, due)
                found.append((5 + cost, "I" + edits))
            return min(found)
        condition, place = divmod(codes[i], 4)
        steps = [(2, "D", i + 1, state)]
        if condition < 2:
            steps.append((1 + 5 * condition, "R", i + 1, due))
            initial = "sua?"[place]
            if initial == due or (initial == "s" and state == ""):
                steps.append((5 * condition, "K", i + 1, initial))
        # one insertion before a turn is enough to try: two in a row change nothing but the cost
        after = "a" if due == "u" else "u"
        steps.append((7, "ID", i + 1, due))
        if condition < 2:
            steps.append((6 + 5 * condition, "IR", i + 1, after))
            if "sua?"[place] == after:
                steps.append((5 + 5 * condition, "IK", i + 1, after))
        for cost, edit, at, to in steps:
            more, edits = rest(at, to)
            found.append((cost + more, edit + edits))
        return min(found)

    return rest(0, "")


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 9, 30, 64, 65, 130, 200])
def test_edits_are_cheapest_and_first(length):
    rng = random.Random(length)
    for _ in range(60 if length < 60 else 6):
        codes = bytes(4 * rng.choice((0, 0, 0, 1, 2)) + rng.choice((0, 1, 1, 2, 2, 2, 3)) for _ in range(length))
        assert cheapest_edits(codes) == best_edits(codes)


def test_long_conversation_is_solved_in_linear_time():
    cost, edits = cheapest_edits(bytes([1, 2] * 20_000 + [1] + [1, 2] * 20_000))
    assert (cost, edits.count("K"), edits.count("D")) == (2, 80_000, 1)


def audit(rows):
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, count, codes = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
    for _, role, text in rows:
        words = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        codes.append(4 * {None: 0, "truncated": 1}.get(fault, 2) + ("sua".find(role[0]) % 4 if role else 3))
    cost, edits = best_edits(bytes(codes))
    turns, lines, initials, left = [t for t, _, _ in rows if t is not None], [], "", iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if initials.endswith("u") else "user"
        initials += role[0]
        lines.append(f"{role}:{text}")
    assert ORDER.fullmatch(initials)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *count.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(rng.randint(1, 12) if conversation != 7 else 300):
            role = rng.choice(["user", "assistant"]) if turn else rng.choice(["system", "user", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "And then", " \n", "", None, f"Turn {turn} é?", f"Turn {turn}.\n\n", "x" * rng.choice([3, 40_000]) + "."])
            for _ in range(rng.choice([1, 1, 1, 2])):
                rows.append((conversation, None if rng.random() < 0.05 else turn + rng.choice([0, 0, 0, 2]), role, text))
    return rows


def test_audits_equal_exhaustive_search(spark, conversations):
    table = spark.createDataFrame([(*r, "k", "f", True) for r in conversations], SCHEMA).repartition(5)
    expected = {c: audit([r[1:] for r in conversations if r[0] == c]) for c in {r[0] for r in conversations}}
    got = {r[0]: tuple(r[1:]) for r in audit_conversations(table).collect()}
    assert got == {c: e[0] for c, e in expected.items()}
    lines = {}
    for r in sorted(repaired_turns(table).collect(), key=lambda r: r.step):
        lines.setdefault(r.conv_id, []).extend([f"{r.role}:{r.text}"] if r.edit != "D" else [])
    assert lines == {c: e[1] for c, e in expected.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).collect() == repaired_turns(empty).collect() == []
