"""Conversation repair against a search over all edits.  The turns are made up for these tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from claimlake.llm import conversations as repair

WHITE = "[^\x20\x09-\x0D]"
SCHEMA = "conv_id bigint, turn int, role string, text string, n_words string"


def _expected(rows):
    """Gaps, faults, illegal pairs, cost, edits and digest of one conversation, from its definition."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        solid = re.findall(WHITE, text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[2][:1] for r in rows]
    turns = [r[1] for r in rows if r[0]]

    @lru_cache(None)
    def best(at, last, inserted=0):
        """(cost, edits, repaired turns) from row ``at`` on, after a turn with the initial ``last``."""
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        due = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[due]
        if inserted < 3:
            cost, edits, kept = best(at, due, inserted + 1)
            found.append((cost + 5, "I" + edits, (name + ":", *kept)))
        if at < len(rows):
            cost, edits, kept = best(at + 1, last)
            found.append((cost + 2, "D" + edits, kept))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                cost, edits, kept = best(at + 1, due)
                found.append((cost + 1 + more, "R" + edits, (f"{name}:{rows[at][3]}", *kept)))
                if initials[at] == due or initials[at] == "s" and last == "":
                    cost, edits, kept = best(at + 1, initials[at])
                    found.append((cost + more, "K" + edits, (f"{rows[at][2]}:{rows[at][3]}", *kept)))
        return min(found, default=(10**6, "", ()))

    for at in range(len(rows), 0, -50):  # keeps the recursion shallow
        best(at, ""), best(at, "s"), best(at, "u"), best(at, "a")
    cost, edits, kept = best(0, "")
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True)),
        cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest(),
    )


def _conversations():
    draw = random.Random(4)
    found = {}
    for number in range(160):
        size = 300 if number == 7 else draw.randint(1, 12)
        turns = [None if draw.random() < 0.05 else draw.randint(0, size) for _ in range(size)]
        found[number] = [
            (t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             draw.choice([None, "", " \n", "Yes.", "No", "Why? ", "Wait. ", *(f"Line {k}{e}" for k in range(9) for e in "..,")]))
            for t in turns
        ]
        found[number] += found[number][: draw.choice([0, 0, 3])]
    return found


@pytest.mark.parametrize("chars", [40, 1 << 22])
def test_repair_equals_a_search_over_all_edits(spark, chars):
    given = _conversations()
    rows = [(i, *turn, "own") for i, turns in given.items() for turn in turns]
    ids = spark.createDataFrame([(5,), (1000,)], "conv_id bigint")
    pieces = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, most_chars=chars)
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(pieces).collect()}
    assert got.pop(1000) == _expected([]) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: _expected(turns) for i, turns in given.items()}


def test_one_conversation_over_many_tasks(spark):
    draw = random.Random(6)
    rows = [(t, draw.choice(["user", "assistant"]), draw.choice(["", "So", f"Line {t}."])) for t in range(400)]
    pieces = repair.repair_conversations(spark.createDataFrame([(None, *r, "") for r in rows], SCHEMA))
    assert pieces.select("part").distinct().count() > 4
    assert [tuple(r) for r in repair.repair_report(pieces).collect()] == [(None, *_expected(rows))]


def test_no_rows(spark):
    assert repair.repair_report(repair.repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_long_run_is_passed_in_few_steps():
    letters, state = repair.cheapest_edits((("u", 1), (repair.GONE, 10**6), ("a", 1)), repair.NOTHING, repair.END)
    assert (letters, state) == ("K" + "D" * 10**6 + "K", repair.ASSISTANT)
