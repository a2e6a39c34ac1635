"""Periodic runs against a comparison of all words at all distances, on texts made up for these tests."""

import hashlib
import random

import numpy as np
import pytest

from claimlake.llm.runs import find_runs, periodic_runs, run_report


def _expected(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for place, equal in enumerate(same):
            if equal and start is None:
                start = place
            elif not equal and start is not None:
                if place + period - start >= max(12, 2 * period):
                    found.setdefault((start, place + period), period)
                start = None
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def _words(draw, letters):
    words, size = [], draw.randint(1, 250)
    while len(words) < size:
        words += [draw.randrange(letters) for _ in range(draw.randint(1, 20))]
        length = draw.randint(1, min(len(words), 60))
        start = draw.randint(0, len(words) - length)
        words += words[start : start + length] * draw.randint(0, 4)
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 6, 40])
def test_all_runs_are_found(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words = _words(draw, letters)
        assert periodic_runs(np.array(words)) == _expected(words)


@pytest.mark.parametrize("core", ["ababa" * 2, "ab" * 9 + "a", "aab" * 11 + "a"])
def test_runs_of_periodic_parts_are_found(core):
    words = [ord(c) for c in "x" + core * 2 + "y" + core * 5]
    assert periodic_runs(np.array(words)) == _expected(words)


def test_documents_with_odd_texts(spark):
    draw = random.Random(2)
    texts = [" \n\t".join(f"é{w}" for w in _words(draw, 4)) for _ in range(30)]
    texts += [None, "", " \n", "one", "A a " * 9, "word " * 5000, "  a b " * 20]
    rows = [(i, t, [7]) for i, t in enumerate(texts)] + [(None, "x " * 12, None), (0, "copy", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs array<int>")
    got = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in find_runs(docs).collect()}
    want, digests = {}, set()
    for i, text, _ in rows:
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        runs = _expected(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i, collapsed] = runs
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        figures = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests.add((i, len(runs), *figures, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, collapsed))))
    assert got == want
    assert {tuple(r) for r in run_report(find_runs(docs)).collect()} == digests
    assert find_runs(docs.limit(0)).count() == 0
