"""Periodic runs against a search over all periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from taxilens.llm import queries, runs


def all_runs(words, least, repeats):
    """(start, length, period) by start and period; a run counts with its smallest period only."""
    found, size = set(), len(words)
    for period in range(1, size // repeats + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, repeats * period) and not any(a <= start and a + b >= start + length and period % p == 0 for a, b, p in found):
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


@pytest.mark.parametrize(("least", "repeats"), [(3, 3), (9, 3), (4, 4)])
def test_random_words(least, repeats):
    own = random.Random(least)
    for _ in range(3000):
        words = [own.randrange(own.randint(1, 4)) for _ in range(own.randint(0, 60))]
        if words and own.random() < 0.5:
            start, period = own.randrange(len(words)), own.randint(1, 8)
            words = [x if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, x in enumerate(words)]
        assert [tuple(x) for x in runs.word_runs(np.array(words, np.int64), least, repeats).tolist()] == all_runs(words, least, repeats)


def test_very_long_repetition():
    own = np.random.default_rng(1).integers(0, 3000, 20_000)
    assert runs.word_runs(np.concatenate([[9000], np.tile(own, 5)])).tolist() == [[1, 100_000, 20_000]]
    assert runs.word_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


def test_documents(make_docs, odd_texts):
    tail = " ".join(["one two three"] * 9)
    texts = [*odd_texts, f"before {tail} after", tail, "a b " * 12, "x " * 23, ("x " * 24 + "y ") * 4]
    expected, collapsed = {}, {}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        found = all_runs(words, 24, 3) if len(words) < 2000 else []
        dropped = {i for a, b, p in found for i in range(a + p, a + b)}
        collapsed[k] = b" ".join(x for i, x in enumerate(words) if i not in dropped).decode()
        top = min(found, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        listed = "".join(f"{a},{b},{p}\n" for a, b, p in found)
        expected[k] = (len(found), *top, top[1] and 1000 * top[1] // top[2], *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed[k])))
    rows = {r.row.doc_id: r.found for r in runs.periodic_runs(make_docs(texts), ["doc_id", "found"]).collect()}
    assert {k: x.collapsed for k, x in rows.items()} == collapsed
    assert collapsed[len(odd_texts)] == "before one two three after"
    assert {r.doc_id: tuple(r)[1:] for r in queries.run_summary(make_docs(texts)).collect()} == expected
    assert runs.periodic_runs(make_docs([]), ["doc_id"]).count() == 0
