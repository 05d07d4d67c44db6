"""Periodic runs against a check of every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cdcmart.llm import periodic_runs
from tests.llm.conftest import SCHEMA


def _runs(words, min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """Every maximal run, found by trying all periods at all places."""
    n, found = len(words), {}
    for period in range(1, n // min_periods + 1):
        start = 0
        for end in range(n - period + 1):
            if end == n - period or words[end] != words[end + period]:
                length = end + period - start
                if length >= max(min_length, min_periods * period):
                    found.setdefault((start, length), period)  # the smallest period comes first
                start = end + 1
    return sorted(((s, n_words, p) for (s, n_words), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(24, 3), (6, 3), (10, 4), (3, 3)])
def test_runs_equal_a_search_of_all_periods(limits):
    rng = random.Random(1)
    for _ in range(400):
        letters = rng.choice([1, 2, 2, 3, 30])
        words = [rng.randrange(letters) for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words)), rng.randint(1, 40)
            words[at:at] = (words[at:at + period] or [0]) * rng.randint(1, 6)
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = 99
        assert periodic_runs.word_runs(np.array(words), *limits) == _runs(words, *limits), words


def test_long_texts_with_few_different_words():
    doubled = [0]
    while len(doubled) < 3000:  # never three times the same in a row
        doubled += [1 - w for w in doubled]
    assert periodic_runs.word_runs(np.array(doubled)) == []
    assert periodic_runs.word_runs(np.array(doubled * 3)) == [(0, 3 * len(doubled), len(doubled))]
    assert periodic_runs.word_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_report_on_documents(spark, docs):
    loop = "go \t on é\n" * 30
    more = spark.createDataFrame([(900, f"a b {loop} end {'x ' * 24}", None, None, None, None, None)], SCHEMA)
    table = docs.union(more)
    found = periodic_runs.repetition_report(table).collect()
    assert len(found) == table.count()
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in found:
        if r.doc_id is None:
            continue
        words = (texts[r.doc_id] or "").split()
        runs = _runs(words) if len(words) < 2000 else []
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), kept)]
        expected = [len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2], *digests]
        assert [r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256] == expected
    assert next(r for r in found if r.doc_id == 900).n_runs == 2
    assert periodic_runs.repetition_report(docs.limit(0)).count() == 0
