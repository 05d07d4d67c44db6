"""Hard negatives against scores computed one by one."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcmart.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, place string, rank int"


@pytest.mark.parametrize("top", [1, 200, 2**22, 2**60])
def test_packed_products_are_exact(top):
    rng = random.Random(top)
    a, b = ([[float(rng.randint(-top, top)) for _ in range(9)] for _ in range(n)] for n in (4, 11))
    expected = [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    assert hn.packed_products(np.array(a), np.array(b)).tolist() == expected


def _expected(rows, positives: int = 5, negatives: int = 5) -> Counter:
    usable = [(r.vec_id, [math.floor(256 * x) for x in r.embedding], r.label) for r in rows
              if None not in (r.vec_id, r.label, r.embedding) and all(x is not None and math.isfinite(x) for x in r.embedding)]
    anchors = {}
    for vec_id, vector, label in sorted(usable, key=lambda r: (r[0], r[2], r[1])):
        if vec_id % 10 == 0:
            anchors.setdefault(vec_id, (vector, label))
    found = Counter()
    for anchor, (vector, label) in anchors.items():
        scored = sorted((-max(min(sum(x * y for x, y in zip(vector, v, strict=False)), hn.LIMIT), -hn.LIMIT), i, k) for i, v, k in usable)
        for high, positive in {(-s, i) for s, i, k in [r for r in scored if r[2] == label and r[1] != anchor][:positives]}:
            fitting = [(i, -s) for s, i, k in scored if k != label and 80 * high <= -100 * s <= 100 * high][:negatives]
            found.update((anchor, positive, rank, i, high, s) for rank, (i, s) in enumerate(fitting, 1))
    return found


def test_negatives_equal_a_sort_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS", 70)
    monkeypatch.setattr(hn, "ANCHORS", 15)
    monkeypatch.setattr(hn, "AT_ONCE", 4)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, rng.gauss(0.1, 0.3)]) for _ in range(6)], rng.randrange(4), "x", 1) for i in range(300)]
    rows += [(i, rows[7][1], i % 3, "x", 1) for i in range(300, 330)]  # ties
    rows += [rows[20], rows[21], *[(21, [0.9] * 6, 3, None, None)] * 2, (20, rows[21][1], 3, None, None)]  # repeated ids
    rows += [(400, [0.5, 0.5], 1, "", 0), (401, [], 1, "", 0), (410, [1e30] * 6, 2, "", 0), (411, [1e30] * 5 + [0.1], 3, "", 0)]
    rows += [(None, rows[0][1], 1, "", 0), (420, None, 1, "", 0), (421, [0.1, None], 1, "", 0), (422, [0.1, math.nan], 1, "", 0),
             (430, [math.inf], 1, "", 0), (440, rows[0][1], None, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert Counter(tuple(r) for r in found.collect()) == _expected(table.collect())
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
