"""The n-gram join against a comparison of all pairs of documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cdcmart.llm import ngram_join
from tests.llm.conftest import prose


def _shingles(text: str | None, words: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def _expected(rows, words: int, percent: int) -> Counter:
    sets = [_shingles(r.text, words) for r in rows]
    group = list(range(len(rows)))
    for i, own in enumerate(sets):
        for j in range(i):
            shared = len(own & sets[j])
            if own and sets[j] and group[i] != group[j] and 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None)
             for g in group}
    return Counter((r.doc_id, len(s), least[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_components_equal_a_comparison_of_all_pairs(spark, docs, words, percent):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(3, 150)) for _ in range(40)]
    for _ in range(300):  # copies of copies with a few words changed, far from their original
        words_of = rng.choice(texts[:20] + texts[40:]).split()
        for _ in range(rng.randint(0, 3)):
            words_of[rng.randrange(len(words_of))] = rng.choice(["salt", "New", "the", f"w{rng.random()}"])
        texts.append(" ".join(words_of))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 1000)), "doc_id long, text string"))
    found = Counter(tuple(r) for r in ngram_join.joined_documents(table, words, percent).collect())
    expected = _expected(table.collect(), words, percent)
    assert found == expected
    assert len({c for _, _, c in expected}) < len(expected) - 100


def test_clashing_columns_are_ignored_and_an_empty_table_stays_empty(docs):
    more = docs.selectExpr("*", "1 AS set_id", "2 AS size", "3 AS ngrams", "4 AS component_id")
    assert ngram_join.joined_documents(more).columns == ["doc_id", "n_shingles", "component_id"]
    assert ngram_join.joined_documents(more.limit(0)).count() == 0


def test_slots_count_every_ngram(docs):
    assert int(np.sum(ngram_join.slot_counts(docs, 4))) == sum(len(_shingles(r.text, 4)) for r in docs.collect())
