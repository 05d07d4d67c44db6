"""Stretches of a text in which the same words repeat over and over.

A run is a stretch of words that repeats with a period: words that far apart
are equal. Loops in generated text, pasted menus and filler look like this.

Runs are found exactly by seed and extend, without comparing all pairs of
positions. A run of at least three periods overlaps itself, moved by one period,
in a number of words that is known beforehand. So groups of that many words are
indexed, and two neighbouring occurrences of a group are a seed. Lengths double
for longer periods, which keeps a group as long as the period and its next
occurrence exactly one period away. A seed is extended both ways while the words
stay equal. For each distance a table keeps how far the text is covered, so
that the other seeds of the same run are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Run(NamedTuple):
    """A run by its first word's number, its length and its smallest period, in words."""

    start: int
    length: int
    period: int


def _equal_words(words: np.ndarray, first: int, lag: int, step: int) -> int:
    """How many words from ``first`` on, in the direction of ``step``, equal the one ``lag`` words later."""
    found, block = 0, 64
    while True:
        at = first + step * found
        spots = np.arange(at, min(at + block, len(words) - lag) if step > 0 else max(at - block, -1), step)
        different = np.flatnonzero(words[spots] != words[spots + lag])
        if len(different) or len(spots) < block:
            return found + int(different[0] if len(different) else len(spots))
        found, block = found + block, 2 * block


def _extended(words: np.ndarray, starts: np.ndarray, lags: np.ndarray) -> Iterator[Run]:
    """The maximal runs around seeds, which are given by start."""
    covered: dict[int, int] = {}
    for at, lag in zip(starts.tolist(), lags.tolist(), strict=True):
        if at >= covered.get(lag, 0):
            start = at - _equal_words(words, at - 1, lag, -1)
            covered[lag] = at + _equal_words(words, at, lag, 1)
            yield Run(start, covered[lag] + lag - start, lag)


def word_runs(words: np.ndarray, min_length: int = 24, min_periods: int = 3) -> list[Run]:
    """All maximal runs of a sequence of numbered words, by start and period.

    A run has at least ``min_length`` words and ``min_periods`` (3 or more) times its smallest period.
    """
    overlap = min(max(min_length - p, (min_periods - 1) * p) for p in range(1, min_length + 1))
    runs: list[Run] = []
    shorter, width, groups = 0, 1, words  # groups[i] numbers the words from i to i + width
    while len(groups) and shorter * min_periods < len(words):
        if 2 * width > overlap:
            order = np.argsort(groups, kind="stable")
            lags = np.diff(order)
            seeds = np.flatnonzero((groups[order[1:]] == groups[order[:-1]]) & (lags > shorter) & (lags <= width))
            seeds = seeds[np.argsort(order[seeds])]
            runs += [r for r in _extended(words, order[seeds], lags[seeds]) if r.length >= max(min_length, min_periods * r.period)]
            shorter = width
        different, groups = np.unique(groups[:-width].astype(np.int64) * len(words) + groups[width:], return_inverse=True)
        width *= 2
        if len(different) == len(groups):
            break
    return sorted(runs, key=lambda r: (r.start, r.period))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run contains after its first period."""
    ends = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        ends[r.start + r.period] += 1
        ends[r.start + r.length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(ends)[:-1] == 0)] if runs else words


def repetition(text: str | Column, min_length: int = 24, min_periods: int = 3) -> Column:
    """Struct column with the runs of a text column and the collapsed text.

    Words are runs of characters other than ASCII white space. ``runs`` has
    start, length and period of every run, by start and period; ``collapsed``
    keeps each run's first period only, with one space between words. A null
    or empty text has no runs and an empty collapsed text. Every row is judged
    on its own.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, collapsed = [], []
            for text in texts:
                words = (text or b"").split()
                runs = word_runs(pd.factorize(np.array(words, object))[0], min_length, min_periods) if words else []
                found.append([r._asdict() for r in runs])
                collapsed.append(b" ".join(without_repeats(words, runs)))
            yield pd.DataFrame({"runs": found, "collapsed": collapsed})

    found = of_texts(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))
    return found.withField("collapsed", found["collapsed"].cast("string"))


def strongest(runs: Column) -> Column:
    """The run with most periods; of equal ones the first, then the one with the shorter period. Null without runs."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"].cast("decimal(19,0)") * best["period"] > best["length"].cast("decimal(19,0)") * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)


def repetition_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_runs, the strongest run and digests of all runs and of the collapsed text, for every document.

    ``docs`` needs doc_id and text; other columns are ignored. start, length,
    period and exponent_milli (thousandths of periods) are null without a run.
    Each row of ``docs`` gives one row, repeated rows too.
    """
    found = docs.select("doc_id", repetition("text").alias("r")).select("doc_id", "r.runs", "r.collapsed")
    best = found.withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
