"""Document quality rules, and verdicts on the hosts that documents come from.

Rules judge each whole text by its counts. The share of a host's documents
that break each rule is shrunk towards the share usual among hosts, by a beta
prior fitted to all of them, so a few bad documents don't condemn a small host.
A host where the shrunk share of some rule is too high loses all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.session import staged

#: Words in a window whose repeats count.
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    if len(numbers) == len(words):
        return 0
    for width in (1, 2, 4):  # number the windows of twice the width by the pairs they consist of
        ids, times = np.unique(ids[:-width] * len(words) + ids[width:], return_inverse=True, return_counts=True)[1:]
    starts = np.flatnonzero(times[ids] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts of one UTF-8 text in the order of COUNTS; all 0 for null or empty.

    Words are runs without ASCII white space. word_chars are the code points in
    words, n_symbols the characters #*$%&|<>, and n_dup_lines the lines with a
    word that equal an earlier line.
    """
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words))


def counts_of(text: str) -> Column:
    """Struct column with the counts of a text column."""

    @F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return of_texts(F.col(text).cast("binary"))


#: What breaks each rule. The first two alone decide on a document, the others speak only about its host.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "5 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 10 AND 10 * n_dup_lines > n_words",
}


def _base_failed(counts: str = "") -> Column:
    """Whether the first two rules are broken by the columns of COUNTS, or by those of a struct column."""
    return F.expr(f"({RULES['too_short']}) OR ({RULES['repetitive']})".replace("n_", f"{counts}.n_" if counts else "n_"))


def host_verdicts(counts: DataFrame, host: str, limit: float = 0.5) -> DataFrame:
    """One row per host with n_docs, worst_rate and host_kept.

    ``counts`` has the columns of COUNTS. For each rule the beta prior has the
    mean and spread of the hosts' rates (method of moments), or the weight of
    one document where the spread doesn't tell. worst_rate is the highest
    shrunk rate of any rule; a host is kept unless that exceeds ``limit``.
    Documents without a host belong to none, so null gets no row. The verdicts
    are written out, so that Spark knows their size when it joins them.
    """
    rates = counts.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_docs"), *[F.avg(F.expr(rule).cast("double")).alias(name) for name, rule in RULES.items()])
    spread = rates.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in RULES for f in (F.avg, F.var_pop)]).first()
    shrunk = []
    for name in RULES:
        mean, var = spread[f"avg_{name}"] or 0.0, spread[f"var_pop_{name}"] or 0.0
        weight = max(1.0, mean * (1 - mean) / var - 1) if var else 1.0
        shrunk.append((F.col(name) * F.col("n_docs") + mean * weight) / (F.col("n_docs") + weight))
    worst = F.greatest(*shrunk)
    return staged(rates.select(host, "n_docs", worst.alias("worst_rate"), (worst <= limit).alias("host_kept")), "host-verdicts")


def judged(docs: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """doc_id, the counts, base_failed, worst_rate of the host, and kept, for every row of ``docs``.

    A document is kept unless it is too short or repetitive itself, or its host
    is rejected. Null and empty texts are too short. Documents without a host
    are judged alone. An empty table gives an empty result.
    """
    counts = staged(docs.select("doc_id", F.col(host).alias("host"), counts_of("text").alias("c"))
                    .select("doc_id", "host", "c.*"), "text-counts")
    return counts.join(host_verdicts(counts, "host", limit), "host", "left").select(
        "doc_id", *COUNTS, _base_failed().alias("base_failed"), "worst_rate",
        (~_base_failed() & F.coalesce("host_kept", F.lit(True))).alias("kept"))


def good_documents(docs: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns.

    The texts are counted twice, once for the hosts and once for the rows,
    which moves less data than a join of whole texts with their verdicts.
    """
    counts = docs.select(F.col(host).alias("host"), counts_of("text").alias("c")).select("host", "c.*")
    rejected = host_verdicts(counts, "host", limit).where(~F.col("host_kept")).select(F.col("host").alias("rejected_host"))
    good = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), counts_of("text").alias("rule_counts")).where(
        ~_base_failed("rule_counts"))
    return good.join(rejected, F.col("host") == F.col("rejected_host"), "left_anti").select("doc.*")
