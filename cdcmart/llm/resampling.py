"""Selecting documents that resemble a target corpus, by importance resampling.

Two generative models draw the words and word pairs of a text, hashed into a
fixed number of buckets: one is fitted to target texts, one to the whole raw
corpus. The ratio of a text's probabilities under both is its importance. With
Gumbel noise added to its logarithm, the k highest values are a sample without
replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcmart.session import staged

BUCKETS = 1 << 14
#: Most target texts that the target model is fitted to.
TARGET_TEXTS = 20_000
#: Word hashes that a worker keeps.
KEPT_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def buckets(text: bytes | None) -> np.ndarray:
    """The buckets of the words and word pairs of a UTF-8 text in lower case; none for null or empty."""
    words = (text or b"").lower().split()
    one = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    return (np.concatenate((one, two ^ (two >> np.uint64(29)))) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column text of all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 64):
                total += np.bincount(np.concatenate([buckets(t) for t in batch["text"][i:i + 64]]), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(BUCKETS)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of the ratio of both models' probabilities by bucket, each smoothed by one occurrence."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def threshold(values: DataFrame, column: str, k: int) -> float:
    """The k-th highest value of a column, found by narrowing a histogram.

    Each round counts the values in equal steps between two bounds and goes on
    in the step that holds the wanted one, until it holds few values or equal
    ones.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    steps, value = 4096, F.col(column)
    while True:
        inside = values.where(value.between(low, high))
        if low == high or (n := inside.count()) <= steps:
            return low if low == high else sorted((r[0] for r in inside.select(column).collect()), reverse=True)[min(k, n) - 1]
        width = (high - low) / steps
        step = F.least(F.floor((value - low) / width), F.lit(steps - 1))
        for r in sorted(inside.groupBy(step.alias("step")).agg(
                F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            if k <= r.n:
                low, high = r.low, r.high
                break
            k -= r.n


def resampled(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """doc_id, log_ratio, draw and kept for every row of ``docs``.

    ``target_ids`` has the doc_id of target documents; of more than
    ``TARGET_TEXTS``, a seeded choice of that many is used. ``log_ratio`` is the
    logarithm of the importance and ``draw`` adds the noise. The share of documents with the highest draws is
    kept, all of equal ones. Texts without words have ratio 0. An empty table
    gives an empty result.
    """
    chosen = target_ids.where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(TARGET_TEXTS)
    ratios = log_ratios(bucket_counts(docs.join(F.broadcast(chosen), "doc_id", "left_semi")), bucket_counts(docs))

    @F.pandas_udf("double")
    def log_ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [buckets(t) for t in texts]
            yield pd.Series([float(ratios[b].sum()) for b in found], dtype="float64")

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = staged(docs.select("doc_id", log_ratio(F.col("text").cast("binary")).alias("log_ratio"), uniform.alias("u")), "ratios")
    drawn = scored.select("doc_id", "log_ratio", (F.col("log_ratio") - F.log(-F.log("u"))).alias("draw"))
    k = round(share * scored.count())
    return drawn.withColumn("kept", F.col("draw") >= F.lit(threshold(drawn, "draw", k)) if k else F.lit(False))
