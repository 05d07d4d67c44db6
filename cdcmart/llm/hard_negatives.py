"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products of quantized vectors, computed for a
set of anchors against all rows. Anchors and rows are cut into blocks of
bounded size, and every pair of blocks is one group that Spark places.

Within a pair of blocks the components of several rows are packed into one
wide number. Adding an offset makes them all positive, and each row gets a field
wide enough for its score. One multiplication by an anchor's component then
serves all rows of the number, and the scores are read off its fields.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcmart.session import staged

#: Most anchors and rows in one block, on average.
ANCHORS, ROWS = 2048, 8192
#: Anchors scored at once, which bounds the memory for scores.
AT_ONCE = 128
#: Integers of so many bits are exact in a double.
EXACT_BITS = 53
#: Vectors with larger components are scored apart, so that others keep the short fields.
PLAIN = 2**16
LIMIT = 2**63 - 1


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner products of all ``anchors`` with all ``rows``, as exact integers.

    Both hold one vector of integer-valued doubles per line, as long as the
    other's. If a field doesn't fit into a double, Python's integers hold the
    packed numbers.
    """
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    top_a, top_b = (int(np.abs(m).max()) for m in (anchors, rows))
    bits = (4 * top_a * top_b * anchors.shape[1]).bit_length() + 1
    exact = bits <= EXACT_BITS
    if not exact:
        anchors, rows = (np.frompyfunc(int, 1, 1)(m) for m in (anchors, rows))
    fields = EXACT_BITS // bits if exact else 8
    lines = -(-len(rows) // fields)
    left = anchors + top_a
    right = np.zeros((fields * lines, rows.shape[1]), rows.dtype)
    right[:len(rows)] = rows + top_b
    packed = sum(right[f * lines:(f + 1) * lines] * 2**(f * bits) for f in range(fields))
    wide = left @ packed.T
    wide = wide.astype(np.int64) if exact else wide
    sums = np.concatenate([wide >> f * bits & (1 << bits) - 1 for f in range(fields)], axis=1)[:, :len(rows)]
    # ab = (a + A)(b + B) - B(a + A) - A(b + B) + AB, for every component
    of_left, of_right = (m.sum(axis=1).astype(sums.dtype) for m in (left, right[:len(rows)]))
    return sums - top_b * of_left[:, None] - top_a * of_right + top_a * top_b * anchors.shape[1]


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``packed_products`` as 64-bit integers; a score beyond them becomes the largest or smallest."""
    scores = np.zeros((len(anchors), len(rows)), np.int64)
    large_a, large_b = (np.abs(m).max(axis=1, initial=0) > PLAIN for m in (anchors, rows))
    for of_a in (large_a, ~large_a):
        for of_b in (large_b, ~large_b):
            if of_a.any() and of_b.any():
                found = packed_products(anchors[of_a], rows[of_b])
                scores[np.ix_(of_a, of_b)] = np.clip(found, -LIMIT, LIMIT).astype(np.int64)
    return scores


def _matrices(scale: int, *tables: pa.Table) -> list[np.ndarray]:
    """The quantized vectors of each table, filled up with zeros to one length."""
    columns = [t["embedding"].combine_chunks() for t in tables]
    lengths = [c.value_lengths().to_numpy(zero_copy_only=False) for c in columns]
    width = max(int(n.max(initial=0)) for n in lengths)
    matrices = []
    for column, n in zip(columns, lengths, strict=True):
        matrix = np.zeros((len(n), width))
        matrix[np.arange(width) < n[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        matrices.append(matrix)
    return matrices


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, from high to low; equal ones in their order."""
    near = np.arange(len(scores))
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return near[np.argsort(-scores[near], kind="stable")[:count]]


def _paired(anchors: DataFrame, rows: DataFrame, score, schema: str) -> DataFrame:
    """``score`` applied to every pair of a block of anchors and a block of rows, as Arrow tables."""
    anchor_blocks, row_blocks = (max(1, -(-t.count() // most)) for t, most in ((anchors, ANCHORS), (rows, ROWS)))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int")).select("*", every(row_blocks).alias("row_block"))
    right = rows.withColumn("row_block", F.pmod("place", F.lit(row_blocks)).cast("int")).select("*", every(anchor_blocks).alias("anchor_block"))
    key = ["anchor_block", "row_block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(score, schema)


def _first(found: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    """The first ``count`` rows per key by score, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives for every anchor and each of its best positives.

    ``vectors`` needs vec_id (long), embedding (array of numbers) and label
    (int); other columns are ignored. Each component x counts as
    floor(scale * x). An anchor's positives are the rows of its label with
    another vec_id that score highest. The negatives of a positive are the rows
    of other labels with the highest scores between ``least_percent`` of its
    score and its score. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows with a null or non-finite component, or any null
    column, take no part. Shorter vectors are filled up with zeros. Rows that
    share a vec_id take part each, but a repeated positive is returned once, and of
    repeated anchors only the one with the smallest label and vector is used. Scores beyond 64 bits count as the largest or smallest.
    """
    infinite = F.lit(float("inf"))
    usable = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < infinite)))
    rows = staged(usable.withColumn("place", F.monotonically_increasing_id()), "usable-vectors")
    anchors = staged(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select(
        "vec_id", "own.*"), "anchors")

    def sorted_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        block = block.sort_by("vec_id")
        return block, block["vec_id"].to_numpy(), block["label"].to_numpy()

    def best_positives(asking: pa.Table, block: pa.Table) -> pa.Table:
        block, ids, labels = sorted_block(block)
        left, right = _matrices(scale, asking, block)
        asking_ids, asking_labels = asking["vec_id"].to_numpy(), asking["label"].to_numpy()
        found = []
        for label in np.unique(asking_labels):
            alike, same = np.flatnonzero(asking_labels == label), np.flatnonzero(labels == label)
            for i in range(0, len(alike), AT_ONCE):
                part = alike[i:i + AT_ONCE]
                for anchor, scores in zip(asking_ids[part].tolist(), exact_scores(left[part], right[same]), strict=True):
                    others = np.flatnonzero(ids[same] != anchor)
                    best = others[_best(scores[others], positives)]
                    found += zip([anchor] * len(best), ids[same[best]].tolist(), scores[best].tolist(), strict=True)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 3)],
                        ["anchor_id", "positive_id", "positive_score"])

    best = _first(_paired(anchors, rows, best_positives, "anchor_id long, positive_id long, positive_score long"),
                  ["anchor_id"], "positive_score", "positive_id", positives).select("anchor_id", "positive_id", "positive_score").distinct()
    held = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = staged(anchors.join(held, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")

    def best_negatives(asking: pa.Table, block: pa.Table) -> pa.Table:
        block, ids, labels = sorted_block(block)
        left, right = _matrices(scale, asking, block)
        asked = asking.select(["vec_id", "label", "positives"]).to_pylist()
        found = []
        for i in range(0, len(asked), AT_ONCE):
            for anchor, scores in zip(asked[i:i + AT_ONCE], exact_scores(left[i:i + AT_ONCE], right), strict=True):
                scored = [(p["positive_id"], p["positive_score"]) for p in anchor["positives"]]
                limits = [(-(-least_percent * s // 100), s) for _, s in scored]
                near = np.flatnonzero((labels != anchor["label"]) & (scores >= min(limits)[0]) & (scores <= max(s for _, s in limits)))
                for (positive, _), (low, high) in zip(scored, limits, strict=True):
                    fitting = near[(scores[near] >= low) & (scores[near] <= high)]
                    chosen = fitting[_best(scores[fitting], negatives)]
                    found += [(anchor["vec_id"], positive, n, high, s) for n, s in zip(ids[chosen].tolist(), scores[chosen].tolist(), strict=True)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 5)],
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    return _first(_paired(paired, rows, best_negatives, schema), ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
