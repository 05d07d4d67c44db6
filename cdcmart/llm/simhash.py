"""Near-duplicate documents by SimHash and multi-index hashing.

Every text becomes a 64-bit fingerprint of its word shingles. Two fingerprints
are linked when they differ in at most ``max_distance`` bits, and documents
reachable over links form one component.

Links are found by multi-index hashing. The 64 bits are cut into segments; by
the pigeonhole principle two close fingerprints agree closely on at least one
of them. Each fingerprint therefore looks up the small Hamming ball around each
of its segments in a table of all segments, and the complete distance of every
match is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.llm.components import components
from cdcmart.session import staged

SEED = 42
#: Hashes whose bits are counted at once, which bounds the memory of a long text.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = 4) -> int:
    """The fingerprint of one UTF-8 text, as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space. Repeated
    shingles count each time. A text shorter than a shingle counts as one
    shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        spans = zip(starts[i:i + BLOCK], ends[i:i + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text, shingle_words: int = 4):
    """Column with the 64-bit SimHash of a text column."""

    @F.pandas_udf(T.LongType())
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of ``count`` nearly equal segments of 64 bits."""
    base, longer = divmod(64, count)
    widths = [base + 1] * longer + [base] * (count - longer)
    return [(sum(widths[:i]), w) for i, w in enumerate(widths)]


def _keys(fp, bit: int, width: int, number: int, radius: int) -> list:
    """Table keys of every value within ``radius`` bits of one segment of ``fp``."""
    key = F.shiftrightunsigned(fp, bit).bitwiseAND((1 << width) - 1).bitwiseOR(F.lit(number << 48))
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [key.bitwiseXOR(F.lit(m)) if m else key for m in flips]


def _close(a: str, b: str, max_distance: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def fingerprint_groups(prints: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """(fp, group) for every fingerprint that has another within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints in the column fp. The group is the
    smallest fingerprint reachable over links.

    A large group of near copies would have links between nearly all of its
    members. So each fingerprint is first linked to the smallest one that
    shares a whole segment with it, if they are close, and the search then
    yields only links between fingerprints that these few have not joined yet.
    """
    spans = _segments(segments)
    fp = F.col("fp")
    table = F.explode(F.array(*[_keys(fp, bit, width, i, 0)[0] for i, (bit, width) in enumerate(spans)]))
    entries = prints.select("fp", table.alias("key"))
    lowest = entries.groupBy("key").agg(F.min("fp").alias("low"), F.count("*").alias("n")).where("n > 1")
    first = staged(
        entries.join(lowest, "key").where(_close("fp", "low", max_distance) & (F.col("fp") != F.col("low")))
        .select(F.col("fp").alias("a"), F.col("low").alias("b")), "first-links")
    joined = components(first)
    parts = staged(
        prints.join(joined, prints.fp == joined.node, "left")
        .select("fp", F.coalesce("component", "fp").alias("part")), "parts")

    # A distance of at most d leaves one of the first d % segments + 1 segments within d // segments
    # bits, or one of the others within a bit less.
    radius, wide = divmod(max_distance, segments)
    ball = [k for i, (bit, width) in enumerate(spans) for k in _keys(fp, bit, width, i, radius - (i > wide))]
    asked = parts.select(F.explode(F.array(*ball)).alias("key"), fp.alias("a"), F.col("part").alias("part_a"))
    held = parts.select(table.alias("key"), fp.alias("b"), F.col("part").alias("part_b"))
    links = (asked.join(held, "key")
             .where((F.col("a") < F.col("b")) & (F.col("part_a") != F.col("part_b")) & _close("a", "b", max_distance))
             .select("a", "b"))
    return components(first.unionByName(links)).select(F.col("node").alias("fp"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Every document with its fingerprint and component.

    Returns doc_id, text_hash (XXH64 of the text), fp, group (the component's
    smallest fingerprint) and component_id (its smallest doc_id), one row for
    each row of ``docs``, which needs the columns doc_id and text. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows with a
    null doc_id take part; a component of such rows alone has a null id.
    Repeated rows repeat. An empty table gives an empty result.
    """
    prints = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                fingerprint("text", shingle_words).alias("fp")), "fingerprints")
    distinct = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = distinct.join(fingerprint_groups(distinct.select("fp"), max_distance), "fp", "left").select(
        "fp", "first_id", F.coalesce("group", "fp").alias("group"))
    ids = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(ids, "group").select("fp", "group", "component_id"), "fp").select(
        "doc_id", "text_hash", "fp", "group", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest doc_id stays.

    Texts without a word form one component too. Of rows that share doc_id and
    text, one stays. All columns are kept.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept_row")).select("kept_row"))
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(F.struct("*").alias("doc"), row.alias("kept_row"))
    return keyed.join(kept, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select("doc.*")
