"""Documents that share most of their word n-grams, as an exact Jaccard join.

Each text becomes the set of its distinct word n-grams, hashed to 64 bits. The
sets are joined on their rarest n-grams (see ``prefix_filter``). Pairs that pass
the filters on size and position are filtered again by how their n-grams spread
over ranges of hashes, and then verified once.

The order from rare to common comes from a table of counts with a fixed number
of slots, shared by n-grams whose hashes begin alike. It covers all documents.
N-grams that hold a noticeable share of the corpus stand out in it at any
size. Sharing a slot moves an n-gram in the order, which affects only speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcmart.llm.prefix_filter import enough, prefix_length, similar_groups
from cdcmart.session import staged

#: The table of counts has 2**SLOT_BITS slots, 8 MB.
SLOT_BITS = 20
#: Rows that one task's counts are sent in.
CHUNKS = 256
#: Ranges of hashes that n-grams are counted in to compare the rest of two sets.
RANGES = 32

_FACTOR = np.uint64(0x9E3779B97F4A7C17)


def ngram_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted hashes of a UTF-8 text's distinct n-grams, as signed integers.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    with fewer words counts as one n-gram; one without words (or null) has none.
    """
    found = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    grams = hashes[:max(1, len(found) - words + 1)].copy()
    for i in range(1, min(words, len(found))):
        grams = grams * _FACTOR + hashes[i:i + len(grams)]
    return np.unique(grams.view(np.int64))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many n-grams of all documents' sets fall into each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _slots(ngram_set(text.as_py(), words)), 1)
        parts = [p.tobytes() for p in np.split(total, CHUNKS)]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(CHUNKS), pa.int32()), "counts": parts})

    def add(chunk: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in chunk["counts"])
        return pa.table({"chunk": chunk["chunk"].slice(0, 1), "counts": [total.tobytes()]})

    kind = "chunk int, counts binary"
    sums = docs.select(F.col("text").cast("binary")).mapInArrow(count, kind).groupBy("chunk").applyInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(sums)] or [np.zeros(1 << SLOT_BITS, np.int64)])


def with_outlines(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """What the join needs of every document's n-gram set, without the set.

    Returns doc_id, text_id (XXH64 of the text), row (a number for each row once
    the result is written) and the struct ngrams: set_id, size, prefix (the
    rarest n-grams, in order) and spread (n-grams per range of hashes).
    """
    counts = docs.sparkSession.sparkContext.broadcast(slot_counts(docs, words))

    @F.pandas_udf("set_id long, size int, prefix array<long>, spread array<int>")
    def outline(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                grams = ngram_set(text, words)
                slots = _slots(grams)
                order = np.lexsort((grams, counts.value[slots]))
                rows.append((np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).view(np.int64), len(grams),
                             grams[order[:prefix_length(len(grams), percent)]],
                             np.bincount(slots * RANGES >> SLOT_BITS, minlength=RANGES)))
            yield pd.DataFrame(rows, columns=["set_id", "size", "prefix", "spread"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.monotonically_increasing_id().alias("row"),
                       outline(F.col("text").cast("binary")).alias("ngrams"))


def _shared_ngrams(a: str, b: str, words: int):
    """Column with the number of n-grams that two text columns share."""

    @F.pandas_udf("int")
    def of_texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pairs in batches:
            yield pd.Series([len(np.intersect1d(*(ngram_set(t, words) for t in pair), assume_unique=True))
                             for pair in zip(*pairs, strict=True)], dtype="int32")

    return of_texts(F.col(a).cast("binary"), F.col(b).cast("binary"))


def set_groups(docs: DataFrame, outlines: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_id, group) for every n-gram set that is similar to a different one.

    ``outlines`` has one row of ``with_outlines`` for each set.
    """
    entries = outlines.select("set_id", "size", F.posexplode("prefix").alias("place", "element"))
    repeated = staged(entries.groupBy("element").agg(F.count("*").alias("n")).where("n > 1").select("element"), "repeated-ngrams")
    spreads = staged(outlines.select("set_id", "size", "text_id", "spread"), "ngram-spreads")

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (spreads.select(*[F.col(c).alias(f"{c}_{x}") for c in spreads.columns]).withColumnRenamed(f"set_id_{x}", x) for x in "ab")
        possible = F.aggregate(F.zip_with("spread_a", "spread_b", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
        alike = enough(possible, F.col("size_a"), F.col("size_b"), percent)
        close = staged(pairs.join(a, "a").join(b, "b").where(alike).drop("spread_a", "spread_b"), "candidate-pairs")
        wanted = staged(close.select(F.col("text_id_a").alias("text_id")).union(close.select("text_id_b")).distinct(), "candidate-texts")
        texts = docs.select(F.xxhash64("text").alias("text_id"), "text").join(wanted, "text_id", "left_semi").dropDuplicates(["text_id"])
        a, b = (texts.select(F.col("text_id").alias(f"text_id_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
        compared = close.join(a, "text_id_a").join(b, "text_id_b").withColumn("shared", _shared_ngrams("text_a", "text_b", words))
        return compared.where(enough(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")

    return similar_groups(staged(entries.join(repeated, "element"), "prefix-entries"), verified, percent)


def joined_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles (distinct n-grams) and component_id of every document.

    Two documents are linked if the Jaccard similarity of their n-gram sets is
    at least ``percent`` (below 100). component_id is the smallest doc_id that
    can be reached over links, the document's own included.

    ``docs`` needs doc_id (long) and text; other columns are ignored. A null
    text or one without words has no n-grams and is linked with nothing. Rows
    with a null doc_id take part; a component of such rows alone has a null id.
    Repeated rows repeat, and an empty table gives an empty result.
    """
    own = staged(with_outlines(docs, words, percent), "ngram-outlines").select("doc_id", "text_id", "row", "ngrams.*")
    ids = staged(own.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row")), "set-ids")
    outlines = own.join(ids.select("row"), "row", "left_semi")
    groups = staged(ids.join(set_groups(docs, outlines, words, percent), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("group", "set_id").alias("group")), "ngram-groups")
    components = groups.join(groups.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    return own.select("doc_id", "set_id", F.col("size").cast("long").alias("n_shingles")).join(
        components.select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
