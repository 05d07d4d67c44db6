"""Document fingerprints from the words that follow common words.

Common words are spread evenly over prose and rare in navigation or lists.
Each occurrence is an anchor, and the content words after it form a chain. The
set of a text's chains is its fingerprint, compared by Jaccard similarity. Two
sets whose sizes differ too much can't be similar and are not compared.

Near copies in a whole corpus are found without comparing all pairs. Each set is
listed under its rarest chains only, just so many that two similar sets must
have one of them in common, and the lists are partitioned by set size (see
``prefix_filter``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.llm.ordering import with_next
from cdcmart.llm.prefix_filter import enough, similar_groups
from cdcmart.session import staged

#: Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au aux dans du elle en est et la le les pour que qui sur un une "
    "con del el los las para por se una y").split()

_MARK = "\x01"  # put before a word that follows an anchor


def _is_anchor(word: Column) -> Column:
    return word.isin(ANCHORS)


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the column ``name``: the sorted, distinct chains of a text column, as 32-bit hashes.

    Words are runs of letters and digits in lower case. A chain is the first
    two content words after an anchor. A text without any chain gets two
    values for the whole text, so that only equal texts are alike; null counts
    as empty.
    """
    words = rows.withColumn("_words", F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    content = words.withColumn("_content", F.array_compact(F.zip_with(
        "_words", F.concat(F.array(F.lit("")), "_words"),
        lambda word, before: F.when(~_is_anchor(word), F.when(_is_anchor(before), F.concat(F.lit(_MARK), word)).otherwise(word)))))
    chains = F.zip_with(
        "_content", F.slice("_content", F.lit(2), F.greatest(F.size("_content"), F.lit(1))),
        lambda word, after: F.when(word.startswith(_MARK) & after.isNotNull(), F.hash(word, F.ltrim(after, F.lit(_MARK)))))
    found = content.withColumn(name, F.array_sort(F.array_distinct(F.array_compact(chains))))
    own = F.coalesce(F.col(text), F.lit(""))
    whole = F.array_sort(F.array(F.hash(own), F.hash(F.lit(1), own)))
    return found.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole)).drop("_words", "_content")


def likeness(a: str, b: str, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature columns; 0 where their sizes alone keep it below ``at_least``."""
    n, m = F.size(a), F.size(b)
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.least(n, m) >= at_least * F.greatest(n, m), shared / (n + m - shared)).otherwise(F.lit(0.0))


def fingerprint_text(signatures: str) -> Column:
    """The fingerprint as a string."""
    return F.array_join(F.col(signatures).cast("array<string>"), " ")


def _prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest signatures of each set as (element, set_id, size, place), without those of a single set."""
    each = sets.select("set_id", F.size("signatures").alias("size"), F.explode("signatures").alias("element"))
    repeated = staged(each.groupBy("element").agg(F.count("*").alias("n")).where("n > 1"), "repeated-signatures")
    held = each.join(repeated, "element").groupBy("set_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "element"))).alias("held"))
    # signatures of a single set are the rarest, so they take the first places
    placed = held.select("set_id", "size", F.size("held").alias("n_held"), F.posexplode("held").alias("at", "entry"))
    place = F.col("size") - F.col("n_held") + F.col("at")
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    return placed.select("entry.element", "set_id", "size", place.alias("place")).where(F.col("place") < length)


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """(set_id, group) for every set that is similar to another; the group is its smallest set_id.

    ``sets`` holds distinct sets in the columns set_id and signatures. Sets are
    linked if their Jaccard similarity is at least ``percent`` (below 100), and
    form groups over links.
    """

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = staged(pairs, "candidate-pairs")
        wanted = staged(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "candidate-ids")
        held = sets.join(wanted, "set_id", "left_semi")
        a, b = (held.select(F.col("set_id").alias(x), F.col("signatures").alias(f"of_{x}")) for x in "ab")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.join(a, "a").join(b, "b").where(enough(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")

    return similar_groups(staged(_prefix_entries(sets, percent), "rare-signatures"), verified, percent)


def fingerprint_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(set_id, class_id) for every distinct fingerprint of the column text.

    set_id is the XXH64 of the signatures. The class holds all documents that
    can be reached over pairs with a similarity of ``percent``; its id is
    their smallest doc_id, or null if none has one.
    """
    sets = staged(with_signatures(docs.select("doc_id", "text"), "text", "signatures").groupBy("signatures").agg(
        F.min("doc_id").alias("first_id")).withColumn("set_id", F.xxhash64("signatures")), "signature-sets")
    groups = staged(sets.select("set_id", "first_id").join(similar_sets(sets, percent), "set_id", "left").select(
        "set_id", "first_id", F.coalesce("group", "set_id").alias("group")), "fingerprint-groups")
    ids = groups.groupBy("group").agg(F.min("first_id").alias("class_id"))
    return groups.join(ids, "group").select("set_id", "class_id")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, text_hash (XXH64 of the text) and class_id of its near copies, one row for each row of ``docs``."""
    own = with_signatures(docs.select("doc_id", "text"), "text", "signatures").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64("signatures").alias("set_id"))
    return own.join(fingerprint_classes(docs, percent), "set_id").select("doc_id", "text_hash", "class_id")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How far the fingerprint of each document survives an edit, against that of an unrelated text.

    The edit replaces the last third of a text by the beginning of the next
    document's, by descending doc_id. Returns doc_id, n_chars, edited_sha256,
    both fingerprints, near_edited, near_next and the class_id of the near
    copies in all of ``docs``, one row for each of its rows. Null texts count
    as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_signatures(texts, "text", "own"), "doc_id", ["text", "own"])
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = pairs.select("doc_id", "own", "next_own", n.cast("long").alias("n_chars"), F.concat(
        F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    compared = with_signatures(edited, "edited", "changed").select(
        F.xxhash64("own").alias("set_id"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint_text("own").alias("fingerprint"),
        fingerprint_text("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        likeness("own", "next_own").alias("near_next"))
    return compared.join(fingerprint_classes(docs), "set_id").drop("set_id")
