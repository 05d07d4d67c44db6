"""The corpus jobs as named queries over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm import (
    mixing,
    ngram_join,
    piece_codec,
    quality_rules,
    resampling,
    secret_scan,
    sharding,
    simhash,
    spot_signatures,
    token_counts,
    url_templates,
)

#: Verdicts on parts of the web, by host and beginning of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names, the same on every worker."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def host_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with its source as the host."""
    return quality_rules.judged(_table(spark, source_dir, "documents"), host="source")


def prefix_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits into 512 tokens."""
    budget = 512
    counted = token_counts.with_prefix_counts(
        _table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), budget)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "budget_chars")


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to check them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return piece_codec.encoded(docs, tokenizer_path("piece_bpe_32k.model"))


def spot_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, how it compares to an edited and to an unrelated text, and its near copies' class."""
    return spot_signatures.edit_resistance(_table(spark, source_dir, "documents"))


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document among 256, by its id, with the bytes it brings there."""
    docs = _table(spark, source_dir, "documents").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"))
    return sharding.placed(docs, [f"shard-{i:03d}" for i in range(256)])


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix with weights 1, 2 and 3 by source uses every document."""
    docs = _table(spark, source_dir, "documents")
    return mixing.mixed(docs, F.array("source")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page's url is allowed or blocked, by rule or by path template."""
    return url_templates.judged(_table(spark, source_dir, "pages"), URL_RULES)


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the good ones, and whether it is drawn.

    As large a share is drawn as good documents have among the labelled ones.
    """
    labels = _table(spark, source_dir, "labels")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id")
    return resampling.resampled(_table(spark, source_dir, "documents"), good, share)


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every possible secret in the documents and the forest's verdict; values are hashed, not shown."""
    found = secret_scan.scanned(_table(spark, source_dir, "documents"))
    return found.select("row.doc_id", F.col("row.path").alias("source"), "position", F.sha2("value", 256).alias("value_sha256"),
                        F.char_length("value").alias("n_chars"), "probability", "is_secret")


def ngram_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.joined_documents(_table(spark, source_dir, "documents"), words=4, percent=85)
