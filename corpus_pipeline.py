"""A text corpus from raw documents to token ids, in five stages.

Every stage takes (spark, docs, source_dir) and returns what it keeps. ``run``
writes each result as Parquet in the shared checkpoint folder and gives it to
the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm import mixing, piece_codec, quality_rules, secret_scan, simhash
from cdcmart.llm.queries import tokenizer_path
from cdcmart.session import staged


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Without documents that break the quality rules or come from a host that mostly does."""
    return quality_rules.good_documents(docs, host="source")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """With secrets in the texts masked, and n_chars as it is then."""
    masked = secret_scan.redacted(docs, path="source")
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """With each source at its target weight; some documents repeat, others go."""
    return mixing.mixture(docs, F.array("source"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """With the texts as SentencePiece ids."""
    return piece_codec.encoded(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encoded corpus of the documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
