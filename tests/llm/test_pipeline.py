"""The corpus pipeline on a small table; its texts and keys are made up."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from cdcmart.llm import piece_codec, secret_scan
from cdcmart.llm.queries import tokenizer_path
from tests.llm.conftest import WORDS

COLUMNS = "doc_id long, text string, source string, n_chars int"


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(12)
    clean = [" ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(200)) for _ in range(24)]
    keys = [f"{rng.getrandbits(160):040x}" for _ in clean]
    texts = [f'{t} token = "{k}" end' if i % 2 else f"{t} order {10**17 + i} end" for i, (t, k) in enumerate(zip(clean, keys, strict=True))]
    rows = [(i, t, "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, t, "web", len(t)) for i, t in enumerate(texts[:6])] + [(200, "too short", "web", 9), (201, "", "web", 0), (202, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    made = corpus_pipeline.run(spark, str(tmp_path))
    assert made.where("NOT round_trip").count() == 0
    found = piece_codec.decoded(made, tokenizer_path("piece_bpe_32k.model")).select("doc_id", "text").collect()
    expected = {i: t.replace(keys[i], secret_scan.MASK) for i, t in enumerate(texts)}
    assert Counter((r.doc_id, r.text) for r in found) == Counter(expected.items())


def test_an_empty_table_gives_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
