"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, fp long, word string"
WORDS = "the river was wide and a boat in it went to sea with salt for trade of iron on that day is long by night".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Prose with near copies, repeated rows, nulls, empty and long texts, and columns with clashing names."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(25, 300)) for _ in range(40)]
    texts += [t.replace("river", "brook", 1) for t in texts[:8]] + texts[:4]
    texts += [None, "", "  \n\t", "one", "é漢字 🙂 <|endoftext|> don't", "a" * 5000, prose(rng, 20_000), "x y z " * 400]
    rows = [(i, t, "en", ["north", "south", "west", None][i % 4], 0, 1, "w") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, None, None, None, None), (None, None, None, "north", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
