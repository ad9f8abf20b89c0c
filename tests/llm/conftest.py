"""Small invented documents, odd ones among them, for the text operators."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, size long, score double, label string, row long"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts(seed: int, n: int, words: int = 60) -> list[str]:
    """Invented texts of random words."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(1, words))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty, blank, one-word, repeated, very long and null-id documents among plain ones."""
    plain = texts(1, 60)
    long = " ".join(texts(2, 400))
    made = [None, "", " \n\t ", "word", "word", "A  b   c \n \n d e", "<|endoftext|> x", "### *** |", "中文", plain[0].upper(), long]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, text in enumerate([*plain, *made])]
    rows += [rows[3], rows[3], (None, "no id here at all", "en", "s1"), (None, None, None, None)]
    return [(*row, 7, 0.5, "x", 1) for row in rows]


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_rows: list[tuple]) -> DataFrame:
    """The odd rows as a table whose extra columns have names that operators use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
