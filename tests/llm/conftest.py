"""Rows with the oddities that every text operator has to take."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _turn int, rules string"

# Made up for the tests: nulls, empty and very long texts, repeated rows and ids, and clashing column names.
LONG = "naïve words repeat, " * 4000
ROWS = [
    (1, "The cat sat on the mat and the dog sat on the cat.\nIt was the best of days.", "en"),
    (2, "The cat sat on the mat and the dog sat on the cat.\nIt was the best of days.", "en"),
    (3, None, None),
    (4, "", "en"),
    (5, " \t\n ", "xx"),
    (5, "x", "de"),
    (None, "Der Hund und die Katze", "de"),
    (7, LONG, "fr"),
    (8, "*** $$$ ### ☃ \U0001d4b3 <|endoftext|> 'S don't", "en"),
    (8, "*** $$$ ### ☃ \U0001d4b3 <|endoftext|> 'S don't", "en"),
]


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    rows = [(i, t, lang, "s", len(t or ""), 1, "r") for i, t, lang in ROWS]
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter(F.lit(False))


@pytest.fixture(scope="session")
def small_docs(spark, sf_small):
    return spark.read.parquet(os.path.join(sf_small, "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
