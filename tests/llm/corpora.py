"""Helpers for building small document DataFrames. All text is synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "ba",
    "cho",
    "di",
    "fen",
    "gal",
    "hu",
    "jor",
    "ké",
    "lum",
    "mo",
    "ñar",
    "pi",
    "ros",
    "su",
    "tiv",
    "wa",
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "is", "with"]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(["", ",", "."], [17, 1, 2])[0]
        )
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def numbered_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = [
    *(
        "id",
        "variant",
        "size",
        "first",
        "start",
        "spans",
        "label",
        "key",
        "node",
        "words",
        "lines",
        "count",
    ),
    *("column_0", "carried_1", "entry", "slot", "with.dot", "with space"),
]

EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n\r\x0b\x0c", None),
    (4, "word", "books"),
    (5, prose(5, 120), None),
    (5, prose(5, 120), None),
    (6, prose(6, 90), "web"),
    (6, prose(7, 90), "web"),
    (None, prose(8, 80), "books"),
    (None, None, None),
    (-9, "😀 𐐀\x00 İß " * 30, "books"),
    (10, prose(10, 60_000), "web"),
    (11, "x" * 50_000, "web"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    docs = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id bigint, text string, source string"
    )
    return docs.withColumns({name: lit(name) for name in CLASHING_NAMES})
