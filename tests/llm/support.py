"""Helpers for generating synthetic text and small test DataFrames."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "Ünï 😀 çödé ß İ",
    "a\x00b c",
    "w" * 70_000,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 2
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), parts), schema
    )


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 2
) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id bigint, text string", parts)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("extra")))


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(df.select("doc_id", column).collect(), key=_doc_id_sort_key)
    ]


def _doc_id_sort_key(row) -> tuple:
    return row.doc_id is None, row.doc_id or 0
