"""Synthetic text data and shared test helpers."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï code\x1c 😀 \x0b é́",
    "\n\nblank\r\n\r\nlines\n",
    "12 34 ###",
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase_words(text: str | None) -> list[str]:
    return tokenize_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abdeiklmnorstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def generate_sentence(
    rng: random.Random, n_words: int, alphabet: str = "abdeiklmnorstu"
) -> str:
    return " ".join(generate_words(rng, n_words, alphabet)).capitalize() + "."


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each containing its own name, to test for column name collisions."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
