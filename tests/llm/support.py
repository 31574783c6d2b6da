"""Synthetic text generation and SQL comparison helpers for the corpus operator tests."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame

from tests.support import to_multiset

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu re sa ti vo ben dor"
) -> str:
    """Generate synthetic text from random syllables, with ten words per sentence."""
    rng = Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_equals_sql(
    actual_df: DataFrame, data_dir: Path, table: str, sql: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
