"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seqframe.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "no\xa0break\x1c 😀 Été\x00",
    "a " * 30_000,
]
# Column names that operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "n_rows",
    "_salt",
    "_salts",
    "rank",
    "pos",
    "col",
    "label",
    "size",
    "key",
    "group",
    "x",
    "digest",
    "deleted",
    "lines",
    "cleaned",
    "count",
    "component_id",
    "a.b",
    "with space",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta vo ri"
) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        parts.append(word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]))
    return "".join(parts).strip()


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with rows in a seeded random order."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    random.Random(0).shuffle(rows)
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashes(rows: DataFrame, *more: str) -> DataFrame:
    """Add columns with potentially conflicting names, each holding its own name as a literal."""
    return rows.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, *more])
    )


def preserves_conflicting_columns(result: DataFrame) -> bool:
    rows = result.toArrow().select(CONFLICTING_COLUMN_NAMES).to_pylist()
    return bool(rows) and all(
        name == value for row in rows for name, value in row.items()
    )
