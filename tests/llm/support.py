"""Helpers for building small corpora and comparing results on generated ones. All test texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.catalog import Job, get_reference_sql
from tests.support import assert_same_rows, create_df, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and trailing  \n",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "İstanbul ẞ ΟΔΟΣ e\u0301 \u0301x J\u030c",
    "漢字、かな。한글，end",
    "👩\u200d👩\u200d👧 \U0001f9ea\x00nul",
    "it's we'll I'D 'tis 1234567 <|endoftext|> <s> <0x0A>",
]

# Names the operators use for temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "hash",
    "digest",
    "content",
    "origin",
    "stratum",
    "rank",
    "count",
    "_salt",
    "a.b",
    "x`y",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the word definition used by all operators."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z and leave all other characters unchanged."""
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "so", "ta", "vi", "ze", "bé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a map column and, for each of ``CONFLICTING_COLUMN_NAMES`` and ``extra_names``, a column holding its own name."""
    literal_cols = (
        F.lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    )
    return df.select(
        "*", *literal_cols, F.create_map(F.lit(1), F.lit(2)).alias("extra_map")
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the ``CONFLICTING_COLUMN_NAMES`` columns are unchanged and all column names are unique."""
    table = result_df.toArrow()
    assert len(table) and len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMN_NAMES
    )


def connect_duckdb(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    return connection


def load_corpus_texts(corpus_dir: str) -> dict[int, str]:
    """Return the corpus texts keyed by ascending ``doc_id``, with nulls replaced by empty strings."""
    return dict(
        connect_duckdb(corpus_dir)
        .execute("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
        .fetchall()
    )


def assert_matches_sql(spark: SparkSession, query: Job, corpus_dir: str) -> None:
    """Assert that a query returns the same columns and rows as its reference SQL."""
    connection = connect_duckdb(corpus_dir)
    result_df = query(spark, corpus_dir)
    expected = connection.sql(get_reference_sql(query))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_tuples(result_df), expected.fetchall())
