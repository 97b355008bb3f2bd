"""Exact deduplication: group by a 128-bit hash, then compare the bytes inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.llm.columns import (
    has_duplicates,
    lower_ascii,
    pack_columns,
    null_to_empty,
    unpack_columns,
)
from blocktally.operators.joins import Lookup


def mark_exact_duplicates(
    documents: DataFrame,
    *,
    keep: Callable[[str], Column] = F.min,
    ignore_case: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group rows by identical text and add ``keep_id`` (the id to retain), ``group_size`` and a ``kept`` flag.

    ``keep`` is the aggregate that selects the id, the minimum by default. ``ignore_case`` lowercases A-Z first.
    Texts with the same hash are compared byte for byte, so even a crafted collision cannot cause a false match.

    Null text is treated as empty, and texts are compared in full regardless of length. Every input row is returned,
    including duplicate rows, and all rows in a group that have the selected id are ``kept``. A null id is selected
    only if the group has no other id. Empty input produces empty output.
    """
    marked = _assign_duplicate_groups(
        documents, keep, ignore_case, id_column, text_column
    )
    return unpack_columns(marked, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    keep: Callable[[str], Column] = F.min,
    ignore_case: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by text, returning the row that ``mark_exact_duplicates`` keeps with its columns unchanged.

    If several rows share both the id and the text, an arbitrary one is retained.
    """
    retained = _assign_duplicate_groups(
        documents, keep, ignore_case, id_column, text_column
    ).filter("kept")
    return unpack_columns(
        retained.dropDuplicates(["content"])
        if has_duplicates(documents, id_column)
        else retained
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    keep: Callable[[str], Column],
    ignore_case: bool,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Join each row to its duplicate group by hash. The join key includes the content only for hash collisions."""
    text = (
        lower_ascii(null_to_empty(text_column))
        if ignore_case
        else null_to_empty(text_column)
    )
    df = pack_columns(documents, id=F.col(id_column), content=text.cast("binary"))
    df = df.withColumn("hash", F.unhex(F.md5("content")))
    collision_key = F.when(F.col("collided"), F.col("content")).otherwise(F.lit(b""))

    duplicate_groups = Lookup(
        _find_duplicate_groups(df, keep)
        .withColumn("variant", collision_key)
        .drop("content")
    )
    collisions = Lookup(
        duplicate_groups.rows.filter("collided").select("hash", "collided").distinct()
    )
    df = collisions.join(df, ["hash"], "left").withColumn("variant", collision_key)
    df = duplicate_groups.select("hash", "variant", "keep_id", "group_size").join(
        df, ["hash", "variant"], "left"
    )
    return df.withColumns(
        {
            "keep_id": F.coalesce("keep_id", "id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    ).withColumn("kept", F.expr("id <=> keep_id"))


def _find_duplicate_groups(df: DataFrame, keep: Callable[[str], Column]) -> DataFrame:
    """Return one row per duplicated text, with ``collided`` set if a different text has the same hash.

    Both groupings use map-side aggregation, so each task shuffles one row per text however many duplicates it has.
    """
    duplicate_hashes = Lookup(
        df.groupBy("hash").agg(F.count("*").alias("hash_rows")).filter("hash_rows > 1")
    )
    content_groups = (
        duplicate_hashes.prefilter(df, ["hash"])
        .groupBy("hash", "content")
        .agg(keep("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    with_hash_counts = content_groups.join(duplicate_hashes.rows.hint("merge"), "hash")
    return with_hash_counts.withColumn(
        "collided", F.expr("group_size < hash_rows")
    ).drop("hash_rows")
