"""Structural audits: duplicate keys and block discontinuities."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.concurrency import run_concurrently
from blocktally.ledger import Source, open_ledger
from blocktally.operators.asof import IntervalIndex
from blocktally.operators.joins import Lookup
from blocktally.operators.running import previous_non_null, with_running
from blocktally.storage import checkpoint

EXPECTED_KEYS = {
    "oracle_prices": ["block"],
    "gateway_status": ["address"],
    "accounts": ["address", "block"],
    "rewards": ["block", "account", "gateway"],
}


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per table, the duplicate keys that cause join fan-out or inflate report totals.

    A duplicate key is *conflicting* if its rows differ; ``surplus_copies`` counts redundant exact duplicates.
    """
    ledger = open_ledger(spark, source)
    audits = [
        partial(_audit_key, name, ledger[name], key)
        for name, key in EXPECTED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, audits))


def _audit_key(table: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """Compute duplicate-key statistics for a table, comparing full rows only where the key hash is not unique."""
    hashed = rows.withColumn("hash", F.xxhash64(*key))
    candidates = Lookup(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    ).join(hashed, ["hash"])
    duplicate_keys = (
        candidates.groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("size"), F.count("*").alias("variants"))
        .filter("size > 1")
    )
    row_count = rows.count()
    return duplicate_keys.selectExpr(
        f"'{table}' AS table_name",
        f"{row_count}L AS row_count",
        f"{row_count} - coalesce(sum(size - 1), 0) AS key_count",
        "count(*) AS repeated_keys",
        "count_if(variants > 1) AS conflicting_keys",
        "coalesce(sum(size - variants), 0) AS surplus_copies",
        f"coalesce(max(size), {min(row_count, 1)}) AS max_rows",
    )


def block_continuity_audit(
    spark: SparkSession, source: Source, *, halt_seconds: int = 900
) -> DataFrame:
    """List the blocks that follow a height gap or a chain halt, or whose timestamp does not increase.

    These distort date windows. ``stranded_entries`` counts the rewards recorded at the missing heights.
    """
    ledger = open_ledger(spark, source)
    block_times = ledger["blocks"].selectExpr(
        "height", "unix_seconds(timestamp) AS second"
    )
    anomalies = checkpoint(
        with_running(
            block_times,
            [],
            "height",
            previous_height=previous_non_null("height"),
            previous_second=previous_non_null("second"),
        )
        .selectExpr(
            "height",
            "previous_height",
            "height - previous_height - 1 AS missing_heights",
            "second - previous_second AS seconds",
        )
        .filter(f"missing_heights > 0 OR seconds <= 0 OR seconds > {halt_seconds}")
    )
    gaps = anomalies.filter("missing_heights > 0").selectExpr(
        "previous_height + 1 AS valid_from", "height - 1 AS valid_to", "height"
    )
    orphan_counts = (
        IntervalIndex(gaps)
        .join(ledger["rewards"].select("block"), "block")
        .groupBy("height")
        .count()
    )
    return anomalies.join(orphan_counts, "height", "left").selectExpr(
        *anomalies.columns, "coalesce(count, 0) AS stranded_entries"
    )
