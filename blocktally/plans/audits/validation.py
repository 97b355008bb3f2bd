"""Find and quarantine the rows that would fail a report in strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.errors import require_empty
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.hotspots import find_invalid_hotspots
from blocktally.operators.joins import Lookup
from blocktally.sinks.files import export_parquet
from blocktally.storage import job_folder


def invalid_hotspots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List each hotspot and reason that would fail a strict directory export.

    The reasons are ``missing_name``, ``bad_mode``, ``missing_status``, ``bad_status`` and ``bad_location``.
    Invalid inventory rows are written to ``quarantine/``; with ``strict``, the job then raises if there are any.
    """
    ledger = open_ledger(spark, source)
    invalid_df = find_invalid_hotspots(
        ledger["gateway_inventory"], ledger["gateway_status"]
    )
    quarantine_df = export_parquet(
        invalid_df, job_folder(spark, target, "invalid_hotspots") / "quarantine"
    )
    if strict:
        require_empty(
            quarantine_df.select("address", "reasons"), "a hotspot is invalid"
        )
    return quarantine_df.selectExpr("address", "explode(reasons) AS reason")


def invalid_rewards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List the rewards that precede the first price, reference an unknown block or do not match their block's time.

    Invalid rows are written to ``quarantine/`` with their flags; with ``strict``, the job then raises if any has
    no price.
    """
    ledger = open_ledger(spark, source)
    rewards = ledger["rewards"]
    block_times = ledger["blocks"].selectExpr(
        "height AS block", "unix_seconds(timestamp) AS stamped"
    )
    first_price_block = ledger["oracle_prices"].agg(F.min("block")).scalar()
    invalid_df = (
        Lookup(block_times, stored=True)
        .join(rewards, ["block"], "left")
        .withColumn("first_priced", first_price_block)
        .selectExpr(
            *rewards.columns,
            "coalesce(block < first_priced, true) AS no_price",
            "stamped IS NULL AS unknown_block",
            "coalesce(stamped <> time, false) AS time_mismatch",
        )
        .filter("no_price OR unknown_block OR time_mismatch")
    )
    quarantine_df = export_parquet(
        invalid_df, job_folder(spark, target, "invalid_rewards") / "quarantine"
    )
    if strict:
        require_empty(quarantine_df.filter("no_price"), "a reward has no price")
    return quarantine_df
