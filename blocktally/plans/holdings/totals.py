"""Daily totals across all wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.errors import LedgerError
from blocktally.functions.units import exact_sum, scale_units, usd_value
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.calendar import build_block_day_index
from blocktally.ledger.prices import highest_prices
from blocktally.ledger.states import (
    ASSET_COLUMNS,
    get_balance_changes,
    compute_held_supply,
    compute_peak_supply,
)
from blocktally.operators.segments import Segments


def daily_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the peak-based supply for every date in the ledger, with its exact day-over-day growth."""
    ledger = open_ledger(spark, source)
    report_dates = _get_report_dates(ledger)
    peak_supply = compute_peak_supply(ledger["accounts"], Segments.at(report_dates))
    # The broadcast and the unpartitioned growth window are safe because both have only one row per day.
    return peak_supply.join(F.broadcast(report_dates), "cutoff").select(
        "date",
        F.col("cutoff").alias("block"),
        F.col("wallets").cast("bigint"),
        scale_units("peak_total").alias("hnt"),
        F.expr("peak_total - lag(peak_total) OVER (ORDER BY date) AS growth"),
    )


def daily_circulating_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total tokens actually held by wallets on each date, and their USD value.

    Unlike ``supply``, this uses each wallet's latest state as of midnight at the start of the date, so it can decrease.
    ``usd_value`` excludes staked tokens, and is null before the first known price.
    """
    ledger = open_ledger(spark, source)
    report_dates = _get_report_dates(ledger)
    held_supply = compute_held_supply(
        ledger["accounts"], Segments.at(report_dates)
    ).join(F.broadcast(report_dates), "cutoff")
    priced_supply = highest_prices(ledger["oracle_prices"]).join(
        held_supply, "cutoff", "left"
    )
    return priced_supply.select(
        "date",
        F.col("cutoff").alias("block"),
        F.col("holders").cast("bigint"),
        scale_units("held_total").alias("hnt"),
        scale_units("staked_total").alias("staked_hnt"),
        usd_value("held_total", "price").alias("usd_value"),
    )


def daily_token_flow(
    spark: SparkSession, source: Source, *, asset: str = "hnt"
) -> DataFrame:
    """Compute daily wallet inflows and outflows in base units from the changes between consecutive states.

    Set ``asset`` to track other flows, such as data credits burned (``dc``) or staking (``staked_hnt``).
    """
    if asset not in ASSET_COLUMNS:
        raise LedgerError(
            f"unknown asset {asset!r}; expected one of {', '.join(ASSET_COLUMNS)}"
        )
    ledger = open_ledger(spark, source)
    return (
        build_block_day_index(ledger["blocks"])
        .join(
            get_balance_changes(
                ledger["accounts"].withColumn("balance", F.col(ASSET_COLUMNS[asset]))
            ),
            "block",
        )
        .groupBy("day", "address")
        .agg(
            exact_sum("greatest(change, 0)").alias("gained"),
            exact_sum("greatest(-change, 0)").alias("lost"),
        )
        .groupBy("day")
        .agg(
            F.sum("gained").alias("inflow"),
            F.sum("lost").alias("outflow"),
            F.count_if(F.col("gained") > 0).alias("wallets_in"),
            F.count_if(F.col("lost") > 0).alias("wallets_out"),
        )
    )


def _get_report_dates(ledger: Ledger) -> DataFrame:
    """Return one row per report date with its cutoff block, taken at the midnight that ends the previous day."""
    return ledger.calendar.days().selectExpr(
        "date_add(day, 1) AS date", "block_high AS cutoff"
    )
