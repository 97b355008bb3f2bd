"""Network growth and hotspot cohort retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.times import timestamp_to_utc_date, epoch_to_utc_date, week_of
from blocktally.functions.units import null_to_zero, scale_units
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.calendar import build_block_day_index
from blocktally.ledger.earnings import sum_rewards_by_gateway


def hotspot_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Count new hotspots, newly covered hexes and new owners per day, with running totals.

    A hotspot's date is that of the latest block at or below ``first_block``; hotspots with no such block are excluded.
    """
    ledger = open_ledger(spark, source)
    hotspots = _with_day_added(ledger)
    first_seen_by_kind = {
        "hotspots": hotspots,
        "hexes": hotspots.filter("location_hex IS NOT NULL")
        .groupBy("location_hex")
        .agg(F.min("day").alias("day")),
        "owners": hotspots.groupBy("owner").agg(F.min("day").alias("day")),
    }
    date_spine = ledger.calendar.days().selectExpr("day", "string(NULL) AS kind")
    events = [
        df.selectExpr("day", f"'{kind}' AS kind")
        for kind, df in first_seen_by_kind.items()
    ]
    return (
        reduce(DataFrame.unionByName, events, date_spine)
        .groupBy("day")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS new_{kind}")
                for kind in first_seen_by_kind
            )
        )
        # The unpartitioned window is safe because only one row per day remains.
        .withColumns(
            {
                f"total_{kind}": F.sum(f"new_{kind}").over(Window.orderBy("day"))
                for kind in first_seen_by_kind
            }
        )
    )


def hotspot_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention and rewards for each weekly hotspot cohort, from its first week to the end of the ledger.

    ``cohort`` is the Monday of the week the hotspots were added, and ``age`` is the number of weeks since then.
    Only positive rewards count.
    """
    ledger = open_ledger(spark, source)
    cohort_members = _with_day_added(ledger).select(
        "address", week_of("day").alias("cohort")
    )
    last_week = ledger["blocks"].agg(week_of(F.max(timestamp_to_utc_date()))).scalar()
    cohort_ages = (
        cohort_members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("oldest", F.datediff(last_week, "cohort"))
        .selectExpr(
            "cohort", "explode(sequence(0, int(oldest div 7))) AS age", "cohort_size"
        )
    )
    cohort_earnings = (
        sum_rewards_by_gateway(
            ledger["rewards"].filter("amount > 0"),
            week_of(epoch_to_utc_date()).alias("week"),
        )
        .join(cohort_members, "address")
        .groupBy("cohort", F.expr("int(datediff(week, cohort) div 7) AS age"))
        .agg(F.count("*").alias("earning"), F.sum("amount").alias("amount"))
    )
    return cohort_ages.join(cohort_earnings, ["cohort", "age"], "left").select(
        *cohort_ages.columns,
        null_to_zero("earning").alias("earning"),
        (null_to_zero("earning") / F.col("cohort_size")).alias("retention"),
        scale_units(null_to_zero("amount")).alias("hnt"),
    )


def _with_day_added(ledger: Ledger) -> DataFrame:
    """Return the hotspots with the ``day`` of their ``first_block``, dropping those where it has no date."""
    return build_block_day_index(ledger["blocks"]).join(
        ledger["gateway_inventory"], "first_block"
    )
