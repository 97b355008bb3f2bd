"""Hotspot uptime, survival and outages, derived from rewards because the status table lacks the full history.

Only working days count, defined as complete UTC days on which the chain produced blocks. Chain halts and the current
partial day therefore do not count as downtime. Rewards are dated by their block, even if their own timestamp is later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.binomial import binomial_log_cdf
from blocktally.functions.gateways import normalize_mode
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.calendar import build_block_day_index
from blocktally.ledger.hotspots import PLACE_LEVELS, with_place
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint_with_metrics


def hotspot_uptime(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hotspot's uptime: the fraction of working days with a reward, from its first earning day onward.

    An outage is a run of consecutive working days without a positive reward, including one that is still ongoing.
    Hotspots that never earned are excluded.
    """
    ledger = open_ledger(spark, source)
    return (
        _get_earning_days(ledger, ledger["gateway_inventory"])
        .groupBy("address")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("earning_days"),
            F.expr("count(*) / (count(*) + sum(quiet_days)) AS uptime"),
            F.count_if(F.col("quiet_days") > 0).alias("outages"),
            F.max("quiet_days").alias("longest_outage_days"),
        )
    )


def hotspot_survival(
    spark: SparkSession, source: Source, *, silent_days: int = 14
) -> DataFrame:
    """Estimate, per mode, the probability that a hotspot keeps earning beyond each age (Kaplan and Meier, 1958).

    Age is the number of days between a hotspot's first and last earning day. It counts as ``stopped`` if it has since
    been inactive for ``silent_days`` working days; otherwise it is right-censored and only ``at_risk`` up to that age.
    """
    ledger = open_ledger(spark, source)
    age_asc_window = Window.partitionBy("mode").orderBy("age_days")
    age_desc_window = Window.partitionBy("mode").orderBy(F.desc("age_days"))
    return (
        _get_earning_days(ledger, ledger["gateway_inventory"])
        .groupBy("address", normalize_mode().alias("mode"))
        .agg(
            F.expr("datediff(max(day), min(day)) AS age_days"),
            F.expr(f"min(days_left) >= {silent_days} AS has_stopped"),
        )
        .groupBy("mode", "age_days")
        .agg(F.count("*").alias("hotspots"), F.count_if("has_stopped").alias("stopped"))
        .select(
            "mode",
            "age_days",
            F.sum("hotspots").over(age_desc_window).alias("at_risk"),
            "stopped",
        )
        .withColumn(
            "survival", F.product(F.expr("1 - stopped / at_risk")).over(age_asc_window)
        )
    )


def regional_outages(
    spark: SparkSession,
    source: Source,
    *,
    least_silent: int = 5,
    false_alarm_chance: float = 0.01,
) -> DataFrame:
    """Detect days on which many hotspots in a city stopped earning at once, as in a power or network outage.

    ``active`` counts hotspots that earned on the previous working day, and ``silent`` those of them with no reward on
    this day. ``p_value`` is the exact binomial probability of at least that many at the day's network-wide rate.
    A Bonferroni correction over all cities and days limits the probability of any false positive to
    ``false_alarm_chance`` when failures are independent.
    """
    ledger = open_ledger(spark, source)
    city_counts, metrics = checkpoint_with_metrics(
        _get_earning_days(
            ledger, with_place(ledger["gateway_inventory"], ledger["locations"])
        )
        .groupBy(F.expr("days_left - 1 AS days_left"), *PLACE_LEVELS)
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("quiet_days") > 0).alias("silent"),
        )
        .join(F.broadcast(ledger.calendar.working_days()), "days_left")
        .select("day", *PLACE_LEVELS, "active", "silent"),
        tests=F.count("city"),
    )
    network_rates = Lookup(
        city_counts.groupBy("day").agg(
            (F.sum("silent") / F.sum("active")).alias("rate")
        )
    )
    active, silent, rate = map(F.col, ("active", "silent", "rate"))
    p_value = F.when(
        silent > active * rate,
        F.exp(binomial_log_cdf(active - silent, active, 1 - rate)),
    )
    return (
        network_rates.join(
            city_counts.filter(F.isnotnull("city") & (silent >= least_silent)), ["day"]
        )
        .select(
            *city_counts.columns,
            (active * rate).alias("expected_silent"),
            p_value.alias("p_value"),
        )
        .filter(F.col("p_value") * metrics.tests <= false_alarm_chance)
    )


def _get_earning_days(ledger: Ledger, hotspots: DataFrame) -> DataFrame:
    """Return one row per hotspot and working ``day`` with a positive reward.

    ``quiet_days`` is the number of consecutive working days without a positive reward after that day.
    """
    next_days_left = F.lead("days_left", default=-1).over(
        Window.partitionBy("address").orderBy("day")
    )
    return (
        build_block_day_index(ledger["blocks"])
        .join(
            ledger["rewards"]
            .filter("amount > 0")
            .selectExpr("gateway AS address", "block"),
            "block",
        )
        .select("address", "day")
        .distinct()
        .join(F.broadcast(ledger.calendar.working_days()), "day")
        .join(hotspots, "address")
        .withColumn("quiet_days", F.col("days_left") - next_days_left - 1)
    )
