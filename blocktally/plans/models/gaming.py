"""Heuristic detection of reward gaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import epoch_to_utc_date
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import sum_rewards_by_gateway
from blocktally.ledger.hotspots import (
    get_hotspots_with_valid_hex,
    get_hotspots_with_valid_location,
    count_statuses,
)
from blocktally.operators.grid import with_neighbours
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint

# The score each signal produces on its own at its maximum value.
SIGNAL_WEIGHTS = {"stacked": 0.5, "lockstep": 0.7, "outlier": 0.5, "ghost": 0.3}

RECENT_DAYS = 3


def reward_gaming_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Score every hotspot and owner for reward gaming. A high score warrants investigation but is not proof.

    Four signals, each from 0 to 1, are combined as independent probabilities (noisy-OR):

    - ``stacked``: the hotspot shares its exact cell with other hotspots.
    - ``lockstep``: its daily earnings correlate with those of its owner's other hotspots in the same hex.
    - ``outlier``: it earns many times more than the hotspots in its own and adjacent hexes.
    - ``ghost``: it is reported offline but earned rewards in the ledger's most recent days.

    ``subject`` indicates whether ``address`` is a hotspot or an owner; owner values are averages over their hotspots.
    Each hotspot is compared with leave-one-out group totals, which avoids pairwise comparisons.
    """
    ledger = open_ledger(spark, source)
    inventory = ledger["gateway_inventory"]
    daily_earnings = _normalize_daily_earnings(ledger["rewards"], inventory)
    hotspot_hexes = checkpoint(
        get_hotspots_with_valid_hex(inventory).select("address", "owner", "cell")
    )
    signals = inventory.select("address", "owner")
    for signal in (
        _colocation_score(inventory),
        _group_correlation_score(daily_earnings, hotspot_hexes),
        _earnings_outlier_score(daily_earnings, hotspot_hexes),
        _offline_earnings_score(daily_earnings, ledger["gateway_status"]),
    ):
        signals = signals.join(signal, "address", "left")
    benign_prob_sql = " * ".join(
        f"(1 - {weight}D * {name})" for name, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        signals.fillna(0.0, list(SIGNAL_WEIGHTS))
        .selectExpr(
            "stack(2, 'hotspot', address, 'owner', owner) AS (subject, address)",
            *SIGNAL_WEIGHTS,
            f"1 - {benign_prob_sql} AS score",
        )
        .groupBy("subject", "address")
        .agg(
            F.count("*").alias("hotspots"),
            *(F.avg(name).alias(name) for name in (*SIGNAL_WEIGHTS, "score")),
        )
    )


def _normalize_daily_earnings(rewards: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each hotspot's positive daily earnings divided by that day's mean (``x``), removing network-wide effects."""
    gateway_earnings = sum_rewards_by_gateway(
        rewards.filter("amount > 0"), epoch_to_utc_date().alias("day")
    )
    hotspot_earnings = gateway_earnings.join(inventory, "address", "left_semi")
    daily_earnings = checkpoint(
        hotspot_earnings.select(
            "address", "day", F.col("amount").cast("double").alias("x")
        )
    )
    daily_means = daily_earnings.groupBy("day").agg(F.avg("x").alias("mean"))
    return (
        Lookup(daily_means)
        .join(daily_earnings, ["day"])
        .selectExpr("address", "day", "x / mean AS x")
    )


def _colocation_score(inventory: DataFrame) -> DataFrame:
    hotspot_cells = get_hotspots_with_valid_location(inventory).select(
        "address", "cell"
    )
    cell_counts = Lookup(hotspot_cells.groupBy("cell").count())
    return cell_counts.join(hotspot_cells, ["cell"]).select(
        "address", (1 - 1 / F.col("count")).alias("stacked")
    )


def _group_correlation_score(
    daily_earnings: DataFrame, hotspot_hexes: DataFrame
) -> DataFrame:
    """Score each hotspot's correlation with the rest of its (owner, hex) group, minus a margin for sampling noise."""
    members = checkpoint(daily_earnings.join(hotspot_hexes, "address"))
    group_totals = members.groupBy("owner", "cell", "day").agg(
        F.sum("x").alias("total"), F.count("*").alias("earners")
    )
    return (
        Lookup(group_totals.filter("earners > 1"))
        .join(members, ["owner", "cell", "day"])
        .selectExpr(
            "address", "log(x) AS own", "log((total - x) / (earners - 1)) AS rest"
        )
        .groupBy("address")
        .agg(
            F.expr(
                "try_divide(covar_pop(own, rest), stddev_pop(own) * stddev_pop(rest)) AS correlation"
            ),
            F.count("*").alias("days"),
        )
        .selectExpr(
            "address",
            "greatest(least(coalesce(correlation, 0), 1) - 2 / sqrt(days), 0) AS lockstep",
        )
    )


def _earnings_outlier_score(
    daily_earnings: DataFrame, hotspot_hexes: DataFrame
) -> DataFrame:
    """Score daily earnings from 0 at 3x the neighbours' geometric mean to 1 at 30x, discounted if neighbours are few."""
    log_earnings = checkpoint(
        daily_earnings.groupBy("address")
        .agg(F.avg(F.log("x")).alias("level"))
        .join(hotspot_hexes, "address")
    )
    hex_totals = log_earnings.groupBy("cell").agg(
        F.sum("level").alias("total"), F.count("*").alias("size")
    )
    neighbourhood_totals = (
        with_neighbours(hex_totals, "cell", include_self=True)
        .groupBy(F.col("neighbour").alias("cell"))
        .agg(F.sum("total").alias("total"), F.expr("sum(size) - 1 AS others"))
    )
    excess_sql = "(level - (total - level) / others - log(3)) / log(10)"
    return (
        Lookup(neighbourhood_totals.filter("others > 0"))
        .join(log_earnings, ["cell"])
        .selectExpr(
            "address",
            f"least(greatest({excess_sql}, 0), 1) * others / (others + 1) AS outlier",
        )
    )


def _offline_earnings_score(
    daily_earnings: DataFrame, gateway_status: DataFrame
) -> DataFrame:
    last_day = daily_earnings.agg(F.max("day")).scalar()
    return (
        daily_earnings.filter(F.datediff(last_day, "day") < RECENT_DAYS)
        .join(
            count_statuses(gateway_status).filter("offline = statuses"),
            "address",
            "left_semi",
        )
        .groupBy("address")
        .agg((F.count("*") / RECENT_DAYS).alias("ghost"))
    )
