"""Graph analysis of wallets that own, or received rewards from, the same gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.earnings import get_payee_intervals
from blocktally.operators.graph import (
    compute_hop_distances,
    page_rank,
    with_connected_components,
)
from blocktally.operators.joins import Lookup
from blocktally.operators.running import previous_non_null, with_running
from blocktally.storage import checkpoint


def operator_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster wallets into connected components of shared gateways to measure operator concentration.

    The cluster ID is its minimum wallet address. Linking each of a gateway's wallets to that gateway's minimum
    wallet address yields the same components as linking every pair.
    """
    edges = _get_gateway_wallet_edges(open_ledger(spark, source))
    wallets = edges.groupBy("account").agg(
        F.expr("count_if(account = smallest) AS gateways")
    )
    members = checkpoint(
        with_connected_components(
            wallets, "account", edges.select("account", "smallest")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("account").alias("cluster"),
        F.count("*").alias("cluster_wallets"),
        F.sum("gateways").alias("cluster_gateways"),
    )
    return Lookup(clusters).join(members, ["component"]).drop("component", "gateways")


def wallet_link_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each wallet's hop distance, over shared gateways, from the owner with the most hotspots.

    ``via`` is the minimum address among adjacent wallets one hop closer. Unreachable wallets are omitted.
    """
    ledger = open_ledger(spark, source)
    largest_owner = (
        ledger["gateway_inventory"]
        .groupBy("owner")
        .count()
        .orderBy(F.desc("count"), "owner")
        .limit(1)
    )
    shared_edges = (
        _get_gateway_wallet_edges(ledger)
        .filter("wallets > 1")
        .select("account", "gateway")
    )
    return compute_hop_distances(
        shared_edges, largest_owner.select("owner")
    ).withColumnRenamed("member", "account")


def handover_rank(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank wallets by running PageRank on the graph of gateway payee changes.

    Each edge points from the previous payee to the next. Only wallets with an edge are ranked; scores sum to 1.
    """
    intervals = get_payee_intervals(open_ledger(spark, source)["rewards"]).select(
        "gateway", "first_block", "account"
    )
    payee_changes = with_running(
        intervals, ["gateway"], "first_block", giver=previous_non_null("account")
    ).filter("giver <> account")
    ranks = page_rank(
        payee_changes.groupBy("giver", "account").count(), iterations, damping
    )
    return ranks.toDF("account", "handed_out", "taken_over", "score")


def _get_gateway_wallet_edges(ledger: Ledger) -> DataFrame:
    """Return distinct (``gateway``, ``account``) edges with each gateway's wallet count and minimum wallet address."""
    ownership = ledger["gateway_inventory"].select("address", "owner")
    edges = checkpoint(
        ledger["rewards"]
        .select("gateway", "account")
        .union(ownership)
        .filter(is_device())
        .distinct()
    )
    gateway_stats = edges.groupBy("gateway").agg(
        F.count("*").alias("wallets"), F.min("account").alias("smallest")
    )
    return Lookup(gateway_stats).join(edges, ["gateway"])
