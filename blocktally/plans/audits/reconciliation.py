"""Reconcile rewards against hex totals, configured shares and wallet balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_securities
from blocktally.functions.times import epoch_to_utc_date, month_of
from blocktally.functions.units import (
    EXACT_DECIMAL_TYPE,
    exact_sum,
    null_to_zero,
    safe_divide,
    scale_units,
)
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.variables import get_numeric_chain_vars
from blocktally.operators.asof import asof_lookup
from blocktally.operators.joins import Lookup
from blocktally.operators.running import previous_non_null, running_sum, with_running
from blocktally.storage import checkpoint


def reward_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Break down daily rewards by whether they map to a hex, to explain the gap between network and hex totals.

    Categories in order of precedence: ``no_gateway``, ``securities``, ``unknown_gateway``, ``unlocated``, ``located``.
    """
    ledger = open_ledger(spark, source)
    gateways = ledger["gateway_inventory"].selectExpr(
        "address AS gateway", "location_hex IS NOT NULL AS located"
    )
    category = (
        F.when(F.isnull("gateway"), "no_gateway")
        .when(is_securities(), "securities")
        .when(F.isnull("located"), "unknown_gateway")
        .when(F.col("located"), "located")
        .otherwise("unlocated")
    )
    return (
        ledger["rewards"]
        .groupBy("gateway", epoch_to_utc_date().alias("day"))
        .agg(F.count("*").alias("entries"), exact_sum("amount").alias("amount"))
        .join(gateways, "gateway", "left")
        .groupBy("day", category.alias("category"))
        .agg(F.sum("entries").alias("entries"), F.sum("amount").alias("amount"))
        .withColumn(
            "share",
            safe_divide(
                F.col("amount"), F.sum("amount").over(Window.partitionBy("day"))
            ),
        )
    )


def securities_share_check(
    spark: SparkSession, source: Source, *, tolerance: float = 0.01
) -> DataFrame:
    """Compare the cumulative securities share of rewards at each block with the configured chain variable.

    The network report assumes the configured share. ``off_target`` flags the blocks where the running share
    deviates from it by more than ``tolerance``, and is null if either share is unknown.
    """
    ledger = open_ledger(spark, source)
    configured_share = get_numeric_chain_vars(
        ledger["vars_inventory"], ["securities_percent"]
    )["securities_percent"]
    payouts = (
        ledger["rewards"]
        .withColumn("on_securities", is_securities())
        .groupBy("block")
        .agg(
            exact_sum("amount").alias("total"),
            exact_sum("if(on_securities, amount, 0)").alias("securities"),
        )
    )
    running_totals = with_running(
        payouts,
        [],
        "block",
        all_paid=running_sum("total"),
        part=running_sum("securities"),
    )
    return running_totals.select(
        *payouts.columns,
        safe_divide(F.col("part"), F.col("all_paid")).alias("running_share"),
        F.lit(configured_share).cast("double").alias("configured_share"),
    ).withColumn(
        "off_target", F.expr("abs(running_share - configured_share)") > tolerance
    )


def securities_entitlement_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each wallet's monthly securities payments with its holdings at the time of payment.

    The holding is the wallet's latest known ``security_balance`` as of the payment's block. A payment without a
    positive holding is *unbacked*. ``hnt_per_hst`` sums the backed payments per unit held, and should be similar
    for all holders.
    """
    ledger = open_ledger(spark, source)
    payments = checkpoint(
        ledger["rewards"]
        .filter(is_securities())
        .groupBy("account", "block", month_of(epoch_to_utc_date()).alias("month"))
        .agg(F.count("*").alias("entries"), exact_sum("amount").alias("amount"))
    )
    snapshots = ledger["accounts"].withColumnsRenamed(
        {"address": "account", "security_balance": "held"}
    )
    payees = Lookup(payments.select("account").distinct())
    holdings = asof_lookup(
        payments,
        payees.prefilter(snapshots, ["account"]),
        "block",
        keys=["account"],
        before=["held"],
    )
    is_backed = null_to_zero("held") > 0
    return (
        payments.join(holdings, ["account", "block"])
        .groupBy("account", "month")
        .agg(
            F.sum("entries").alias("entries"),
            scale_units(F.sum("amount")).alias("hnt"),
            null_to_zero(F.sum(F.when(~is_backed, F.col("entries")))).alias(
                "unbacked_entries"
            ),
            scale_units(null_to_zero(F.sum(F.when(~is_backed, F.col("amount"))))).alias(
                "unbacked_hnt"
            ),
            F.sum(F.when(is_backed, safe_divide(F.col("amount"), F.col("held")))).alias(
                "hnt_per_hst"
            ),
        )
    )


def reward_balance_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List the balance changes between a wallet's consecutive snapshots that its rewards do not explain.

    Snapshots and rewards are unioned into one timeline per wallet. All events after one snapshot, up to and
    including the next, share the same previous snapshot and are grouped by it, which avoids a range join.
    """
    ledger = open_ledger(spark, source)
    snapshots = (
        ledger["accounts"]
        .filter("balance IS NOT NULL")
        .select("address", "block", "balance")
    )
    payments = ledger["rewards"].selectExpr("account AS address", "block", "amount")
    events = payments.unionByName(snapshots, allowMissingColumns=True)
    timeline = events.groupBy("address", "block").agg(
        F.max("balance").alias("balance"),
        F.count("amount").alias("entries"),
        exact_sum("amount").alias("paid"),
    )
    snapshot_block_sql = "if(balance IS NULL, NULL, block)"
    measures = {
        "previous_block": previous_non_null(snapshot_block_sql),
        "opening": previous_non_null("balance"),
    }
    with_previous_snapshot = with_running(
        timeline, ["address"], "block", carry_from=events, **measures
    )
    return (
        with_previous_snapshot.filter("previous_block IS NOT NULL")
        .groupBy("address", "previous_block", "opening")
        .agg(
            F.expr(f"max({snapshot_block_sql}) AS block"),
            F.sum("entries").alias("entries"),
            F.expr(
                f"cast(max(balance) AS {EXACT_DECIMAL_TYPE}) - opening AS balance_change"
            ),
            F.expr("coalesce(sum(paid), 0) AS rewarded"),
        )
        .withColumn("unexplained", F.expr("balance_change - rewarded"))
        .filter("unexplained <> 0")
        .select(
            "address",
            "block",
            "previous_block",
            "entries",
            "balance_change",
            "rewarded",
            "unexplained",
        )
    )
