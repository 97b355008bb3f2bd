"""Distribution of holdings at the end of each week or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.times import month_of, week_of
from blocktally.functions.units import (
    BASE_UNITS_PER_TOKEN,
    EXACT_DECIMAL_TYPE,
    exact_sum,
    safe_divide,
    scale_units,
)
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.states import ASSET_COLUMNS, get_holdings_as_of
from blocktally.operators.ranking import quantile, top_n_per_group, with_positions


def asset_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact month-end totals across all wallets for each of the six assets, in base units.

    Each wallet contributes its latest state, regardless of age. ``holders`` counts wallets with a positive value.
    """
    ledger = open_ledger(spark, source)
    month_cutoffs = ledger.calendar.closes(month_of, "month")
    holdings = get_holdings_as_of(
        ledger["accounts"], month_cutoffs, list(ASSET_COLUMNS.values())
    )
    # Add a zero-balance row per month so that months before the first state appear in the output.
    padded_holdings = holdings.unionByName(
        month_cutoffs, allowMissingColumns=True
    ).fillna(0)
    asset_columns = [
        F.col(column).alias(asset) for asset, column in ASSET_COLUMNS.items()
    ]
    return (
        padded_holdings.unpivot("month", asset_columns, "asset", "value")
        .groupBy("month", "asset")
        .agg(
            F.count_if(F.col("value") > 0).alias("holders"),
            exact_sum("value").alias("total"),
            F.max("value").alias("largest"),
        )
    )


def holder_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the concentration of token holdings at each month end.

    Returns the Gini coefficient, the exact median, the share held by the top 1% of holders, and the
    minimum number of holders that together own more than half.
    """
    ledger = open_ledger(spark, source)
    holdings = get_holdings_as_of(
        ledger["accounts"], ledger.calendar.closes(month_of, "month"), ["balance"]
    )
    holders = holdings.filter("balance > 0").select("month", "balance")
    ranked_holders = with_positions(
        holders, ["month"], [F.desc("balance")], accumulate="balance"
    )
    total = F.max("group_total")
    gini_numerator = F.expr(
        f"sum(cast(group_rows + 1 - 2 * position AS {EXACT_DECIMAL_TYPE}) * balance)"
    )
    top_percent_total = exact_sum(
        "if(position <= (group_rows + 99) div 100, balance, 0)"
    )
    return ranked_holders.groupBy("month").agg(
        F.count("*").alias("holders"),
        (safe_divide(gini_numerator, total) / F.count("*")).alias("gini"),
        scale_units(quantile("balance", 0.5)).alias("median_hnt"),
        safe_divide(top_percent_total, total).alias("top_percent_share"),
        F.expr(
            "min(if(2 * running_total > group_total, position, NULL)) AS majority_holders"
        ),
    )


def top_holders(spark: SparkSession, source: Source, *, limit: int = 100) -> DataFrame:
    """Return the top wallets by balance at the end of each week, with their share and previous week's rank.

    Ties are broken by ascending address. ``share`` is relative to all holdings, not just the top wallets.
    """
    ledger = open_ledger(spark, source)
    holdings = get_holdings_as_of(
        ledger["accounts"], ledger.calendar.closes(week_of, "week"), ["balance"]
    )
    holders = holdings.filter("balance > 0").select("week", "address", "balance")
    weekly_totals = holders.groupBy("week").agg(exact_sum("balance").alias("total"))
    wallet_window = Window.partitionBy("address").orderBy("week")
    was_ranked_last_week = F.lag("week").over(wallet_window) == F.date_sub("week", 7)
    return (
        top_n_per_group(holders, ["week"], [F.desc("balance"), "address"], limit)
        .join(weekly_totals, "week")
        .select(
            "week",
            "position",
            "address",
            scale_units("balance").alias("hnt"),
            safe_divide(F.col("balance"), F.col("total")).alias("share"),
            F.when(was_ranked_last_week, F.lag("position").over(wallet_window)).alias(
                "previous_position"
            ),
        )
    )


def holder_mobility(spark: SparkSession, source: Source) -> DataFrame:
    """Count wallet transitions between balance bands from one month end to the next.

    Band 0 is a balance below one token, and band ``n`` is a balance whose integer part has ``n`` digits. ``from_band``
    is null for wallets with no state in the previous month. ``share`` is the fraction of the wallets in ``from_band``.
    """
    ledger = open_ledger(spark, source)
    holdings = get_holdings_as_of(
        ledger["accounts"], ledger.calendar.closes(month_of, "month"), ["balance"]
    )
    whole_tokens = F.expr(f"balance div {BASE_UNITS_PER_TOKEN}")
    wallet_window = Window.partitionBy("address").orderBy("month")
    return (
        holdings.withColumn(
            "to_band",
            F.when(whole_tokens > 0, F.length(whole_tokens.cast("string"))).otherwise(
                0
            ),
        )
        .withColumn("from_band", F.lag("to_band").over(wallet_window))
        .withColumn(
            "change", F.col("balance") - F.lag("balance", default=0).over(wallet_window)
        )
        .groupBy("month", "from_band", "to_band")
        .agg(
            F.count("*").alias("wallets"),
            scale_units(exact_sum("change")).alias("hnt_change"),
        )
        .withColumn(
            "share",
            F.col("wallets")
            / F.sum("wallets").over(Window.partitionBy("month", "from_band")),
        )
    )
