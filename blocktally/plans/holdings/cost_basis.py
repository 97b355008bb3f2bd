"""First-in, first-out (FIFO) cost basis.

A balance increase is an acquisition, and a decrease is a disposal of the wallet's oldest units. Both are valued at the
price as of that block, or 0 before the first known price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.units import EXACT_DECIMAL_TYPE, usd_value
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import build_block_day_index
from blocktally.ledger.prices import highest_prices
from blocktally.ledger.states import get_balance_changes
from blocktally.operators.matching import match_fifo
from blocktally.operators.running import running_sum, with_running
from blocktally.storage import checkpoint


def disposal_cost_basis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each wallet's USD proceeds and the cost basis of its disposed and remaining tokens, for tax reporting.

    No lot queue is needed: the disposed portion of an acquisition depends only on the prior balance, which is
    consumed first, and on the total disposed of afterwards.
    """
    ledger = open_ledger(spark, source)
    balance_changes = checkpoint(
        get_balance_changes(ledger["accounts"])
        .filter("change <> 0")
        .selectExpr(
            "address",
            "block",
            "before",
            "greatest(change, 0) AS bought",
            "greatest(-change, 0) AS sold",
        )
    )
    sold_later = running_sum(f"cast(sold AS {EXACT_DECIMAL_TYPE})", descending=True)
    return (
        highest_prices(ledger["oracle_prices"])
        .join(
            with_running(balance_changes, ["address"], "block", sold_later=sold_later),
            "block",
            "left",
        )
        .fillna({"price": 0})
        .withColumn(
            "spent", F.expr("bigint(least(greatest(sold_later - before, 0), bought))")
        )
        .groupBy("address")
        .agg(
            F.max("sold_later").alias("disposed"),
            F.sum(usd_value("sold", "price")).alias("proceeds_usd"),
            F.sum(usd_value("spent", "price")).alias("cost_usd"),
            F.sum(usd_value(F.expr("bought - spent"), "price")).alias("held_cost_usd"),
        )
        .filter("disposed > 0")
    )


def disposal_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Match each disposal to the acquisition lots it consumed, with their holding period and USD gain.

    Each row is a line item of a capital gains statement; ``disposal_cost_basis`` returns the totals per wallet.
    ``held_days`` is null if the acquisition or disposal precedes the first known block and therefore has no date.
    """
    ledger = open_ledger(spark, source)
    lots = match_fifo(
        get_balance_changes(ledger["accounts"]), ["address"], "block", "change"
    )
    prices = highest_prices(ledger["oracle_prices"])
    day_index = build_block_day_index(ledger["blocks"])
    for side in ("added", "taken"):
        lots = day_index.join(
            prices.join(lots, f"{side}_at", "left"), f"{side}_at", "left"
        )
        lots = lots.fillna({"price": 0}).withColumnsRenamed(
            {"price": f"{side}_price", "day": f"{side}_on"}
        )
    return lots.select(
        "address",
        F.col("taken_at").alias("disposed_block"),
        F.col("added_at").alias("acquired_block"),
        "units",
        F.datediff("taken_on", "added_on").alias("held_days"),
        usd_value("units", "taken_price").alias("proceeds_usd"),
        usd_value("units", "added_price").alias("cost_usd"),
        usd_value(
            "units",
            F.col("taken_price").cast(EXACT_DECIMAL_TYPE) - F.col("added_price"),
        ).alias("gain_usd"),
    )
