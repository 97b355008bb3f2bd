"""Daily balance snapshots for all wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.prices import highest_prices
from blocktally.ledger.states import (
    get_daily_max_balances,
    get_holdings_as_of,
    reported_balance_columns,
)


def all_wallet_daily_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the balance report (the previous day's maximum balances) for every wallet and date with a state."""
    ledger = open_ledger(spark, source)
    max_balances = get_daily_max_balances(
        ledger.calendar.with_day(ledger["accounts"], open_start=True)
    )
    balance_columns = (
        column.alias(asset) for asset, column in reported_balance_columns().items()
    )
    first_block = ledger.calendar.block_after("day")
    return max_balances.select(
        "address",
        F.date_add("day", 1).alias("date"),
        first_block.alias("block"),
        *balance_columns,
    )


def wallet_closing_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each wallet's actual end-of-day balance and USD value, forward-filled over days without activity.

    A wallet appears from its first state onward; ``state_block`` is the block of the state used. ``usd_value`` includes
    both liquid and staked tokens, and is null before the first known price.
    """
    ledger = open_ledger(spark, source)
    day_cutoffs = ledger.calendar.days().selectExpr("day", "block_high AS cutoff")
    priced_cutoffs = highest_prices(ledger["oracle_prices"]).join(
        day_cutoffs, "cutoff", "left"
    )
    liquid_hnt = scale_units("balance")
    staked_hnt = scale_units("staked_balance")
    return get_holdings_as_of(
        ledger["accounts"], priced_cutoffs, ["balance", "staked_balance"]
    ).select(
        "address",
        "day",
        "state_block",
        liquid_hnt.alias("hnt"),
        staked_hnt.alias("staked_hnt"),
        ((liquid_hnt + staked_hnt) * scale_units("price")).alias("usd_value"),
    )
