"""Wallet holdings: supply, concentration, balance histories and cost basis."""

from blocktally.plans.holdings.cost_basis import disposal_cost_basis, disposal_lots
from blocktally.plans.holdings.dormancy import dormant_supply
from blocktally.plans.holdings.histories import (
    average_wallet_balance,
    balance_history_intervals,
    peak_balances,
)
from blocktally.plans.holdings.holders import (
    asset_totals,
    holder_concentration,
    holder_mobility,
    top_holders,
)
from blocktally.plans.holdings.snapshots import (
    all_wallet_daily_balances,
    wallet_closing_balances,
)
from blocktally.plans.holdings.staking import staking_yield
from blocktally.plans.holdings.totals import (
    daily_circulating_supply,
    daily_supply,
    daily_token_flow,
)

__all__ = [
    "all_wallet_daily_balances",
    "asset_totals",
    "average_wallet_balance",
    "balance_history_intervals",
    "daily_circulating_supply",
    "daily_supply",
    "daily_token_flow",
    "disposal_cost_basis",
    "disposal_lots",
    "dormant_supply",
    "holder_concentration",
    "holder_mobility",
    "peak_balances",
    "staking_yield",
    "top_holders",
    "wallet_closing_balances",
]
