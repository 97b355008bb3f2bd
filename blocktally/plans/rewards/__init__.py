"""Reward analytics over the full history: totals, income, gateway histories and sketch-based estimates."""

from blocktally.plans.rewards.bridge import weekly_reward_bridge
from blocktally.plans.rewards.earners import (
    reward_concentration,
    validator_monthly_rewards,
)
from blocktally.plans.rewards.gateways import (
    gateway_payee_history,
    gateway_totals,
    reward_spikes,
)
from blocktally.plans.rewards.payouts import (
    daily_network_rewards,
    hourly_rewards,
    payout_totals,
)
from blocktally.plans.rewards.sketches import (
    approx_active_earners,
    approx_earner_overlap,
    approx_heavy_wallets,
    approx_reward_quantiles,
)

__all__ = [
    "approx_active_earners",
    "approx_earner_overlap",
    "approx_heavy_wallets",
    "approx_reward_quantiles",
    "daily_network_rewards",
    "gateway_payee_history",
    "gateway_totals",
    "hourly_rewards",
    "payout_totals",
    "reward_concentration",
    "reward_spikes",
    "validator_monthly_rewards",
    "weekly_reward_bridge",
]
