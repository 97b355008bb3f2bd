"""Streaming jobs that update tables incrementally as rewards and wallet states arrive.

The ledger delivers late and duplicate rows, and no job here may drop late data. That rules out
watermarks, so state can never be evicted. Small state lives in Spark's state store. State that grows
with the history lives in Parquet tables partitioned by time or block, and each batch reads and writes
only the affected partitions.

Each job is a ``LiveJob`` class that runs on any stream, plus a function that backfills it from a ledger.
"""

from blocktally.streaming.balance_drops import BalanceDrops, stream_balance_drops
from blocktally.streaming.deliveries import (
    DistinctRewards,
    PricedRewards,
    stream_distinct_rewards,
    stream_priced_rewards,
)
from blocktally.streaming.job import LiveJob
from blocktally.streaming.reward_totals import (
    GatewayDays,
    HexWindows,
    PayoutStats,
    gateway_daily_refresh,
    stream_hex_rewards,
    stream_payout_stats,
)
from blocktally.streaming.sessions import EarningSessions, stream_earning_sessions
from blocktally.streaming.settlement import RewardSettlement, stream_reward_settlement
from blocktally.streaming.wallet_states import (
    LiveSupply,
    WalletStates,
    account_state_upsert,
    stream_supply,
)

__all__ = [
    "BalanceDrops",
    "DistinctRewards",
    "EarningSessions",
    "GatewayDays",
    "HexWindows",
    "LiveJob",
    "LiveSupply",
    "PayoutStats",
    "PricedRewards",
    "RewardSettlement",
    "WalletStates",
    "account_state_upsert",
    "gateway_daily_refresh",
    "stream_balance_drops",
    "stream_distinct_rewards",
    "stream_earning_sessions",
    "stream_hex_rewards",
    "stream_payout_stats",
    "stream_priced_rewards",
    "stream_reward_settlement",
    "stream_supply",
]
