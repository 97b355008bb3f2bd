"""Graph analyses of wallets linked by gateways and of adjacent hexes."""

from blocktally.plans.links.coverage import coverage_gaps, coverage_islands
from blocktally.plans.links.wallets import (
    handover_rank,
    operator_clusters,
    wallet_link_distance,
)

__all__ = [
    "coverage_gaps",
    "coverage_islands",
    "handover_rank",
    "operator_clusters",
    "wallet_link_distance",
]
