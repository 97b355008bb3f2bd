"""The seven standard reports. Each processes an entire table of requests in one pass.

With ``strict``, unresolvable requests raise an error instead of returning nulls. Reports never overwrite existing output.
"""

from blocktally.plans.reports.balances import balance
from blocktally.plans.reports.directory import hotspots
from blocktally.plans.reports.hexes import hex_rewards
from blocktally.plans.reports.network import network_rewards
from blocktally.plans.reports.requests import Request
from blocktally.plans.reports.run import REPORTS, report_run
from blocktally.plans.reports.spans import block_span
from blocktally.plans.reports.statements import account_rewards
from blocktally.plans.reports.token_supply import supply

__all__ = [
    "REPORTS",
    "Request",
    "account_rewards",
    "balance",
    "block_span",
    "hex_rewards",
    "hotspots",
    "network_rewards",
    "report_run",
    "supply",
]
