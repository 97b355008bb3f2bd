"""Expressions that classify rewards by ``gateway``, and the allowed values of hotspot fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel gateway value that identifies a securities payout rather than a device reward.
SECURITIES_GATEWAY = "1Wh4bh"

# Hotspot modes and statuses defined by the ledger.
MODES = ("dataonly", "full", "light")
STATUSES = ("online", "offline")


def is_securities(sentinel: str = SECURITIES_GATEWAY) -> Column:
    """Return whether the reward is a securities payout. The result is never null."""
    return F.col("gateway").eqNullSafe(sentinel)


def is_device(sentinel: str = SECURITIES_GATEWAY) -> Column:
    """Return whether a real gateway earned the reward. As a filter, this also drops null gateways."""
    return F.col("gateway") != sentinel


def reward_type(sentinel: str = SECURITIES_GATEWAY) -> Column:
    """Return ``securities`` for securities payouts and ``validator`` for all others, including null gateways."""
    return F.when(is_securities(sentinel), "securities").otherwise("validator")


def device_gateway(sentinel: str = SECURITIES_GATEWAY) -> Column:
    """Return the gateway, or null if it is the securities sentinel."""
    return F.nullif("gateway", F.lit(sentinel))


def normalize_mode() -> Column:
    """Return the hotspot's mode if it is in ``MODES``, otherwise ``unknown``."""
    return F.when(F.col("mode").isin(*MODES), F.col("mode")).otherwise("unknown")
