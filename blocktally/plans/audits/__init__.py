"""Data quality audits: find rows that would break a report and reconcile figures that should match."""

from blocktally.plans.audits.consistency import (
    block_continuity_audit,
    repeated_key_audit,
)
from blocktally.plans.audits.reconciliation import (
    reward_attribution,
    reward_balance_reconciliation,
    securities_entitlement_audit,
    securities_share_check,
)
from blocktally.plans.audits.requests import request_audit
from blocktally.plans.audits.sampling import reward_audit_sample
from blocktally.plans.audits.staleness import stale_hex_audit, stale_price_audit
from blocktally.plans.audits.validation import invalid_hotspots, invalid_rewards

__all__ = [
    "block_continuity_audit",
    "invalid_hotspots",
    "invalid_rewards",
    "repeated_key_audit",
    "request_audit",
    "reward_attribution",
    "reward_audit_sample",
    "reward_balance_reconciliation",
    "securities_entitlement_audit",
    "securities_share_check",
    "stale_hex_audit",
    "stale_price_audit",
]
