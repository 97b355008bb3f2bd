"""Chain-level jobs: ledger ingestion, the block calendar and prices."""

from blocktally.plans.chain.ingest import ledger_scan
from blocktally.plans.chain.price_bars import daily_price_bars
from blocktally.plans.chain.timeline import (
    boundary_blocks,
    current_day_span,
    daily_block_spans,
)

__all__ = [
    "boundary_blocks",
    "current_day_span",
    "daily_block_spans",
    "daily_price_bars",
    "ledger_scan",
]
