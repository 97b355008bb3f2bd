"""Ledger access and components shared across jobs: calendar, prices, wallet states and earnings."""

from blocktally.ledger.tables import Ledger, Source, open_ledger

__all__ = ["Ledger", "Source", "open_ledger"]
