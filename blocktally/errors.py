"""The library's exception type and the validation helper used by strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LedgerError(Exception):
    """Raised when a job cannot continue because of invalid arguments or ledger data."""


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``LedgerError`` with a sample row if ``invalid_df`` is not empty."""
    sample_row = invalid_df.first()
    if sample_row is not None:
        raise LedgerError(f"{message}, for example {sample_row.asDict()}")
