"""General-purpose, skew-tolerant DataFrame operators with no ledger-specific logic."""
