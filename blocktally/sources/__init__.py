"""Data sources for the ledger's tables: a folder of Parquet tables or a relational database."""

from blocktally.sources.readers import JdbcSource, ParquetSource, TableSource

__all__ = ["JdbcSource", "ParquetSource", "TableSource"]
