"""Lazily loaded ledger tables."""

from __future__ import annotations

import os
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blocktally.errors import LedgerError
from blocktally.ledger.calendar import BlockCalendar
from blocktally.sinks.editions import Editions
from blocktally.sources import JdbcSource, ParquetSource, TableSource
from blocktally.sources.readers import DATABASE_SCHEMES
from blocktally.sources.schemas import SCHEMAS, conform_to_schema
from blocktally.storage import Folder, fingerprint


class Ledger:
    """Provides tables by name, e.g. ``ledger["rewards"]``. DataFrames passed in ``tables`` override the source.

    Jobs that share a ``Ledger`` reuse its file listings and calendar, including across threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TableSource | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source = source
        self._given = {
            name: conform_to_schema(_validate_table_name(name), df)
            for name, df in (tables or {}).items()
        }
        self._tables = dict(self._given)
        self._calendar: BlockCalendar | None = None
        self._locks = {name: threading.Lock() for name in (*SCHEMAS, "calendar")}

    def __getitem__(self, table: str) -> DataFrame:
        with self._locks[_validate_table_name(table)]:
            if table not in self._tables:
                if self.source is None:
                    raise LedgerError(f"table {table} was not given")
                self._tables[table] = self.source.read(self.spark, table)
            return self._tables[table]

    def with_tables(self, **tables: DataFrame) -> Ledger:
        """Return a copy of this ledger with the given tables overridden, typically the request tables."""
        return Ledger(self.spark, self.source, {**self._given, **tables})

    def folder_of(self, table: str) -> str | None:
        """Return the table's Parquet directory, or None if it comes from a database or a DataFrame."""
        is_file_backed = (
            isinstance(self.source, ParquetSource) and table not in self._given
        )
        return self.source.path(table) if is_file_backed else None

    def fingerprint(self, *tables: str) -> str:
        """Fingerprint the tables for change detection, using file listings where available and all rows otherwise."""
        inputs = {}
        for table in tables:
            df, folder = self[table], self.folder_of(table)
            inputs[table] = Folder(self.spark, folder).listing() if folder else df
        return fingerprint(inputs)

    def identity(self) -> str:
        """Return an identifier for this ledger, built from its source and a fingerprint of any overridden tables."""
        return (
            f"{self.source!r} with {self.fingerprint(*self._given)}"
            if self._given
            else repr(self.source)
        )

    @property
    def calendar(self) -> BlockCalendar:
        """The calendar that maps each day to its block range."""
        with self._locks["calendar"]:
            if self._calendar is None:
                self._calendar = BlockCalendar(self["blocks"])
            return self._calendar


Source = str | os.PathLike | TableSource | Ledger


def open_ledger(spark: SparkSession, source: Source) -> Ledger:
    """Resolve a job's ``source`` (a directory, database URL, table source or ``Ledger``) to a ``Ledger``.

    A directory maintained by ``ledger_scan`` resolves to the version that is current at call time.
    """
    if isinstance(source, Ledger):
        return source
    if not isinstance(source, (str, os.PathLike)):
        return Ledger(spark, source)
    location = os.fspath(source)
    if location.startswith(DATABASE_SCHEMES):
        return Ledger(spark, JdbcSource.at(location))
    current_version = Editions(Folder(spark, location)).current()
    return Ledger(
        spark, ParquetSource(current_version.path if current_version else location)
    )


def _validate_table_name(table: str) -> str:
    if table not in SCHEMAS:
        raise LedgerError(
            f"unknown table {table!r}; expected one of {', '.join(SCHEMAS)}"
        )
    return table
