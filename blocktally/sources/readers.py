"""Readers that load a table with its declared schema, or raise a clear error if a table or column is missing."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from blocktally.errors import LedgerError
from blocktally.sources.schemas import SCHEMAS, conform_to_schema, require_columns

# Integer partition column for parallel JDBC reads of each table that grows with the chain.
SPLIT_COLUMNS = {
    "blocks": "height",
    "accounts": "block",
    "rewards": "block",
    "oracle_prices": "block",
}

# The other growing tables are range-partitioned at quantiles of these keys, which are strings or may be skewed.
SPLIT_KEYS = {
    "gateway_inventory": "address",
    "gateway_status": "address",
    "locations": "location",
    "reward_requests": "request_id",
    "balance_requests": "request_id",
}

DATABASE_SCHEMES = ("jdbc:", "postgres://", "postgresql://")


class TableSource(Protocol):
    """Interface for reading the ledger's tables."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` with its declared schema."""


@dataclass(frozen=True)
class ParquetSource:
    """A folder in which each table is a Parquet file or directory named ``<table>.parquet``."""

    folder: str

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table``, validating its columns first because Spark would read a missing column as nulls."""
        try:
            actual_columns = spark.read.parquet(self.path(table)).columns
        except AnalysisException as error:
            raise LedgerError(
                f"table {table} cannot be read from {self.path(table)}"
            ) from error
        require_columns(table, actual_columns)
        return (
            spark.read.schema(SCHEMAS[table])
            .parquet(self.path(table))
            .select(SCHEMAS[table].names)
        )


@dataclass(frozen=True)
class JdbcSource:
    """A relational database, such as PostgreSQL, whose JDBC driver is on Spark's classpath.

    Filters and projections are pushed down to the database. Large tables are read in up to ``connections``
    parallel partitions. ``options`` are Spark's JDBC options, for example ``user`` and ``password``; a
    ``numPartitions`` option overrides ``connections``.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def __repr__(self) -> str:
        """Show the database address without credentials, keeping only parameters that select the database or schema."""
        address = re.sub(
            r"\A((?:\w+:)+(?://)?).*@", r"\1", re.split("[?;]", self.url)[0]
        )
        database_params = re.findall(
            r"(?i)[?;&]((?:database|databaseName|currentSchema|schema)=[^;&]*)",
            self.url,
        )
        return f"JdbcSource({', '.join([address, *database_params])})"

    @classmethod
    def at(cls, url: str, options: Mapping[str, str] | None = None) -> JdbcSource:
        """Create a source from a ``jdbc:`` or ``postgres://`` URL.

        Credentials in a ``postgres://`` URL are moved into the options to keep them out of logs.
        """
        if not url.startswith(DATABASE_SCHEMES):
            raise LedgerError(
                f"a database URL must start with one of {', '.join(DATABASE_SCHEMES)}"
            )
        if url.startswith("jdbc:"):
            return cls(url, options or {})
        parsed_url = urlsplit(url)
        credentials = {"user": parsed_url.username, "password": parsed_url.password}
        credential_options = {
            name: unquote(value)
            for name, value in credentials.items()
            if value is not None
        }
        address = parsed_url._replace(
            scheme="postgresql", netloc=parsed_url.netloc.rpartition("@")[2]
        ).geturl()
        return cls(f"jdbc:{address}", {**credential_options, **(options or {})})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` and cast it to its declared schema."""
        try:
            df = conform_to_schema(table, self._load(spark, dbtable=table))
        except (Py4JJavaError, PySparkException) as error:
            raise LedgerError(
                f"table {table} cannot be read from the database"
            ) from error
        options = {name.lower(): value for name, value in self.options.items()}
        num_partitions = int(options.get("numpartitions", self.connections))
        if table in SPLIT_KEYS and (
            predicates := self._key_ranges(spark, table, num_partitions)
        ):
            return conform_to_schema(
                table,
                spark.read.jdbc(
                    self.url, table, predicates=predicates, properties=self._settings()
                ),
            )
        partition_col = SPLIT_COLUMNS.get(table)
        if partition_col is None:
            return df
        lower, upper = self._load(
            spark,
            query=f"SELECT min({partition_col}) AS lo, max({partition_col}) AS hi FROM {table}",
        ).first()
        if lower is None:
            return df
        partition_options = {
            "partitionColumn": partition_col,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": num_partitions,
        }
        return conform_to_schema(
            table, self._load(spark, dbtable=table, **partition_options)
        )

    def _key_ranges(
        self, spark: SparkSession, table: str, num_partitions: int
    ) -> list[str]:
        """Build predicates that split ``table`` into roughly equal key ranges, using the database's own sort order."""
        key = SPLIT_KEYS[table]
        (row_count,) = self._load(
            spark, query=f"SELECT count(*) AS n FROM {table}"
        ).first()
        boundary_queries = [
            f"SELECT {offset} AS place, cut FROM (SELECT {key} AS cut FROM {table} ORDER BY {key}"
            f" OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY) probe"
            for offset in sorted(
                {row_count * i // num_partitions for i in range(num_partitions)} - {0}
            )
        ]
        boundary_rows = (
            sorted(
                self._load(spark, query=" UNION ALL ".join(boundary_queries)).collect()
            )
            if boundary_queries
            else []
        )
        # A boundary that would need SQL escaping is skipped, which merges the two adjacent ranges.
        safe_literals = (
            repr(value)
            for _, value in boundary_rows
            if value is not None and re.fullmatch(r"[\w-]+", str(value), re.ASCII)
        )
        boundaries = list(dict.fromkeys(safe_literals))
        inner_ranges = [
            f"{key} >= {lower} AND {key} < {upper}"
            for lower, upper in pairwise(boundaries)
        ]
        return (
            [
                f"{key} < {boundaries[0]} OR {key} IS NULL",
                *inner_ranges,
                f"{key} >= {boundaries[-1]}",
            ]
            if boundaries
            else []
        )

    def _settings(self) -> dict[str, str]:
        overrides = {name: str(value) for name, value in self.options.items()}
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **overrides}

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"url": self.url, **self._settings(), **options})
            .load()
        )
