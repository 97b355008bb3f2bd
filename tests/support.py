"""Test helpers for comparing results and reading job output."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blocktally.catalog import Job, get_reference_sql
from blocktally.settings import BROADCAST_BYTES, CHUNK_WIDTH, ROWS_PER_KEY
from blocktally.sources.schemas import SCHEMAS

# Use narrow chunks and disable partition coalescing so small inputs still cross chunk and partition boundaries.
SMALL_CHUNKS_CONF = {
    CHUNK_WIDTH.key: 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Disable size-based broadcast joins and treat any key with a few rows as skewed.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES.key: -1,
    ROWS_PER_KEY.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_in_background(
    request: pytest.FixtureRequest, param_name: str, check: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``check`` to a thread pool for each value of ``param_name`` in the class's selected tests.

    Intended for use in class-scoped fixtures.
    """
    values = [
        test.callspec.params[param_name]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {value: pool.submit(check, value) for value in values}
    pool.shutdown(cancel_futures=True)


def arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table, treating naive timestamps as UTC."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or the name of a ledger table."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, resolved_schema), resolved_schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def connect_duckdb(ledger_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``ledger_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{ledger_dir}/{table}.parquet").create_view(table)
    return connection


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, job: Job, ledger_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the job's reference SQL run on ``ledger_dir``."""
    connection = connect_duckdb(ledger_dir)
    expected = connection.sql(get_reference_sql(job))
    assert df.columns == expected.columns
    assert_same_rows(collect_tuples(df), expected.fetchall())


def components(edges: Sequence[tuple]) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node: dict[object, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain`` without metadata truncation."""
    no_truncation = configured(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 9_999}
    )
    with no_truncation, redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_part_files(export_dir: Path) -> list[Path]:
    """Return an export's part files, sorted by name."""
    return sorted(export_dir.glob("part-*"))


def read_json_documents(export_dir: Path) -> list[dict]:
    """Read all documents from a JSON export, in order."""
    return [
        json.loads(line)
        for file in list_part_files(export_dir)
        for line in file.read_bytes().splitlines()
    ]


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        repr(value) if not isinstance(value, float) else "" for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
