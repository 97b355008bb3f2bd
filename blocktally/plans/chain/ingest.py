"""Ingest the ledger from a database or files into a snapshot shared by all reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.concurrency import run_concurrently
from blocktally.functions.units import EXACT_DECIMAL_TYPE
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.sinks.editions import Editions
from blocktally.sinks.files import export_parquet
from blocktally.sources.schemas import LEDGER_SCHEMAS
from blocktally.storage import job_folder

_BOUNDED_TABLES = ("rewards", "accounts")

# SQL templates that encode each data type as a (number, text) pair, so that all columns can share one aggregation.
_VALUE_PAIR_TEMPLATES = {
    "bigint": "{0}, string(NULL)",
    "timestamp": "unix_micros({0}), string(NULL)",
    "string": "bigint(octet_length({0})), {0}",
}


def ledger_scan(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    low_block: int | None = None,
    high_block: int | None = None,
) -> DataFrame:
    """Snapshot the eight ledger tables to ``target/ledger_scan`` and return a profile of every column.

    That directory can then be the ``source`` of any job, which avoids repeated database scans. Rows are
    copied unchanged; the optional, inclusive block bounds filter ``rewards`` and ``accounts``. Each file of
    those two tables is sorted by block, so that late-arriving rows do not defeat data skipping for reports
    that cover only a few days. A missing table or column fails before anything is written.

    There is always one current snapshot. A rerun reuses it if the source and the bounds are unchanged, which
    takes one extra scan to verify for a database. Otherwise it replaces all eight tables atomically, so that
    no report reads a mix of two snapshots.
    """
    ledger = open_ledger(spark, source)
    tables = {name: ledger[name] for name in LEDGER_SCHEMAS}
    for name in _BOUNDED_TABLES:
        if low_block is not None:
            tables[name] = tables[name].filter(F.col("block") >= low_block)
        if high_block is not None:
            tables[name] = tables[name].filter(F.col("block") <= high_block)
        tables[name] = tables[name].sortWithinPartitions("block")

    output = Editions(job_folder(spark, target, "ledger_scan"))
    fingerprint = (
        f"{ledger.fingerprint(*LEDGER_SCHEMAS)}, blocks {low_block} to {high_block}"
    )
    if not output.is_made_from(fingerprint):
        with output.replacing(fingerprint) as folder:
            writes = [
                partial(export_parquet, df, folder / f"{name}.parquet")
                for name, df in tables.items()
            ]
            run_concurrently(spark, writes)
    snapshot_path = output.current().path
    return profile_columns(
        {
            name: spark.read.schema(schema).parquet(f"{snapshot_path}/{name}.parquet")
            for name, schema in LEDGER_SCHEMAS.items()
        }
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and checksum for each column of each table.

    The checksum is the sum of integer values, UTF-8 byte lengths of strings or epoch microseconds of timestamps.
    """
    value_counts = reduce(
        DataFrame.unionByName, (_count_values(name, df) for name, df in tables.items())
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("copies").alias("row_count"),
        F.expr("sum(if(number IS NULL, copies, 0)) AS null_count"),
        F.count("number").alias("distinct_count"),
        F.expr(
            f"cast(coalesce(sum(cast(number AS {EXACT_DECIMAL_TYPE}) * copies), 0) AS {EXACT_DECIMAL_TYPE}) AS checksum"
        ),
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    """Count each value's occurrences per column. Zero-count placeholder rows keep empty tables in the output."""
    stack_args = ", ".join(
        f"'{name}', {_VALUE_PAIR_TEMPLATES[data_type].format(name)}"
        for name, data_type in df.dtypes
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, number, text)"
        )
        .groupBy("column_name", "number", "text")
        .agg(F.count("*").alias("copies"))
    )
    placeholders = df.sparkSession.sql(
        f"SELECT explode(array{tuple(df.columns)}) AS column_name, 0L AS copies"
    )
    return value_counts.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "table_name", F.lit(table_name)
    )
