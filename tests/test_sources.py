"""Test reading the ledger from files, DataFrames and JDBC, and copying it with ``ledger_scan``."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blocktally import Ledger, LedgerError, open_ledger
from blocktally.cli import main
from blocktally.plans.chain import ledger_scan
from blocktally.plans.holdings import daily_supply
from blocktally.plans.reports import report_run
from blocktally.sources import JdbcSource
from blocktally.sources.schemas import LEDGER_SCHEMAS, SCHEMAS
from tests.ledgers import make_example_tables, write_ledger
from tests.support import assert_matches_sql, create_df, physical_plan, collect_tuples

SQL_TYPES = {
    "bigint": "BIGINT",
    "string": "VARCHAR(99)",
    "timestamp": "TIMESTAMP",
    "date": "DATE",
}


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory) -> str:
    """Load the example ledger into Spark's bundled in-memory Derby database and return its JDBC URL."""
    jvm, url = spark._jvm, "jdbc:derby:memory:ledger"
    jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    statement = jvm.java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    for table, schema in LEDGER_SCHEMAS.items():
        columns = ", ".join(
            f"{field.name} {SQL_TYPES[field.dataType.simpleString()]}"
            for field in schema
        )
        statement.execute(f"CREATE TABLE {table} ({columns})")
        for row in make_example_tables()[table]:
            values = (
                (
                    "NULL"
                    if value is None
                    else value if isinstance(value, int) else f"'{value}'"
                )
                for value in row
            )
            statement.execute(
                f"INSERT INTO {table} VALUES ({', '.join(map(str, values))})"
            )
    return url


def test_ledger_scan_copies_jdbc_source_unchanged(spark, database_url, worked):
    assert_matches_sql(ledger_scan(spark, database_url), ledger_scan, worked)


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, database_url):
    rewards_df = open_ledger(spark, JdbcSource(database_url, connections=3))[
        "rewards"
    ].filter("block >= 4")
    assert "[numPartitions=3]" in physical_plan(
        rewards_df
    ) and "GreaterThanOrEqual(BLOCK,4)" in physical_plan(rewards_df)
    assert rewards_df.count() == 3


@pytest.mark.parametrize(
    "table", ["gateway_inventory", "gateway_status", "locations", "reward_requests"]
)
def test_jdbc_partitions_are_balanced_for_skewed_keys(spark, database_url, table):
    url = f"{database_url}_{table}"
    key_field = SCHEMAS[table][0]
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    columns = ", ".join(
        f"{field.name} {SQL_TYPES[field.dataType.simpleString()]}"
        for field in SCHEMAS[table]
    )
    keys = [n**3 if key_field.name == "request_id" else f"k{n**3}" for n in range(40)]
    statement.execute(f"CREATE TABLE {table} ({columns})")
    statement.execute(
        f"INSERT INTO {table} ({key_field.name}) VALUES {', '.join(f'({value!r})' for value in keys)}, (NULL)"
    )
    df = open_ledger(spark, JdbcSource(url, {"numPartitions": "4"}))[table]
    assert sorted(
        row_count
        for _, row_count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ) == [10, 10, 10, 11]
    assert df.filter(F.col(key_field.name) == keys[7]).count() == 1


def test_report_run_does_not_resume_with_different_database(
    spark, database_url, tmp_path
):
    report_run(spark, database_url, str(tmp_path), ["hotspots"])
    with pytest.raises(LedgerError, match="other arguments"):
        report_run(spark, f"{database_url}_other", str(tmp_path), ["hotspots"])


def test_cli_forwards_jdbc_options(spark, database_url, tmp_path):
    options_file = tmp_path / "jdbc.properties"
    command = [
        "run",
        "daily_block_spans",
        "--source",
        database_url,
        "--target",
        str(tmp_path),
    ]
    options_file.write_text("# rows per fetch\nfetchsize = 2\n")
    assert main([*command, "--jdbc-options", str(options_file)]) == 0
    options_file.write_text("fetchsize = -2\n")
    with pytest.raises(Exception, match="'-2' for Statement.setFetchSize"):
        main([*command, "--jdbc-options", str(options_file)])


def test_cli_reads_database_url_from_environment(
    spark, database_url, tmp_path, monkeypatch
):
    monkeypatch.setenv("DATABASE_URL", database_url)
    assert main(["run", "daily_block_spans", "--target", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "daily_block_spans/table")).count() > 0


def test_credentials_are_extracted_from_postgres_url_and_redacted(spark):
    # The host and credentials are dummy values.
    source = open_ledger(
        spark, "postgres://reader:p%40ss@db.example:5433/ledger?sslmode=require"
    ).source
    assert source.url == "jdbc:postgresql://db.example:5433/ledger?sslmode=require"
    assert source.options == {"user": "reader", "password": "p@ss"}
    assert "reader" not in repr(source)
    mysql_source = JdbcSource(
        "jdbc:mysql://reader:secret@db.example/ledger?password=secret&currentSchema=main"
    )
    assert (
        repr(mysql_source)
        == "JdbcSource(jdbc:mysql://db.example/ledger, currentSchema=main)"
    )


def test_missing_jdbc_table_error_includes_table_name(spark, database_url):
    with pytest.raises(LedgerError, match="table report_windows"):
        open_ledger(spark, database_url)["report_windows"]


def test_missing_table_or_column_fails_before_copying(spark, tmp_path):
    with pytest.raises(LedgerError, match="table blocks cannot be read"):
        ledger_scan(spark, tmp_path, str(tmp_path / "copy"))
    source = write_ledger(tmp_path / "ledger")
    pq.write_table(pa.table({"block": [1]}), f"{source}/oracle_prices.parquet")
    with pytest.raises(LedgerError, match="oracle_prices lacks the column.* price"):
        ledger_scan(spark, source, str(tmp_path / "copy"))
    assert os.listdir(tmp_path) == ["ledger"]


def test_ledger_scan_rerun_replaces_copy_and_jobs_can_read_it(spark, worked, tmp_path):
    bounded_scan_df = ledger_scan(
        spark, worked, str(tmp_path), low_block=2, high_block=3
    )
    row_counts = dict(collect_tuples(bounded_scan_df.select("table_name", "row_count")))
    assert (
        row_counts["rewards"],
        row_counts["accounts"],
        row_counts["blocks"],
        row_counts["oracle_prices"],
    ) == (4, 3, 7, 2)
    assert_matches_sql(ledger_scan(spark, worked, str(tmp_path)), ledger_scan, worked)
    assert_matches_sql(
        ledger_scan(spark, (tmp_path / "ledger_scan").as_uri(), str(tmp_path)),
        ledger_scan,
        worked,
    )
    assert_matches_sql(
        daily_supply(spark, tmp_path / "ledger_scan"), daily_supply, worked
    )


def test_ledger_scan_recopies_only_when_source_changes(spark, tmp_path):
    source = write_ledger(tmp_path / "ledger", oracle_prices=[(1, 5)])
    for _ in range(2):
        ledger_scan(spark, source, str(tmp_path))
    assert len(list(tmp_path.glob("ledger_scan/*/oracle_prices.parquet"))) == 1
    ledger_scan(
        spark, write_ledger(tmp_path / "ledger", oracle_prices=[(1, 6)]), str(tmp_path)
    )
    assert collect_tuples(
        open_ledger(spark, tmp_path / "ledger_scan")["oracle_prices"]
    ) == [(1, 6)]


def test_dataframes_are_conformed_to_schema_and_ntz_timestamps_are_utc(spark):
    # This wall-clock time does not exist in the session time zone (daylight saving gap).
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    input_df = create_df(
        spark,
        [("spare", timestamp, 7)],
        "note string, TIMESTAMP timestamp_ntz, height int",
    )
    blocks_df = Ledger(spark, tables={"blocks": input_df})["blocks"]
    assert blocks_df.dtypes == [("height", "bigint"), ("timestamp", "timestamp")]
    assert collect_tuples(blocks_df) == [(7, timestamp)]
