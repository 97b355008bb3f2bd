"""Spark session and ledger fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blocktally import build_session
from tests.ledgers import make_dirty_tables, make_example_tables, write_ledger
from tests.support import NO_BROADCAST_CONF, SMALL_CHUNKS_CONF, configured

# Tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler and concurrent GC only add overhead.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session with a time zone far from UTC, to catch results that depend on the session time zone."""
    session = build_session(
        "local[8]",
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def split(spark: SparkSession) -> Iterator[SparkSession]:
    """Spark session with small chunks and no partition coalescing, so small inputs span chunks and partitions."""
    with configured(spark, SMALL_CHUNKS_CONF):
        yield spark


@pytest.fixture
def shuffled(split: SparkSession) -> Iterator[SparkSession]:
    """Spark session with broadcasting disabled and a skew threshold that treats any key with a few rows as hot."""
    with configured(split, NO_BROADCAST_CONF):
        yield split


@pytest.fixture(params=["split", "shuffled"])
def any_strategy(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with broadcast joins and once with salted joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated ledgers sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir: Path) -> str:
    """Path to a realistic three-month ledger with about 60,000 rewards."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case ledger with many ties, duplicates, nulls and extreme values."""
    return write_ledger(tmp_path_factory.mktemp("awkward"), **make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def worked(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a seven-block example ledger, small enough to verify every report by hand."""
    return write_ledger(tmp_path_factory.mktemp("worked"), **make_example_tables())


@pytest.fixture(params=["awkward", "generated"])
def ledger(request: pytest.FixtureRequest) -> str:
    """Run a test against both the edge-case ledger and the generated ledger."""
    return request.getfixturevalue(request.param)
