"""Test that jobs match their reference SQL (if any), return their documented schema and handle empty tables.

The jobs in each test class run concurrently, because small inputs leave most cores idle.
"""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest

from blocktally.catalog import JOBS, get_reference_sql
from blocktally.plans.reports import REPORTS
from blocktally.sources.schemas import REQUEST_SCHEMAS
from tests.ledgers import make_dirty_tables, write_ledger
from tests.support import (
    NO_BROADCAST_CONF,
    SMALL_CHUNKS_CONF,
    assert_matches_sql,
    configured,
    run_checks_in_background,
    collect_tuples,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Non-default job arguments assumed by the reference SQL.
JOB_OPTIONS = {"current_day_span": {"clock": datetime(2024, 3, 10, 23, 45)}}

JOBS_DOC = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(re.findall(r"### `(\w+)`.*?```(.*?)```", JOBS_DOC, re.DOTALL))


def pytest_generate_tests(metafunc):
    metafunc.parametrize("name", metafunc.cls.jobs)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def quiet(tmp_path_factory) -> str:
    """Write a ledger with blocks and requests but no wallets, rewards or hotspots."""
    tables = {
        name: rows
        for name, rows in make_dirty_tables(seed=2).items()
        if name in ("blocks", *REQUEST_SCHEMAS)
    }
    return write_ledger(tmp_path_factory.mktemp("quiet"), **tables)


@pytest.fixture(scope="module")
def misdated(tmp_path_factory) -> str:
    """Write a ledger with two outlier block timestamps thousands of years apart."""
    tables = make_dirty_tables(seed=5)
    tables["blocks"] += [(1, datetime(1970, 1, 1)), (99_999, datetime(9999, 1, 1))]
    return write_ledger(tmp_path_factory.mktemp("misdated"), **tables)


def check_job(spark, ledger_path, job_name):
    result = JOBS[job_name](spark, ledger_path, **JOB_OPTIONS.get(job_name, {}))
    assert (
        ", ".join(map(" ".join, result.dtypes)).split()
        == DOCUMENTED_COLUMNS[job_name].split()
    )
    if job_name in JOBS_WITH_SQL:
        assert_matches_sql(result, JOBS[job_name], ledger_path)
    elif job_name == "report_run":
        assert {row[1:] for row in collect_tuples(result)} == {(0, 0.0, 0)}
    else:
        assert not collect_tuples(result)


class LedgerJobTestBase:
    """Base class that checks ``jobs`` against the fixture named by ``ledger``, using the Spark config ``conf``."""

    ledger: str
    jobs = JOBS_WITH_SQL
    conf = SMALL_CHUNKS_CONF

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark):
        ledger_path = request.getfixturevalue(cls.ledger)
        with configured(spark, cls.conf):
            yield from run_checks_in_background(
                request, "name", lambda name: check_job(spark, ledger_path, name)
            )

    def test_result(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardLedger(LedgerJobTestBase):
    ledger = "awkward"


class TestAwkwardLedgerWithoutBroadcasts(LedgerJobTestBase):
    ledger = "awkward"
    conf = SMALL_CHUNKS_CONF | NO_BROADCAST_CONF


class TestGeneratedLedger(LedgerJobTestBase):
    ledger = "generated"
    conf = {}


class TestEmptyLedger(LedgerJobTestBase):
    ledger = "empty"
    jobs = list(JOBS)
    conf = {}


class TestChainWithoutActivity(LedgerJobTestBase):
    ledger = "quiet"
    jobs = [name for name in JOBS_WITH_SQL if "blocks" in get_reference_sql(JOBS[name])]
    conf = {}


class TestMisdatedBlocks(LedgerJobTestBase):
    ledger = "misdated"
    jobs = [name for name in JOBS_WITH_SQL if name in REPORTS]
    conf = {}
