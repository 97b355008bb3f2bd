"""Test that results stay correct when Spark repeatedly loses shuffle output."""

from __future__ import annotations

import threading

import pytest

from blocktally.catalog import JOBS
from tests.support import (
    NO_BROADCAST_CONF,
    SMALL_CHUNKS_CONF,
    assert_matches_sql,
    configured,
    run_checks_in_background,
)

# Together, these jobs cover salted joins, range sorts, chunked windows, iteration and streaming.
RECOVERABLE_JOBS = [
    "account_rewards",
    "holder_concentration",
    "disposal_cost_basis",
    "operator_clusters",
    "stream_supply",
]


def keep_losing_shuffle_output(spark, done: threading.Event) -> None:
    """Unregister map output until `done` is set. As with executor loss, fetches fail and Spark retries the stages."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    while not done.wait(0.7):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


class TestLostShuffleOutput:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, awkward):
        def check_job(name):
            assert_matches_sql(JOBS[name](spark, awkward), JOBS[name], awkward)

        done = threading.Event()
        fault_injector = threading.Thread(
            target=keep_losing_shuffle_output, args=(spark, done), daemon=True
        )
        fault_injector.start()
        with configured(spark, SMALL_CHUNKS_CONF | NO_BROADCAST_CONF):
            yield from run_checks_in_background(request, "name", check_job)
        injector_was_alive = fault_injector.is_alive()
        done.set()
        fault_injector.join()
        assert injector_was_alive

    @pytest.mark.parametrize("name", RECOVERABLE_JOBS)
    def test_result_matches_sql(self, outcomes, name):
        outcomes[name].result()
