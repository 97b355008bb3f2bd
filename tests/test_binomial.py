"""Test binomial tail probabilities and confidence bounds against exact arithmetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from blocktally.functions.binomial import binomial_log_cdf, clopper_pearson_upper_bound
from tests.support import create_df, collect_tuples


def test_log_cdf_is_accurate_even_when_probability_underflows(spark):
    cases = [(0, 0), (0, 7), (3, 7), (7, 7), (9, 7), (40, 5_000)]
    df = create_df(spark, cases, "hits long, trials long").coalesce(1)
    actual = collect_tuples(
        df.select(binomial_log_cdf(F.col("hits"), F.col("trials"), F.lit(0.5)))
    )
    expected = [
        math.log(sum(math.comb(n, k) for k in range(successes + 1))) - n * math.log(2)
        for successes, n in cases
    ]
    assert [value for (value,) in actual] == pytest.approx(expected, abs=1e-9)


def test_upper_bound_for_zero_and_all_successes(spark):
    bounds = (
        clopper_pearson_upper_bound(F.lit(successes), F.lit(100), 0.05).alias(
            f"for {successes}"
        )
        for successes in (0, 100)
    )
    assert collect_tuples(spark.range(1).select(*bounds)) == [
        pytest.approx((1 - 0.05**0.01, 1.0))
    ]
