"""Exact binomial probabilities as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough iterations to narrow the unit interval to less than 1e-9.
_BISECTION_ITERATIONS = 30


def binomial_log_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the natural log of P(X <= ``successes``) for a binomial X with ``probability`` in (0, 1).

    Terms are accumulated with log-sum-exp, which avoids both approximation and underflow.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log(
            (trials - k + 1) / k * probability / (1 - probability)
        )
        log_cdf = F.greatest(acc["total"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_pmf))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * F.log1p(-probability)
    counts = F.array_remove(F.sequence(F.lit(0), F.least(successes, trials)), 0)
    return F.aggregate(
        counts,
        F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total")),
        add_term,
    )["total"]


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: float
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence ``1 - alpha``."""

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        too_high = binomial_log_cdf(successes, trials, midpoint) <= F.log(F.lit(alpha))
        return F.when(too_high, F.array(bounds[0], midpoint)).otherwise(
            F.array(midpoint, bounds[1])
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _BISECTION_ITERATIONS), F.lit([0.0, 1.0]), bisect_step
    )[1]
