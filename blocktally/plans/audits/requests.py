"""Diagnose wallet report requests that are rejected or return no rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.ledger import Source, open_ledger
from blocktally.operators.joins import Lookup
from blocktally.plans.reports.requests import (
    balance_windows,
    validate_output_formats,
    statement_windows,
)


def request_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each statement or balance request with every reason why it is rejected or returns no rows.

    The reports give the same result for a mistyped wallet as for an inactive one; this audit distinguishes them.
    The reasons are ``unknown_format``, ``unknown_wallet`` (no row in the report's source table),
    ``no_dates`` and ``outside_ledger`` (a date window resolves to a null block bound).
    """
    ledger = open_ledger(spark, source)
    statement_requests = ledger["reward_requests"]
    balance_requests = ledger["balance_requests"]
    reward_wallets = ledger["rewards"].select("account")
    balance_wallets = ledger["accounts"].selectExpr("address AS account")
    invalid_by_report = {
        "account_rewards": _find_invalid_requests(
            statement_requests,
            ledger.calendar.resolve(statement_windows(statement_requests)),
            reward_wallets,
        ),
        "balance": _find_invalid_requests(
            balance_requests,
            ledger.calendar.resolve(balance_windows(balance_requests)),
            balance_wallets,
        ),
    }
    invalid_by_report["balance"]["no_dates"] = balance_requests.filter(
        "size(end_dates) = 0"
    )
    reason_dfs = (
        requests.select(
            F.lit(report).alias("report"), "request_id", F.lit(reason).alias("reason")
        )
        for report, by_reason in invalid_by_report.items()
        for reason, requests in by_reason.items()
    )
    return reduce(DataFrame.unionByName, reason_dfs)


def _find_invalid_requests(
    requests: DataFrame, spans: DataFrame, wallets: DataFrame
) -> dict[str, DataFrame]:
    """Return the invalid requests, keyed by reason."""
    requested_wallets = Lookup(requests.select("account").distinct())
    unknown_wallets = requested_wallets.rows.join(
        requested_wallets.prefilter(wallets, ["account"]).distinct(),
        "account",
        "left_anti",
    )
    _, rejected = validate_output_formats(requests)
    return {
        "unknown_format": rejected,
        "unknown_wallet": Lookup(unknown_wallets).join(requests, ["account"]),
        "outside_ledger": spans.filter("block_low IS NULL OR block_high IS NULL")
        .select("request_id")
        .distinct(),
    }
