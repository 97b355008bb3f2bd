"""The balance report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.ledger import Source, open_ledger
from blocktally.ledger.states import get_daily_max_balances, reported_balance_columns
from blocktally.operators.joins import Lookup
from blocktally.plans.reports.requests import (
    balance_windows,
    write_responses,
    validate_output_formats,
)
from blocktally.storage import job_folder


def balance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report a wallet's six balances for each date requested in ``balance_requests``.

    Each value is the *maximum* over the preceding day, excluding that day's first block, which is the one
    reported as ``block``. Balances are not forward-filled, so a day with no activity returns zeros; use
    ``wallet_closing_balances`` for true closing balances. A date missing either bound of its block range
    returns nulls, or raises if ``strict``. Responses are written in the requested order and format; requests
    for an unknown format are listed as rejected.
    """
    ledger = open_ledger(spark, source)
    accepted, rejected = validate_output_formats(ledger["balance_requests"])
    block_ranges = ledger.calendar.resolve(balance_windows(accepted), strict=strict)
    request_lookup = Lookup(
        block_ranges.withColumnsRenamed({"account": "address", "date_low": "day"}),
        first_address=F.min("address"),
        last_address=F.max("address"),
        ledger_days=F.expr(
            "collect_set(if(block_low < block_high, string(day), NULL))"
        ),
    )

    min_address = request_lookup.figures.first_address
    max_address = request_lookup.figures.last_address
    account_states = ledger["accounts"].filter(
        F.col("address").between(min_address, max_address)
    )
    days = [date.fromisoformat(day) for day in request_lookup.figures.ledger_days]
    daily_states = ledger.calendar.with_day(account_states, only=days, open_start=True)
    max_balances = get_daily_max_balances(
        request_lookup.prefilter(daily_states, ["address", "day"])
    )
    is_resolved = F.expr("block_low IS NOT NULL AND block_high IS NOT NULL")
    responses = (
        Lookup(max_balances)
        .join(request_lookup.rows, ["address", "day"], "left")
        .select(
            "request_id",
            "output_format",
            "position",
            F.col("date_high").alias("date"),
            F.col("block_low").alias("block"),
            *(
                F.when(is_resolved, value).alias(asset)
                for asset, value in reported_balance_columns().items()
            ),
        )
    )
    return write_responses(
        responses, rejected, job_folder(spark, target, "balance"), order=["position"]
    )
