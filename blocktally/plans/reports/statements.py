"""Account rewards report: wallet reward statements with USD values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.concurrency import run_concurrently
from blocktally.errors import require_empty
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.prices import STATEMENT_COLUMNS, reported_prices, statement_lines
from blocktally.operators.joins import Lookup
from blocktally.plans.reports.requests import (
    write_responses,
    validate_output_formats,
    statement_windows,
)
from blocktally.storage import checkpoint, job_folder

# Number of bins for the range join. Each request is replicated once per bin that it overlaps.
BLOCK_RANGE_BINS = 32


def account_rewards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Generate a statement for each row of ``reward_requests``.

    A statement lists every reward of the wallet between 00:00 UTC on the two dates, classified and valued
    in USD at the price as of its block. Multiple price reports for one block duplicate the reward row.
    Statements are written in ascending block order in the requested format; requests with an unknown
    format are recorded as rejected. If ``strict``, a missing block bound or price raises an error.
    """
    ledger = open_ledger(spark, source)
    accepted, rejected = validate_output_formats(ledger["reward_requests"])
    matched, prices = run_concurrently(
        spark,
        [
            partial(_get_requested_rewards, ledger, accepted, strict),
            lambda: reported_prices(ledger["oracle_prices"]),
        ],
    )
    if strict or not prices.is_small:
        # The strict check and a shuffled price lookup each rescan these rows; checkpoint to avoid recomputing the join.
        matched = checkpoint(matched)
    line_items = statement_lines(matched, prices).select(
        "request_id", "output_format", *STATEMENT_COLUMNS
    )
    if strict:
        require_empty(
            line_items.filter("usd_oracle_price IS NULL"),
            "a requested reward has no price",
        )
    output_dir = job_folder(spark, target, "account_rewards")
    return write_responses(
        line_items,
        rejected,
        output_dir,
        order=["block", "transaction_hash", "validator"],
    )


def join_rewards_by_block_range(rewards: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the rewards of its ``account`` between ``block_low`` and ``block_high``.

    The join key is the account and a block bin. This reduces skew from high-volume wallets and compares each
    reward only with the requests that overlap its bin. The min/max block and account filters are pushed down
    to the scan, so a single request reads little more than its own rows.
    """
    ranges = Lookup(
        requests.filter("block_low <= block_high"),
        low=F.min("block_low"),
        high=F.max("block_high"),
        first_account=F.min("account"),
        last_account=F.max("account"),
    )
    bounds = ranges.figures
    bin_size = (
        (bounds.high - bounds.low) // BLOCK_RANGE_BINS + 1 if ranges.row_count else 1
    )
    binned_requests = ranges.rows.selectExpr(
        "*",
        f"explode(sequence(block_low div {bin_size}, block_high div {bin_size})) AS stretch",
    )
    binned_rewards = rewards.filter(
        F.col("block").between(bounds.low, bounds.high)
        & F.col("account").between(bounds.first_account, bounds.last_account)
    ).selectExpr("*", f"block div {bin_size} AS stretch")
    joined = Lookup(binned_requests, stored=True).join(
        binned_rewards, ["account", "stretch"]
    )
    return joined.filter("block BETWEEN block_low AND block_high").drop("stretch")


def _get_requested_rewards(
    ledger: Ledger, requests: DataFrame, strict: bool
) -> DataFrame:
    block_ranges = ledger.calendar.resolve(statement_windows(requests), strict=strict)
    return join_rewards_by_block_range(
        ledger["rewards"],
        block_ranges.select(
            "request_id", "output_format", "account", "block_low", "block_high"
        ),
    )
