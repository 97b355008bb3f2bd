"""Token supply report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.errors import require_empty
from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.states import compute_peak_supply
from blocktally.operators.segments import Segments
from blocktally.sinks.files import export, parse_format
from blocktally.storage import job_folder


def supply(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
    output_format: str | None = None,
) -> DataFrame:
    """Report the token supply as of 00:00 UTC on each ``report_date`` of ``report_windows``.

    Supply is the sum of every wallet's *peak* balance to date. Spending never lowers it, and transferred tokens
    are double-counted; use ``daily_circulating_supply`` for actual holdings. A date before the first block
    yields nulls, or raises if ``strict``. Output is written in request order, as JSON or CSV.
    """
    output_format = parse_format(output_format)
    ledger = open_ledger(spark, source)
    dates = ledger["report_windows"].selectExpr("window_id", "report_date AS date")
    cutoffs = dates.withColumn("cutoff", ledger.calendar.block_before("date"))
    if strict:
        require_empty(
            cutoffs.filter("cutoff IS NULL"), "a date lies before the first block"
        )
    # Cutoffs come from the calendar, so there is at most one per day regardless of the number of requests.
    totals = compute_peak_supply(
        ledger["accounts"], Segments.at(cutoffs.select("cutoff").distinct())
    )
    report = cutoffs.join(F.broadcast(totals), "cutoff", "left").select(
        "window_id",
        "date",
        F.col("cutoff").alias("block"),
        scale_units("peak_total").alias("hnt"),
    )
    output_dir = job_folder(spark, target, "supply")
    return export(
        report.orderBy("window_id"), output_dir / output_format, output_format
    )
