"""Build report requests from tables or arguments, and read and write their responses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blocktally.concurrency import run_concurrently
from blocktally.errors import LedgerError, require_empty
from blocktally.functions.times import (
    timestamp_to_utc_date,
    window_from_days,
    window_from_range,
)
from blocktally.ledger import Ledger
from blocktally.sinks.files import FORMATS, export, export_json, read_export
from blocktally.sources.schemas import REQUEST_SCHEMAS
from blocktally.storage import Folder, checkpoint

_REQUESTED_FORMAT_SQL = r"""CASE WHEN output_format IS NULL OR output_format RLIKE r'(?i)\Ajson\z' THEN 'json'
                         WHEN output_format RLIKE r'(?i)\Acsv\z' THEN 'csv' END"""

# Sentinel offset in days from the Unix epoch, outside the range of valid timestamps.
_MAX_WINDOW_DAYS = 1_000_000_000


@dataclass(frozen=True)
class Request:
    """A single request passed as arguments instead of through the request tables.

    The window reports and ``supply`` run for each of ``dates``, with ``days`` as the signed window length.
    ``balance`` also requires ``account``. ``account_rewards`` requires ``account`` and exactly two dates,
    the bounds of the statement period.
    """

    dates: tuple[date, ...] = ()
    days: int | None = None
    account: str | None = None

    def as_table(
        self, spark: SparkSession, table_name: str, output_format: str
    ) -> DataFrame:
        """Convert this request to a DataFrame with the schema of the given request table."""
        if table_name == "report_windows":
            self._need(bool(self.dates), "at least one date")
            records = [
                (window_id, day, self.days)
                for window_id, day in enumerate(self.dates, start=1)
            ]
        elif table_name == "reward_requests":
            self._need(
                self.account is not None and len(self.dates) == 2,
                "an account and exactly two dates",
            )
            records = [(1, self.account, *self.dates, output_format)]
        else:
            self._need(
                self.account is not None and bool(self.dates),
                "an account and at least one date",
            )
            records = [(1, self.account, list(self.dates), output_format)]
        schema = REQUEST_SCHEMAS[table_name]
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records]),
            schema,
        )

    def _need(self, condition: bool, requirement: str) -> None:
        if not condition:
            raise LedgerError(f"the request needs {requirement}, but is {self}")


def resolve_report_windows(
    ledger: Ledger, default_days: int, strict: bool
) -> DataFrame:
    """Return ``report_windows`` with the default length applied, plus ``time_low``, ``time_high`` and block bounds.

    A time outside the timestamp range is null, and that window bound is treated as lying beyond all blocks.
    """
    windows = ledger["report_windows"].fillna({"day_count": default_days})
    time_low, time_high = window_from_days("report_date", F.col("day_count"))
    windows = windows.withColumns({"time_low": time_low, "time_high": time_high})
    if strict:
        require_empty(
            windows.filter("time_low IS NULL OR time_high IS NULL"),
            "a window reaches beyond all timestamps",
        )
    date_bounds = {
        f"date_{bound}": F.coalesce(
            timestamp_to_utc_date(f"time_{bound}"),
            F.date_from_unix_date(F.lit(sentinel)),
        )
        for bound, sentinel in (("low", -_MAX_WINDOW_DAYS), ("high", _MAX_WINDOW_DAYS))
    }
    return ledger.calendar.resolve(windows.withColumns(date_bounds), strict=strict)


def statement_windows(reward_requests: DataFrame) -> DataFrame:
    """Add each request's earlier date as ``date_low`` and its later date as ``date_high``."""
    date_low, date_high = window_from_range("start_date", "end_date")
    return reward_requests.withColumns({"date_low": date_low, "date_high": date_high})


def balance_windows(balance_requests: DataFrame) -> DataFrame:
    """Explode requests into one row per date, with a 1-based ``position``.

    ``date_high`` is the requested date and ``date_low`` is the previous day.
    """
    exploded = balance_requests.selectExpr(
        "* EXCEPT (end_dates)", "posexplode(end_dates) AS (position, date_high)"
    )
    return exploded.withColumns(
        {"position": F.col("position") + 1, "date_low": F.date_sub("date_high", 1)}
    )


def validate_output_formats(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into accepted (``output_format`` normalized to ``json`` or ``csv``) and rejected."""
    accepted = requests.withColumn(
        "output_format", F.expr(_REQUESTED_FORMAT_SQL)
    ).filter("output_format IS NOT NULL")
    return accepted, requests.filter(f"({_REQUESTED_FORMAT_SQL}) IS NULL")


def write_responses(
    responses: DataFrame, rejected: DataFrame, output_dir: Folder, order: list[str]
) -> DataFrame:
    """Write ``responses`` to ``json/`` or ``csv/`` by ``output_format``, and rejected requests to ``rejected/``.

    Each output is sorted by ``request_id`` and then by ``order``. Returns the responses for both formats.
    """
    # A unique tiebreaker lets the sort split a long run of identical keys across several tasks.
    responses = checkpoint(
        responses.withColumn("serial", F.monotonically_increasing_id())
    )

    def write_format(output_format: str) -> None:
        df = responses.filter(F.col("output_format") == output_format).drop(
            "output_format"
        )
        export(
            df.orderBy("request_id", *order, "serial").drop("serial"),
            output_dir / output_format,
            output_format,
        )

    write_tasks = [partial(write_format, fmt) for fmt in FORMATS]
    run_concurrently(
        responses.sparkSession,
        [*write_tasks, partial(export_json, rejected, output_dir / "rejected")],
    )
    return responses.drop("output_format", "serial")


def read_responses(output_dir: Folder, schema: StructType) -> tuple[DataFrame, int]:
    """Return the responses that ``write_responses`` wrote to ``output_dir`` and the rejected request count."""
    json_df, csv_df = (read_export(output_dir / fmt, schema, fmt) for fmt in FORMATS)
    return (
        json_df.unionByName(csv_df),
        output_dir.spark.read.text((output_dir / "rejected").path).count(),
    )
