"""Base class for streaming jobs: starting a query, resuming from a checkpoint, and backfilling from stored tables."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blocktally.errors import LedgerError, require_empty
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.settings import BACKFILL_BYTES
from blocktally.sinks.editions import Editions
from blocktally.sources.schemas import SCHEMAS
from blocktally.storage import (
    COMPACT_PARQUET_OPTIONS,
    Folder,
    job_folder,
    checkpoint_with_metrics,
)

# Partition size for tables that are partitioned by block range.
BLOCKS_PER_PARTITION = 4_096

# Maximum rows per file when a table is staged for a backfill.
ROWS_PER_FILE = 500_000

# Maximum concurrent partition writers per task. Above this, Spark falls back to sorting the rows, which may spill.
MAX_OPEN_FILES = 64

_CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"

logger = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession, table: str, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in ``input_dir`` as a stream, using the declared schema of ``table``."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(input_dir).select(SCHEMAS[table].names)


class LiveJob(ABC):
    """A streaming job that incrementally updates the tables in ``target/<name>``.

    On restart, Spark replays the in-flight batch from its checkpoint, and the tables skip batches they have
    already committed. Together, these provide exactly-once semantics.

    ``reads`` lists the input tables and their required columns. Spark does not prune columns through
    ``foreachBatch``, so the streams are projected up front.
    """

    name: ClassVar[str]
    reads: ClassVar[dict[str, list[str]]]

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.folder = job_folder(spark, target, self.name)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one input stream per table in ``reads``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: str, rows: DataFrame) -> None:
        """Write one micro-batch of prepared rows to the tables. Must be idempotent for a given ``batch`` ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        if self.spark.conf.get(_CLEAN_CHECKPOINTS_KEY, "false").lower() != "true":
            logger.warning(
                "%s is not set, so the checkpoints of every batch of %s stay",
                _CLEAN_CHECKPOINTS_KEY,
                self.name,
            )
        projected_streams = (
            stream.select(columns)
            for stream, columns in zip(streams, self.reads.values(), strict=True)
        )
        return (
            self.prepare(*projected_streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._apply_streamed)
            .start()
        )

    def backfill(self, source: Source, batches: int = 3) -> DataFrame:
        """Replay a ledger's full history through the job in storage order, in roughly ``batches`` micro-batches.

        More batches are used if one would exceed ``spark.blocktally.backfillBytes``. Rerunning resumes from the
        checkpoint and picks up new files in a table's directory. Any other change to the source raises an error.
        """
        ledger = open_ledger(self.spark, source)
        self.start(
            *(self._history(ledger, table, batches) for table in self.reads)
        ).awaitTermination()
        return self.result()

    def _apply_streamed(self, rows: DataFrame, batch_id: int) -> None:
        """Handle a ``foreachBatch`` call. The query runs in a cloned session, so the caller's config is unaffected."""
        rows.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
        )
        self.apply(f"stream-{batch_id}", rows)

    def _history(self, ledger: Ledger, table: str, batches: int) -> DataFrame:
        """Read a table's directory as a stream. A single file, DataFrame or database table is staged in one first."""
        df, path = ledger[table], ledger.folder_of(table)
        staging_output = Editions(self.folder / "history" / table)
        read_in_place = (
            path is not None
            and Folder(self.spark, path).is_folder()
            and staging_output.current() is None
        )
        if not read_in_place:
            path = _stage_replay_files(
                df.select(self.reads[table]),
                ledger.fingerprint(table),
                staging_output,
                batches,
            )
        files_df, file_stats = checkpoint_with_metrics(
            Folder(self.spark, path).listing(),
            files=F.count("*"),
            largest=F.expr("coalesce(max(length), 0)"),
        )
        if read_in_place:
            _require_append_only(files_df, Editions(self.folder / "listings" / table))
        batch_bytes = file_stats.largest * math.ceil(file_stats.files / batches)
        return read_parquet_stream(
            self.spark, table, path, min(batch_bytes, BACKFILL_BYTES.of(self.spark))
        )


def _stage_replay_files(
    df: DataFrame, source_fingerprint: str, staging_output: Editions, batches: int
) -> str:
    """Stage ``df`` as at least one Parquet file per batch, unless already staged, and return the directory path."""
    if staging_output.current() is None:
        with staging_output.replacing(source_fingerprint) as version_dir:
            rows_per_file = min(math.ceil(df.count() / batches), ROWS_PER_FILE)
            version_dir.writer(df).options(
                **COMPACT_PARQUET_OPTIONS, maxRecordsPerFile=rows_per_file
            ).parquet(version_dir.path)
    if not staging_output.is_made_from(source_fingerprint):
        raise LedgerError(
            f"a table has changed since it was copied to {staging_output.current().path}; choose another target"
        )
    return staging_output.current().path


def _require_append_only(files_df: DataFrame, listings: Editions) -> None:
    """Fail if a listed file was modified or deleted. Streams never reread files, so stale rows would remain."""
    if previous_listing := listings.current():
        changed_files_df = (
            files_df.sparkSession.read.schema(files_df.schema)
            .parquet(previous_listing.path)
            .subtract(files_df)
        )
        require_empty(
            changed_files_df.select("path"),
            "a file has changed since it was streamed; choose another target",
        )
    with listings.replacing() as listing:
        listing.writer(files_df).parquet(listing.path)
