"""A Parquet table updated in named batches, each committed atomically and exactly once."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.errors import LedgerError
from blocktally.functions.times import day_number
from blocktally.storage import (
    COMPACT_PARQUET_OPTIONS,
    SORTED_PARQUET_OPTIONS,
    Folder,
    checkpoint_with_metrics,
)

MergeFunction = Callable[[DataFrame], DataFrame]

# Once appends leave a partition with this many folders, the small ones are compacted.
MAX_FOLDERS = 16

logger = logging.getLogger(__name__)


class BatchTable:
    """A table in ``folder``, partitioned by an integer SQL expression, for one writer at a time.

    A batch writes the partitions that it changes to a new folder under ``data/`` and then adds a record to
    ``commits/`` that names the current folders of all partitions. Nothing is overwritten, so a stopped batch
    leaves the table as it was and readers are never disturbed. A batch whose name is on record is skipped.
    Records are named by their number alone, so of two writers that start from the same one, the second fails.

    Files are sorted by the columns ``order``. With ``by_date``, partitions are day numbers and named by their dates.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition: str,
        *,
        order: Sequence[str] = (),
        by_date: bool = False,
    ):
        self._spark = folder.spark
        self._data = folder / "data"
        self._log = folder / "commits"
        self._schema = schema
        self._partition = partition
        self._order = order
        self._by_date = by_date
        self._empty = self._spark.sql(
            f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
        self._commits: list[str] = []
        self._batches: set[str] = set()
        self._folders: dict[int, list[str]] = {}
        self.refresh()

    @classmethod
    def open(cls, folder: Folder) -> BatchTable | None:
        """Open the table in ``folder`` for reading as of its latest commit, or return None if there is no table."""
        commit_log = folder / "commits"
        commit_files = [name for name in commit_log.names() if name.endswith(".json")]
        if not commit_files:
            return None
        latest_commit = commit_log.read_json(commit_files[-1])
        return cls(folder, latest_commit["schema"], latest_commit["partition"])

    def refresh(self) -> None:
        """Reload the commit log to pick up batches committed by another process."""
        self._commits = self._log.names()
        if self._commits:
            latest_commit = self._log.read_json(self._commits[-1])
            if latest_commit["partition"] != self._partition:
                raise LedgerError(
                    f"{self._data.path} is partitioned by {latest_commit['partition']}, not {self._partition}"
                )
            self._folders = {
                int(partition): folders
                for partition, folders in latest_commit["folders"].items()
            }

    @property
    def partitioning(self) -> str:
        """The SQL expression that computes a row's partition."""
        return self._partition

    @property
    def partitions(self) -> list[int]:
        """The non-empty partitions, sorted."""
        return sorted(self._folders)

    def has_applied(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        self._batches |= {
            self._log.read_json(name)["batch"]
            for name in self._commits[len(self._batches) :]
        }
        return batch in self._batches

    def partition_set(self) -> Column:
        """Return an aggregate expression that collects the sorted, distinct partitions of incoming rows."""
        return F.expr(f"sort_array(collect_set({self._partition}))")

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the table, optionally limited to ``partitions``."""
        return self._read(
            self._folders_of(self._folders if partitions is None else partitions)
        )

    def merge(
        self,
        batch: str,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        *,
        gather: bool = True,
        is_scan: bool = False,
    ) -> list[int]:
        """Merge ``changes_df`` into the table by rewriting the affected partitions, and return those partitions.

        ``merge_fn`` receives the union of their existing rows and the changes, distinguished by ``is_change``.
        Set ``is_scan`` if the changes are a plain scan and need no checkpoint. See ``write`` for ``gather``.
        """
        if is_scan:
            metrics = changes_df.agg(self.partition_set().alias("touched")).first()
        else:
            changes_df, metrics = checkpoint_with_metrics(
                changes_df, touched=self.partition_set()
            )
        existing_df = self.read(metrics.touched).withColumn("is_change", F.lit(False))
        combined_df = existing_df.unionByName(
            changes_df.withColumn("is_change", F.lit(True)), allowMissingColumns=True
        )
        self.write(
            batch, merge_fn(combined_df), replacing=metrics.touched, gather=gather
        )
        return metrics.touched

    def append(
        self,
        batch: str,
        df: DataFrame,
        *,
        compact: MergeFunction | None = None,
        gather: bool = True,
    ) -> None:
        """Append ``df`` and compact the small folders of fragmented partitions, applying ``compact`` to them if given.

        ``compact`` receives only a subset of a partition's rows. Each row is rewritten O(log n) times in total.
        """
        small_folders = [
            folder
            for folders in self._folders.values()
            for folder in self._worth_merging(folders)
        ]
        if small_folders:
            existing_df = self._read(small_folders)
            df = df.select(existing_df.columns).unionByName(
                compact(existing_df) if compact else existing_df
            )
        self._commit(batch, df, set(small_folders), gather or bool(small_folders))

    def write(
        self,
        batch: str,
        df: DataFrame,
        *,
        replacing: Iterable[int] = (),
        gather: bool = True,
    ) -> None:
        """Write ``df``, replacing the existing contents of the partitions in ``replacing``.

        ``gather`` rebalances by partition to avoid small files. It can be disabled for input that is already
        roughly clustered by partition.
        """
        self._commit(batch, df, set(self._folders_of(replacing)), gather)

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, for a retention job to delete while no batch is running."""
        self.refresh()
        active_folders = set(self._folders_of(self._folders))
        versions = self._data.names()
        all_folders = (
            folder
            for version in versions
            for folder in self._partition_folders(version)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _commit(
        self, batch: str, df: DataFrame, replaced_folders: set[str], gather: bool
    ) -> None:
        if self.has_applied(batch):
            return
        version = uuid.uuid4().hex
        partition_expr = F.expr(self._partition)
        partition_col, partition_value = (
            ("date", F.date_from_unix_date(partition_expr))
            if self._by_date
            else ("part", partition_expr)
        )
        conformed_df = (
            df.select(self._empty.columns)
            .to(self._empty.schema)
            .withColumn(partition_col, partition_value)
        )
        output_df = (
            conformed_df.hint("rebalance", partition_col) if gather else conformed_df
        )
        if gather or self._order:
            output_df = output_df.sortWithinPartitions(partition_col, *self._order)
        write_options = (
            SORTED_PARQUET_OPTIONS if self._order else COMPACT_PARQUET_OPTIONS
        )
        output_df.write.options(**write_options).partitionBy(partition_col).parquet(
            (self._data / version).path
        )

        folders: dict[int, list[str]] = {}
        for name in (
            *self._folders_of(self._folders),
            *self._partition_folders(version),
        ):
            if name not in replaced_folders:
                folders.setdefault(_parse_partition_value(name), []).append(name)
        commit_file = f"{len(self._commits):012d}.json"
        metadata = {
            "schema": self._schema,
            "partition": self._partition,
            "folders": folders,
        }
        self._log.write_json(commit_file, {"batch": batch, **metadata})
        self._commits.append(commit_file)
        self._batches.add(batch)
        self._folders = folders
        logger.info("committed batch %s to %s", batch, self._log.path)

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select the folders to compact in a fragmented partition.

        The selection starts at the oldest folder that is no larger than all newer folders combined.
        """
        if len(folders) < MAX_FOLDERS:
            return []
        sizes = [(self._data / folder).size() for folder in folders]
        return folders[
            next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -1
            ) :
        ]

    def _folders_of(self, partitions: Iterable[int]) -> list[str]:
        return [
            folder
            for partition in partitions
            for folder in self._folders.get(partition, [])
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [(self._data / folder).path for folder in folders]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _partition_folders(self, version: str) -> list[str]:
        names = (self._data / version).names()
        return [
            f"{version}/{name}" for name in names if name.startswith(("part=", "date="))
        ]


def _parse_partition_value(folder: str) -> int:
    prefix, _, value = folder.rpartition("=")
    return (
        day_number(date.fromisoformat(value)) if prefix.endswith("date") else int(value)
    )
