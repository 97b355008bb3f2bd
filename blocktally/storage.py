"""Shared storage: reliable checkpoints, output folders and the metadata files that track progress.

All I/O uses the Hadoop FileSystem API, so a path can be local, on HDFS or in an object store.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Mapping
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from blocktally.errors import LedgerError
from blocktally.functions.units import exact_sum

# Staging directory for a job's incomplete output. Spark's readers ignore names that start with an underscore.
STAGING_DIR = "_drafts"

# Addresses are long, random strings that repeat. By default Parquet falls back from dictionary to plain encoding at
# about 19,000 distinct addresses, so file size would grow much faster than row count as the network grows.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(64 * 1024**2),
}

# Sorted addresses already compress well, and a large dictionary would have to be fully loaded to read just a few pages.
SORTED_PARQUET_OPTIONS = {"compression": "zstd"}

_ARGUMENTS_FILE = "arguments.json"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise LedgerError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="blocktally-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Checkpoint ``df`` and compute named aggregate metrics (numbers, strings or lists) in the same pass."""
    observed_df = df.observe(
        "figures", *(column.alias(name) for name, column in metrics.items())
    )
    checkpointed_df = checkpoint(observed_df)
    # An Observation object would do this too, but in Spark 4.1 it leaves the session unable to apply ML models.
    observed_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply("figures")
    )
    return checkpointed_df, Row(**json.loads(observed_metrics.json()))


def fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Compute a content hash of the named tables that is independent of row order."""
    hash_dfs = []
    for table, df in tables.items():
        hash_inputs = (
            column for name in df.columns for column in (F.isnull(name), F.col(name))
        )
        hash_dfs.append(df.select(F.xxhash64(F.lit(table), *hash_inputs).alias("hash")))
    return "{}:{}".format(
        *reduce(DataFrame.union, hash_dfs).agg(F.count("*"), exact_sum("hash")).first()
    )


def job_folder(spark: SparkSession, target: str | None, job_name: str) -> Folder:
    """Return the folder ``target/job_name``, or a new folder in shared storage if no target is given."""
    parent = (
        target.rstrip("/")
        if target
        else f"{shared_folder(spark)}/blocktally-{uuid.uuid4().hex}"
    )
    return Folder(spark, f"{parent}/{job_name}")


class Folder:
    """A folder for a table or for small JSON documents such as commit records. ``folder / name`` gives a child path.

    No method deletes or overwrites existing files, so a mistyped target cannot cause data loss.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every machine."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def is_folder(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def names(self) -> list[str]:
        """List the sorted names of the non-hidden entries, or return an empty list if the folder does not exist."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def listing(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of every non-hidden file under this path."""
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
            .drop("content")
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for saving ``df`` to this folder, which must not already exist."""
        self._require_new()
        return df.write.mode("errorifexists")

    def create(self) -> Folder:
        """Create this folder for tasks that write their own files. It must not already exist."""
        self._require_new()
        self._files.mkdirs(self._location)
        return self

    def claim(self, arguments: dict) -> None:
        """Record a run's arguments, or check them against those recorded, so resuming never mixes different runs."""
        if _ARGUMENTS_FILE not in self.names():
            self.write_json(_ARGUMENTS_FILE, arguments)
        elif self.read_json(_ARGUMENTS_FILE) != arguments:
            raise LedgerError(
                f"{self.path} holds a run with other arguments; choose another target"
            )

    def publish_as(self, destination: Folder) -> None:
        """Rename this staged output to ``destination``, which must not already exist."""
        if destination.exists() or not self._files.rename(
            self._location, destination._location
        ):
            raise LedgerError(
                f"{destination.path} was written by another run at the same time"
            )

    def read_json(self, name: str) -> Any:
        """Read and parse the JSON file ``name``."""
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Atomically write a new JSON file. An existing file is never overwritten."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(bytearray(json.dumps(document, sort_keys=True).encode()))
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def _require_new(self) -> None:
        if self.exists():
            raise LedgerError(
                f"{self.path} holds the output of an earlier run; choose another target"
            )

    @cached_property
    def _location(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
