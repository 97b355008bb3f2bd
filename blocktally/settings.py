"""Performance tuning settings, read from the Spark session. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf key=value`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a join side that is broadcast.
BROADCAST_BYTES = Setting("spark.blocktally.broadcastBytes", 64 * 1024 * 1024)

# Rows of a single key sorted per task: consecutive blocks or seconds for windows, values for quantiles.
CHUNK_WIDTH = Setting("spark.blocktally.chunkWidth", 65_536)

# Maximum output rows per join key before a shuffle join treats the key as skewed and splits it across tasks.
ROWS_PER_KEY = Setting("spark.blocktally.rowsPerKey", 2_000_000)

# Target rows per task for shuffles that are sized by row count.
ROWS_PER_TASK = Setting("spark.blocktally.rowsPerTask", 1_000_000)

# Input file bytes read from each table per backfill batch, which bounds the work lost to an interruption.
BACKFILL_BYTES = Setting("spark.blocktally.backfillBytes", 64 * 1024**3)

# Bytes of a ledger's wallet states per hash bucket in a live wallet table.
BUCKET_BYTES = Setting("spark.blocktally.bucketBytes", 4 * 1024**3)
