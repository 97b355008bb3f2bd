"""Hash-bucketed live wallet tables, with the bucket count derived from the ledger's size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from blocktally.ledger import Ledger
from blocktally.settings import BUCKET_BYTES
from blocktally.sinks.tables import BatchTable
from blocktally.storage import Folder

# Bucket count for small tables. Up to this count, each task in a batch may write a file to every bucket.
MIN_BUCKETS = 8

# Every commit lists the folders of all buckets, so the count is capped here and bucket size grows instead.
MAX_BUCKETS = 1_024

# Approximate on-disk size of one wallet state.
_BYTES_PER_STATE = 100


def bucket_count(ledger: Ledger) -> int:
    """Return one bucket per ``spark.blocktally.bucketBytes`` of wallet states, clamped to the allowed range.

    For sources that are not file-based, the size is estimated from the row count.
    """
    states_df = ledger["accounts"]
    path = ledger.folder_of("accounts")
    size_bytes = (
        Folder(ledger.spark, path).size()
        if path
        else states_df.count() * _BYTES_PER_STATE
    )
    return min(
        max(math.ceil(size_bytes / BUCKET_BYTES.of(ledger.spark)), MIN_BUCKETS),
        MAX_BUCKETS,
    )


def wallet_table(
    folder: Folder, schema: str, num_buckets: int, *, order: Sequence[str] = ()
) -> BatchTable:
    """Return a table hash-bucketed by ``address``. An existing table keeps its bucket count as the ledger grows."""
    existing_table = BatchTable.open(folder)
    bucket_expr = (
        existing_table.partitioning
        if existing_table
        else f"pmod(xxhash64(address), {num_buckets})"
    )
    return BatchTable(folder, schema, bucket_expr, order=order)
