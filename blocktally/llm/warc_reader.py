"""Splittable WARC reader that verifies the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as a nested WARC file.
Each task therefore only reports the candidate records in its split, along with the offset at which each candidate's
successor would start. The valid records are those reachable from offset 0.

Reachability is computed by pointer jumping at two levels. Within a split, the task finds where each candidate's chain
exits the split. Across splits, self-joins over about one row per split double the distance covered in each iteration.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktally.llm.batches import MAX_BATCH_BYTES
from blocktally.llm.columns import pack_columns, unpack_columns
from blocktally.llm.task_files import open_file
from blocktally.llm.warc_format import (
    BLANK_LINE,
    GZIP_MAGIC,
    MAX_MAGIC_BYTES,
    PLAIN_MAGIC,
    read_record_at,
)
from blocktally.operators.joins import salted_join
from blocktally.storage import checkpoint, checkpoint_with_metrics

_INT64_LIST = pa.list_(pa.int64())
_SPLIT_FIELDS = {"path": pa.string(), "length": pa.int64(), "start": pa.int64()}
_CANDIDATES_SCHEMA = pa.schema(
    {
        **_SPLIT_FIELDS,
        "offsets": _INT64_LIST,
        "successors": _INT64_LIST,
        "exits": _INT64_LIST,
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_BUFFER_BYTES = 2**18

# Approximate in-memory size of a record header.
_RECORD_BYTES = 2_000


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = 32 * 2**20,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` (a file, folder or glob) into one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``fields``
    (all header fields, keyed by lowercase name) and ``payload`` (the raw block with any HTTP header stripped).
    Missing fields are null. Records may be empty or larger than ``split_bytes``, and duplicates are preserved.
    Compressed files must have one gzip member per record. Empty files and folders produce no rows.

    Raises ``ValueError`` if a file's record chain breaks before the end of the file. With ``strict=False``, the
    records before the break are returned instead.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files, sizes = checkpoint_with_metrics(
        listing.select("path", "length").where("length > 0"),
        total=F.expr("coalesce(sum(length), 0)"),
        longest=F.expr("coalesce(max(length), 1)"),
    )
    num_partitions = max(
        sizes.total // max(split_bytes, MAX_BATCH_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    candidates = checkpoint(
        splits.repartitionByRange(num_partitions, "path", "start").mapInArrow(
            lambda batches: _scan_candidates(batches, split_bytes),
            from_arrow_schema(_CANDIDATES_SCHEMA),
        )
    )
    entries = _find_split_entries(
        candidates, jumps=((sizes.longest - 1) // split_bytes).bit_length()
    )
    if strict:
        _require_complete_files(files, entries)
    entries_by_split = entries.selectExpr(
        "path", f"offset - offset % {split_bytes}L AS start", "offset AS entry"
    )
    verified = candidates.join(
        entries_by_split.hint("merge"), ["path", "start"]
    ).repartitionByRange(num_partitions, "path", "start")
    return verified.mapInArrow(_read, from_arrow_schema(_RECORDS_SCHEMA)).selectExpr(
        "path",
        "offset",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-refers-to'] AS refers_to",
        "fields['warc-target-uri'] AS target_uri",
        "fields",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct holding the ``columns`` of the response that each revisit record refers to.

    It is null for other record types and when the response is not in ``records``. Responses are deduplicated by
    record id, keeping an arbitrary row. The records are checkpointed once and shuffled, so drop unneeded payloads.
    """
    join_key = F.when(F.col("record_type") == "revisit", F.col("refers_to"))
    df = checkpoint(pack_columns(records, wanted=join_key))
    responses = (
        unpack_columns(df)
        .where("record_type = 'response'")
        .select(
            F.col("record_id").alias("wanted"), F.struct(*columns).alias("original")
        )
        .dropDuplicates(["wanted"])
    )
    revisits = salted_join(
        df.where("wanted IS NOT NULL"), responses, ["wanted"], "left"
    )
    return unpack_columns(
        revisits.unionByName(df.where("wanted IS NULL"), allowMissingColumns=True),
        "original",
    )


def _find_split_entries(candidates: DataFrame, jumps: int) -> DataFrame:
    """Return the ``offset`` of each split's first valid record and the ``exit`` offset where its chain leaves it."""
    edges = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, exit)"
    )
    entry_candidates = candidates.selectExpr(
        "path", "explode(array_union(exits, array(0L))) AS offset"
    ).distinct()
    chain = edges.join(entry_candidates.hint("merge"), ["path", "offset"], "left_semi")
    chain = checkpoint(
        chain.selectExpr("*", "exit AS pointer", "offset = 0 AS reached")
    )
    for _ in range(jumps):
        next_pointers = chain.selectExpr(
            "path", "offset AS pointer", "pointer AS beyond"
        )
        reached_targets = chain.where("reached AND pointer IS NOT NULL").selectExpr(
            "path", "pointer AS offset", "true AS hit"
        )
        chain = checkpoint(
            chain.join(next_pointers.hint("merge"), ["path", "pointer"], "left")
            .join(reached_targets.hint("merge"), ["path", "offset"], "left")
            .selectExpr(
                "path",
                "offset",
                "exit",
                "beyond AS pointer",
                "reached OR hit IS NOT NULL AS reached",
            )
        )
    return chain.where("reached").select("path", "offset", "exit")


def _require_complete_files(files: DataFrame, entries: DataFrame) -> None:
    by_file = files.unionByName(entries, allowMissingColumns=True).groupBy("path")
    end_offsets = by_file.agg(
        F.max("length").alias("length"), F.expr("coalesce(max(exit), 0) AS exit")
    )
    if corrupt_file := end_offsets.where("exit < length").first():
        raise ValueError(
            f"{corrupt_file.path} has no well-formed WARC record at offset {corrupt_file.exit}"
        )


def _scan_candidates(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Scan each split for candidate records and yield their ``offsets``, ``successors`` and chain ``exits``."""
    for split, file, compressed in _open_splits(batches):
        file.seek(split["start"])
        data = file.read(
            min(split_bytes + MAX_MAGIC_BYTES, split["length"] - split["start"])
        )
        magic_positions = (
            match.start()
            for match in (GZIP_MAGIC if compressed else PLAIN_MAGIC).finditer(data)
        )
        edges = [
            (offset, record.successor)
            for offset in (
                split["start"] + pos for pos in magic_positions if pos < split_bytes
            )
            if (
                record := read_record_at(
                    file, split["length"], offset, compressed, with_block=False
                )
            )
        ]
        if edges:
            offsets, successors = np.array(edges).T
            tail_indices, _ = _resolve_chains(offsets, successors)
            candidates = {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[tail_indices],
            }
            yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATES_SCHEMA)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records reachable from each split's ``entry`` offset."""
    records, buffered_bytes = [], 0
    for split, file, compressed in _open_splits(batches):
        offsets = np.array(split["offsets"])
        _, reachable = _resolve_chains(
            offsets, np.array(split["successors"]), split["entry"]
        )
        for offset in offsets[reachable].tolist():
            fields, block, _ = read_record_at(
                file, split["length"], offset, compressed, with_block=True
            )
            is_http = (
                fields.get("content-type", "").lower().startswith("application/http")
            )
            payload = block.partition(BLANK_LINE)[2] if is_http else block
            records.append(
                {
                    "path": split["path"],
                    "offset": offset,
                    "fields": fields,
                    "payload": payload,
                }
            )
            buffered_bytes += len(block) + _RECORD_BYTES
            if buffered_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _resolve_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each candidate's chain tail within the split, and a mask of those reachable from ``entry``."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, io.BufferedReader, bool]]:
    """Yield each split with its open file and whether that file is compressed."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(open_file(split["path"]), _BUFFER_BYTES) as file:
            yield split, file, split["path"].endswith(".gz")
