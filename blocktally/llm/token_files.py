"""Token ids as flat binary files that a trainer can memory-map.

A corpus is a folder of shards, sorted by ascending document id. All numbers are little-endian.

* ``shard-N.tokens``: the concatenated token ids of the shard's documents, as ``token_bytes``-byte unsigned integers.
* ``shard-N.offsets``: unsigned 64-bit token offsets into that file: each document's start, then the last one's end.
* ``shard-N.ids``: signed 64-bit document ids. The first ``unnamed`` documents have a null id, stored as 0.
* ``manifest``: a Parquet table with one row per shard. Its ``base`` column, the token count of all earlier shards,
  converts a shard offset to a corpus offset. It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.llm.batches import (
    MAX_BATCH_BYTES,
    Kernel,
    limit_arrow_batch_size,
    sanitize_utf8,
)
from blocktally.llm.columns import null_to_empty
from blocktally.llm.task_files import new_file, open_file
from blocktally.operators.ranking import with_positions
from blocktally.storage import Folder, checkpoint

_SHARD_EXTENSIONS = ("tokens", "offsets", "ids")


class Tokenizer(Protocol):
    """Tokenizer interface required by the writer, implemented by ``JsonTokenizer`` and ``BytePairCodec``."""

    vocabulary_size: int

    def encoder(self) -> Kernel:
        """Return a function that maps an array of texts to an array of token id lists."""


def write_token_files(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    *,
    end_id: int | None = None,
    shard_bytes: int = 128 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, write the shards to a new ``folder``, and return the manifest.

    Each text is encoded without truncation and followed by ``end_id``, if given. A shard covers about ``shard_bytes``
    of text, or less if needed to give every core a shard. Token ids use two bytes if they all fit, otherwise four.
    Texts are shuffled once and encoded once, since writing a shard does not depend on the sizes of other shards.

    Null texts are treated as empty, and null ids sort first. Documents with duplicate ids are all written, ordered by
    the CRC-32 of their text, and distributed across shards like any others, even if the rows are exact duplicates.
    Other columns are not read. Empty input produces an empty manifest.
    """
    if shard_bytes < 1 or not 0 <= (end_id or 0) < 2**31:
        raise ValueError("shard_bytes must be positive, and end_id must be a 31-bit id")
    spark = documents.sparkSession
    output_dir = Folder(spark, folder).create()
    token_bytes = 2 if max(tokenizer.vocabulary_size - 1, end_id or 0) < 2**16 else 4
    df = documents.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")
    )
    text_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(text_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )

    limit_arrow_batch_size(spark)
    # Duplicate rows differ only in their input partition id, a tiebreaker that is stable across task retries.
    df = df.withColumns(
        {"checksum": F.crc32(null_to_empty("text")), "split": F.spark_partition_id()}
    )
    shard_stats = checkpoint(
        df.repartitionByRange(num_shards, "id", "checksum", "split")
        .sortWithinPartitions("id", "checksum", "text")
        .select("id", sanitize_utf8("text").alias("text"))
        .mapInArrow(
            partial(_write_shard, output_dir.uri, tokenizer, end_id, token_bytes),
            "shard long, documents long, unnamed long, tokens long",
        )
    )
    manifest = with_positions(
        shard_stats, [], ["shard"], accumulate="tokens"
    ).selectExpr(
        *shard_stats.columns,
        "bigint(running_total) - tokens AS base",
        f"{token_bytes} AS token_bytes",
    )
    (output_dir / "manifest").writer(manifest).parquet((output_dir / "manifest").path)
    return spark.read.parquet((output_dir / "manifest").path)


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers. Shards on a
    mounted file system are memory-mapped; shards in any other store are fetched one byte range at a time.
    """
    input_dir = Folder(spark, folder)
    manifest = spark.read.parquet((input_dir / "manifest").path)
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return shards.mapInArrow(partial(_read_shards, input_dir.uri, as_bytes), schema)


def _write_shard(
    folder: str,
    tokenizer: Tokenizer,
    end_id: int | None,
    token_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    shard_id = TaskContext.get().partitionId()
    if first_batch is None:
        return
    encode = tokenizer.encoder()
    num_docs = 0
    num_null_ids = 0
    num_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, ids_file = (
            stack.enter_context(new_file(_shard_path(folder, shard_id, ext)))
            for ext in _SHARD_EXTENSIONS
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            encoded = encode(batch["text"])
            token_ids, ends = encoded.values.to_numpy(), encoded.offsets.to_numpy()[
                1:
            ].astype(np.int64)
            if end_id is not None:
                token_ids, ends = np.insert(token_ids, ends, end_id), ends + np.arange(
                    1, len(ends) + 1
                )
            tokens_file.write(token_ids.astype(f"<u{token_bytes}"))
            offsets_file.write((num_tokens + ends).astype("<u8"))
            ids_file.write(batch["id"].fill_null(0).to_numpy().astype("<i8"))
            num_docs, num_null_ids, num_tokens = (
                num_docs + len(batch),
                num_null_ids + batch["id"].null_count,
                num_tokens + len(token_ids),
            )
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "documents": [num_docs],
            "unnamed": [num_null_ids],
            "tokens": [num_tokens],
        }
    )


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with ExitStack() as stack:
            paths = (
                _shard_path(folder, shard["shard"], ext) for ext in _SHARD_EXTENSIONS
            )
            tokens_file, offsets_file, ids_file = (
                stack.enter_context(open_file(path, mapped=True)) for path in paths
            )
            offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
            if (
                tokens_file.size() != shard["tokens"] * shard["token_bytes"]
                or len(offsets) != shard["documents"] + 1
            ):
                raise ValueError(
                    f"shard {shard['shard']} in {folder} does not have the size that the manifest gives"
                )
            start = 0
            while start < shard["documents"]:
                end = max(
                    np.searchsorted(offsets, offsets[start] + MAX_BATCH_BYTES // 4) - 1,
                    start + 1,
                )
                batch_offsets = offsets[start : end + 1] - offsets[start]
                buffer = tokens_file.read_buffer(
                    int(batch_offsets[-1]) * shard["token_bytes"]
                )
                doc_ids = np.frombuffer(ids_file.read(8 * int(end - start)), "<i8")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids, mask=np.arange(start, end) < shard["unnamed"]
                        ),
                        "start": shard["base"] + offsets[start:end],
                        "n_tokens": np.diff(batch_offsets),
                        "token_ids": _split_token_ids(
                            np.frombuffer(buffer, f"<u{shard['token_bytes']}"),
                            batch_offsets,
                            as_bytes,
                        ),
                    }
                )
                start = end


def _split_token_ids(
    token_ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _shard_path(folder: str, shard_id: int, extension: str) -> str:
    return f"{folder}/shard-{shard_id:06d}.{extension}"
