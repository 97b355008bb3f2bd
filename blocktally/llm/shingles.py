"""Convert texts to sets of word shingles, ordered by ascending document frequency across the corpus.

Counting with one row per shingle would shuffle many times the size of the corpus. Instead, texts are hash-partitioned
into tiles of bounded size, and shingle hashes into the same number of buckets. Each tile sends its partial counts to
each bucket as one packed array, and receives totals only for shingles that also occur in another text. This limits
skew: however frequent a shingle is, it adds at most one entry per tile to its bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blocktally.llm.batches import lengths_to_offsets, split_words, to_list

# Target bytes of text per tile. A task needs about 20 times as much memory to shingle it.
TILE_BYTES = 3 * 2**20

# Number of 64-bit words in a set's bitmap.
BITMAP_WORDS = 16

_COUNTS_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "bucket": pa.int64(),
        "tags": pa.binary(),
        "counts": pa.binary(),
    }
)
_INT64_LIST = pa.list_(pa.int64())
_SETS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "size": pa.int64(),
        "prefix": _INT64_LIST,
        "shared": _INT64_LIST,
        "bits": _INT64_LIST,
    }
)

# Per-row overhead in a tile, in addition to the text's own bytes.
_ROW_BYTES = 64

# 2**64 divided by the golden ratio: an odd multiplier that mixes every bit into the higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ordered_sets(
    texts: DataFrame, text_count: int, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct ``digest`` in ``texts`` (digest, text), with a unique ``node`` and its set ``size``.

    Prefix filtering: two sets whose similarity reaches ``threshold`` must share a shingle among the first
    ``size - ceil(threshold * size) + 1`` of each. Shingles unique to one text cannot match, so they are dropped. Any
    that remain form the ``prefix``; ``shared`` then lists all of the set's shingles that may occur in other texts,
    and each of those flips one bit of ``bits``. All three columns are null for the other texts, which make up most
    of a corpus.

    ``text_count`` and ``text_bytes`` describe ``texts`` and are used only to choose the number of tiles.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tiles = max(
        math.ceil((text_bytes + _ROW_BYTES * text_count) / TILE_BYTES), num_partitions
    )
    # Both passes reuse this shuffle.
    tiled = texts.withColumn(
        "tile", F.pmod(F.xxhash64("digest"), F.lit(num_tiles))
    ).repartition(num_partitions, "tile")
    counts = tiled.groupBy("tile").applyInArrow(
        lambda tile: _count_tile_shingles(tile, width, num_tiles),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    totals = counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, from_arrow_schema(_COUNTS_SCHEMA)
    )
    return (
        tiled.groupBy("tile")
        .cogroup(totals.groupBy("tile"))
        .applyInArrow(
            lambda tile, global_counts: _order(
                tile, global_counts, width, num_tiles, threshold
            ),
            from_arrow_schema(_SETS_SCHEMA),
        )
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    lengths = np.diff(offsets)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(encoded.dictionary)), np.uint64
    )
    # Zero-pad each text so that the single shingle of a short text cannot extend into the next text.
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], width), 0
    )
    hashes = padded[: len(padded) - width]
    for shift in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + padded[
            shift : shift + len(hashes)
        ]
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [
        _unique_with_offsets(hashes[start:end])[0]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _unique_with_offsets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the offset of each one's first occurrence in the sorted input."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first], is_first.nonzero()[0]


def _shingle_tile(tile: pa.Table, width: int) -> tuple[pa.Array, list[np.ndarray]]:
    digests = tile["digest"].unique()
    texts = tile["text"].take(pc.index_in(digests, tile["digest"])).combine_chunks()
    return digests, compute_shingle_sets(texts, width)


def _compute_shingle_keys(
    shingle_sets: list[np.ndarray], num_buckets: int
) -> np.ndarray:
    """Return each shingle's aggregation key: a bucket in the upper 32 bits and a tag in the lower 32.

    Key collisions only overestimate a shingle's frequency, and do so consistently for every text.
    """
    hashes = np.concatenate(shingle_sets)
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _count_tile_shingles(tile: pa.Table, width: int, num_buckets: int) -> pa.Table:
    occurrences = _compute_shingle_keys(_shingle_tile(tile, width)[1], num_buckets)
    keys, starts = _unique_with_offsets(occurrences)
    bucket_ids, offsets = _unique_with_offsets(keys >> 32)
    counts = np.diff(starts, append=len(occurrences))
    return _pack_counts(
        np.full(len(bucket_ids), tile["tile"][0].as_py()),
        bucket_ids,
        keys,
        counts,
        np.append(offsets, len(keys)),
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    (tags, offsets), (counts, _) = _unpack_uint32(bucket["tags"]), _unpack_uint32(
        bucket["counts"]
    )
    _, tag_indices = np.unique(tags, return_inverse=True)
    totals = np.minimum(np.bincount(tag_indices, counts), 2**32 - 1)[tag_indices]
    is_shared = totals > 1
    return _pack_counts(
        bucket["tile"],
        bucket["bucket"],
        tags[is_shared],
        totals[is_shared],
        lengths_to_offsets(is_shared)[offsets],
    )


def _order(
    tile: pa.Table,
    global_counts: pa.Table,
    width: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    digests, shingle_sets = _shingle_tile(tile, width)
    sizes = [len(shingles) for shingles in shingle_sets]
    frequencies = _lookup_document_frequencies(
        _compute_shingle_keys(shingle_sets, num_buckets), global_counts
    )
    signatures = [
        _build_set_signature(shingles, frequencies[start:end], threshold)
        for shingles, (start, end) in zip(
            shingle_sets, pairwise(lengths_to_offsets(sizes).tolist())
        )
    ]
    node_ids = (tile["tile"][0].as_py() << 32) + pc.rank(digests).to_numpy()
    return pa.table(
        [digests, node_ids, sizes, *map(list, zip(*signatures))], _SETS_SCHEMA
    )


def _lookup_document_frequencies(
    keys: np.ndarray, global_counts: pa.Table
) -> np.ndarray:
    """Return the number of texts in which each key occurs."""
    (tags, offsets), (totals, _) = _unpack_uint32(
        global_counts["tags"]
    ), _unpack_uint32(global_counts["counts"])
    shared_keys = (
        np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets)
        )
        | tags
    )
    return (
        pa.array(totals)
        .take(pc.index_in(keys, pa.array(shared_keys)))
        .fill_null(1)
        .to_numpy()
    )


def _build_set_signature(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray | None, ...]:
    """Return the prefix, shared shingles and bitmap of one set."""
    is_shared = frequencies > 1
    slack = np.count_nonzero(is_shared) - max(math.ceil(threshold * len(shingles)), 1)
    if slack < 0:
        return None, None, None
    shared = shingles[is_shared].view(np.int64)
    prefix_indices = np.argsort(frequencies[is_shared], kind="stable")[: slack + 1]
    bit_counts = np.bincount(shared % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
    return shared[prefix_indices], shared, np.packbits(bit_counts & 1).view(np.int64)


def _pack_counts(
    tile_ids: object,
    bucket_ids: object,
    tags: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Return one row per non-empty slice between ``offsets``, with its tags and counts packed as uint32 bytes."""
    byte_offsets = pa.py_buffer((4 * offsets).astype(np.int32))
    packed_columns = (
        pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, byte_offsets, pa.py_buffer(values.astype("<u4"))],
        )
        for values in (tags, counts)
    )
    return pa.table([tile_ids, bucket_ids, *packed_columns], _COUNTS_SCHEMA).filter(
        np.diff(offsets) > 0
    )


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(to_list(packed)), "<u4"),
        lengths_to_offsets(pc.binary_length(packed).to_numpy()) // 4,
    )
