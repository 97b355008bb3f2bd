"""Helpers for processing text on executors in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.llm.columns import null_to_empty

MAX_BATCH_BYTES = 8 * 2**20
CACHE_BYTES = 64 * 2**20

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES``, unless the session already configures a limit.

    Splitting a batch into words or tokens uses about 20x its size in memory, so Spark's default is too high.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def sanitize_utf8(column: str) -> Column:
    """Make a string column safe to decode in Python: null becomes empty and invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(null_to_empty(column))


def with_kernel_column(
    df: DataFrame,
    name: str,
    data_type: str,
    start: Callable[[], Kernel],
    source: Column,
) -> DataFrame:
    """Add a column by applying an Arrow kernel to ``source``. Each task calls ``start`` once to create its kernel."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, so release the pooled memory that Arrow would otherwise retain from earlier stages.
        pa.default_memory_pool().release_unused()
        kernel = None
        for batch in batches:
            kernel = kernel or start()
            yield kernel(batch)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(name, F.arrow_udf(apply_kernel, data_type)(source))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive per-word computation, running it only on cache misses.

    Holds up to ``CACHE_BYTES`` with no eviction. Frequent words appear early, so the words that do not fit are rare.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_string())
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, self._compute(to_list(misses))])
        if self._words.nbytes + misses.nbytes + values.nbytes <= CACHE_BYTES:
            self._words, self._values = pa.concat_arrays([self._words, misses]), values
        return values.take(cache_indices[encoded.indices.to_numpy()])
