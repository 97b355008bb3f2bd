"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.llm.batches import (
    Kernel,
    lengths_to_offsets,
    to_list,
    sanitize_utf8,
    with_kernel_column,
)
from blocktally.llm.columns import pack_columns, unpack_columns

# Pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends: at the start of whitespace, and between a letter or digit and
# punctuation. Letter ranges are explicit so that the rule does not depend on any library's Unicode version.
SAFE_BOUNDARY = (
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥가-힣])(?=[!-/:-@、。，])"
)


class BytePairCodec:
    """Byte-level BPE tokenizer. The rank file is read on the driver and the ranks are serialized with each job.

    Texts longer than ``chunk_chars`` are encoded in chunks, split where ``safe_boundary`` matches. This bounds working
    memory without changing the token ids. A custom ``pattern`` requires a compatible ``safe_boundary``.
    """

    def __init__(
        self,
        rank_file: str | os.PathLike,
        *,
        pattern: str = SPLIT_PATTERN,
        safe_boundary: str = SAFE_BOUNDARY,
        chunk_chars: int = 2**15,
    ):
        if chunk_chars < 1:
            raise ValueError("chunk_chars must be positive")
        entries = Path(rank_file).read_bytes().split()
        self._ranks = dict(
            zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2]))
        )
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(f"{rank_file} lacks a rank for some single byte")
        self.vocabulary_size = max(self._ranks.values()) + 1
        self._pattern = pattern
        self._safe_boundary = safe_boundary
        self._chunk_chars = chunk_chars

    def encode(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenize the full text into ``token_ids``, treating special tokens as ordinary text.

        Null or empty text yields an empty array. Rows are encoded independently, including duplicates, with no shuffle.
        """
        return with_kernel_column(
            documents,
            "token_ids",
            "array<int>",
            self.encoder,
            sanitize_utf8(text_column),
        )

    def decode(self, documents: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode token ids into raw bytes in ``decoded``. The bytes may not end on a character boundary.

        Null arrays are treated as empty and null elements are skipped. An out-of-vocabulary id raises an error.
        """
        return with_kernel_column(
            documents,
            "decoded",
            "binary",
            self._decoder,
            F.col(ids_column).cast("array<int>"),
        )

    def encode_checked(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Like ``encode``, but also add ``round_trips``: whether the ids decode back to the text.

        Both steps run in one Python worker, which uses half the memory of ``encode`` followed by ``decode``.
        """
        result_schema = "struct<token_ids: array<int>, round_trips: boolean>"
        df = pack_columns(documents, text=sanitize_utf8(text_column))
        df = with_kernel_column(
            df, "both", result_schema, self._checking_encoder, F.col("text")
        )
        return unpack_columns(df.select("row", "both.*"), "token_ids", "round_trips")

    def encoder(self) -> Kernel:
        """Create a kernel, for use inside a task, that maps an array of texts to an array of token id lists."""
        return self._encoder(self._encoding(self._pattern))

    def _encoder(self, encoding: tiktoken.Encoding) -> Kernel:
        merge_only_encoding = None

        def encode_chunk(chunk: str) -> np.ndarray:
            nonlocal merge_only_encoding
            if len(chunk) <= 2 * self._chunk_chars:
                return encoding.encode_to_numpy(chunk, disallowed_special=())
            # No safe boundary nearby. tiktoken's regex overflows its stack on such runs, so use it only for BPE merges.
            merge_only_encoding = merge_only_encoding or self._encoding(r"(?s).+")
            matches = regex.finditer(self._pattern, chunk)
            return np.fromiter(
                (
                    token
                    for match in matches
                    for token in merge_only_encoding.encode_ordinary(match[0])
                ),
                np.uint32,
            )

        def encode(texts: pa.Array) -> pa.Array:
            ids = [
                np.concatenate([encode_chunk(chunk) for chunk in self._chunks(text)])
                for text in to_list(texts)
            ]
            return pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, ids))),
                np.concatenate(ids).view(np.int32),
            )

        return encode

    def _decoder(self, shared_encoding: tiktoken.Encoding | None = None) -> Kernel:
        encoding = shared_encoding or self._encoding(self._pattern)

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.values.drop_null().to_numpy()
            offsets = lengths_to_offsets(
                pc.is_valid(id_lists.values).to_numpy(zero_copy_only=False)
            )[id_lists.offsets.to_numpy()]
            return pa.array(
                [
                    encoding.decode_bytes(ids[start:end].tolist())
                    for start, end in pairwise(offsets)
                ],
                pa.binary(),
            )

        return decode

    def _checking_encoder(self) -> Kernel:
        encoding = self._encoding(self._pattern)
        encode = self._encoder(encoding)
        decode = self._decoder(encoding)

        def encode_and_check(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            round_trips = pc.equal(decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trips"]
            )

        return encode_and_check

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self._chunk_chars:
            boundary = regex.search(
                self._safe_boundary, text, pos=start + self._chunk_chars
            )
            if boundary is None:
                break
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
