"""Text encoding with a JSON tokenizer file from the Hugging Face tokenizers library."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from blocktally.llm.batches import (
    Kernel,
    WordCache,
    lengths_to_offsets,
    split_words,
    to_list,
)

# Detects tokenizers that preserve whitespace or merge across it: they encode this text differently word by word.
_PROBE_TEXT = " It's 12  O'Clock,\tnaïve ́friends!\r\n\nGo\x0b\x0con. "

_WORDS_PER_CALL = 256


class JsonTokenizer:
    """A tokenizer that adds no special tokens, padding or truncation. The file's contents are shipped with each job.

    Use ``by_word`` for tokenizers that discard whitespace and encode each word independently. A task then encodes
    each distinct word only once, which is several times faster. With ``specials_as_text``, special token strings
    in the input are encoded as plain text; by default they map to their special tokens, as in the library.
    """

    def __init__(
        self,
        path: str | os.PathLike,
        *,
        by_word: bool = False,
        specials_as_text: bool = False,
    ):
        self._description = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._specials_as_text = specials_as_text
        tokenizer = self._load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        if by_word and _encode_words(
            tokenizer, _PROBE_TEXT.split()
        ).values.to_pylist() != _encode(tokenizer, _PROBE_TEXT):
            raise ValueError(f"{path} does not encode texts word by word")

    def encoder(self) -> Kernel:
        """Return a kernel that maps an array of texts to an array of token id lists. Call this inside a task."""
        tokenizer = self._load()
        if not self._by_word:
            return lambda texts: pa.array(
                (_encode(tokenizer, text) for text in to_list(texts)),
                pa.list_(pa.int32()),
            )
        word_cache = WordCache(lambda words: _encode_words(tokenizer, words))

        def encode(texts: pa.Array) -> pa.Array:
            words, offsets = split_words(texts)
            token_ids = word_cache(words)
            return pa.ListArray.from_arrays(
                token_ids.offsets.take(offsets), token_ids.values
            )

        return encode

    def _load(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._description)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer


def _encode(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(tokenizer: tokenizers.Tokenizer, words: list[str]) -> pa.ListArray:
    token_ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(encoding.ids)
        lengths += np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(batch)
        ).tolist()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        np.fromiter(chain.from_iterable(token_ids), np.int32),
    )
