"""Token counting for unigram tokenizers without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass. The Viterbi recursion over those matches
tracks the best score and its token count, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import heapq
import json
import math
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from blocktally.llm.batches import (
    Kernel,
    WordCache,
    lengths_to_offsets,
    segment_sums,
    to_list,
    sanitize_utf8,
    with_kernel_column,
)

# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece and the tokenizers library.
UNKNOWN_PENALTY = 10.0

# SentencePiece's whitespace marker.
METASPACE = "▁"


@dataclass(frozen=True)
class UnigramCounter:
    """Token counter for a unigram model, given piece log probabilities and a pre-tokenizer returning words and offsets.

    Segmentation follows the tokenizers library. Scores are summed in double precision within a word, and ties go to
    the path with the longest last piece. An out-of-vocabulary character may be treated as unknown. With
    ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.
    """

    scores: Mapping[str, float]
    split: Callable[[list[str]], tuple[pa.Array, np.ndarray]]
    byte_fallback: bool = False

    @classmethod
    def from_tokenizer_file(cls, path: str | os.PathLike) -> UnigramCounter:
        """Load a JSON file from the tokenizers library. Added tokens are treated as ordinary text."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        model = json.loads(tokenizer_json)["model"]
        if model.get("type", "Unigram") != "Unigram":
            raise ValueError(f"{path} holds a {model['type']} model, not a unigram one")
        split = partial(_pre_tokenize, tokenizers.Tokenizer.from_str(tokenizer_json))
        return cls(dict(model["vocab"]), split, model.get("byte_fallback", False))

    @classmethod
    def from_sentencepiece(
        cls, path: str | os.PathLike, *, ranked: bool = False
    ) -> UnigramCounter:
        """Load a SentencePiece model. SentencePiece sums in single precision, so it may break near ties differently.

        A BPE model stores merge ranks as scores. With ``ranked``, pieces get Zipf probabilities based on their order
        in the file. Counts then come from that unigram model and only approximate the BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = range(len(model))
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if ranked:
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * harmonic)
                for rank, piece in enumerate(scores, start=1)
            }
        spans_words = any(METASPACE in piece.lstrip(METASPACE) for piece in scores)
        return cls(
            scores,
            partial(_split_on_metaspace, model, spans_words),
            any(map(model.is_byte, ids)),
        )

    def count(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_tokens``, the number of pieces in the best segmentation of the full text, or 0 if null or empty.

        Rows are counted independently, including duplicates, so no shuffle is needed.
        """
        return with_kernel_column(
            documents, "n_tokens", "bigint", self._kernel, sanitize_utf8(text_column)
        )

    def _kernel(self) -> Kernel:
        count_word_tokens = self._word_counter()
        cached_counts = WordCache(
            lambda words: pa.array(list(map(count_word_tokens, words)), pa.int64())
        )

        def count_tokens(texts: pa.Array) -> pa.Array:
            words, offsets = self.split(to_list(texts))
            return pa.array(segment_sums(cached_counts(words).to_numpy(), offsets))

        return count_tokens

    def _word_counter(self) -> Callable[[str], int]:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, True))
        automaton.make_automaton()
        alphabet = {piece for piece in self.scores if len(piece) == 1}
        unknown_entry = (1, min(self.scores.values()) - UNKNOWN_PENALTY, False)

        def count_word_tokens(word: str) -> int:
            # Matches are ordered by end index, then longest first, so the strict comparison favors the longest piece.
            matches = automaton.iter(word)
            if not alphabet.issuperset(word):
                unknown_matches = (
                    (i, unknown_entry)
                    for i, char in enumerate(word)
                    if char not in alphabet
                )
                matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
            # The last entries, at index -1, hold the base case for the empty prefix.
            best_scores = [-math.inf] * len(word) + [0.0]
            token_counts = [0] * (len(word) + 1)
            last_unknown = None
            for end, (length, score, is_piece) in matches:
                path_score = best_scores[end - length] + score
                if path_score > best_scores[end]:
                    increment = 1
                    if not is_piece:
                        increment = (
                            len(word[end].encode())
                            if self.byte_fallback
                            else int(last_unknown != end - 1)
                        )
                        last_unknown = end
                    best_scores[end], token_counts[end] = (
                        path_score,
                        token_counts[end - length] + increment,
                    )
            return token_counts[len(word) - 1]

        return count_word_tokens


def _pre_tokenize(
    tokenizer: tokenizers.Tokenizer, texts: list[str]
) -> tuple[pa.Array, np.ndarray]:
    def split_text(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if not (normalized and tokenizer.pre_tokenizer):
            return [normalized]
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    word_lists = pa.array(map(split_text, texts), pa.large_list(pa.large_string()))
    return word_lists.values, word_lists.offsets.to_numpy()


def _split_on_metaspace(
    model: sentencepiece.SentencePieceProcessor, spans_words: bool, texts: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Normalize the texts and split before each run of metaspaces, unless any piece spans a word boundary."""
    normalized = [model.normalize(text).encode() for text in texts]
    data = np.frombuffer(b"".join(normalized), np.uint8)
    text_starts = lengths_to_offsets(list(map(len, normalized)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_starts] = True
    if not spans_words:
        first, second, third = METASPACE.encode()
        metaspace_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[metaspace_offsets[np.diff(metaspace_offsets, prepend=-4) > 3]] = (
            True
        )
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_starts)
