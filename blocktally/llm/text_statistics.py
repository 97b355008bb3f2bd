"""The counts that quality rules look at, worked out row by row in the JVM."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.llm.columns import (
    WHITESPACE,
    bind_once,
    pack_columns,
    replace_chars,
    null_to_empty,
    unpack_columns,
    split_on_whitespace,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "shouted_chars",
)

SYMBOLS = "#*$%&|<>"

# The hash of a window is built by doubling: from words to pairs, to fours, to eights.
_DOUBLING_OFFSETS = (1, 2, 4)
WINDOW_WORDS = 1 + sum(_DOUBLING_OFFSETS)


def with_text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` of each whole text; all are 0 for a null or empty one.

    * ``n_words``, and ``word_chars``: the code points in them.
    * ``n_symbols``: the characters among ``SYMBOLS``.
    * ``n_lines``: the lines with a word. ``n_dup_lines``: those of them that equal an earlier line.
    * ``shouted_chars``: the code points in lines that have capitals but no small letter.
    * ``n_repeat_words``: the words inside any run of ``WINDOW_WORDS`` that occurs twice or more, the first included.
    """
    text = F.col("text")

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(replace_chars(text, SYMBOLS, "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "shouted_chars": F.length(F.concat_ws("", F.filter(lines, _is_all_caps))),
        }
        return F.struct(
            *(values[name].cast("bigint").alias(name) for name in STATISTIC_COLUMNS)
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    # As the output of a generator, the counts are not worked out anew for every filter that mentions one.
    measured = F.inline(
        F.zip_with(F.array(split_on_whitespace(text)), F.array(lines), counts)
    )
    return unpack_columns(
        pack_columns(documents, text=null_to_empty(text_column)).select(
            "row", measured
        ),
        *STATISTIC_COLUMNS,
    )


def _is_all_caps(line: Column) -> Column:
    return ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")


def _count_repeated_words(words: Column) -> Column:
    """Windows are held as hashes, and sorted only in the few texts in which a hash repeats."""

    def doubled(runs: Column, length: int) -> Column:
        return bind_once(
            runs,
            lambda firsts: F.zip_with(
                firsts, F.slice(firsts, 1 + length, F.size(firsts)), _pair_hash
            ),
        )

    def covered(hashes: Column) -> Column:
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            repeats,
            bind_once(
                _find_repeated_window_starts(words, hashes), _count_covered_words
            ),
        ).otherwise(0)

    windows = F.size(words) - (WINDOW_WORDS - 1)
    return F.when(
        windows > 1,
        bind_once(
            F.slice(reduce(doubled, _DOUBLING_OFFSETS, words), 1, windows), covered
        ),
    ).otherwise(0)


def _pair_hash(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _find_repeated_window_starts(words: Column, hashes: Column) -> Column:
    """The ascending starts of the windows that have the same words as a neighbour in the order of their hashes."""

    def starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before, after = (
                (window["hash"] == other["hash"])
                & (
                    _slice_window(words, window["start"])
                    == _slice_window(words, other["start"])
                )
                for other in (F.get(ordered, place - 1), F.get(ordered, place + 1))
            )
            return before | after

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    numbered = F.transform(
        hashes,
        lambda value, place: F.struct(value.alias("hash"), (place + 1).alias("start")),
    )
    return bind_once(F.sort_array(numbered), starts)


def _count_covered_words(starts: Column) -> Column:
    fresh = F.transform(
        starts,
        lambda start, place: F.least(
            start - F.get(starts, place - 1), F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(fresh, F.lit(0), lambda total, words: total + words)


def _slice_window(words: Column, start: Column) -> Column:
    return F.slice(words, start, WINDOW_WORDS)
