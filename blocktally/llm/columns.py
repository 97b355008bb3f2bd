"""Column expressions and DataFrame helpers shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of a small set of characters, using byte searches that avoid a copy when there is no match."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(replacement)),
        characters,
        text,
    )


def split_on_whitespace(column: Column | str) -> Column:
    """Split text into words; null yields an empty array. Splitting on a literal character is twice as fast as a regex."""
    return F.array_remove(
        F.split(replace_chars(null_to_empty(column), WHITESPACE[1:], " "), " "), ""
    )


def word_count(column: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.size(split_on_whitespace(column)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text uses ``lower``, which is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom number in (0, 1) that is stable across runs and task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2**52


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so their names cannot collide with the added ``working_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``result_columns``, replacing any of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_columns),
        *result_columns,
    )


def has_duplicates(df: DataFrame, key: str) -> bool:
    """Return whether any value, including null, occurs more than once in column ``key``. Reads only that column."""
    return not df.groupBy(F.col(key).alias("key")).count().filter("count > 1").isEmpty()
