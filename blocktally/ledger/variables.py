"""Parsing of chain variables, which are stored as untyped strings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Decimal or scientific notation. Spark's cast alone would also accept "0.3f", "0x1p3" and "NaN".
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def get_numeric_chain_vars(
    vars_inventory: DataFrame, names: Sequence[str]
) -> dict[str, float | None]:
    """Look up variables by exact name in one pass. Values that are missing or not finite numbers map to None."""
    numeric_vars = vars_inventory.filter(
        F.col("name").isin(*names) & F.col("value").rlike(_NUMBER_PATTERN)
    )
    values = dict(
        numeric_vars.groupBy("name")
        .agg(F.expr("max(try_cast(value AS double))"))
        .collect()
    )
    return {
        name: values[name] if math.isfinite(values.get(name, math.nan)) else None
        for name in names
    }
