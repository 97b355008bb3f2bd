"""Declared schemas of the ledger and request tables.

Amounts, balances and prices are integers in units of 1e-8 token or dollar; ``dc_balance`` is unscaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from blocktally.errors import LedgerError

_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEDGER_SCHEMAS = {
    "blocks": _build_schema(height=_LONG, timestamp=TimestampType()),
    "accounts": _build_schema(
        address=_TEXT,
        block=_LONG,
        balance=_LONG,
        dc_balance=_LONG,
        security_balance=_LONG,
        mobile_balance=_LONG,
        iot_balance=_LONG,
        staked_balance=_LONG,
    ),
    "rewards": _build_schema(
        block=_LONG,
        time=_LONG,
        transaction_hash=_TEXT,
        account=_TEXT,
        gateway=_TEXT,
        amount=_LONG,
    ),
    "oracle_prices": _build_schema(block=_LONG, price=_LONG),
    "gateway_inventory": _build_schema(
        address=_TEXT,
        mode=_TEXT,
        owner=_TEXT,
        location=_TEXT,
        location_hex=_TEXT,
        name=_TEXT,
        first_block=_LONG,
    ),
    "gateway_status": _build_schema(address=_TEXT, online=_TEXT),
    "locations": _build_schema(
        location=_TEXT,
        short_street=_TEXT,
        short_city=_TEXT,
        short_state=_TEXT,
        short_country=_TEXT,
    ),
    "vars_inventory": _build_schema(name=_TEXT, value=_TEXT),
}

REQUEST_SCHEMAS = {
    "report_windows": _build_schema(
        window_id=_LONG, report_date=_DATE, day_count=_LONG
    ),
    "reward_requests": _build_schema(
        request_id=_LONG,
        account=_TEXT,
        start_date=_DATE,
        end_date=_DATE,
        output_format=_TEXT,
    ),
    "balance_requests": _build_schema(
        request_id=_LONG, account=_TEXT, end_dates=ArrayType(_DATE), output_format=_TEXT
    ),
}

SCHEMAS = LEDGER_SCHEMAS | REQUEST_SCHEMAS


def require_columns(table: str, actual_columns: list[str]) -> None:
    """Raise if a declared column is missing. Names are case-insensitive, as in Spark and most databases."""
    lowercase_names = {name.lower() for name in actual_columns}
    missing = [name for name in SCHEMAS[table].names if name not in lowercase_names]
    if missing:
        raise LedgerError(f"table {table} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns and cast them to their declared types. ``TIMESTAMP_NTZ`` is interpreted as UTC."""
    require_columns(table, df.columns)
    ntz_columns = {
        name.lower() for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    }
    select_exprs = []
    for field in SCHEMAS[table]:
        expr = field.name
        if expr in ntz_columns and field.dataType == TimestampType():
            expr = f"timestamp_seconds(cast({expr} - TIMESTAMP_NTZ'1970-01-01' AS decimal(19,6)))"
        select_exprs.append(
            f"cast({expr} AS {field.dataType.simpleString()}) AS {field.name}"
        )
    return df.selectExpr(*select_exprs)
