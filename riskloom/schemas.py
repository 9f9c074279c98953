"""Schemas, code values and schema validation for the bank tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Composite key of account number and customer ID; a joint account has one pair per holder.
PAIR_KEYS = ["acct_nbr", "cust_id"]
TRANSACTION_ORDER = ["tx_date", "txn_id"]

# Ledger codes: transaction directions, the virtual counterparty ID and the early-morning hour range (inclusive).
OUTGOING = 1
INCOMING = 2
VIRTUAL_COUNTERPARTY = "ID99999"
EARLY_MORNING = (0, 6)

# Direction values that staff enter on the request form: the ledger code, or D/C for debit/credit.
DIRECTION_ALIASES = {OUTGOING: ("1", "D", "d"), INCOMING: ("2", "C", "c")}

TRANSACTION_FIELDS = {
    "acct_nbr": "string",
    "cust_id": "string",
    "tx_date": "int",
    "tx_time": "string",
    "drcr": "int",
    "tx_amt": "double",
    "pb_bal": "double",
    "own_trans_acct": "string",
    "own_trans_id": "string",
    "channel_code": "int",
    "trn_code": "int",
    "branch_no": "string",
    "emp_no": "string",
    "mb_check": "int",
    "eb_check": "int",
    "same_number_ip": "int",
    "same_number_uuid": "int",
    "day_of_week": "int",
}
ACCOUNT_FIELDS = {
    "cancel_no_contact": "int",
    "is_digital": "int",
    "acct_open_dt": "int",
}
CUSTOMER_FIELDS = {
    "aum_amt": "double",
    "date_of_birth": "int",
    "yearlyincomelevel": "int",
    "cnty_cd": "int",
}

# The risk model's input schema has 25 fields: these four are numeric and the rest are strings.
NUMERIC_SCORING_FIELDS = ("tx_amt", "pb_bal", "day_of_week", "aum_amt")
SCORING_FIELDS = {
    name: "double" if name in NUMERIC_SCORING_FIELDS else "string"
    for name in [*TRANSACTION_FIELDS, *ACCOUNT_FIELDS, *CUSTOMER_FIELDS]
}

LEDGER = {"txn_id": "bigint", **TRANSACTION_FIELDS, "load_dt": "int"}
ACCOUNTS = {"acct_nbr": "string", "cust_id": "string", **ACCOUNT_FIELDS}
ALERTS = {"acct_nbr": "string", "cust_id": "string", "data_dt": "int"}
CUSTOMERS = {"cust_id": "string", **CUSTOMER_FIELDS}
LEDGER_FILES = {"file_id": "bigint", "file_name": "string", "csv_text": "string"}
REQUESTS = {"request_id": "bigint", "submitted_at": "timestamp_ntz", **SCORING_FIELDS}
RESPONSES = {
    "response_id": "bigint",
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
    "error": "string",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert ``fields`` to a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in fields.items())


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``SchemaError`` listing any ``columns`` missing from ``df``. Matching is case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaError(
            f"{table} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def require_types(df: DataFrame, fields: Mapping[str, str], table: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column in ``fields`` with the expected data type."""
    require_columns(df, fields, table)
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in fields.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table} is wrongly typed: {'; '.join(mismatches)}")
