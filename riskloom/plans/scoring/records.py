"""Build the risk model's 25-field input records and serialize them to JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from riskloom.functions.numbers import is_finite_sql
from riskloom.operators.joins import lookup_salted_by_id
from riskloom.plans.masters import with_attributes
from riskloom.schemas import (
    PAIR_KEYS,
    TRANSACTION_FIELDS,
    SCORING_FIELDS,
    NUMERIC_SCORING_FIELDS,
)
from riskloom.sources.files import require_replaceable
from riskloom.sources.workspace import materialize_unless_small

# The payload's JSON keys are the field names in upper case, except for these.
LOWER_CASE_KEYS = ("mb_check", "eb_check")
# The leading underscore makes payload readers skip this directory.
UNENCODABLE_PATH = "_set_aside/unencodable"


def to_scoring_records(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the 25 scoring fields, cast to the model's input types."""
    return df.selectExpr(
        *passthrough_cols,
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in SCORING_FIELDS.items()
        ],
    )


def build_ledger_records(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Build exactly one record per transaction: missing master rows yield nulls and duplicate ones add no rows.

    Both master tables are first joined to the ledger's account-customer pairs, so the wide transaction rows are read
    and shuffled only once. ``pairs`` optionally supplies precomputed pairs with their transaction ``count``; any extra
    columns are passed through to the records.
    """
    pairs = materialize_unless_small(
        ledger.groupBy(*PAIR_KEYS).count() if pairs is None else pairs
    )
    enriched_pairs = materialize_unless_small(
        with_attributes(pairs.drop("count"), accounts, customers)
    )
    records = lookup_salted_by_id(
        ledger.select("txn_id", *TRANSACTION_FIELDS),
        enriched_pairs,
        PAIR_KEYS,
        "txn_id",
        counts=pairs,
    )
    return to_scoring_records(
        records, "txn_id", *pairs.drop(*PAIR_KEYS, "count").columns
    )


def is_encodable() -> Column:
    """Check that a record has no NaN or infinite values, which JSON cannot represent."""
    return expr(
        " AND ".join(
            f"({is_finite_sql(name)}) IS NOT FALSE" for name in NUMERIC_SCORING_FIELDS
        )
    )


def payload() -> Column:
    """Serialize a record to the model's JSON payload, keeping null fields. Unencodable records yield null."""
    fields = ", ".join(
        f"'{name if name in LOWER_CASE_KEYS else name.upper()}', {name}"
        for name in SCORING_FIELDS
    )
    return when(
        is_encodable(),
        expr(f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"),
    )


def encode_requests(requests: DataFrame) -> DataFrame:
    """Return each request's id and JSON payload."""
    return requests.select("request_id", payload().alias("payload"))


def write_payloads(requests: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with the request payloads as UTF-8 JSON Lines files.

    Unencodable requests are quarantined unchanged in a Parquet table at ``UNENCODABLE_PATH`` under ``output_dir``.
    """
    require_replaceable(requests.sparkSession, output_dir)
    requests.filter(is_encodable()).select(payload()).write.mode("overwrite").text(
        output_dir
    )
    requests.filter(~is_encodable()).write.parquet(f"{output_dir}/{UNENCODABLE_PATH}")
