"""Feature store for the 13 account features, updated incrementally by load date.

Means and modes cannot be merged across batches, so each row also stores the partial aggregates they are derived from:
sums and per-code counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from riskloom.functions.measures import count_where, counts_by_code, row_count
from riskloom.operators.nulls import fill_nulls
from riskloom.operators.rows import count_by_code, collect_low_cardinality_codes
from riskloom.operators.skew import apply_per_key
from riskloom.plans.features.ledger import (
    BANK_RULES,
    CODE_FEATURES,
    FEATURE_INPUTS,
    FEATURE_TYPES,
    FeatureRules,
)
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.upsert import UpsertTable
from riskloom.sources.workspace import materialize

# Maps each mean feature to its source ledger column; the feature is the column's sum over the transaction count.
_MEAN_FEATURES = {
    "txn_amt_mean": "tx_amt",
    "eb_check_sum": "eb_check",
    "mb_check_sum": "mb_check",
    "ip_rate": "same_number_ip",
    "uuid_rate": "same_number_uuid",
}


def merge_deliveries(
    ledger: DataFrame,
    table_path: str,
    first_load_dt: int,
    last_load_dt: int,
    rules: FeatureRules = BANK_RULES,
) -> None:
    """Upsert the rows loaded from ``first_load_dt`` through ``last_load_dt`` into the feature store at ``table_path``.

    All rows for a ``load_dt`` must be present when it is merged. Merged load dates are committed atomically with the
    rows, so repeated, overlapping and resumed runs never double count. Duplicates of a transaction share its
    ``load_dt``, so they are always deduplicated within one run. Only pairs present in the new rows are written.
    """
    store = UpsertTable(ledger.sparkSession, table_path, PAIR_KEYS)
    merged_days = store.notes.get("load_days", [])
    pending = ledger.filter(col("load_dt").between(first_load_dt, last_load_dt))
    overlapping_days = [
        day for day in merged_days if first_load_dt <= day <= last_load_dt
    ]
    if overlapping_days:
        pending = pending.filter(~col("load_dt").isin(overlapping_days))
    new_days = [row.load_dt for row in pending.select("load_dt").distinct().collect()]
    if store.exists and not new_days:
        return

    transactions = fill_nulls(
        pending.select("txn_id", *PAIR_KEYS, *FEATURE_INPUTS, "load_dt")
    )
    codes_by_column = collect_low_cardinality_codes(transactions, CODE_FEATURES)
    aggregates = apply_per_key(
        transactions,
        PAIR_KEYS,
        lambda df: _compute_partial_aggregates(df.distinct(), rules, codes_by_column),
    )
    if store.exists:
        updates = materialize(aggregates)
        aggregates = _merge_aggregates(updates, store.read(keys_in=updates))
    store.upsert(
        _finalize_features(aggregates), load_days=sorted(merged_days + new_days)
    )


def read_stored_features(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each pair's current features and latest load date."""
    return (
        UpsertTable(spark, table_path, PAIR_KEYS)
        .read()
        .select(*PAIR_KEYS, *FEATURE_TYPES, "last_load_dt")
    )


def _compute_partial_aggregates(
    transactions: DataFrame,
    rules: FeatureRules,
    codes_by_column: Mapping[str, list[int]],
) -> DataFrame:
    """Compute mergeable aggregates per pair in the store's schema, counting high-cardinality codes separately."""
    low_cardinality_columns = [
        name for name in CODE_FEATURES if codes_by_column.get(name)
    ]
    aggregates = transactions.groupBy(*PAIR_KEYS).agg(
        row_count().alias("txn_count"),
        *[F.sum(name).alias(f"{name}_total") for name in _MEAN_FEATURES.values()],
        *[
            count_where(condition).alias(name)
            for name, condition in rules.counted().items()
        ],
        F.max("load_dt").alias("last_load_dt"),
        *[
            counts_by_code(name, codes_by_column[name]).alias(f"{name}_counts")
            for name in low_cardinality_columns
        ],
    )
    for name in CODE_FEATURES:
        if name not in low_cardinality_columns:
            counts = map_from_entries(collect_list(struct(name, "tx_count"))).alias(
                f"{name}_counts"
            )
            aggregates = aggregates.join(
                count_by_code(transactions, PAIR_KEYS, name)
                .groupBy(*PAIR_KEYS)
                .agg(counts),
                PAIR_KEYS,
            )
    return aggregates


def _merge_aggregates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    def merge_column_sql(name: str) -> str:
        new, old = f"delivered.{name}", f"stored.{name}"
        if name == "last_load_dt":
            return f"greatest({new}, {old})"
        if name.endswith("_counts"):
            return f"coalesce(map_zip_with({new}, {old}, (code, a, b) -> coalesce(a + b, a, b)), {new})"
        return f"coalesce({new} + {old}, {new}, {old})"

    joined = updates.alias("delivered").join(stored.alias("stored"), PAIR_KEYS, "left")
    return joined.selectExpr(
        *PAIR_KEYS,
        *[
            f"{merge_column_sql(name)} AS {name}"
            for name in updates.columns
            if name not in PAIR_KEYS
        ],
    )


def _finalize_features(aggregates: DataFrame) -> DataFrame:
    def most_frequent_sql(column: str) -> str:
        sort_keys = f"transform(map_entries({column}_counts), entry -> struct(-entry.value, entry.key AS code))"
        return f"array_min({sort_keys}).code"

    return aggregates.selectExpr(
        "*",
        "tx_amt_total AS txn_amt_sum",
        *[
            f"{name}_total / txn_count AS {feature}"
            for feature, name in _MEAN_FEATURES.items()
        ],
        *[f"{most_frequent_sql(column)} AS {column}" for column in CODE_FEATURES],
    )
