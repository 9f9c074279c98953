"""Feature jobs that read the bank tables from a data directory and write any output to the shared workspace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.measures import row_count, total
from riskloom.operators.joins import outer_join
from riskloom.operators.rows import split_by_range, value_ranges
from riskloom.plans.features import (
    history,
    labels,
    monthly,
    store,
    table,
    untyped,
    variants,
)
from riskloom.plans.features.ledger import (
    FEATURE_INPUTS,
    FEATURE_TYPES,
    compute_channel_mix,
    rank_transaction_types,
)
from riskloom.plans.postings import is_incoming, is_outgoing
from riskloom.schemas import ACCOUNT_FIELDS, CUSTOMER_FIELDS, PAIR_KEYS
from riskloom.session import map_concurrently
from riskloom.sources.bank import EXTRACTS, Bank
from riskloom.sources.catalog import register_tables
from riskloom.sources.workspace import new_temp_path

NUM_MERGE_BATCHES = 3


def feature_table_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job and return the labelled feature table with nulls filled."""
    database = register_tables(Bank(spark, data_dir), EXTRACTS)
    return table.run_catalog_job(
        spark,
        "feature_table_filled",
        database,
        *EXTRACTS,
        new_temp_path(spark, "feature table"),
    )


def untyped_csv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and the invalid cell count per pair from ledger files read without a schema."""
    code_columns = ["channel_code", "trn_code", "branch_no"]
    return untyped.build_features_from_files(
        Bank(spark, data_dir).ledger_files,
        code_columns,
        new_temp_path(spark, "untyped features"),
    )


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger into the feature store in three batches by load date and return the stored features."""
    ledger = Bank(spark, data_dir).ledger
    path = new_temp_path(spark, "feature-store")
    for first_load_dt, last_load_dt in value_ranges(
        ledger, "load_dt", NUM_MERGE_BATCHES
    ):
        store.merge_deliveries(ledger, path, first_load_dt, last_load_dt)
    return store.read_stored_features(spark, path)


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the labelled features for every month and return the stored table."""
    bank = Bank(spark, data_dir)
    return monthly.backfill(
        bank.ledger, bank.alerts, new_temp_path(spark, "monthly-features")
    )


def alert_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alerts into the label table in three batches by alert date and return the table."""
    bank = Bank(spark, data_dir)
    path = new_temp_path(spark, "labels")
    labels.create_labels(bank.accounts, path)
    for batch in split_by_range(bank.alerts, "data_dt", NUM_MERGE_BATCHES):
        labels.merge_alerts(batch, path)
    return labels.read_labels(spark, path)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features and label for each customer."""
    bank = Bank(spark, data_dir)
    return variants.compute_customer_features(bank.ledger, bank.alerts)


def pre_alert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's features from the transactions before its first alert."""
    bank = Bank(spark, data_dir)
    return variants.compute_pre_alert_features(bank.accounts, bank.alerts, bank.ledger)


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day features for each account and active day."""
    return history.compute_trailing_windows(Bank(spark, data_dir).ledger)


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each transaction from its account's prior transactions."""
    return history.compute_transaction_history(Bank(spark, data_dir).ledger)


def request_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time account features for each request, as of its submission."""
    bank = Bank(spark, data_dir)
    return history.compute_point_in_time_features(
        bank.requests, bank.ledger, bank.alerts
    )


def channel_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's transaction count and share per channel."""
    return compute_channel_mix(Bank(spark, data_dir).ledger)


def txn_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's transaction types by frequency."""
    return rank_transaction_types(Bank(spark, data_dir).ledger)


def natural_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily outgoing and incoming totals separately, then full outer join them on their common columns."""
    ledger = Bank(spark, data_dir).ledger

    def aggregate_daily(
        direction_filter: Column, count_alias: str, amount_alias: str
    ) -> DataFrame:
        grouped = ledger.filter(direction_filter).groupBy(*PAIR_KEYS, "tx_date")
        return grouped.agg(
            row_count().alias(count_alias), total("tx_amt").alias(amount_alias)
        )

    outgoing = aggregate_daily(is_outgoing(), "drcr_out", "out_amt")
    incoming = aggregate_daily(is_incoming(), "drcr_in", "in_amt")
    return outer_join(outgoing, incoming, null_safe=True, unique=["left", "right"])
