"""Individual steps of the feature table pipeline, each reading the bank tables from a data directory.

Use them to trace an unexpected row or value, or to recompute one feature while reading only the ledger columns it
depends on. All steps use the ``filled`` profile unless noted otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.functions import predicates
from riskloom.functions.numbers import to_number
from riskloom.operators import joins
from riskloom.operators.nulls import fill_nulls
from riskloom.operators.rows import count_by_code, order_by_keys, project, top_row
from riskloom.plans.features.ledger import FEATURE_TYPES, compute_ledger_features
from riskloom.plans.features.table import (
    build_account_base,
    build_feature_table,
    union_pair_keys,
)
from riskloom.schemas import EARLY_MORNING, PAIR_KEYS, VIRTUAL_COUNTERPARTY
from riskloom.sources.bank import Bank


def fill_nulls_text_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the alerts, casting the date to string so that a missing date becomes '' instead of day 0."""
    return fill_nulls(Bank(spark, data_dir).alerts, as_text=["data_dt"])


def presence_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the label ``y`` to the null-filled alerts, based on whether the alert date is present."""
    return fill_nulls_text_override(spark, data_dir).withColumn(
        "y", predicates.presence_label("data_dt")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the labels for modelling: rename ``y`` to ``label`` and drop the alert date to prevent label leakage."""
    return project(
        presence_label(spark, data_dir), drop=["data_dt"], rename={"y": "label"}
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw hour alongside its parsed numeric value."""
    return Bank(spark, data_dir).ledger.select(
        "txn_id", "tx_time", to_number("tx_time").alias("tx_time_num")
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions counted by the ``virtual_id`` feature."""
    return Bank(spark, data_dir).ledger.filter(
        predicates.equals("own_trans_id", VIRTUAL_COUNTERPARTY)
    )


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions counted by the ``tx_time`` feature."""
    return Bank(spark, data_dir).ledger.filter(
        predicates.in_range("tx_time", *EARLY_MORNING)
    )


def join_accounts_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first join: accounts with alerts, keeping unmatched rows from both sides."""
    return joins.outer_join(
        fill_nulls(Bank(spark, data_dir).accounts),
        fill_nulls_text_override(spark, data_dir),
        PAIR_KEYS,
    )


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second join: add customer attributes, keeping customers without an account."""
    bank = Bank(spark, data_dir)
    alerts = fill_nulls_text_override(spark, data_dir)
    return build_account_base(
        fill_nulls(bank.accounts), alerts, fill_nulls(bank.customers)
    )


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the third join: add the ledger features, keeping the alert date column."""
    bank = Bank(spark, data_dir)
    base = join_customers(spark, data_dir)
    pair_keys_df = fill_nulls(union_pair_keys(bank.accounts, bank.alerts))
    return joins.attach_features(
        base, transaction_features(spark, data_dir), on=PAIR_KEYS, like=pair_keys_df
    )


def key_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``raw`` feature table directly from Parquet, sorted by key to match the file job's output."""
    bank = Bank(spark, data_dir)
    return order_by_keys(
        build_feature_table(
            bank.accounts, bank.alerts, bank.customers, bank.ledger, "raw"
        ),
        PAIR_KEYS,
    )


def top_row_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's most frequent channel and its transaction count."""
    counts = count_by_code(
        fill_nulls(Bank(spark, data_dir).ledger), PAIR_KEYS, "channel_code"
    )
    return top_row(counts, PAIR_KEYS, [desc("tx_count"), "channel_code"])


def _compute_features(
    spark: SparkSession, data_dir: str, *feature_names: str
) -> DataFrame:
    return compute_ledger_features(
        fill_nulls(Bank(spark, data_dir).ledger), names=feature_names
    )


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 13 features for each pair in the ledger."""
    return _compute_features(spark, data_dir, *FEATURE_TYPES)


def txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions per pair."""
    return _compute_features(spark, data_dir, "txn_count")


def txn_amount_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the transaction amounts per pair, without netting incoming against outgoing."""
    return _compute_features(spark, data_dir, "txn_amt_sum")


def txn_amount_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean transaction amount per pair."""
    return _compute_features(spark, data_dir, "txn_amt_mean")


def web_inquiry_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean number of web-banking inquiries per transaction."""
    return _compute_features(spark, data_dir, "eb_check_sum")


def mobile_inquiry_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean number of mobile-banking inquiries per transaction."""
    return _compute_features(spark, data_dir, "mb_check_sum")


def shared_ip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's fraction of transactions from a shared IP address."""
    return _compute_features(spark, data_dir, "ip_rate")


def shared_uuid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's fraction of transactions from a shared device."""
    return _compute_features(spark, data_dir, "uuid_rate")


def virtual_counterparty_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's transactions with the virtual counterparty; null if there are none."""
    return _compute_features(spark, data_dir, "virtual_id")


def outgoing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's outgoing transactions; null if there are none."""
    return _compute_features(spark, data_dir, "drcr_out")


def incoming_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's incoming transactions; null if there are none."""
    return _compute_features(spark, data_dir, "drcr_in")


def early_morning_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's transactions from hour 0 through 6; null if there are none."""
    return _compute_features(spark, data_dir, "tx_time")


def dominant_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's most frequent channel."""
    return _compute_features(spark, data_dir, "channel_code")


def dominant_txn_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's most frequent transaction type."""
    return _compute_features(spark, data_dir, "trn_code")
