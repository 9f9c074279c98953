"""Customer-level and pre-alert variants of the 13 ledger features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from riskloom.functions.predicates import not_null
from riskloom.operators.joins import lookup
from riskloom.operators.nulls import fill_nulls
from riskloom.plans.features.ledger import FEATURE_INPUTS, compute_ledger_features
from riskloom.plans.masters import get_first_alerts, with_label
from riskloom.schemas import PAIR_KEYS


def compute_customer_features(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the features and label per customer, across all of the customer's accounts."""
    transactions = fill_nulls(ledger.filter(not_null("cust_id")), only=FEATURE_INPUTS)
    account_counts = transactions.groupBy("cust_id").agg(
        count_distinct("acct_nbr").alias("account_count")
    )
    return with_label(
        account_counts.join(
            compute_ledger_features(transactions, ["cust_id"]), "cust_id"
        ),
        alerts,
        ["cust_id"],
    )


def compute_pre_alert_features(
    accounts: DataFrame, alerts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute features for each pair in ``accounts`` from transactions before its first alert to avoid label leakage."""
    first_alerts = get_first_alerts(alerts)
    transactions = fill_nulls(
        ledger.filter(not_null(*PAIR_KEYS, "tx_date")).select(
            *PAIR_KEYS, "tx_date", *FEATURE_INPUTS
        )
    )
    pre_alert_transactions = lookup(transactions, first_alerts, PAIR_KEYS).filter(
        "first_alert_dt IS NULL OR tx_date < first_alert_dt"
    )
    pairs = accounts.filter(not_null(*PAIR_KEYS)).select(*PAIR_KEYS).distinct()
    return (
        pairs.join(first_alerts, PAIR_KEYS, "left")
        .join(
            compute_ledger_features(pre_alert_transactions, drawn_from=transactions),
            PAIR_KEYS,
            "left",
        )
        .withColumn("y", expr("int(first_alert_dt IS NOT NULL)"))
    )
