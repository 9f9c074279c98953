"""Deduplicate the account, customer and alert tables to one row per key, so that joins to them never fan out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.joins import lookup
from riskloom.schemas import ACCOUNT_FIELDS, CUSTOMER_FIELDS, PAIR_KEYS
from riskloom.sources.workspace import materialize_unless_small


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return one row per account-customer pair, resolving conflicts by taking the maximum of each field."""
    return (
        accounts.filter(not_null(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(*[F.max(name).alias(name) for name in ACCOUNT_FIELDS])
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer, resolving conflicts by taking the maximum of each field."""
    valid_customers = customers.filter(not_null("cust_id"))
    return valid_customers.groupBy("cust_id").agg(
        *[F.max(name).alias(name) for name in CUSTOMER_FIELDS]
    )


def with_attributes(
    df: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join the account and customer fields to ``df``. Customer fields are added even if the account is unmatched."""
    like = df if like is None else like
    with_account = lookup(df, deduplicate_accounts(accounts), PAIR_KEYS, like=like)
    return lookup(
        with_account, deduplicate_customers(customers), ["cust_id"], like=like
    )


def filter_internal_accounts(
    df: DataFrame, accounts: DataFrame, account_columns: Sequence[str]
) -> DataFrame:
    """Keep rows in which every column in ``account_columns`` matches an account number in the account master."""
    account_numbers = materialize_unless_small(accounts.select("acct_nbr").distinct())
    filtered = df
    for column in account_columns:
        filtered = lookup(
            filtered, account_numbers.toDF(column), [column], "inner", like=df
        )
    return filtered


def get_first_alerts(
    alerts: DataFrame, keys: Sequence[str] = tuple(PAIR_KEYS)
) -> DataFrame:
    """Return the earliest alert date per key as ``first_alert_dt``. Alerts without a date are ignored."""
    return (
        alerts.filter(not_null(*keys, "data_dt"))
        .groupBy(*keys)
        .agg(F.min("data_dt").alias("first_alert_dt"))
    )


def get_alerted_accounts(alerts: DataFrame) -> DataFrame:
    """Return each alerted account number with its ``first_alert_dt``, regardless of the account holder."""
    return get_first_alerts(alerts.filter(not_empty("acct_nbr")), ["acct_nbr"])


def with_label(
    df: DataFrame, alerts: DataFrame, keys: Sequence[str] = tuple(PAIR_KEYS)
) -> DataFrame:
    """Add the label ``y`` (1 for an alerted key, otherwise 0). Assumes a bounded number of rows per key."""
    return _derive_label(df.join(get_first_alerts(alerts, keys), list(keys), "left"))


def label_transactions(
    df: DataFrame, alerts: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the pair's label ``y`` to a DataFrame that may have any number of rows per account-customer pair."""
    return _derive_label(lookup(df, get_first_alerts(alerts), PAIR_KEYS, like=like))


def _derive_label(df: DataFrame) -> DataFrame:
    return df.withColumn("y", expr("int(first_alert_dt IS NOT NULL)")).drop(
        "first_alert_dt"
    )
