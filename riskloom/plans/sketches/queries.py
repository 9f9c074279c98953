"""Query entry points that run the ledger summaries on a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.sketches import activity, summaries
from riskloom.sources.bank import Bank
from riskloom.sources.workspace import new_temp_path


def approx_counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payee and payer counts per account-customer pair."""
    return summaries.estimate_counterparty_counts(Bank(spark, data_dir).ledger)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per channel and direction."""
    return summaries.estimate_amount_quantiles(Bank(spark, data_dir).ledger)


def heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter counterparties by transaction count."""
    return summaries.find_heavy_counterparties(Bank(spark, data_dir).ledger)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's daily, weekly and monthly active accounts, from sketches stored in the shared workspace."""
    table = new_temp_path(spark, "daily-sketches")
    activity.store_daily_sketches(Bank(spark, data_dir).ledger, table)
    return activity.estimate_active_accounts(spark, table)
