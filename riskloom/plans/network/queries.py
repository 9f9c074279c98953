"""Entry points that run the network analyses on a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.network import exposure, groups, patterns
from riskloom.sources.bank import Bank


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts linked by transactions from shared IP addresses or devices."""
    bank = Bank(spark, data_dir)
    return groups.find_device_rings(bank.ledger, bank.accounts, bank.alerts)


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the bank's internal transfer graph."""
    bank = Bank(spark, data_dir)
    return groups.detect_account_communities(bank.ledger, bank.accounts)


def alert_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each downstream account's hop distance from the nearest alerted account."""
    bank = Bank(spark, data_dir)
    return exposure.compute_alert_hop_distances(bank.ledger, bank.alerts)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that funds from alerted accounts could have reached, with the earliest exposure date."""
    bank = Bank(spark, data_dir)
    return exposure.trace_funds(bank.ledger, bank.alerts)


def alert_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of the risk propagated from alerted accounts."""
    bank = Bank(spark, data_dir)
    return exposure.propagate_risk(bank.ledger, bank.alerts)


def round_trip_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed three-account payment cycles."""
    return patterns.find_payment_cycles(Bank(spark, data_dir).ledger)


def shared_counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that share rare counterparties."""
    return patterns.find_similar_accounts(Bank(spark, data_dir).ledger)
