"""Entry points that run the behaviour reports on a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.behaviour import counterparties, days, holding, peers
from riskloom.sources.bank import Bank


def counterparty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's payer and payee counts and total amounts."""
    bank = Bank(spark, data_dir)
    return counterparties.profile_counterparties(bank.ledger, bank.alerts)


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three payees by amount paid."""
    return counterparties.rank_top_payees(Bank(spark, data_dir).ledger)


def pass_through_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account received a large inflow and paid out roughly the same amount."""
    return days.find_pass_through_days(Bank(spark, data_dir).ledger)


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account reactivations after a gap of at least 30 days between transactions."""
    bank = Bank(spark, data_dir)
    return days.find_reactivations(bank.ledger, bank.accounts)


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly balance features."""
    return days.compute_monthly_balances(Bank(spark, data_dir).ledger)


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's turnover percentile within its income band and bank-wide."""
    bank = Bank(spark, data_dir)
    return peers.turnover_percentiles(bank.ledger, bank.customers)


def funds_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outflows to the inflows that funded them in FIFO order, with the holding time in days."""
    return holding.match_funds_fifo(Bank(spark, data_dir).ledger)
