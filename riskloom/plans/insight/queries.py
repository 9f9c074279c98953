"""Label and drift analyses over a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.insight import alerts, drift, features, rules
from riskloom.sources.bank import Bank


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    bank = Bank(spark, data_dir)
    return features.build_labelled_features(bank.ledger, bank.alerts)


def feature_label_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's distribution for alerted and non-alerted accounts."""
    return features.summarize_by_label(_load_labelled_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of all features and the label."""
    return features.compute_correlations(_load_labelled_features(spark, data_dir))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's information value and its weight of evidence by decile."""
    return features.compute_information_values(_load_labelled_features(spark, data_dir))


def alert_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert rate by account and customer attributes, with all subtotals."""
    bank = Bank(spark, data_dir)
    return alerts.compute_alert_rates_by_segment(
        bank.accounts, bank.alerts, bank.customers
    )


def branch_staff_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume of alerted accounts by employee, branch and bank."""
    bank = Bank(spark, data_dir)
    return alerts.compute_staff_exposure(bank.ledger, bank.alerts)


def hour_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by weekday and hour for alerted and non-alerted accounts."""
    bank = Bank(spark, data_dir)
    return alerts.compute_hour_weekday_activity(bank.ledger, bank.alerts)


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily activity of alerted accounts before and after their first alert."""
    bank = Bank(spark, data_dir)
    return alerts.compute_activity_around_alert(bank.ledger, bank.alerts)


def monthly_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month population stability index of each monitored ledger field."""
    return drift.compute_monthly_psi(Bank(spark, data_dir).ledger)


def scorecard_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of conditions that are frequent among alerted accounts and have a lift of at least 2."""
    bank = Bank(spark, data_dir)
    return rules.mine_rules(bank.ledger, bank.alerts)
