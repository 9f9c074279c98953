"""Modelling jobs over a directory of bank tables. Models and scores are saved to the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.models import records
from riskloom.plans.models.behaviours import (
    BehaviourFeatures,
    compute_anomaly_scores,
    fit_risk_weights,
    segment,
)
from riskloom.sources.bank import EXTRACTS, Bank
from riskloom.sources.workspace import new_temp_path


def transaction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the in-house model, and return each transaction's label, score and explanation."""
    return records.train_and_score_ledger(
        *map(Bank(spark, data_dir).read, EXTRACTS),
        new_temp_path(spark, "transaction-model"),
    )


def remote_score_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a surrogate of the remote model and return each request's logged and predicted scores."""
    bank = Bank(spark, data_dir)
    return records.train_surrogate_model(
        bank.requests, bank.responses, new_temp_path(spark, "surrogate-model")
    )


def alert_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression weights of the six behavioural features for alert risk."""
    bank = Bank(spark, data_dir)
    return fit_risk_weights(BehaviourFeatures.of(bank.ledger), bank.alerts)


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of eight k-means segments based on its behavioural features."""
    return segment(
        BehaviourFeatures.of(Bank(spark, data_dir).ledger),
        new_temp_path(spark, "segments"),
    )


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's anomaly score based on its behavioural features."""
    return compute_anomaly_scores(BehaviourFeatures.of(Bank(spark, data_dir).ledger))
