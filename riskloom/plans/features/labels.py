"""A persisted label table that is upserted with new alerts, so labels can change without recomputing features.

Each row stores a pair's alert dates as a set. Merging is a set union, so it is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array

from riskloom.functions.predicates import not_null
from riskloom.schemas import ALERTS, PAIR_KEYS, to_ddl
from riskloom.sources.upsert import UpsertTable


def create_labels(accounts: DataFrame, table_path: str) -> None:
    """Initialise the label table with every pair in the account master and no alerts. No-op if the table exists."""
    labels = _labels_table(accounts.sparkSession, table_path)
    if not labels.exists:
        pairs = accounts.filter(not_null(*PAIR_KEYS)).select(*PAIR_KEYS).distinct()
        labels.upsert(
            pairs.selectExpr(
                "*", "true AS in_accounts", "CAST(array() AS ARRAY<INT>) AS alert_dates"
            )
        )


def merge_alerts(alerts: DataFrame, table_path: str) -> None:
    """Upsert a batch of alerts into the label table. Alerts with a null key are deduplicated and quarantined."""
    spark = alerts.sparkSession
    null_key_alerts = alerts.filter(~not_null(*PAIR_KEYS)).select(*ALERTS)
    if not null_key_alerts.isEmpty():
        _quarantine_table(spark, table_path).upsert(null_key_alerts.distinct())

    labels = _labels_table(spark, table_path)
    new_alerts = alerts.filter(not_null(*PAIR_KEYS)).selectExpr(
        *PAIR_KEYS, "false AS in_accounts", "data_dt"
    )
    existing_labels = labels.read(keys_in=new_alerts).selectExpr(
        *PAIR_KEYS, "in_accounts", "explode_outer(alert_dates) AS data_dt"
    )
    labels.upsert(
        new_alerts.unionByName(existing_labels)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("in_accounts").alias("in_accounts"),
            sort_array(collect_set("data_dt")).alias("alert_dates"),
        )
    )


def read_labels(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each pair's label and alert date summary. An undated alert adds its pair but does not set the label."""
    return (
        _labels_table(spark, table_path)
        .read()
        .selectExpr(
            *PAIR_KEYS,
            "in_accounts",
            "bigint(size(alert_dates)) AS alert_days",
            "array_min(alert_dates) AS first_alert_dt",
            "array_max(alert_dates) AS last_alert_dt",
            "int(size(alert_dates) > 0) AS y",
        )
    )


def read_quarantined_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the distinct alerts that were quarantined because of a null key."""
    quarantine = _quarantine_table(spark, table_path)
    return (
        quarantine.read()
        if quarantine.exists
        else spark.createDataFrame([], to_ddl(ALERTS))
    )


def _labels_table(spark: SparkSession, table_path: str) -> UpsertTable:
    return UpsertTable(spark, f"{table_path}/labels", PAIR_KEYS)


def _quarantine_table(spark: SparkSession, table_path: str) -> UpsertTable:
    return UpsertTable(spark, f"{table_path}/quarantine", list(ALERTS))
