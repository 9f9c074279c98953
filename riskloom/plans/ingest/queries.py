"""Ingestion, validation and export jobs over a directory of bank tables. Output goes to the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.rows import union_by_name
from riskloom.plans.ingest import publishing, validation
from riskloom.schemas import TRANSACTION_FIELDS, SCORING_FIELDS
from riskloom.sources.bank import Bank
from riskloom.sources.catalog import create_database, read_table, register_tables
from riskloom.sources.workspace import new_temp_path


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger and return each transaction's occurrence count and failed checks."""
    return validation.validate_ledger(
        Bank(spark, data_dir).as_stored("savings_txns"),
        new_temp_path(spark, "checked-ledger"),
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the scoring requests and return each request's direction and invalid fields."""
    return validation.validate_requests(
        Bank(spark, data_dir).requests, new_temp_path(spark, "checked-requests")
    )


def fill_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ledger with nulls filled according to each column's data type."""
    ledger = Bank(spark, data_dir).as_stored("savings_txns")
    return publishing.publish_filled_ledger(
        ledger, new_temp_path(spark, "filled-ledger")
    )


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scoring requests, including free-text fields, to CSV and read them back."""
    requests = Bank(spark, data_dir).requests.select("request_id", *SCORING_FIELDS)
    return publishing.export_csv(requests, new_temp_path(spark, "forms (csv)"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account master to CSV in parallel and read it back."""
    return publishing.export_csv(
        Bank(spark, data_dir).accounts, new_temp_path(spark, "accounts (csv)")
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the account master in the catalog and read it by database and table name."""
    return read_table(
        spark, register_tables(Bank(spark, data_dir), ["accounts"]), "accounts"
    )
