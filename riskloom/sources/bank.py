"""Readers for the seven raw bank tables, each stored as ``<table>.parquet`` in one directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas

TABLES = {
    "savings_txns": schemas.LEDGER,
    "accounts": schemas.ACCOUNTS,
    "account_alerts": schemas.ALERTS,
    "bank_customers": schemas.CUSTOMERS,
    "ledger_files": schemas.LEDGER_FILES,
    "score_requests": schemas.REQUESTS,
    "score_responses": schemas.RESPONSES,
}

# Source tables for the feature table, in the argument order its jobs expect.
EXTRACTS = ("accounts", "account_alerts", "bank_customers", "savings_txns")


@dataclass(frozen=True)
class Bank:
    """Reads the bank tables with explicit schemas, avoiding a schema inference job per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
            self.path(table)
        )

    def as_stored(self, table: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table))

    @property
    def ledger(self) -> DataFrame:
        """One row per transaction. Rows with the same ``txn_id`` are exact duplicates."""
        return self.read("savings_txns")

    @property
    def accounts(self) -> DataFrame:
        """Account master data. An account-customer pair may have duplicate or conflicting rows."""
        return self.read("accounts")

    @property
    def alerts(self) -> DataFrame:
        """Accounts flagged as suspicious. Only rows with a non-null ``data_dt`` count as alerts."""
        return self.read("account_alerts")

    @property
    def customers(self) -> DataFrame:
        """Customer master data. A customer ID may have duplicate or conflicting rows."""
        return self.read("bank_customers")

    @property
    def ledger_files(self) -> DataFrame:
        """Transactions submitted as CSV, one row per file."""
        return self.read("ledger_files")

    @property
    def requests(self) -> DataFrame:
        """Manually entered scoring requests sent to the risk model, one row per ``request_id``."""
        return self.read("score_requests")

    @property
    def responses(self) -> DataFrame:
        """Raw model responses. Rows with the same ``response_id`` are exact duplicates."""
        return self.read("score_responses")
