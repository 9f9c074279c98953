"""Entry points that run the data quality audits on a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.audits import balances, columns, keys, repeats
from riskloom.session import map_concurrently
from riskloom.sources.bank import EXTRACTS, Bank


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four extracts."""
    tables = map_concurrently(spark, Bank(spark, data_dir).as_stored, EXTRACTS)
    return columns.profile_columns(dict(zip(EXTRACTS, tables)))


def null_policy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature values that differ between the two null-handling policies."""
    return columns.compare_null_policies(Bank(spark, data_dir).ledger)


def key_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the coverage of account-customer pairs across the extracts."""
    return keys.audit_key_coverage(*map(Bank(spark, data_dir).read, EXTRACTS))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that fan out in joins because of duplicate keys in the master or alert tables."""
    return keys.audit_join_fanout(*map(Bank(spark, data_dir).read, EXTRACTS))


def null_safe_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the account master to the values entered in scoring requests, using null-safe keys."""
    bank = Bank(spark, data_dir)
    return keys.join_master_to_requests(bank.accounts, bank.requests)


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose balance does not reconcile with the previous balance."""
    return balances.find_balance_breaks(Bank(spark, data_dir).ledger)


def one_sided_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return internal transfers with a missing or corrupt debit or credit leg."""
    bank = Bank(spark, data_dir)
    return balances.find_one_sided_transfers(bank.ledger, bank.accounts)


def misspelt_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger keys that differ from an account master key only in case or surrounding spaces."""
    bank = Bank(spark, data_dir)
    return keys.find_misspelt_keys(bank.accounts, bank.ledger)


def resubmitted_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV files that were resubmitted under a new ID."""
    return repeats.find_duplicate_files(Bank(spark, data_dir).ledger_files)


def resubmitted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring requests that were resubmitted under a new ID."""
    return repeats.find_duplicate_requests(Bank(spark, data_dir).requests)
