"""Shared predicates and deduplication for ledger transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.numbers import is_finite_sql
from riskloom.schemas import INCOMING, OUTGOING


def deduplicate_transactions(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``txn_id`` and ``columns``, removing duplicate deliveries of a transaction.

    Rows with the same ``txn_id`` are exact duplicates, so ``distinct`` is sufficient. It uses a hash aggregation,
    whereas ``dropDuplicates`` would sort, and it shuffles only the selected columns.
    """
    return ledger.select("txn_id", *columns).distinct()


def is_outgoing() -> Column:
    return expr(f"drcr = {OUTGOING}")


def is_incoming() -> Column:
    return expr(f"drcr = {INCOMING}")


def has_positive_amount() -> Column:
    """Check that the amount is finite and positive, which excludes reversals and zero-amount transactions."""
    return expr(f"tx_amt > 0 AND {is_finite_sql('tx_amt')}")
