"""Build account graph edges from ledger transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.predicates import not_empty
from riskloom.operators.propagation import symmetrize_links
from riskloom.plans.masters import filter_internal_accounts
from riskloom.plans.postings import is_outgoing
from riskloom.schemas import VIRTUAL_COUNTERPARTY
from riskloom.sources.workspace import materialize, materialize_unless_small


def _to_edges(ledger: DataFrame) -> DataFrame:
    transactions = ledger.filter(not_empty("acct_nbr", "own_trans_acct")).filter(
        "acct_nbr <> own_trans_acct"
    )
    return transactions.withColumnsRenamed({"acct_nbr": "src", "own_trans_acct": "dst"})


def get_counterparty_edges(ledger: DataFrame) -> DataFrame:
    """Return incoming and outgoing transactions as edges from account ``src`` to counterparty ``dst``.

    The virtual counterparty is excluded because it represents many parties and would link unrelated accounts.
    """
    return _to_edges(ledger).filter(
        ~col("own_trans_id").eqNullSafe(VIRTUAL_COUNTERPARTY)
    )


def get_transfer_edges(ledger: DataFrame) -> DataFrame:
    """Return outgoing transfers as edges from ``src`` to ``dst``, which may be an internal or external account."""
    return get_counterparty_edges(ledger).filter(is_outgoing())


def build_internal_links(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Materialize bidirectional edges between accounts in the account master that transact with each other."""
    links = materialize_unless_small(_to_edges(ledger).select("src", "dst").distinct())
    return materialize(
        symmetrize_links(filter_internal_accounts(links, accounts, ["dst", "src"]))
    )
