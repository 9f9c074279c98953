"""Detect missing or corrupt postings by reconciling running balances and the two legs of each transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from riskloom.functions.numbers import is_finite
from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.running import RunningAggregate, with_running_aggregates
from riskloom.operators.skew import apply_per_key
from riskloom.plans.masters import filter_internal_accounts
from riskloom.plans.postings import is_incoming, is_outgoing, has_positive_amount
from riskloom.schemas import TRANSACTION_ORDER
from riskloom.sources.workspace import materialize_unless_small


def find_balance_breaks(ledger: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return transactions whose balance differs from the account's previous balance plus their signed amount."""
    postings = ledger.filter(not_empty("acct_nbr") & not_null("tx_date"))
    with_previous = with_running_aggregates(
        postings.select("txn_id", "acct_nbr", "tx_date", "drcr", "tx_amt", "pb_bal"),
        ["acct_nbr"],
        TRANSACTION_ORDER,
        {"previous": RunningAggregate("max", "struct(tx_date, txn_id, pb_bal)")},
    )
    signed_amount = when(is_outgoing(), -col("tx_amt")).when(
        is_incoming(), col("tx_amt")
    )
    return (
        with_previous.withColumn("expected_bal", col("previous.pb_bal") + signed_amount)
        .selectExpr(
            "txn_id",
            "acct_nbr",
            "previous.txn_id AS previous_txn_id",
            "expected_bal",
            "pb_bal",
            "pb_bal - expected_bal AS gap",
        )
        .filter(is_finite("gap") & (F.abs("gap") > tolerance))
    )


def find_one_sided_transfers(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return internal transfers whose payer and payee posting counts differ.

    A transfer is booked once on each side, with the same date and amount. Both legs are counted in one aggregation,
    which avoids a many-to-many join between identical transfers.
    """
    postings = ledger.filter(
        not_empty("acct_nbr", "own_trans_acct")
        & not_null("tx_date")
        & has_positive_amount()
    )
    legs = postings.filter(is_outgoing() | is_incoming()).select(
        "txn_id",
        when(is_outgoing(), col("acct_nbr"))
        .otherwise(col("own_trans_acct"))
        .alias("payer"),
        when(is_outgoing(), col("own_trans_acct"))
        .otherwise(col("acct_nbr"))
        .alias("payee"),
        "tx_date",
        "tx_amt",
        "drcr",
    )
    transfer_keys = ["payer", "payee", "tx_date", "tx_amt"]
    count_aggs = count_if(is_outgoing()).alias("out_txns"), count_if(
        is_incoming()
    ).alias("in_txns")
    leg_counts = apply_per_key(
        legs.filter("payer <> payee"),
        transfer_keys,
        lambda df: df.distinct().groupBy(*transfer_keys).agg(*count_aggs),
    )
    mismatched = materialize_unless_small(leg_counts.filter("out_txns <> in_txns"))
    return filter_internal_accounts(mismatched, accounts, ["payee", "payer"]).select(
        *mismatched.columns
    )
