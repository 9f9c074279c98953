"""Counterparty profiles and payee rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, desc

from riskloom.functions.measures import row_count, sum_where
from riskloom.functions.predicates import equals, not_empty, not_null
from riskloom.operators.rows import top_rows
from riskloom.operators.skew import apply_per_key
from riskloom.plans.masters import label_transactions
from riskloom.plans.postings import is_incoming, is_outgoing, has_positive_amount
from riskloom.schemas import PAIR_KEYS, VIRTUAL_COUNTERPARTY
from riskloom.sources.workspace import checkpoint


def profile_counterparties(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each counterparty's counts of payer, payee and alerted pairs, and its total amounts received and sent."""

    def aggregate_relationships(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("own_trans_id", *PAIR_KEYS)
            .agg(
                row_count().alias("txns"),
                bool_or(is_outgoing()).alias("pays"),
                bool_or(is_incoming()).alias("is_paid"),
                sum_where(is_outgoing(), "tx_amt").alias("received_amt"),
                sum_where(is_incoming(), "tx_amt").alias("sent_amt"),
            )
        )

    transactions = ledger.filter(not_null("own_trans_id", *PAIR_KEYS)).select(
        "txn_id", "own_trans_id", *PAIR_KEYS, "drcr", "tx_amt"
    )
    relationships = label_transactions(
        apply_per_key(
            transactions, ["own_trans_id", *PAIR_KEYS], aggregate_relationships
        ),
        alerts,
        like=transactions,
    )
    return relationships.groupBy("own_trans_id").agg(
        equals("own_trans_id", VIRTUAL_COUNTERPARTY).alias("is_virtual"),
        F.sum("txns").alias("txns"),
        count_if("pays").alias("payer_pairs"),
        count_if("is_paid").alias("payee_pairs"),
        F.sum("y").alias("alerted_pairs"),
        F.sum("received_amt").alias("received_amt"),
        F.sum("sent_amt").alias("sent_amt"),
    )


def rank_top_payees(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each account's ``top_n`` payees by amount paid, with their share of its total outflow."""
    payments = ledger.filter(
        is_outgoing() & has_positive_amount() & not_empty("acct_nbr", "own_trans_acct")
    )
    group_keys = ["acct_nbr", "own_trans_acct"]
    aggregates = (row_count().alias("txns"), F.sum("tx_amt").alias("paid_amt"))
    payees = checkpoint(
        apply_per_key(
            payments.select("txn_id", *group_keys, "tx_amt"),
            group_keys,
            lambda df: df.distinct().groupBy(*group_keys).agg(*aggregates),
        )
    )
    outflow = payees.groupBy("acct_nbr").agg(F.sum("paid_amt").alias("outflow"))
    return (
        top_rows(
            payees,
            ["acct_nbr"],
            [desc("paid_amt"), "own_trans_acct"],
            top_n,
            "payee_rank",
        )
        .join(outflow, "acct_nbr")
        .selectExpr(
            "acct_nbr",
            "payee_rank",
            "own_trans_acct",
            "txns",
            "paid_amt",
            "paid_amt / outflow AS share",
        )
    )
