"""Graph motifs that suggest several accounts are controlled by the same party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from riskloom.operators.joins import lookup
from riskloom.operators.skew import apply_per_key
from riskloom.operators.triangles import find_directed_triangles
from riskloom.plans.network.transfers import get_counterparty_edges, get_transfer_edges
from riskloom.plans.postings import has_positive_amount
from riskloom.sources.workspace import materialize, materialize_unless_small


def find_payment_cycles(ledger: DataFrame) -> DataFrame:
    """Find directed three-account payment cycles, with each cycle's transfer count and smallest edge total."""
    edge_totals = expr("named_struct('txns', count(*), 'amount', sum(tx_amt)) AS value")
    edges = apply_per_key(
        get_transfer_edges(ledger)
        .filter(has_positive_amount())
        .select("txn_id", "src", "dst", "tx_amt"),
        ["src", "dst"],
        lambda payments: payments.distinct().groupBy("src", "dst").agg(edge_totals),
    )
    return find_directed_triangles(materialize(edges)).selectExpr(
        "a AS acct_a",
        "b AS acct_b",
        "c AS acct_c",
        "values[0].txns + values[1].txns + values[2].txns AS txns",
        "array_min(values.amount) AS circled_amt",
    )


def find_similar_accounts(
    ledger: DataFrame, max_degree: int = 50, min_shared: int = 2
) -> DataFrame:
    """Find account pairs that share at least ``min_shared`` rare counterparties, with their Jaccard similarity.

    A counterparty is rare if at most ``max_degree`` accounts transact with it; hubs such as billers carry no signal.
    Degrees are computed before pairs are generated, so ``max_degree`` also bounds the fan-out per edge.
    """
    edges = materialize_unless_small(
        get_counterparty_edges(ledger).select("src", "dst").distinct()
    )
    rare_counterparties = (
        edges.groupBy("dst")
        .agg(count("*").alias("accounts"))
        .filter(col("accounts") <= max_degree)
    )
    rare_edges = materialize(lookup(edges, rare_counterparties, ["dst"], "inner"))
    # Prune accounts that cannot match because too few of their counterparties are shared with any other account.
    candidates = (
        rare_edges.groupBy("src")
        .agg(
            count("*").alias("counterparties"),
            expr("count_if(accounts > 1) AS shareable"),
        )
        .filter(col("shareable") >= min_shared)
    )
    accounts_by_counterparty = (
        lookup(rare_edges.filter("accounts > 1"), candidates, ["src"], "inner")
        .groupBy("dst")
        .agg(expr("sort_array(collect_list(struct(src, counterparties))) AS members"))
    )
    account_pairs = accounts_by_counterparty.selectExpr(
        "members", "posexplode(members) AS (index, a)"
    ).selectExpr("a", "explode(slice(members, index + 2, size(members))) AS b")
    return (
        account_pairs.selectExpr(
            "a.src AS acct_a",
            "b.src AS acct_b",
            "a.counterparties + b.counterparties AS together",
        )
        .groupBy("acct_a", "acct_b", "together")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
        .selectExpr(
            "acct_a", "acct_b", "shared", "shared / (together - shared) AS similarity"
        )
    )
