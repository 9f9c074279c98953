"""Exposure of each account to alerted accounts in the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.operators.propagation import (
    symmetrize_links,
    personalized_pagerank,
    propagate_min_label,
)
from riskloom.plans.masters import get_alerted_accounts
from riskloom.plans.network.transfers import get_transfer_edges
from riskloom.sources.workspace import materialize


def compute_alert_hop_distances(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account reachable from an alerted account, with its minimum hop count and nearest source.

    Ties are broken by the smallest source account number.
    """
    edges = materialize(get_transfer_edges(ledger).select("src", "dst").distinct())
    seeds = get_alerted_accounts(alerts).selectExpr(
        "acct_nbr AS node", "named_struct('hops', 0, 'source', acct_nbr) AS label"
    )
    reachable = propagate_min_label(
        edges,
        seeds,
        expr("named_struct('hops', label.hops + 1, 'source', label.source)"),
    )
    return reachable.selectExpr(
        "node AS acct_nbr", "label.hops", "label.source AS nearest_source"
    )


def trace_funds(
    ledger: DataFrame, alerts: DataFrame, lookback_days: int = 14
) -> DataFrame:
    """Return the earliest date on which each account could have held funds from an alerted account.

    An alerted account is a source from ``lookback_days`` before its first alert. Paths only move forward in time, but
    may include any number of same-day transfers.
    """
    edges = materialize(
        get_transfer_edges(ledger)
        .filter("tx_date IS NOT NULL")
        .select("src", "dst", "tx_date")
        .distinct()
    )
    seeds = get_alerted_accounts(alerts).selectExpr(
        "acct_nbr AS node", f"first_alert_dt - {lookback_days} AS label"
    )
    exposed = propagate_min_label(
        edges, seeds, expr("IF(tx_date >= label, tx_date, NULL)")
    )
    return exposed.join(
        seeds.selectExpr("node", "true AS is_source"), "node", "left"
    ).selectExpr(
        "node AS acct_nbr",
        "nvl(is_source, false) AS is_source",
        "label AS exposed_from",
    )


def propagate_risk(
    ledger: DataFrame,
    alerts: DataFrame,
    damping: float = 0.85,
    num_iterations: int = 10,
) -> DataFrame:
    """Propagate risk from alerted accounts with personalized PageRank over the undirected transfer graph.

    The risk scores sum to the number of alerted accounts in the graph.
    """
    edges = materialize(symmetrize_links(get_transfer_edges(ledger)))
    ranks = personalized_pagerank(
        edges,
        get_alerted_accounts(alerts).selectExpr("acct_nbr AS node"),
        damping,
        num_iterations,
    )
    return ranks.selectExpr(
        "node AS acct_nbr", "base = 1 AS is_source", "neighbours", "rank AS risk"
    )
