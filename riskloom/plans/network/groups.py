"""Ring and community detection, used to group accounts for investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.operators.clustering import detect_communities, connected_components
from riskloom.operators.joins import lookup
from riskloom.plans.masters import with_label
from riskloom.plans.network.transfers import build_internal_links


def find_device_rings(
    ledger: DataFrame, accounts: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Find connected components of internal accounts linked by transactions from shared IP addresses or devices.

    Returns each account with its ring's id, size and number of alerted members.
    """
    members = connected_components(
        build_internal_links(
            ledger.filter("same_number_ip = 1 OR same_number_uuid = 1"), accounts
        )
    )
    members = members.withColumnRenamed("node", "acct_nbr")
    rings = (
        with_label(members, alerts, ["acct_nbr"])
        .groupBy("group")
        .agg(
            F.min("acct_nbr").alias("ring_id"),
            count("*").alias("ring_size"),
            F.sum("y").alias("alerted_members"),
        )
    )
    return lookup(members, rings, ["group"], "inner").drop("group")


def detect_account_communities(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each linked internal account with its degree and community id (the community's smallest account number)."""
    links = build_internal_links(ledger, accounts)
    members = detect_communities(links)
    community_ids = members.groupBy("group").agg(F.min("node").alias("community_id"))
    degrees = links.groupBy(col("src").alias("node")).agg(count("*").alias("links"))
    return degrees.join(
        lookup(members, community_ids, ["group"], "inner"), "node"
    ).selectExpr("node AS acct_nbr", "links", "community_id")
