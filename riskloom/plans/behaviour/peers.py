"""Peer group comparison of account turnover by customer income band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.measures import total
from riskloom.functions.predicates import not_null
from riskloom.operators.joins import lookup
from riskloom.operators.running import cumulative_counts
from riskloom.plans.masters import deduplicate_customers
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.workspace import materialize, materialize_unless_small


def turnover_percentiles(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each pair's exact percent rank by turnover, within the customer's income band and bank-wide.

    Both ranks come from a turnover histogram per peer group, which avoids sorting a band or the whole bank in one task.
    """
    turnover = materialize_unless_small(
        ledger.filter(not_null(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(total("tx_amt").alias("txn_amt_sum"))
    )
    pairs = lookup(
        turnover,
        deduplicate_customers(customers).select("cust_id", "yearlyincomelevel"),
        ["cust_id"],
    )
    pairs = materialize(
        pairs.withColumn("band", expr("nvl(string(yearlyincomelevel), 'unknown')"))
    )

    histogram = (
        pairs.selectExpr("explode(array(band, 'bank')) AS band", "txn_amt_sum")
        .groupBy("band", "txn_amt_sum")
        .count()
    )
    ranks = materialize(
        cumulative_counts(histogram, ["band"], "txn_amt_sum", ["count"]).selectExpr(
            "band",
            "txn_amt_sum",
            "nvl(try_divide(count_below, count_total - 1), 0) AS percentile",
        )
    )
    band_ranks = ranks.filter("band <> 'bank'").withColumnRenamed(
        "percentile", "band_percentile"
    )
    bank_ranks = ranks.filter("band = 'bank'").selectExpr(
        "txn_amt_sum", "percentile AS bank_percentile"
    )
    ranked = lookup(
        lookup(pairs, band_ranks, ["band", "txn_amt_sum"]),
        bank_ranks,
        ["txn_amt_sum"],
        like=pairs,
    )
    return ranked.select(
        *PAIR_KEYS,
        "yearlyincomelevel",
        "txn_amt_sum",
        "band_percentile",
        "bank_percentile",
    )
