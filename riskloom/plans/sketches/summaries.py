"""Single-pass ledger summaries built from mergeable per-partition aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
)

from riskloom.functions.measures import row_count
from riskloom.functions.numbers import is_finite
from riskloom.functions.predicates import not_null
from riskloom.plans.postings import is_incoming, is_outgoing
from riskloom.schemas import PAIR_KEYS

# A HyperLogLog sketch with 2 ** 14 buckets has about 0.8% relative error. It uses only a few bytes at low cardinality.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def estimate_counterparty_counts(ledger: DataFrame) -> DataFrame:
    """Return the transaction count and approximate distinct payee and payer counts per account-customer pair."""

    def estimate_distinct_accounts(direction_filter: Column) -> Column:
        # Add a prefix because the sketch ignores empty strings, which count as a value here.
        account = when(direction_filter, concat(lit("#"), "own_trans_acct"))
        return hll_sketch_estimate(hll_sketch_agg(account, SKETCH_BITS))

    grouped = ledger.filter(not_null(*PAIR_KEYS)).groupBy(*PAIR_KEYS)
    return grouped.agg(
        row_count().alias("txn_count"),
        estimate_distinct_accounts(is_outgoing()).alias("payees"),
        estimate_distinct_accounts(is_incoming()).alias("payers"),
    )


def estimate_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate amount quantiles per channel and direction. Each is an observed value with rank error 1 / ``accuracy``."""
    amounts = ledger.filter(
        (is_outgoing() | is_incoming()) & is_finite("tx_amt")
    ).fillna(0, ["channel_code"])
    quantiles = amounts.groupBy("channel_code", "drcr").agg(
        row_count().alias("txns"),
        percentile_approx("tx_amt", list(QUANTILES.values()), accuracy).alias("found"),
    )
    return quantiles.selectExpr(
        "* EXCEPT (found)",
        *[f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
    )


def find_heavy_counterparties(ledger: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Return counterparties that appear in at least ``min_per_mille`` per 1,000 transactions with a counterparty.

    The counts are exact, because partial aggregation on a single column is cheap enough not to need a sketch.
    """
    with_counterparty = ledger.filter(not_null("own_trans_id"))
    counts = with_counterparty.groupBy("own_trans_id").agg(
        row_count().alias("estimated_txns")
    )
    total = with_counterparty.count()
    return counts.filter(
        f"1000 * estimated_txns >= {min_per_mille * total}"
    ).selectExpr("*", f"{total}L AS total_txns")
