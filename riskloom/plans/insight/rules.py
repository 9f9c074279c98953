"""Mine candidate scorecard rules: combinations of conditions frequent among alerted accounts and rare elsewhere.

A transaction has up to six flags and three codes, so it matches up to 511 rules. To avoid enumerating them, the 64
flag subsets are encoded as a bitmask and merged with a bitwise OR over each account-customer pair's transactions. Only
the eight code subsets are exploded into rows. The bitmask is expanded after the pairs have been counted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    bit_or,
    col,
    concat,
    count,
    explode,
    expr,
    getbit,
    lit,
    when,
)

from riskloom.functions.predicates import equals, in_range, not_null
from riskloom.operators.sizing import scaled_shuffle_partitions, repartition_by_size
from riskloom.operators.skew import apply_per_key
from riskloom.plans.masters import label_transactions
from riskloom.schemas import EARLY_MORNING, PAIR_KEYS, VIRTUAL_COUNTERPARTY
from riskloom.sources.workspace import materialize, materialize_unless_small

CODE_COLUMNS = ("drcr", "channel_code", "trn_code")


def get_flag_conditions() -> dict[str, Column]:
    """Return the boolean condition for each transaction flag."""
    return {
        "shared_ip": equals("same_number_ip", 1),
        "shared_uuid": equals("same_number_uuid", 1),
        "early_morning": in_range("tx_time", *EARLY_MORNING),
        "virtual_counterparty": equals("own_trans_id", VIRTUAL_COUNTERPARTY),
        "mobile_inquiry": col("mb_check") > 0,
        "web_inquiry": col("eb_check") > 0,
    }


def mine_rules(
    ledger: DataFrame,
    alerts: DataFrame,
    min_lift: float = 2,
    min_alerted: int = 3,
    min_support_pct: float = 2,
) -> DataFrame:
    """Return each ``rule`` with the number of ``pairs`` and ``alerted_pairs`` it covers, and its ``lift``.

    A rule covers a pair if one of the pair's transactions meets all its conditions; nulls never match. A rule is
    returned if it covers at least ``min_alerted`` alerted pairs and ``min_support_pct`` percent of the ledger's
    alerted pairs, and its alert rate is at least ``min_lift`` times the overall rate.
    """
    with scaled_shuffle_partitions(ledger):
        coverage = materialize(
            _compute_rule_coverage(ledger.filter(not_null(*PAIR_KEYS)), alerts)
        )
    total_pairs, total_alerted = coverage.filter("rule = ''").select(
        "pairs", "alerted_pairs"
    ).first() or (0, 0)
    return (
        coverage.filter(f"rule <> '' AND alerted_pairs >= {min_alerted}")
        .filter(f"100 * alerted_pairs >= {min_support_pct}BD * {total_alerted}")
        .filter(
            f"{total_pairs}BD * alerted_pairs >= {min_lift}BD * {total_alerted} * pairs"
        )
        .withColumn(
            "lift",
            expr(f"try_divide(alerted_pairs / pairs * {total_pairs}, {total_alerted})"),
        )
    )


def _compute_rule_coverage(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count pairs and alerted pairs for each rule that covers at least one pair. The empty rule covers all pairs."""
    merged_mask = bit_or("flag_sets").alias("flag_sets")
    txn_masks = transactions.select(
        *PAIR_KEYS, *CODE_COLUMNS, _flag_subsets_bitmask().alias("flag_sets")
    )
    code_masks = materialize_unless_small(
        apply_per_key(
            txn_masks,
            PAIR_KEYS,
            lambda df: df.groupBy(*PAIR_KEYS, *CODE_COLUMNS).agg(merged_mask),
        )
    )
    # Repartition by pair before the 8x explode so that the exploded rows are never shuffled.
    code_subsets = repartition_by_size(
        label_transactions(code_masks, alerts), *PAIR_KEYS, like=transactions
    )
    for code in CODE_COLUMNS:
        code_subsets = code_subsets.withColumn(code, explode(array(code, lit(None))))
    pair_masks = code_subsets.groupBy(*PAIR_KEYS, "y", *CODE_COLUMNS).agg(merged_mask)
    mask_counts = pair_masks.groupBy(*CODE_COLUMNS, "flag_sets").agg(
        count("*").alias("pairs"), F.sum("y").alias("alerted_pairs")
    )

    rule_terms = [
        when(getbit("flag_set", lit(bit)) == 1, name)
        for bit, name in enumerate(get_flag_conditions())
    ]
    rule_terms += [
        concat(lit(f"{code}="), col(code).cast("string")) for code in CODE_COLUMNS
    ]
    return (
        mask_counts.withColumn("flag_set", expr("explode(sequence(0, 63))"))
        .filter("getbit(flag_sets, flag_set) = 1")
        .groupBy(*CODE_COLUMNS, "flag_set")
        .agg(
            F.sum("pairs").alias("pairs"), F.sum("alerted_pairs").alias("alerted_pairs")
        )
        .select(
            array_join(array_sort(array(*rule_terms)), ",").alias("rule"),
            "pairs",
            "alerted_pairs",
        )
    )


def _flag_subsets_bitmask() -> Column:
    """Return a 64-bit mask in which bit n is set if the transaction has all the flags encoded by the bits of n."""
    flag_mask = sum(
        when(flag, 1 << bit).otherwise(0)
        for bit, flag in enumerate(get_flag_conditions().values())
    )
    subset_masks = [
        sum(1 << subset for subset in range(64) if subset & mask == subset)
        for mask in range(64)
    ]
    return lit(np.array(subset_masks, np.uint64).view(np.int64))[flag_mask]
