"""The 13 aggregate features computed from an account's ledger transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number

from riskloom import schemas
from riskloom.functions.measures import (
    count_where,
    mean,
    most_frequent,
    rate,
    row_count,
    total,
)
from riskloom.functions.predicates import equals, in_range, not_null
from riskloom.operators.nulls import fill_nulls
from riskloom.operators.rows import count_by_code, collect_low_cardinality_codes
from riskloom.schemas import PAIR_KEYS

CODE_FEATURES = ("channel_code", "trn_code")
FEATURE_TYPES = {
    "txn_count": "bigint",
    "txn_amt_sum": "double",
    "txn_amt_mean": "double",
    "eb_check_sum": "double",
    "mb_check_sum": "double",
    "ip_rate": "double",
    "uuid_rate": "double",
    "virtual_id": "bigint",
    "drcr_out": "bigint",
    "drcr_in": "bigint",
    "tx_time": "bigint",
    "channel_code": "int",
    "trn_code": "int",
}
FEATURE_INPUTS = (
    "tx_time",
    "drcr",
    "tx_amt",
    "own_trans_id",
    "channel_code",
    "trn_code",
    "mb_check",
    "eb_check",
    "same_number_ip",
    "same_number_uuid",
)


@dataclass(frozen=True)
class FeatureRules:
    """Ledger values that define the four conditional count features."""

    virtual_counterparty: str = schemas.VIRTUAL_COUNTERPARTY
    outgoing: int | str = schemas.OUTGOING
    incoming: int | str = schemas.INCOMING
    early_morning: tuple[float, float] = schemas.EARLY_MORNING

    def counted(self) -> dict[str, Column]:
        """Return the filter predicate for each conditional count feature."""
        return {
            "virtual_id": equals("own_trans_id", self.virtual_counterparty),
            "drcr_out": equals("drcr", self.outgoing),
            "drcr_in": equals("drcr", self.incoming),
            "tx_time": in_range("tx_time", *self.early_morning),
        }


BANK_RULES = FeatureRules()


def feature_aggregates(
    rules: FeatureRules = BANK_RULES, codes: Mapping[str, list[int]] | None = None
) -> dict[str, Column]:
    """Return aggregate expressions for the 13 features, shared by batch and streaming.

    The names are those the bank's models expect, and some are misleading: ``eb_check_sum`` and ``mb_check_sum`` are
    means, ``virtual_id`` counts virtual counterparty transactions and ``tx_time`` counts early-morning transactions.
    """
    return {
        "txn_count": row_count(),
        "txn_amt_sum": total("tx_amt"),
        "txn_amt_mean": mean("tx_amt"),
        "eb_check_sum": mean("eb_check"),
        "mb_check_sum": mean("mb_check"),
        "ip_rate": rate("same_number_ip"),
        "uuid_rate": rate("same_number_uuid"),
        **{name: count_where(condition) for name, condition in rules.counted().items()},
        **{
            name: most_frequent(name, (codes or {}).get(name)) for name in CODE_FEATURES
        },
    }


def compute_ledger_features(
    transactions: DataFrame,
    keys: Sequence[str] = tuple(PAIR_KEYS),
    names: Sequence[str] = tuple(FEATURE_TYPES),
    rules: FeatureRules = BANK_RULES,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Compute the features in ``names`` for each key with a single aggregation and shuffle. Nulls are ignored.

    Map-side partial aggregation means that even a skewed account shuffles only one row per task. The two code columns
    are scanned up front so that codes can be counted in fixed-width counters. ``drawn_from`` is an optional superset
    of ``transactions`` that is cheaper to scan for those codes.
    """
    code_columns = [name for name in CODE_FEATURES if name in names]
    aggregates = feature_aggregates(
        rules,
        collect_low_cardinality_codes(
            transactions if drawn_from is None else drawn_from, code_columns
        ),
    )
    return transactions.groupBy(*keys).agg(
        *[aggregates[name].alias(name) for name in names]
    )


def compute_channel_mix(ledger: DataFrame) -> DataFrame:
    """Compute each pair's transaction count and share per channel, after filling null keys and channels."""
    counts = count_by_code(
        fill_nulls(ledger.select(*PAIR_KEYS, "channel_code")), PAIR_KEYS, "channel_code"
    )
    return counts.withColumn(
        "share",
        col("tx_count") / F.sum("tx_count").over(Window.partitionBy(*PAIR_KEYS)),
    )


def rank_transaction_types(ledger: DataFrame) -> DataFrame:
    """Rank each pair's transaction types by frequency. ``tied`` flags equal counts, which are ordered by code."""
    counts = count_by_code(
        ledger.filter(not_null(*PAIR_KEYS, "trn_code")), PAIR_KEYS, "trn_code"
    )
    rank_window = Window.partitionBy(*PAIR_KEYS).orderBy(desc("tx_count"), "trn_code")
    previous_count = lag("tx_count").over(rank_window)
    next_count = lead("tx_count").over(rank_window)
    return counts.withColumns(
        {
            "type_rank": row_number().over(rank_window),
            "tied": previous_count.eqNullSafe(col("tx_count"))
            | next_count.eqNullSafe(col("tx_count")),
        }
    )
