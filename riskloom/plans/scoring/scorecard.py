"""Rule-based scoring with a points scorecard."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from riskloom.functions.numbers import parse_double_sql
from riskloom.functions.predicates import matching_condition_names
from riskloom.plans.scoring.records import build_ledger_records
from riskloom.schemas import EARLY_MORNING, VIRTUAL_COUNTERPARTY
from riskloom.sources.parquet import write_table

PREDICTION_COLUMNS = ["risk_label", "risk_score", "explanation"]

# A callable that adds the three prediction columns to scoring records: a scorecard, a saved model or a custom function.
Scorer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A scorecard rule. ``condition`` is a Spark SQL predicate over the 25 scoring fields; null counts as false."""

    name: str
    condition: str
    points: int


@dataclass(frozen=True)
class Scorecard:
    """A rule-based scorer. The score is total points / 100; the label is 'high' at ``threshold`` points or more."""

    rules: Sequence[Rule]
    threshold: int

    def __post_init__(self) -> None:
        if not self.rules or len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError(
                "a scorecard needs at least one rule, and each rule a name of its own"
            )

    @classmethod
    def from_json(cls, text: str) -> Scorecard:
        """Parse ``{"threshold": 50, "rules": [{"name": ..., "condition": ..., "points": ...}, ...]}``."""
        config = json.loads(text)
        return cls([Rule(**rule) for rule in config["rules"]], config["threshold"])

    def fired(self) -> dict[str, Column]:
        """Map each rule name to a non-null boolean column that is true when the rule fires."""
        return {rule.name: expr(f"({rule.condition}) IS TRUE") for rule in self.rules}

    def points(self) -> Column:
        return expr(
            " + ".join(f"IF({rule.condition}, {rule.points}, 0)" for rule in self.rules)
        )

    def __call__(self, records: DataFrame) -> DataFrame:
        points = self.points()
        return records.withColumns(
            {
                "risk_label": when(points >= self.threshold, "high").otherwise("low"),
                "risk_score": points / 100,
                "explanation": matching_condition_names(
                    {rule.name: expr(rule.condition) for rule in self.rules}
                ),
            }
        )


# Comparing with '1' works for both the ledger's integer flags and the request forms' string flags.
STANDARD_SCORECARD = Scorecard(
    rules=(
        Rule("shared_ip", "same_number_ip = '1'", 35),
        Rule("shared_uuid", "same_number_uuid = '1'", 25),
        Rule(
            "early_morning",
            f"{parse_double_sql('tx_time')} BETWEEN {EARLY_MORNING[0]} AND {EARLY_MORNING[1]}",
            25,
        ),
        Rule("virtual_counterparty", f"own_trans_id = '{VIRTUAL_COUNTERPARTY}'", 15),
    ),
    threshold=50,
)


def score_ledger(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    table: str,
    scorer: Scorer = STANDARD_SCORECARD,
) -> DataFrame:
    """Score every transaction, overwrite ``table`` with the records and their predictions, and return the result."""
    return write_table(scorer(build_ledger_records(ledger, accounts, customers)), table)
