"""Month-over-month drift in the ledger fields used by features and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr, lag, lead

from riskloom.functions.calendar import period_of_day
from riskloom.functions.predicates import not_null
from riskloom.plans.postings import deduplicate_transactions
from riskloom.sources.workspace import checkpoint

MONITORED_FIELDS = (
    "channel_code",
    "trn_code",
    "drcr",
    "mb_check",
    "eb_check",
    "same_number_ip",
    "same_number_uuid",
)


def compute_monthly_psi(
    ledger: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Compute each field's population stability index (PSI) between each month and the previous month with data.

    Every value, including null, is a category. Counts in both months are smoothed by adding 0.5, so that a new
    category keeps the index finite.
    """
    transactions = deduplicate_transactions(
        ledger.filter(not_null("tx_date")),
        period_of_day("tx_date").alias("period"),
        *fields,
    )
    counts = checkpoint(
        transactions.unpivot("period", list(fields), "field", "value")
        .groupBy("period", "field", "value")
        .count()
    )

    # One row per month and field. A month's counts are "now" in its own comparison and "before" in the next month's.
    period_window = Window.partitionBy("field").orderBy("period")
    adjacent_periods = {
        "earlier": lag("period").over(period_window),
        "later": lead("period").over(period_window),
    }
    periods = counts.select("field", "period").distinct().withColumns(adjacent_periods)
    comparison_keys = ["field", "period", "previous_period"]
    category_counts = (
        counts.join(broadcast(periods), ["field", "period"])
        .selectExpr(
            "field",
            "value",
            "stack(2, period, earlier, count, 0L, later, period, 0L, count)",
        )
        .toDF("field", "value", "period", "previous_period", "now", "before")
        .filter(not_null("period", "previous_period"))
        .groupBy(*comparison_keys, "value")
        .agg(expr("sum(now) + 0.5D AS now"), expr("sum(before) + 0.5D AS before"))
    )
    # Each month's shares sum to 1, so the totals cancel out of the log term and one aggregation is enough.
    psi_sql = "sum(now * ln(now / before)) / sum(now) - sum(before * ln(now / before)) / sum(before)"
    return category_counts.groupBy(*comparison_keys).agg(
        count("*").alias("categories"),
        expr(f"greatest({psi_sql}, 0D) AS stability_index"),
    )
