"""Daily account activity. Transactions are pre-aggregated, so window partitions have at most one row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    expr,
    lag,
    lead,
    max_by,
)

from riskloom.functions.calendar import period_of
from riskloom.functions.measures import row_count, sum_where
from riskloom.functions.numbers import is_finite
from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.skew import apply_per_key
from riskloom.plans.postings import is_incoming, is_outgoing, has_positive_amount

_ACCOUNT_DAY_KEYS = ["acct_nbr", "tx_date"]


def find_pass_through_days(ledger: DataFrame, min_inflow: float = 10_000) -> DataFrame:
    """Find the days on which an account received at least ``min_inflow`` and paid out 90% to 110% of that day's inflow."""
    flow_aggregates = (
        count_if(is_incoming()).alias("in_txns"),
        count_if(is_outgoing()).alias("out_txns"),
        sum_where(is_incoming(), "tx_amt").alias("in_amt"),
        sum_where(is_outgoing(), "tx_amt").alias("out_amt"),
    )
    transactions = (
        _filter_dated_postings(ledger)
        .filter(has_positive_amount() & (is_incoming() | is_outgoing()))
        .select("txn_id", *_ACCOUNT_DAY_KEYS, "drcr", "tx_amt")
    )
    daily_totals = apply_per_key(
        transactions,
        _ACCOUNT_DAY_KEYS,
        lambda df: df.distinct().groupBy(*_ACCOUNT_DAY_KEYS).agg(*flow_aggregates),
    )
    return daily_totals.filter(
        f"in_amt >= {min_inflow} AND 10 * out_amt BETWEEN 9 * in_amt AND 11 * in_amt"
    )


def find_reactivations(
    ledger: DataFrame, accounts: DataFrame, min_gap_days: int = 30
) -> DataFrame:
    """Find account reactivations after a gap of at least ``min_gap_days``, with the first week's activity."""
    account_window = Window.partitionBy("acct_nbr").orderBy("tx_date")
    first_week_window = account_window.rangeBetween(0, 6)

    def detect_reactivations(df: DataFrame) -> DataFrame:
        daily_totals = (
            df.distinct()
            .groupBy(*_ACCOUNT_DAY_KEYS)
            .agg(
                row_count().alias("txns"),
                sum_where(is_outgoing(), "tx_amt").alias("out_amt"),
            )
        )
        return daily_totals.select(
            "acct_nbr",
            col("tx_date").alias("wake_dt"),
            (col("tx_date") - lag("tx_date").over(account_window)).alias("gap_days"),
            F.sum("txns").over(first_week_window).alias("week_txns"),
            F.sum("out_amt").over(first_week_window).alias("week_out_amt"),
        ).filter(col("gap_days") >= min_gap_days)

    dormancy_flags = (
        accounts.filter("cancel_no_contact = 1")
        .selectExpr("acct_nbr", "true AS dormancy_lifted")
        .distinct()
    )
    reactivations = apply_per_key(
        _filter_dated_postings(ledger).select(
            "txn_id", *_ACCOUNT_DAY_KEYS, "drcr", "tx_amt"
        ),
        ["acct_nbr"],
        detect_reactivations,
    )
    return reactivations.join(dormancy_flags, "acct_nbr", "left").fillna(
        False, ["dormancy_lifted"]
    )


def compute_monthly_balances(ledger: DataFrame) -> DataFrame:
    """Compute each account's mean, min and max daily balance per month, from its first balance to the last ledger date.

    Each closing balance is carried forward until the next one. It is weighted by the days it covers in each month,
    which avoids exploding to one row per day.
    """
    closing_balances = (
        _filter_dated_postings(ledger)
        .filter(is_finite("pb_bal"))
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(max_by("pb_bal", "txn_id").alias("balance"))
    )
    next_balance_date = lead("tx_date").over(
        Window.partitionBy("acct_nbr").orderBy("tx_date")
    )
    last_ledger_date = ledger.agg(F.max("tx_date")).scalar()
    balance_intervals = closing_balances.withColumn(
        "next_day", next_balance_date
    ).select(
        "acct_nbr",
        "balance",
        date_from_unix_date("tx_date").alias("since"),
        date_from_unix_date(coalesce(col("next_day") - 1, last_ledger_date)).alias(
            "through"
        ),
    )
    months_spanned = (
        "(year(through) - year(since)) * 12 + month(through) - month(since)"
    )
    monthly_intervals = (
        balance_intervals.withColumn(
            "offset", expr(f"explode(sequence(0, {months_spanned}))")
        )
        .withColumn("month", expr("add_months(trunc(since, 'MM'), offset)"))
        .withColumn(
            "days",
            expr(
                "datediff(least(through, last_day(month)), greatest(since, month)) + 1"
            ),
        )
    )
    return monthly_intervals.groupBy(
        "acct_nbr", period_of("month").alias("period")
    ).agg(
        expr("int(sum(days)) AS covered_days"),
        expr("sum(balance * days) / sum(days) AS avg_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    )


def _filter_dated_postings(ledger: DataFrame) -> DataFrame:
    return ledger.filter(not_empty("acct_nbr") & not_null("tx_date"))
