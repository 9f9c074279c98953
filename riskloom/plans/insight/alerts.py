"""Alert rates and the activity of alerted accounts by segment, branch and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit, try_divide

from riskloom.functions.calendar import hour_of_day
from riskloom.functions.measures import rate, row_count, total, sum_where
from riskloom.functions.predicates import not_null
from riskloom.operators.joins import distinct_lookup, lookup
from riskloom.operators.rows import union_by_name
from riskloom.plans.masters import (
    deduplicate_accounts,
    deduplicate_customers,
    get_first_alerts,
    with_label,
)
from riskloom.plans.postings import is_incoming, is_outgoing
from riskloom.schemas import PAIR_KEYS

_DIMENSIONS = ("is_digital", "cancel_no_contact", "yearlyincomelevel", "cnty_cd")


def compute_alert_rates_by_segment(
    accounts: DataFrame, alerts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the alert rate cube over account type, dormancy, income band and country; 'all' marks a subtotal."""
    pairs = lookup(
        with_label(deduplicate_accounts(accounts), alerts),
        deduplicate_customers(customers),
        ["cust_id"],
        like=accounts,
    )
    # Pre-aggregate, because the cube expands each input row 16 times.
    segment_counts = pairs.groupBy(*_DIMENSIONS).agg(
        row_count().alias("pairs"), F.sum("y").alias("alerted")
    )
    return (
        segment_counts.selectExpr(
            *[f"nvl(string({name}), 'unknown') AS {name}" for name in _DIMENSIONS],
            "pairs",
            "alerted",
        )
        .cube(*_DIMENSIONS)
        .agg(F.sum("pairs").alias("pairs"), F.sum("alerted").alias("alerted"))
        .fillna("all")
        .withColumn("alert_rate", expr("alerted / pairs"))
    )


def compute_staff_exposure(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Roll up all transactions, and those of alerted account-customer pairs, by employee, branch and bank."""
    transactions = distinct_lookup(
        ledger.select("txn_id", *PAIR_KEYS, "branch_no", "emp_no", "tx_amt"),
        get_first_alerts(alerts),
        PAIR_KEYS,
    )
    alerted_only_exprs = [
        f"IF(first_alert_dt IS NULL, NULL, {name}) AS {name}"
        for name in (*PAIR_KEYS, "tx_amt")
    ]
    employee_pair_totals = (
        transactions.selectExpr("branch_no", "emp_no", *alerted_only_exprs)
        .groupBy("branch_no", "emp_no", *PAIR_KEYS)
        .agg(row_count().alias("txns"), total("tx_amt").alias("amount"))
    )
    # Add a zero row, because Spark's rollup omits even the grand total on empty input.
    zero_row = ledger.sparkSession.sql("SELECT 0L AS txns, 0D AS amount")
    totals = (
        union_by_name([employee_pair_totals, zero_row])
        .rollup("branch_no", "emp_no")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'employee' WHEN 1 THEN 'branch' ELSE 'bank' END AS grain"
            ),
            F.sum("txns").alias("txns"),
            sum_where(not_null("acct_nbr"), "txns").alias("alerted_txns"),
            count_distinct(*PAIR_KEYS).alias("alerted_pairs"),
            F.sum("amount").alias("alerted_amt"),
        )
    )
    return totals.filter("txns > 0 OR grain = 'bank'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def compute_hour_weekday_activity(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count transactions of alerted and non-alerted pairs by weekday and hour; -1 marks a missing or invalid value."""
    weekday = expr("IF(day_of_week BETWEEN 0 AND 6, day_of_week, -1) AS day_of_week")
    transactions = ledger.select(
        "txn_id", *PAIR_KEYS, weekday, coalesce(hour_of_day(), lit(-1)).alias("tx_hour")
    )
    counts = (
        distinct_lookup(transactions, get_first_alerts(alerts), PAIR_KEYS)
        .groupBy("day_of_week", "tx_hour")
        .agg(
            count("first_alert_dt").alias("alerted_txns"),
            expr("count_if(first_alert_dt IS NULL) AS other_txns"),
        )
    )
    # An unpartitioned window is safe here: at most 8 weekday values x 25 hour values remain.
    global_window = Window.partitionBy()
    return counts.withColumns(
        {
            f"{group}_share": try_divide(
                f"{group}_txns", F.sum(f"{group}_txns").over(global_window)
            )
            for group in ("alerted", "other")
        }
    )


def compute_activity_around_alert(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate the activity of alerted pairs by day offset from their first alert (negative means before)."""
    measure_columns = ("drcr", "tx_amt", "same_number_ip", "same_number_uuid")
    transactions = ledger.filter(not_null(*PAIR_KEYS, "tx_date")).select(
        "txn_id", *PAIR_KEYS, "tx_date", *measure_columns
    )
    return (
        distinct_lookup(transactions, get_first_alerts(alerts), PAIR_KEYS, "inner")
        .groupBy(expr("tx_date - first_alert_dt").alias("day_offset"))
        .agg(
            count_distinct(*PAIR_KEYS).alias("active_pairs"),
            row_count().alias("txns"),
            sum_where(is_outgoing(), "tx_amt").alias("out_amt"),
            sum_where(is_incoming(), "tx_amt").alias("in_amt"),
            rate("same_number_ip").alias("ip_rate"),
            rate("same_number_uuid").alias("uuid_rate"),
        )
    )
