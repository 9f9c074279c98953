"""Point-in-time features: trailing windows, per-transaction history and features as of each scoring request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, lit

from riskloom.functions.calendar import day_of
from riskloom.functions.measures import row_count, total
from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.joins import lookup
from riskloom.operators.rows import union_by_name
from riskloom.operators.running import RunningAggregate, with_running_aggregates
from riskloom.operators.skew import apply_per_key
from riskloom.plans.masters import get_first_alerts
from riskloom.schemas import TRANSACTION_ORDER, PAIR_KEYS

_SUM_COLUMNS = ("tx_amt", "same_number_ip", "same_number_uuid")
_WEEK, _MONTH = 7, 30


def compute_trailing_windows(ledger: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 30-day activity for each account-customer pair on each of its active days."""
    dated_transactions = ledger.filter(not_null(*PAIR_KEYS, "tx_date"))
    return apply_per_key(
        dated_transactions.select(
            "txn_id", *PAIR_KEYS, "tx_date", "own_trans_acct", *_SUM_COLUMNS
        ),
        PAIR_KEYS,
        _aggregate_trailing_windows,
    )


def _aggregate_trailing_windows(postings: DataFrame) -> DataFrame:
    """Aggregate transactions by day and compute the trailing window features.

    The 7-day distinct count avoids collecting sets by counting each counterparty only on its last-seen day in the
    window. To do so, each day records how many of its counterparties have not reappeared 0, 1, ... 6 days later.
    Every window has at most one row per day.
    """
    sums = [total(name).alias(name) for name in _SUM_COLUMNS]
    counterparty_days = (
        postings.distinct()
        .groupBy(*PAIR_KEYS, "own_trans_acct", "tx_date")
        .agg(row_count().alias("txns"), *sums)
    )
    next_seen_date = lead("tx_date").over(
        Window.partitionBy(*PAIR_KEYS, "own_trans_acct").orderBy("tx_date")
    )
    last_seen_counts = [
        expr(
            f"count(own_trans_acct) FILTER (WHERE nvl(next_visit - tx_date > {lag}, true)) AS unrepeated_{lag}"
        )
        for lag in range(_WEEK)
    ]
    daily_totals = (
        counterparty_days.withColumn("next_visit", next_seen_date)
        .groupBy(*PAIR_KEYS, "tx_date")
        .agg(F.sum("txns").alias("txns"), *sums, *last_seen_counts)
    )

    def trailing_sum(column: str, max_lag: int, min_lag: int = 0) -> str:
        frame = f"RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
        return f"sum({column}) OVER (PARTITION BY acct_nbr, cust_id ORDER BY tx_date {frame})"

    distinct_counterparties = " + ".join(
        f"coalesce({trailing_sum(f'unrepeated_{lag}', lag, lag)}, 0)"
        for lag in range(_WEEK)
    )
    return daily_totals.selectExpr(
        *PAIR_KEYS,
        "tx_date",
        f"{trailing_sum('txns', _WEEK - 1)} AS txn_count_7d",
        f"{trailing_sum('txns', _MONTH - 1)} AS txn_count_30d",
        f"{trailing_sum('tx_amt', _WEEK - 1)} AS txn_amt_7d",
        f"{trailing_sum('tx_amt', _MONTH - 1)} AS txn_amt_30d",
        f"{trailing_sum('same_number_ip', _MONTH - 1)} / {trailing_sum('txns', _MONTH - 1)} AS ip_rate_30d",
        f"{trailing_sum('same_number_uuid', _MONTH - 1)} / {trailing_sum('txns', _MONTH - 1)} AS uuid_rate_30d",
        f"{distinct_counterparties} AS counterparties_7d",
    )


def compute_transaction_history(ledger: DataFrame) -> DataFrame:
    """Compute features for each transaction from the account's prior transactions, in booking order."""
    transactions = ledger.filter(not_empty("acct_nbr") & not_null("tx_date"))
    history = with_running_aggregates(
        transactions.select(
            "txn_id", "acct_nbr", "tx_date", "tx_amt", "own_trans_acct"
        ),
        ["acct_nbr"],
        TRANSACTION_ORDER,
        {
            "earlier": RunningAggregate("sum", "1"),
            "amounts": RunningAggregate("sum", "int(tx_amt IS NOT NULL)"),
            "amount_sum": RunningAggregate("sum", "tx_amt"),
            "prior_max_amt": RunningAggregate("max", "tx_amt"),
            "previous_date": RunningAggregate("max", "tx_date"),
            "with_counterparty": RunningAggregate(
                "sum", "1", within=("own_trans_acct",)
            ),
        },
    )
    return history.selectExpr(
        "txn_id",
        "acct_nbr",
        "coalesce(earlier, 0) AS prior_count",
        "try_divide(amount_sum, amounts) AS prior_mean_amt",
        "prior_max_amt",
        "tx_date - previous_date AS days_since_previous",
        "IF(own_trans_acct IS NULL, NULL, with_counterparty IS NULL) AS new_counterparty",
    )


def compute_point_in_time_features(
    requests: DataFrame, ledger: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute each request's account features from transactions loaded and alerts dated before the request day.

    Transactions and requests are unioned into one timeline per pair, with one row per day, to avoid a range join.
    """
    request_days = requests.select(
        "request_id", *PAIR_KEYS, day_of("submitted_at").alias("day")
    )
    loaded_transactions = ledger.selectExpr(
        "txn_id", *PAIR_KEYS, "load_dt AS day", "tx_date", *_SUM_COLUMNS
    )
    events = union_by_name(
        [
            loaded_transactions,
            request_days.select(*PAIR_KEYS, "day", lit(True).alias("asked")),
        ]
    ).filter(not_null(*PAIR_KEYS))
    as_of_features = apply_per_key(
        events, PAIR_KEYS, _aggregate_as_of_request_days
    ).join(get_first_alerts(alerts), PAIR_KEYS, "left")
    return lookup(request_days, as_of_features, [*PAIR_KEYS, "day"]).selectExpr(
        "request_id",
        "coalesce(txns, 0) AS txn_count",
        "try_divide(tx_amt, txns) AS txn_amt_mean",
        "try_divide(same_number_ip, txns) AS ip_rate",
        "try_divide(same_number_uuid, txns) AS uuid_rate",
        "last_tx_date",
        "coalesce(first_alert_dt < day, false) AS already_alerted",
    )


def _aggregate_as_of_request_days(events: DataFrame) -> DataFrame:
    daily_totals = (
        events.distinct()
        .groupBy(*PAIR_KEYS, "day")
        .agg(
            count("txn_id").alias("txns"),
            *[total(name).alias(name) for name in _SUM_COLUMNS],
            F.max("tx_date").alias("last_tx_date"),
            F.max("asked").alias("asked"),
        )
    )
    prior_days_window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        name: F.sum(name).over(prior_days_window) for name in ("txns", *_SUM_COLUMNS)
    }
    return (
        daily_totals.withColumns(
            {
                **running_sums,
                "last_tx_date": F.max("last_tx_date").over(prior_days_window),
            }
        )
        .filter("asked")
        .drop("asked")
    )
