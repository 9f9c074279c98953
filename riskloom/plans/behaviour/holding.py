"""Holding time of funds, computed by FIFO matching of outflows to the inflows that funded them.

Each inflow maps to an interval on the account's cumulative inflow axis. Each outflow consumes the next interval on that
axis, capped at the total received so far. Overlaps between inflow and outflow intervals are the matches. Both are
derived from running sums and maxima, so no queue is needed and no account has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.running import RunningAggregate, Scan, apply_running_passes
from riskloom.plans.postings import is_incoming, is_outgoing, has_positive_amount

# Sum amounts in fixed-point units of 1e-9. Summing doubles would lose cent precision on high-turnover accounts.
_AMOUNT_SCALE = 10**9
_MAX_AMOUNT = 1e18
_ACCOUNT_KEYS = ["acct_nbr"]
_BOOKING_ORDER = ["tx_date", "txn_id"]


def match_funds_fifo(ledger: DataFrame, amount_threshold: float = 0.005) -> DataFrame:
    """Return FIFO inflow-outflow matches larger than ``amount_threshold``, with the matched amount and days held.

    Any outflow in excess of earlier inflows is attributed to funds not recorded in the ledger and is not matched to
    later inflows. Transactions are deduplicated; those without an account, date, direction or positive amount are
    excluded. Amounts above 10^18, which occur only in corrupt rows, are capped at 10^18.
    """
    scaled_amount = expr(
        f"CAST(CAST(least(tx_amt, {_MAX_AMOUNT}) AS DECIMAL(28, 9)) * {_AMOUNT_SCALE} AS DECIMAL(28, 0))"
    )
    is_valid = (
        not_empty("acct_nbr")
        & not_null("tx_date")
        & (is_incoming() | is_outgoing())
        & has_positive_amount()
    )
    flows = ledger.filter(is_valid).select(
        *_ACCOUNT_KEYS,
        *_BOOKING_ORDER,
        is_incoming().alias("is_in"),
        scaled_amount.alias("units"),
    )
    overlaps = apply_running_passes(
        flows,
        _ACCOUNT_KEYS,
        lambda df, scan: _find_interval_overlaps(
            _compute_flow_intervals(df, scan), scan
        ),
    )
    return overlaps.filter(
        f"units > {round(amount_threshold * _AMOUNT_SCALE)}"
    ).selectExpr(
        "IF(is_in, txn_id, other.txn_id) AS in_txn_id",
        "IF(is_in, other.txn_id, txn_id) AS out_txn_id",
        "acct_nbr",
        f"double(CAST(units AS DECIMAL(28, 0)) * {1 / _AMOUNT_SCALE:.9f}BD) AS matched_amt",
        "abs(tx_date - other.tx_date) AS held_days",
    )


def _compute_flow_intervals(flows: DataFrame, scan: Scan) -> DataFrame:
    """Compute each flow's ``start`` and ``end`` on the cumulative inflow axis.

    The unrecorded funds spent so far (``unseen``) are the running maximum of the shortfall.
    """
    running_totals = {
        "received": RunningAggregate("sum", "IF(is_in, units, 0)"),
        "paid": RunningAggregate("sum", "IF(is_in, 0, units)"),
    }
    with_totals = scan(flows, _ACCOUNT_KEYS, _BOOKING_ORDER, running_totals)
    with_totals = with_totals.withColumns(
        {name: expr(f"nvl({name}, 0)") for name in running_totals}
    )
    max_shortfall = RunningAggregate("max", "paid + IF(is_in, 0, units) - received")
    with_shortfall = scan(
        with_totals, _ACCOUNT_KEYS, _BOOKING_ORDER, {"unseen": max_shortfall}
    )
    return (
        with_shortfall.withColumn(
            "start", expr("IF(is_in, received, paid - greatest(unseen, 0))")
        )
        .withColumn(
            "end", expr("IF(is_in, start + units, least(start + units, received))")
        )
        .filter("start < end")
        .select(*_ACCOUNT_KEYS, *_BOOKING_ORDER, "is_in", "start", "end")
    )


def _find_interval_overlaps(intervals: DataFrame, scan: Scan) -> DataFrame:
    """Find the overlaps between inflow and outflow intervals.

    Every overlap begins at an interval's start, within the latest preceding interval of opposite direction (``other``).
    """
    latest_intervals = {
        name: RunningAggregate(
            "max", f"IF({condition}, struct(end, txn_id, tx_date), NULL)"
        )
        for name, condition in (("inflow", "is_in"), ("outflow", "NOT is_in"))
    }
    return (
        scan(intervals, _ACCOUNT_KEYS, ["start", "is_in"], latest_intervals)
        .withColumn("other", expr("IF(is_in, outflow, inflow)"))
        .filter("other.end > start")
        .withColumn("units", expr("least(end, other.end) - start"))
    )
