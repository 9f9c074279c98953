"""Tests for FIFO matching of outflows to inflows, using a per-account queue as the reference implementation."""

import math
from collections import defaultdict, deque
from fractions import Fraction

from riskloom.plans.behaviour.holding import match_funds_fifo
from riskloom.sources.bank import Bank
from tests.support import assert_rows_equal, make_df

LEDGER_SCHEMA = "txn_id long, acct_nbr string, tx_date int, drcr int, tx_amt double"


def compute_fifo_matches(ledger_df):
    rows = (
        ledger_df.select("tx_date", "txn_id", "acct_nbr", "drcr", "tx_amt")
        .dropna()
        .distinct()
        .collect()
    )
    queues, matches = defaultdict(deque), []
    for tx_date, txn_id, account, direction, amount in sorted(rows):
        if not account or direction not in (1, 2) or not 0 < amount < math.inf:
            continue
        queue = queues[account]
        unmatched_amount = Fraction(str(amount))
        if direction == 2:
            queue.append((txn_id, tx_date, unmatched_amount))
        while direction == 1 and unmatched_amount and queue:
            inflow_id, inflow_date, inflow_balance = queue.popleft()
            matched_amount = min(inflow_balance, unmatched_amount)
            unmatched_amount -= matched_amount
            if inflow_balance > matched_amount:
                queue.appendleft(
                    (inflow_id, inflow_date, inflow_balance - matched_amount)
                )
            if matched_amount > Fraction("0.005"):
                matches.append(
                    (
                        inflow_id,
                        txn_id,
                        account,
                        float(matched_amount),
                        tx_date - inflow_date,
                    )
                )
    return matches


def test_matches_oldest_inflow_first_without_carrying_excess_outflow_forward(spark):
    rows = [
        (1, "A", 1, 1, 1e300),
        (2, "A", 1, 2, 100.0),
        (2, "A", 1, 2, 100.0),
        (9, "A", 2, 2, 50.0),
        (4, "A", 5, 1, 120.0),
        (5, "A", 6, 1, 500.0),
        (6, "A", 7, 2, 10.005),
        (7, "A", 7, 1, 10.0),
        (8, "A", 8, 1, 3.0),
        (10, "B", 9, 1, 5.0),
    ]
    expected = [
        (2, 4, "A", 100.0, 4),
        (9, 4, "A", 20.0, 3),
        (9, 5, "A", 30.0, 4),
        (6, 7, "A", 10.0, 0),
    ]
    assert_rows_equal(match_funds_fifo(make_df(spark, LEDGER_SCHEMA, rows)), expected)
    assert_rows_equal(match_funds_fifo(make_df(spark, LEDGER_SCHEMA, [])), [])


def test_matches_reference_on_bank_tables(spark, data_root):
    ledger_df = Bank(spark, str(data_root / "sf0.01")).ledger
    assert_rows_equal(match_funds_fifo(ledger_df), compute_fifo_matches(ledger_df))


def test_matches_reference_on_dirty_data_when_hot_key_is_split(
    spark, awkward_dir, as_if_large
):
    ledger_df = Bank(spark, awkward_dir).ledger
    assert_rows_equal(match_funds_fifo(ledger_df), compute_fifo_matches(ledger_df))
