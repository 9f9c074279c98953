"""Edge-case tests for the behaviour, insight and audit queries, using hand-computed expected results."""

import math

import pytest

from riskloom.plans.audits import queries as audits
from riskloom.plans.behaviour import queries as behaviour
from riskloom.plans.insight import queries as insight
from tests.awkward import write_tables
from tests.support import assert_rows_equal

OUT, IN = 1, 2
JANUARY_31, MARCH_1 = 30, 59


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on transactions built from column names and rows.

    By default, rows belong to account A and customer C and have sequential transaction IDs.
    """

    def run_query(query, columns="", rows=(), **tables):
        transactions = [
            {
                "txn_id": txn_id,
                "acct_nbr": "A",
                "cust_id": "C",
                "load_dt": 0,
                **dict(zip(columns.split(), row)),
            }
            for txn_id, row in enumerate(rows)
        ]
        return query(
            spark, write_tables(tmp_path, {"savings_txns": transactions, **tables})
        )

    return run_query


def test_pass_through_thresholds_are_inclusive(run):
    daily_flows = [
        (10_000, 9_000),
        (10_000, 8_999),
        (10_000, 11_000),
        (10_000, 11_001),
        (9_999, 9_999),
    ]
    rows = [
        row
        for day, (inflow, outflow) in enumerate(daily_flows)
        for row in ((day, IN, inflow), (day, OUT, outflow))
    ]
    result_df = run(behaviour.pass_through_days, "tx_date drcr tx_amt", rows)
    assert_rows_equal(
        result_df,
        [("A", 0, 1, 1, 10_000.0, 9_000.0), ("A", 2, 1, 1, 10_000.0, 11_000.0)],
    )


def test_reactivation_requires_30_day_gap_and_aggregates_7_day_window(run):
    rows = [
        (0, OUT, 1),
        (29, OUT, 2),
        (59, OUT, 4),
        (65, OUT, 8),
        (65, IN, 16),
        (66, OUT, 32),
    ]
    result_df = run(
        behaviour.dormant_reactivations,
        "tx_date drcr tx_amt",
        rows,
        accounts=[("A", "other", 1)],
    )
    assert_rows_equal(result_df, [("A", 59, 30, 3, 12.0, True)])


def test_average_daily_balance_forward_fills_months_without_transactions(run):
    rows = [
        ("A", JANUARY_31 - 2, 5),
        ("A", JANUARY_31 - 2, 10),
        ("A", JANUARY_31, 40),
        ("B", MARCH_1, None),
    ]
    assert_rows_equal(
        run(behaviour.average_daily_balance, "acct_nbr tx_date pb_bal", rows),
        [
            ("A", 197001, 3, 20.0, 10.0, 40.0),
            ("A", 197002, 28, 40.0, 40.0, 40.0),
            ("A", 197003, 1, 40.0, 40.0, 40.0),
        ],
    )


def test_percent_rank_is_equal_for_ties_and_zero_for_single_row_partition(run):
    rows = [("A", "C", 1), ("B", "C", 1), ("D", "C", 5), ("E", "alone", 9)]
    result_df = run(
        behaviour.peer_percentiles,
        "acct_nbr cust_id tx_amt",
        rows,
        bank_customers=[("C", 0, 0, 7)],
    )
    tied_rows = [(account, "C", 7, 1.0, 0.0, 0.0) for account in "AB"]
    assert_rows_equal(
        result_df,
        [
            *tied_rows,
            ("D", "C", 7, 5.0, 1.0, 2 / 3),
            ("E", "alone", None, 9.0, 0.0, 1.0),
        ],
    )


def test_top_payees_returns_top_three_with_shares_over_all_payees(run):
    rows = [
        (OUT, "P", 2),
        (OUT, "P", 2),
        (OUT, "S", 2),
        (OUT, "R", 2),
        (OUT, "Q", 2),
        (IN, "T", 50),
        (OUT, "U", -5),
    ]
    result_df = run(behaviour.top_payees, "drcr own_trans_acct tx_amt", rows)
    assert_rows_equal(
        result_df,
        [
            ("A", 1, "P", 2, 4.0, 0.4),
            ("A", 2, "Q", 1, 2.0, 0.2),
            ("A", 3, "R", 1, 2.0, 0.2),
        ],
    )


def test_counterparty_profile_counts_distinct_pairs_and_transactions(run):
    rows = [
        (1, "A", OUT, 5),
        (1, "A", OUT, 5),
        (2, "A", OUT, None),
        (3, "B", IN, 7),
        (4, "D", 9, 100),
    ]
    rows, alerts = [(*row, "ID99999") for row in rows], [
        ("D", "C", 1),
        ("B", "C", None),
    ]
    result_df = run(
        behaviour.counterparty_profile,
        "txn_id acct_nbr drcr tx_amt own_trans_id",
        rows,
        account_alerts=alerts,
    )
    assert_rows_equal(result_df, [("ID99999", True, 4, 1, 1, 1, 5.0, 7.0)])


@pytest.fixture
def on_three_pairs(run):
    """Return a query runner for three account-customer pairs with mean amounts 1, 3 and 8; only the last is alerted."""
    rows = [("A", 1), ("B", 3), ("D", 8)]
    return lambda query: run(
        query, "acct_nbr tx_amt", rows, account_alerts=[("D", "C", 1), ("A", "C", None)]
    )


def test_label_contrast_interpolates_median_and_has_null_stddev_for_single_pair(
    on_three_pairs,
):
    result_df = (
        on_three_pairs(insight.feature_label_contrast)
        .filter("feature = 'txn_amt_mean'")
        .drop("feature")
    )
    assert_rows_equal(
        result_df,
        [(0, 2, 2.0, math.sqrt(2), 1.0, 2.0, 3.0), (1, 1, 8.0, None, 8.0, 8.0, 8.0)],
    )


def test_correlation_is_undefined_for_constant_columns(on_three_pairs):
    result_df = on_three_pairs(insight.feature_correlations).dropna()
    assert_rows_equal(result_df, [("txn_amt_mean", "y", 4 / math.sqrt(26 * 2 / 3))])


def test_information_value_applies_additive_smoothing_of_one_half(on_three_pairs):
    low_woe = math.log(0.2 / (3 / 7))
    high_woe = math.log(0.6 / (1 / 7))
    iv = 2 * (0.2 - 3 / 7) * low_woe + (0.6 - 1 / 7) * high_woe
    result_df = (
        on_three_pairs(insight.feature_information_value)
        .filter("feature = 'txn_amt_mean'")
        .drop("feature")
    )
    assert_rows_equal(
        result_df,
        [
            (0, 1.0, 0, 1, low_woe, iv),
            (3, 3.0, 0, 1, low_woe, iv),
            (6, 8.0, 1, 0, high_woe, iv),
        ],
    )


def test_alert_rate_cube_distinguishes_null_dimensions_from_subtotals(run):
    accounts = [
        ("A", "C", 0, 0),
        ("A", "C", 0, 1),
        ("B", "C", 0, None),
        (None, "C", 0, 1),
    ]
    cube_df = run(
        insight.alert_rate_cube,
        accounts=accounts,
        account_alerts=[("A", "C", 1), ("A", "C", 2)],
    )
    result_df = cube_df.filter(
        "array(cancel_no_contact, yearlyincomelevel, cnty_cd) = array('all', 'all', 'unknown')"
    )
    expected = [("1", 1, 1.0), ("unknown", 1, 0.0), ("all", 2, 0.5)]
    assert_rows_equal(result_df.select("is_digital", "pairs", "alert_rate"), expected)


def test_staff_exposure_distinguishes_null_employee_from_branch_subtotal(run):
    rows = [("A", "7", None, 5), ("A", "7", "E", 2), ("B", "7", "E", 9)]
    assert_rows_equal(
        run(
            insight.branch_staff_exposure,
            "acct_nbr branch_no emp_no tx_amt",
            rows,
            account_alerts=[("A", "C", 1)],
        ),
        [
            ("employee", "7", None, 1, 1, 1, 5.0),
            ("employee", "7", "E", 2, 1, 1, 2.0),
            ("branch", "7", None, 3, 2, 1, 7.0),
            ("bank", None, None, 3, 2, 1, 7.0),
        ],
    )


def test_invalid_hours_and_weekdays_map_to_minus_one(run):
    result_df = run(
        insight.hour_weekday_activity,
        "day_of_week tx_time",
        [(6, "23.9"), (7, "24"), (None, "x"), (0, " 0")],
    )
    assert_rows_equal(
        result_df,
        [
            (6, 23, 0, 1, None, 0.25),
            (-1, -1, 0, 2, None, 0.5),
            (0, 0, 0, 1, None, 0.25),
        ],
    )


def test_alert_lead_up_offsets_are_relative_to_earliest_alert(run):
    rows = [(9, OUT, 4, 1), (9, IN, 6, None), (10, OUT, None, 0)]
    alerts = [("A", "C", 20), ("A", "C", 10)]
    result_df = run(
        insight.alert_lead_up,
        "tx_date drcr tx_amt same_number_ip",
        rows,
        account_alerts=alerts,
    )
    assert_rows_equal(
        result_df, [(-1, 1, 2, 4.0, 6.0, 0.5, 0.0), (0, 1, 1, 0.0, 0.0, 0.0, 0.0)]
    )


def test_drift_skips_empty_months_and_treats_null_as_category(run):
    result_df = run(
        insight.monthly_input_drift,
        "tx_date drcr",
        [(JANUARY_31, OUT), (MARCH_1, None)],
    )
    expected = [
        ("drcr", 197003, 197001, 2, math.log(3)),
        ("trn_code", 197003, 197001, 1, 0.0),
    ]
    assert_rows_equal(result_df.filter("field IN ('drcr', 'trn_code')"), expected)


def test_column_profile_distinguishes_null_from_fill_value(run):
    customers = [("", 0.0), ("c", None), ("C", -2.0), (None, -2.0)]
    result_df = run(audits.source_column_profile, bank_customers=customers).filter(
        "row_count > null_count"
    )
    assert_rows_equal(
        result_df.drop("table_name"),
        [("cust_id", 4, 1, 1, 3, None, None), ("aum_amt", 4, 1, 1, 2, -2.0, 0.0)],
    )


def test_filling_nulls_changes_mean_mode_and_sum(run):
    columns = "tx_amt channel_code trn_code eb_check mb_check"
    rows = [(6, 5, 1, 0, None), (None, None, 1, None, None)]
    result_df = run(audits.null_policy_differences, columns, rows).drop(
        "acct_nbr", "cust_id"
    )
    assert_rows_equal(
        result_df,
        [
            ("txn_amt_mean", 6.0, 3.0),
            ("channel_code", 5.0, 0.0),
            ("mb_check_sum", None, 0.0),
        ],
    )


def test_key_coverage_matches_null_to_null_but_not_to_empty_string(run):
    tables = {"accounts": [(None, "C")], "bank_customers": [("C",)]}
    result_df = run(
        audits.key_coverage_audit, "acct_nbr", [(None,), (None,), ("",)], **tables
    )
    assert_rows_equal(
        result_df,
        [
            (True, False, True, True, True, 1, 2),
            (False, False, True, True, False, 1, 1),
        ],
    )


def test_join_fanout_is_product_of_duplicate_key_counts(run):
    tables = {
        "account_alerts": [("A", "C", 1), ("A", "C", None), ("B", "D", 1)],
        "bank_customers": [("C",)] * 3,
    }
    assert_rows_equal(
        run(audits.join_fanout_audit, "", [(), ()], **tables),
        [("A", "C", 0, 2, 3, 6, 10, True)],
    )


def test_outer_join_matches_accounts_and_requests_on_null_keys(run):
    requests = [
        {"request_id": 1, "cust_id": "C", "is_digital": "Y"},
        {"request_id": 2, "acct_nbr": "", "cust_id": "C"},
    ]
    result_df = run(
        audits.null_safe_outer_join,
        accounts=[(None, "C", 0, 1)],
        score_requests=requests,
    )
    expected = [(None, 1, 1, "Y"), ("", None, 2, None)]
    assert_rows_equal(
        result_df.select("acct_nbr", "is_digital_x", "request_id", "is_digital_y"),
        expected,
    )


def test_balance_reconciliation_uses_date_order_and_half_cent_tolerance(run):
    rows = [
        (2, OUT, 10, 90.004),
        (1, IN, 5, 100),
        (3, IN, 10, 100.014),
        (4, 9, 10, 0),
        (5, IN, 1, 1),
    ]
    result_df = run(audits.balance_breaks, "tx_date drcr tx_amt pb_bal", rows)
    assert_rows_equal(result_df, [(2, "A", 0, 100.004, 100.014, 0.01)])


def test_one_sided_transfers_exclude_external_accounts(run):
    rows = [
        ("A", "B", OUT, 1, 5),
        ("B", "A", IN, 1, 5),
        ("A", "B", OUT, 2, 5),
        ("A", "abroad", OUT, 2, 5),
    ]
    columns = "acct_nbr own_trans_acct drcr tx_date tx_amt"
    result_df = run(
        audits.one_sided_transfers, columns, rows, accounts=[("A", "C"), ("B", "C")]
    )
    assert_rows_equal(result_df, [("A", "B", 2, 5.0, 1, 0)])


def test_misspelt_keys_require_unique_normalised_match_in_accounts(run):
    accounts = [("A", "C"), ("Bb", "C"), ("BB", "C")]
    result_df = run(
        audits.misspelt_ledger_keys,
        "acct_nbr",
        [("A",), (" a",), (" a",), ("bb",)],
        accounts=accounts,
    )
    assert_rows_equal(result_df, [(" a", "C", "A", "C", 2)])


def test_resubmitted_requests_must_match_on_every_field(run):
    requests = [
        {"request_id": request_id, "emp_no": emp_no}
        for request_id, emp_no in enumerate([None, "", None, None])
    ]
    assert_rows_equal(
        run(audits.resubmitted_requests, score_requests=requests), [(2, 0), (3, 0)]
    )
