"""Threshold boundary tests for rule mining. Full tables are covered by the SQL comparison tests."""

from riskloom.plans.insight.rules import mine_rules
from riskloom.schemas import LEDGER
from tests.support import assert_rows_equal, make_df

ALERT_SCHEMA = "acct_nbr string, cust_id string, data_dt int"


def test_rule_requires_all_signals_in_one_transaction_and_thresholds_are_inclusive(
    spark,
):
    signals = [
        *((account, {"same_number_ip": 1, "channel_code": 7}) for account in "AABC"),
        *((account, {"eb_check": 2}) for account in "ABC"),
        *((account, {"mb_check": 1}) for account in "AB"),
        *((account, {"drcr": 1}) for account in "ABCD"),
        *((account, {}) for account in "EF"),
    ]
    ledger = make_df(
        spark,
        LEDGER,
        [
            {"acct_nbr": account, "cust_id": "c", **fields}
            for account, fields in signals
        ],
    )
    alerts = make_df(
        spark,
        ALERT_SCHEMA,
        [("A", "c", 1), ("B", "c", 1), ("C", "c", 1), ("D", "c", None), ("Z", "c", 1)],
    )
    expected_rules = [
        "shared_ip",
        "channel_code=7",
        "channel_code=7,shared_ip",
        "web_inquiry",
    ]
    assert_rows_equal(
        mine_rules(ledger, alerts), [(rule, 3, 3, 2.0) for rule in expected_rules]
    )
    assert_rows_equal(mine_rules(ledger, make_df(spark, ALERT_SCHEMA, [])), [])
    assert_rows_equal(mine_rules(make_df(spark, LEDGER, []), alerts), [])
