"""Tests for the outputs of the validation jobs."""

import pytest
from pyspark.sql.functions import lit

from riskloom.plans.ingest.validation import validate_ledger, validate_requests
from riskloom.schemas import LEDGER, REQUESTS, SchemaError
from tests.support import assert_rows_equal, make_df


def test_ledger_is_partitioned_by_status_and_rule_violations_are_counted(
    spark, tmp_path
):
    valid_row = {
        "txn_id": 1,
        "acct_nbr": "A",
        "cust_id": "C",
        "tx_date": 5,
        "tx_time": "23.9",
        "drcr": 2,
        "tx_amt": 0.0,
    }
    rows = [
        valid_row,
        valid_row,
        {**valid_row, "txn_id": 2, "acct_nbr": "  ", "tx_time": "24"},
        {**valid_row, "txn_id": 3, "tx_time": None},
    ]
    results_df = validate_ledger(make_df(spark, LEDGER, rows), str(tmp_path))
    assert_rows_equal(
        results_df, [(1, 2, "", True), (2, 1, "key,hour", False), (3, 1, "hour", False)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/postings/status=accepted").select(*LEDGER),
        make_df(spark, LEDGER, [valid_row]),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/postings/status=quarantined").select(*LEDGER),
        make_df(spark, LEDGER, rows[2:]),
    )
    rule_counts = dict(spark.read.parquet(f"{tmp_path}/rule_counts").collect())
    assert len(rule_counts) == 8 and {
        rule: txns for rule, txns in rule_counts.items() if txns
    } == {"key": 1, "hour": 2}


def test_invalid_ledger_schema_fails_before_writing(spark, tmp_path):
    ledger = make_df(spark, LEDGER, [])
    with pytest.raises(SchemaError, match=r"lacks the column\(s\) drcr"):
        validate_ledger(ledger.drop("drcr"), str(tmp_path))
    with pytest.raises(SchemaError, match="tx_amt is string, not double"):
        validate_ledger(ledger.withColumn("tx_amt", lit("1")), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_valid_requests_are_normalized_and_invalid_requests_are_quarantined_unchanged(
    spark, tmp_path
):
    flags = dict.fromkeys(
        ["same_number_ip", "same_number_uuid", "cancel_no_contact", "is_digital"], " 0"
    )
    valid_row = {
        "request_id": 1,
        "acct_nbr": " A ",
        "cust_id": "C",
        "drcr": " c",
        "tx_amt": 5.0,
        "day_of_week": 6.0,
        **flags,
    }
    validate_requests(
        make_df(
            spark,
            REQUESTS,
            [valid_row, {**valid_row, "request_id": 2, "day_of_week": 2.5}],
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/accepted").select(
            "acct_nbr", "drcr", "is_digital"
        ),
        [("A", 2, "0")],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "acct_nbr", "drcr", "bad_fields"
    )
    assert_rows_equal(quarantined_df, [(" A ", " c", "day_of_week")])
