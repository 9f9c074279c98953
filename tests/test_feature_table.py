"""Tests for the feature table: hand-computed results, the query plan, and the file and catalog jobs."""

import json
import re

import pytest

from riskloom.operators.nulls import missing_to_null
from riskloom.plans.features import table
from riskloom.schemas import SchemaError
from riskloom.sources.bank import EXTRACTS, Bank
from riskloom.sources.catalog import register_tables
from tests.support import assert_rows_equal, read_csv_parts, get_query_plan

EXTRACT_CSVS = {
    "accounts": "IS_DIGITAL,CUST_ID,ACCT_NBR\n0,C1,A1\n,C1,A2\n1,C2,A3\n0,C9,A4\n",
    "alerts": "ACCT_NBR,CUST_ID,DATA_DT\nA1,C1,18270\nA1,C1,18280\nA2,C1,\nA5,C2,18275\n",
    "customers": "CUST_ID,SEGMENT\nC1,gold\nC2,N/A\nC3,new\n",
    "ledger": (
        "ACCT_NBR,CUST_ID,TX_TIME,DRCR,TX_AMT,OWN_TRANS_ID,CHANNEL_CODE,TRN_CODE,"
        "mb_check,eb_check,SAME_NUMBER_IP,SAME_NUMBER_UUID\n"
        "A1,C1,0,1,100,ID99999,17,25,1,0,1,0\n"
        "A1,C1,6,2,200,ID7,3,25,3,2,0,0\n"
        "A1,C1,7,2,,ID99999,17,20,,4,,1\n"
        "A1,C1,x,3,300,,3,25,2,,1,0\n"
        "A2,C1,12,1,,ID7,,20,0,0,,0\n"
        "A2,C1,,1,,ID7,,20,0,0,,0\n"
        "A6,C3,3,2,50,ID8,9,,1,1,0,1\n"
        ",C3,1,1,10,ID8,9,30,0,0,0,0\n"
    ),
}
_ = None
NULL_FEATURES = (None,) * 13
EXPECTED_RAW_ROWS = [
    *[
        (
            "A1",
            "C1",
            0,
            "gold",
            4,
            600.0,
            200.0,
            2.0,
            2.0,
            0.5,
            0.25,
            2,
            1,
            2,
            2,
            3,
            25,
            1,
        )
    ]
    * 2,
    ("A2", "C1", _, "gold", 2, 0.0, _, 0.0, 0.0, 0.0, 0.0, _, 2, _, _, _, 20, 0),
    ("A3", "C2", 1, _, *NULL_FEATURES, 0),
    ("A4", "C9", 0, _, *NULL_FEATURES, 0),
    ("A5", "C2", _, _, *NULL_FEATURES, 1),
    ("A6", "C3", _, _, 1, 50.0, 50.0, 1.0, 1.0, 0.0, 1.0, _, _, 1, 1, 9, _, 0),
    (_, "C3", _, "new", *NULL_FEATURES, 0),
]
EXPECTED_FILLED_ROWS = [
    *[
        (
            "A1",
            "C1",
            0,
            "gold",
            4,
            600.0,
            150.0,
            1.5,
            1.5,
            0.5,
            0.25,
            2,
            1,
            2,
            2,
            3,
            25,
            1,
        )
    ]
    * 2,
    ("A2", "C1", 0, "gold", 2, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, _, 2, _, _, 0, 20, 0),
    ("A3", "C2", 1, "", *NULL_FEATURES, 0),
    ("A4", "C9", 0, _, *NULL_FEATURES, 0),
    ("A5", "C2", _, "", *NULL_FEATURES, 1),
    ("A6", "C3", _, _, 1, 50.0, 50.0, 1.0, 1.0, 0.0, 1.0, _, _, 1, 1, 9, 0, 0),
    (_, "C3", _, "new", *NULL_FEATURES, 0),
    ("", "C3", _, _, 1, 10.0, 10.0, 0.0, 0.0, 0.0, 0.0, _, 1, _, 1, 9, 30, 0),
]


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("extracts") / "月結 資料"
    extracts_dir.mkdir()
    for name, text in EXTRACT_CSVS.items():
        (extracts_dir / f"(202412) {name}.csv").write_text(text)
    return [str(extracts_dir / f"(202412) {name}.csv") for name in EXTRACT_CSVS]


def test_raw_and_filled_profiles_match_without_nulls_regardless_of_partitioning(
    spark, data_root
):
    bank = Bank(spark, str(data_root / "sf0.001"))
    non_null_dfs = [missing_to_null(bank.read(name)).dropna() for name in EXTRACTS]
    repartitioned_dfs = [df.repartition(5) for df in non_null_dfs]
    assert_rows_equal(
        table.build_feature_table(*non_null_dfs, "raw"),
        table.build_feature_table(*repartitioned_dfs, "filled"),
    )


def test_plan_scans_twelve_ledger_columns_once_and_has_three_outer_joins(
    spark, data_root
):
    plan = get_query_plan(
        table.build_feature_table(
            *map(Bank(spark, str(data_root / "sf0.001")).read, EXTRACTS)
        )
    )
    (ledger_columns,) = re.findall(
        r"savings_txns.parquet\]\nReadSchema: struct<(.*)>", plan
    )
    assert len(ledger_columns.split(",")) == 12
    assert plan.count("Join type: FullOuter") == 3
    assert "Python" not in plan and "SinglePartition" not in plan


def test_file_job_overwrites_output_with_rows_sorted_by_key(
    spark, paths, tmp_path, as_if_large
):
    output_dir = tmp_path / "輸出 (raw)"
    output_dir.mkdir()
    (output_dir / "part-00099.csv").write_text("old\n")
    table.run_file_job(spark, *paths, str(output_dir))
    parts = read_csv_parts(output_dir)
    assert {(*part[0][:5], part[0][-1]) for part in parts} == {
        ("ACCT_NBR", "CUST_ID", "IS_DIGITAL", "SEGMENT", "TXN_COUNT", "Y")
    }
    assert [record for part in parts for record in part[1:]] == [
        ["" if value is None else str(value) for value in row]
        for row in EXPECTED_RAW_ROWS
    ]


def test_file_job_raises_on_missing_column(spark, paths, tmp_path):
    accounts_path, _, customers_path, ledger_path = paths
    with pytest.raises(
        SchemaError, match=r"accounts.csv lacks the column\(s\) data_dt"
    ):
        table.run_file_job(
            spark,
            accounts_path,
            accounts_path,
            customers_path,
            ledger_path,
            str(tmp_path / "out"),
        )


@pytest.mark.parametrize("single_file", [True, False])
def test_catalog_job_respects_single_file_option(
    spark, data_root, as_if_large, tmp_path, single_file
):
    database = register_tables(Bank(spark, str(data_root / "sf0.01")), EXTRACTS)
    result = table.run_catalog_job(
        spark, "nightly", database, *EXTRACTS, str(tmp_path / "out"), single_file
    )
    parts = read_csv_parts(tmp_path / "out")
    assert (len(parts) == 1) == single_file and sum(
        len(part) - 1 for part in parts
    ) == result.count()


def test_file_job_preserves_string_codes_and_reports_non_numeric_cells(
    spark, paths, tmp_path
):
    extra_rows = 'A3,C2,1,D,"1,250",,ATM,20.0,0,0,0,0\nA3,C2,1,1,5,,ATM,20,0,0,0,0\nA3,C2,1,1,x,,9,3,0,0,0,0\n'
    (tmp_path / "ledger.csv").write_text(EXTRACT_CSVS["ledger"] + extra_rows)
    result = table.run_file_job(
        spark, *paths[:3], str(tmp_path / "ledger.csv"), str(tmp_path / "out")
    )
    actual_df = result.filter("acct_nbr IN ('A3', 'A6')").select(
        "is_digital", "txn_amt_sum", "channel_code", "trn_code"
    )
    assert_rows_equal(actual_df, [(1, 5.0, "ATM", 20), (None, 50.0, "9", None)])
    invalid_cells = [
        record
        for part in read_csv_parts(tmp_path / "out" / table.INVALID_CELLS_DIR)
        for record in part[1:]
    ]
    assert_rows_equal(
        invalid_cells, [("A3", "C2", "drcr", "1"), ("A3", "C2", "tx_amt", "2")]
    )


# The postings are synthetic test data.
@pytest.mark.parametrize(
    ("postings", "code_types", "bad_cells"),
    [
        ("", ["bigint", "bigint"], []),
        (
            ",C1,1,1,x,,ATM,2.5,0,0,0,0\n" * 2,
            ["string", "double"],
            [("", "C1", "tx_amt", "2")],
        ),
    ],
    ids=["no postings", "repeated postings without a key"],
)
def test_file_job_infers_code_types_when_no_posting_has_complete_key(
    spark, paths, tmp_path, postings, code_types, bad_cells
):
    (tmp_path / "ledger.csv").write_text(
        EXTRACT_CSVS["ledger"].splitlines(keepends=True)[0] + postings
    )
    result = table.run_file_job(
        spark, *paths[:3], str(tmp_path / "ledger.csv"), str(tmp_path / "out")
    )
    assert [
        dtype for _, dtype in result.select("channel_code", "trn_code").dtypes
    ] == code_types
    assert_rows_equal(result.select("txn_count"), [(None,)] * 7)
    invalid_cells = [
        record
        for part in read_csv_parts(tmp_path / "out" / table.INVALID_CELLS_DIR)
        for record in part[1:]
    ]
    assert_rows_equal(invalid_cells, bad_cells)
