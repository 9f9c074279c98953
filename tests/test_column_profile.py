"""Tests for column profiling on large tables: scans, shuffles and edge-case values."""

import math
import re
from unittest import mock

import pyarrow.parquet as pq
import pytest

from riskloom.operators import sizing
from riskloom.plans.audits import columns
from tests.support import make_arrow_table, assert_rows_equal, get_query_plan

SCHEMA = {
    "id": "bigint",
    "code": "int",
    "amount": "double",
    "note.text": "string",
    "seen": "boolean",
    "unused": "int",
}
# Synthetic test data.
EDGE_CASE_ROWS = [
    (2**53, 0, 0.0, "", True, None),
    (2**53 + 1, 0, -0.0, "a", False, None),
    (0, None, math.nan, "A", None, None),
    (None, -1, None, None, None, None),
    (0, 7, -math.inf, "0", True, None),
]
NUM_COPIES = 400
NUM_ROWS = NUM_COPIES * len(EDGE_CASE_ROWS)
EXPECTED_PROFILE = [
    ("odd", "id", NUM_ROWS, NUM_COPIES, 2 * NUM_COPIES, 3, 0.0, 2.0**53),
    ("odd", "code", NUM_ROWS, NUM_COPIES, 2 * NUM_COPIES, 3, -1.0, 7.0),
    ("odd", "amount", NUM_ROWS, NUM_COPIES, 2 * NUM_COPIES, 3, -math.inf, 0.0),
    ("odd", "note.text", NUM_ROWS, NUM_COPIES, NUM_COPIES, 4, None, None),
    ("odd", "seen", NUM_ROWS, 2 * NUM_COPIES, 0, 2, None, None),
    ("odd", "unused", NUM_ROWS, NUM_ROWS, 0, 0, None, None),
]


@pytest.fixture
def profile(spark, tmp_path, monkeypatch):
    """Provide a function that profiles rows from a Parquet file sized as 20 partitions.

    The function returns the profile and the query plan that materialized it.
    """

    def run_profile(rows, row_group_size):
        path = tmp_path / "odd.parquet"
        pq.write_table(
            make_arrow_table(SCHEMA, rows), path, row_group_size=row_group_size
        )
        monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", path.stat().st_size // 20)
        with mock.patch.object(
            columns, "materialize", wraps=columns.materialize
        ) as materialize_spy:
            result = columns.profile_columns({"odd": spark.read.parquet(str(path))})
        return result, get_query_plan(materialize_spy.call_args.args[0])

    return run_profile


def test_small_row_groups_skip_repartition_and_scan_each_column_once(profile):
    result, plan = profile(EDGE_CASE_ROWS * NUM_COPIES, row_group_size=20)
    assert_rows_equal(result, EXPECTED_PROFILE)
    assert "REPARTITION" not in plan
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(len(scan.split(",")) for scan in scans) == [1, 2, 3]


def test_large_row_group_is_repartitioned_before_aggregation(profile):
    result, plan = profile(EDGE_CASE_ROWS * NUM_COPIES, row_group_size=NUM_ROWS)
    assert_rows_equal(result, EXPECTED_PROFILE)
    assert "REPARTITION" in plan


def test_empty_table_profile_includes_all_columns(profile):
    result, _ = profile([], row_group_size=1)
    assert_rows_equal(
        result, [("odd", name, 0, 0, 0, 0, None, None) for name in SCHEMA]
    )
