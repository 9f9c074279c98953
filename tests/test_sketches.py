"""Compare sketch-based estimates against exact values."""

from bisect import bisect_left, bisect_right

import pytest

from riskloom.plans.sketches import activity, queries, sql, summaries
from riskloom.sources.bank import Bank
from tests.support import assert_rows_equal, connect_duckdb


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        pytest.param(
            queries.approx_counterparty_counts,
            sql.EXACT_COUNTERPARTY_COUNTS,
            id="counterparties",
        ),
        pytest.param(
            queries.approx_active_accounts,
            sql.EXACT_ACTIVE_ACCOUNTS,
            id="active accounts",
        ),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, data_root, awkward_dir, query, exact_sql
):
    for data_dir in (str(data_root / "sf0.1"), awkward_dir):
        estimated, exact = sorted(query(spark, data_dir).collect()), sorted(
            connect_duckdb(data_dir).sql(exact_sql).fetchall()
        )
        assert [row[:2] for row in estimated] == [row[:2] for row in exact]
        for estimated_row, exact_row in zip(estimated, exact):
            assert all(
                abs(a - b) <= max(0.03 * b, 1) and (a == 0) == (b == 0)
                for a, b in zip(estimated_row[2:], exact_row[2:])
            )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_root, awkward_dir
):
    for data_dir in (str(data_root / "sf0.1"), awkward_dir):
        amounts_by_group = {
            (channel, drcr): amounts
            for channel, drcr, amounts in connect_duckdb(data_dir)
            .sql(sql.SORTED_AMOUNTS)
            .fetchall()
        }
        rows = queries.approx_amount_quantiles(spark, data_dir).collect()
        assert {row[:2]: row.txns for row in rows} == {
            key: len(amounts) for key, amounts in amounts_by_group.items()
        }
        for row in rows:
            for name, quantile in summaries.QUANTILES.items():
                min_rank = bisect_left(amounts_by_group[row[:2]], row[name]) + 1
                max_rank = bisect_right(amounts_by_group[row[:2]], row[name])
                tolerance = 0.0005 * row.txns + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * row.txns
                    <= max_rank + tolerance
                )


def test_overlapping_batches_merge_into_stored_sketches(spark, awkward_dir, tmp_path):
    ledger = Bank(spark, awkward_dir).ledger
    for batch_filter in ("load_dt >= 20028", "load_dt <= 20030"):
        activity.store_daily_sketches(ledger.filter(batch_filter), str(tmp_path))
    estimates = activity.estimate_active_accounts(spark, str(tmp_path))
    assert all(str(tmp_path) in path for path in estimates.inputFiles())
    assert_rows_equal(
        estimates, connect_duckdb(awkward_dir).sql(sql.EXACT_ACTIVE_ACCOUNTS).fetchall()
    )
