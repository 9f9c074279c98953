"""Compare range-partitioned running aggregates against plain Python reference implementations."""

import random

from riskloom.operators.running import (
    RunningAggregate,
    cumulative_counts,
    with_running_aggregates,
)
from tests.support import assert_rows_equal, make_df, largest_partition_share


def test_cumulative_counts_carry_across_slices(spark, as_if_large):
    rng = random.Random(1)
    group_sizes = {"large": 300, None: 60, "single": 1, "small": 5}
    rows = [
        (key, value, rng.randrange(4))
        for key, size in group_sizes.items()
        for value in rng.sample(range(-500, 500), size)
    ]
    expected = [
        (
            key,
            value,
            n,
            sum(m for k, v, m in rows if k == key and v < value),
            sum(m for k, _, m in rows if k == key),
        )
        for key, value, n in rows
    ]
    assert_rows_equal(
        cumulative_counts(
            make_df(spark, "k string, v int, n long", rows), ["k"], "v", ["n"]
        ),
        expected,
    )


def test_global_cumulative_counts_avoid_single_partition_sort(spark, as_if_large):
    counts = cumulative_counts(
        spark.range(20_000).selectExpr("id", "1L AS n"), [], "id", ["n"]
    )
    assert counts.filter("n_below <> id OR n_total <> 20000").isEmpty()
    assert largest_partition_share(counts) < 1 / 2


def test_running_aggregates_count_preceding_rows_once_for_hot_and_regular_keys(
    spark, as_if_large
):
    rng = random.Random(2)
    rows = [
        (
            "hot" if n % 2 else f"k{n % 41}",
            n,
            rng.choice([None, None, -3, 8]),
            rng.choice("ab"),
        )
        for n in range(400)
    ]

    def build_expected_row(key, n, value, tag):
        preceding = [row for row in rows if row[0] == key and row[1] < n]
        values = [row[2] for row in preceding if row[2] is not None]
        return (
            key,
            n,
            value,
            tag,
            sum(values) if values else None,
            max(values, default=None),
            sum(row[3] == tag for row in preceding) or None,
        )

    aggregates = {
        "sum": RunningAggregate("sum", "v"),
        "max": RunningAggregate("max", "v"),
        "tagged": RunningAggregate("sum", "1", within=("tag",)),
    }
    df = make_df(spark, "k string, n int, v int, tag string", rows + rows[::3])
    assert_rows_equal(
        with_running_aggregates(df, ["k"], ["n"], aggregates),
        [build_expected_row(*row) for row in rows],
    )
