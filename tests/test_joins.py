"""Tests for join correctness against a nested-loop reference and for partition balance under skew."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from riskloom.operators.joins import (
    attach_features,
    distinct_lookup,
    lookup,
    outer_join,
)
from riskloom.operators.rows import order_by_keys, project
from riskloom.operators.sizing import is_broadcastable
from riskloom.operators.skew import HotKeys, apply_per_key
from riskloom.schemas import SchemaError
from tests.support import (
    assert_rows_equal,
    make_df,
    largest_partition_share,
    get_query_plan,
)

JOIN_KEYS_STRATEGY = st.lists(
    st.sampled_from([None, "", "a", "a", "a", "b", "c"]), max_size=25
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(left=JOIN_KEYS_STRATEGY, right=JOIN_KEYS_STRATEGY, null_safe=st.booleans())
def test_salted_outer_join_matches_nested_loop_join(
    spark, as_if_large, left, right, null_safe
):
    matches = [
        (a, i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if a == b and (null_safe or a is not None)
    ]
    unmatched = [
        (a, i, None)
        for i, a in enumerate(left)
        if all(match[1] != i for match in matches)
    ]
    unmatched += [
        (b, None, j)
        for j, b in enumerate(right)
        if all(match[2] != j for match in matches)
    ]
    input_dfs = [
        make_df(spark, "n int, k string", list(enumerate(keys)))
        for keys in (left, right)
    ]
    joined_df = outer_join(*input_dfs, ["k"], null_safe=null_safe)
    assert joined_df.columns == ["k", "n_x", "n_y"]
    assert_rows_equal(joined_df, matches + unmatched)


def test_natural_join_uses_all_common_columns_case_insensitively(spark):
    left_df = make_df(spark, "a int, B int, x int", [(1, 1, 5)])
    right_df = make_df(spark, "b int, A int, z int", [(1, 1, 6), (2, 1, 7)])
    assert_rows_equal(outer_join(left_df, right_df), [(1, 1, 5, 6), (1, 2, None, 7)])


def test_missing_or_conflicting_columns_raise_schema_error(spark):
    left_df = make_df(spark, "k int, x int", [])
    right_df = make_df(spark, "z int", [])
    with pytest.raises(SchemaError, match="no column to join on"):
        outer_join(left_df, right_df)
    with pytest.raises(SchemaError, match="named like a feature: x"):
        attach_features(left_df, left_df, on=["k"])
    with pytest.raises(SchemaError, match="data_dt"):
        project(left_df, drop=["data_dt"])


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, hot):
    fact_df = spark.range(30_000).selectExpr("id", f"IF(id % 3 = 0, {hot}, id) AS k")
    dim_df = spark.range(30_000).groupBy(col("id").alias("k")).count()
    assert largest_partition_share(fact_df.join(dim_df, "k", "left")) > 1 / 3
    for balanced_df in (
        lookup(fact_df, dim_df, ["k"]),
        outer_join(fact_df, dim_df, ["k"]),
        order_by_keys(fact_df, ["k"]),
    ):
        assert largest_partition_share(balanced_df) < 1 / 4
    assert_rows_equal(
        lookup(fact_df, dim_df, ["k"]).groupBy("count").count(),
        fact_df.join(dim_df, "k", "left").groupBy("count").count(),
    )


def test_distinct_lookup_deduplicates_and_joins_with_one_shuffle_per_row(
    spark, as_if_large
):
    # One third of the rows share a join key containing a null; another third are duplicates of a single row.
    fact_df = spark.range(30_000).selectExpr("IF(id % 3 = 1, 1, id) AS n")
    fact_df = fact_df.selectExpr("n", "IF(n % 3 = 0, NULL, n) AS a", "0 AS b")
    dim_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS a", "0 AS b", "id AS found"
    )
    joined_df = distinct_lookup(fact_df, dim_df, ["a", "b"])
    assert get_query_plan(joined_df).count("Arguments: hashpartitioning") == 3
    assert largest_partition_share(joined_df) < 1 / 4
    expected_keys = {
        n: None if n % 3 == 0 else n for n in range(30_000) if n == 1 or n % 3 != 1
    }
    assert_rows_equal(
        joined_df,
        [
            (a, 0, n, (a or 0) if (a or 0) < 20_000 else None)
            for n, a in expected_keys.items()
        ],
    )


def test_chained_aggregations_shuffle_once_without_skew(spark, as_if_large):
    df = spark.range(1000).selectExpr("id % 900 AS n", "id % 100 AS k", "id % 3 AS day")
    aggregated_df = apply_per_key(
        df,
        ["k"],
        lambda subset_df: subset_df.distinct()
        .groupBy("k", "day")
        .count()
        .groupBy("k")
        .max("count"),
    )
    assert get_query_plan(aggregated_df).count("Arguments: hashpartitioning") == 1
    assert_rows_equal(aggregated_df, [(k, 3) for k in range(100)])


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark, as_if_large):
    df = spark.range(0, 500, 1, 4).withColumn("k", lit(0))
    hot_keys = HotKeys.of(df, ["k"])
    assert hot_keys
    assert_rows_equal(
        hot_keys.scatter(df), hot_keys.scatter(df.sortWithinPartitions(desc("id")))
    )


def test_uniform_distribution_has_no_hot_keys(spark, as_if_large):
    assert not HotKeys.of(spark.range(1000), ["id"])


def test_dimension_is_broadcast_only_within_size_threshold(spark):
    fact_df = spark.range(10)
    small_df = spark.range(10).withColumn("x", lit(1))
    large_df = spark.range(10**9)
    assert is_broadcastable(small_df) and not is_broadcastable(
        large_df.groupBy("id").count()
    )
    assert "BuildRight" in get_query_plan(lookup(fact_df, small_df, ["id"]))
    assert "Broadcast" not in get_query_plan(
        lookup(fact_df, large_df.withColumn("x", lit(1)), ["id"])
    )
