"""Exact running aggregates over groups of any size.

A window function sorts each group in a single task. To avoid that, large groups are range partitioned into slices.
Each slice computes its own window, which is then combined with the carryover from the group's earlier slices. A slice
boundary splits at most one group, so the carryover table has at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from riskloom.operators.sizing import estimate_partition_count, repartition_by_size
from riskloom.operators.skew import HotKeys
from riskloom.sources.workspace import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """The sum or maximum of the SQL expression ``value`` over the preceding rows, or null if there are none.

    With ``whole``, the window frame is the entire group instead. ``within`` lists additional partitioning columns.
    """

    function: Literal["sum", "max"]
    value: str
    whole: bool = False
    within: tuple[str, ...] = ()


Scan = Callable[
    [DataFrame, Sequence[str], Sequence[str], Mapping[str, RunningAggregate]], DataFrame
]


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], order: str, count_columns: Sequence[str]
) -> DataFrame:
    """Add cumulative and total counts to a histogram that has one row per ``keys`` and ``order`` value.

    For each of ``count_columns``, ``<count>_below`` is its sum over the group's smaller ``order`` values and
    ``<count>_total`` is its sum over the whole group. Exact ranks, percentiles and curves can be derived from these.
    Empty ``keys`` treats all rows as one group.
    """
    below_aggs = {
        f"{name}_below": RunningAggregate("sum", name) for name in count_columns
    }
    total_aggs = {
        f"{name}_total": RunningAggregate("sum", name, whole=True)
        for name in count_columns
    }
    return in_slices(df, keys, [order], below_aggs | total_aggs).fillna(
        0, list(below_aggs)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Deduplicate ``df`` and add ``measures`` over the preceding rows of each key. ``order`` must have no ties.

    For non-hot keys, deduplication and all windows share one shuffle. Only hot keys are sliced.
    """
    hot_keys = HotKeys.of(df, keys)
    non_hot_df, hot_df = hot_keys.split(df)
    measures_by_group: dict[tuple[str, ...], dict[str, RunningAggregate]] = {}
    for name, measure in measures.items():
        measures_by_group.setdefault((*keys, *measure.within), {})[name] = measure

    non_hot_df = repartition_by_size(non_hot_df, *keys).distinct()
    for group_keys, group_measures in measures_by_group.items():
        non_hot_df = _aggregate_over_windows(
            non_hot_df, group_keys, order, group_measures
        )
    if hot_df is None:
        return non_hot_df
    hot_df = hot_df.distinct()
    for group_keys, group_measures in measures_by_group.items():
        hot_df = in_slices(
            hot_df,
            group_keys,
            order,
            group_measures,
            estimate_partition_count(df, hot_keys.share),
        )
    return non_hot_df.unionByName(hot_df)


def apply_running_passes(
    df: DataFrame, keys: Sequence[str], passes: Callable[[DataFrame, Scan], DataFrame]
) -> DataFrame:
    """Deduplicate ``df`` and apply ``passes``, a chain of running aggregates that depend on each other.

    ``passes`` receives the rows and a ``Scan`` such as ``in_slices``. Non-hot keys are shuffled once for all passes.
    """
    hot_keys = HotKeys.of(df, keys)
    non_hot_df, hot_df = hot_keys.split(df)
    result = passes(
        repartition_by_size(non_hot_df, *keys).distinct(), _aggregate_over_windows
    )
    if hot_df is None:
        return result
    return result.unionByName(
        passes(
            hot_df.distinct(),
            partial(in_slices, slices=estimate_partition_count(df, hot_keys.share)),
        )
    )


def _aggregate_over_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: expr(f"{measure.function}({measure.value})").over(
                full_window if measure.whole else preceding_window
            )
            for name, measure in measures.items()
        }
    )


def in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    slices: int | None = None,
) -> DataFrame:
    """Add ``measures`` to ``df`` using range partitions, for groups that may be too large for one task.

    ``slices`` is the number of partitions. Spark chooses it if omitted.
    """
    partitioned = (
        df.repartitionByRange(slices, *keys, *order)
        if slices
        else df.repartitionByRange(*keys, *order)
    )
    # The slices are read twice. Checkpoint so that both reads, and any retry, see the same partition boundaries.
    sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = ["_slice", *keys]
    carryover = _compute_slice_carryover(sliced, keys, measures)
    join_condition = expr(
        " AND ".join(f"own.{name} <=> carried.{name}" for name in slice_keys)
    )

    def build_merge_expr(name: str, measure: RunningAggregate) -> str:
        if measure.whole:
            return f"coalesce(carried.{name}, own.{name}) AS {name}"
        if measure.function == "max":
            return f"greatest(carried.{name}, own.{name}) AS {name}"
        return f"coalesce(carried.{name} + own.{name}, carried.{name}, own.{name}) AS {name}"

    return (
        _aggregate_over_windows(sliced, slice_keys, order, measures)
        .alias("own")
        .join(broadcast(carryover.alias("carried")), join_condition, "left")
        .selectExpr(
            *[f"own.{name}" for name in df.columns],
            *map(build_merge_expr, measures, measures.values()),
        )
    )


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate ``measures`` over the group's earlier (or all) slices."""
    per_slice = sliced.groupBy("_slice", *keys).agg(
        *[
            expr(f"{measure.function}({measure.value}) AS {name}")
            for name, measure in measures.items()
        ]
    )
    carryover_aggs = {
        name: RunningAggregate(measure.function, name, measure.whole)
        for name, measure in measures.items()
    }
    carryover_aggs["_slices"] = RunningAggregate("sum", "1", whole=True)
    return (
        _aggregate_over_windows(per_slice, keys, ["_slice"], carryover_aggs)
        .filter("_slices > 1")
        .drop("_slices")
    )
