"""Aggregate expressions that can be combined in one ``groupBy``, requiring a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, mode, when

from riskloom.schemas import quoted


def row_count() -> Column:
    """Count all rows in the group, including those with nulls."""
    return count("*")


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if all values are null."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return total(when(condition, col(col_name)))


def mean(value: Column | str) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return avg(value)


def rate(flag: Column | str) -> Column:
    """Divide the sum of a flag by the row count. Unlike in ``mean``, null flags count toward the denominator."""
    return total(flag) / row_count()


def count_where(condition: Column) -> Column:
    """Count the rows matching ``condition``, returning null rather than 0 if none match."""
    return F.sum(when(condition, 1))


def counts_by_code(col_name: str, codes: Sequence[int]) -> Column:
    """Return a map from each observed column value to its row count. ``codes`` must list all possible values."""
    entries = ", ".join(
        f"{code}, count_if({quoted(col_name)} = {code})" for code in sorted(codes)
    )
    return expr(f"map_filter(map({entries}), (code, occurrences) -> occurrences > 0)")


def most_frequent(
    col_name: str, codes: Sequence[int] | None = None, null_as: int | None = None
) -> Column:
    """Return the mode of a column, breaking ties by smallest value. Nulls are ignored unless ``null_as`` is set.

    If ``codes`` lists all possible integer values, one counter is kept per code. This lets Spark use
    fixed-width hash aggregation, which is about twice as fast as keeping a map per group.
    """
    col_sql = quoted(col_name)
    filled_sql = col_sql if null_as is None else f"coalesce({col_sql}, {null_as})"
    if not codes:
        return mode(expr(filled_sql), deterministic=True)
    sorted_codes = sorted({*codes, null_as} - {None})
    counts_sql = f"array({', '.join(f'count_if({filled_sql if code == null_as else col_sql} = {code})' for code in sorted_codes)})"
    mode_sql = f"element_at(array({', '.join(map(str, sorted_codes))}), int(array_position({counts_sql}, array_max({counts_sql}))))"
    return expr(f"IF(array_max({counts_sql}) > 0, {mode_sql}, NULL)")
