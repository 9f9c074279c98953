"""Helpers for counting, ranking, sorting and reshaping rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode_outer,
    isnull,
    posexplode,
)

from riskloom.operators.skew import row_hash
from riskloom.schemas import require_columns


def count_by_code(
    df: DataFrame, keys: Sequence[str], code_column: str, count_column: str = "tx_count"
) -> DataFrame:
    """Count the rows for each combination of ``keys`` and ``code_column``."""
    return df.groupBy(*keys, code_column).agg(count("*").alias(count_column))


def collect_low_cardinality_codes(
    df: DataFrame, columns: Sequence[str], at_most: int = 64
) -> dict[str, list[int]]:
    """Collect the distinct non-null values of the int columns in ``columns``, up to ``at_most`` values in total.

    Only these columns are read. A column is either returned with all its values or omitted. A streaming DataFrame
    yields an empty result.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    columns = [name for name in columns if dtypes[name.lower()] == "int"]
    if not columns or df.isStreaming:
        return {}
    distinct_codes = (
        df.select(posexplode(array(*columns)).alias("position", "code"))
        .filter("code IS NOT NULL")
        .distinct()
    )
    rows = distinct_codes.orderBy("position").limit(at_most + 1).collect()
    complete_columns = columns if len(rows) <= at_most else columns[: rows[-1].position]
    return {
        name: [row.code for row in rows if row.position == index]
        for index, name in enumerate(complete_columns)
    }


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``rank_column``.

    Spark applies the limit in each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def top_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the first by ``order``."""
    return top_rows(df, keys, order, 1, "_rank").drop("_rank")


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Ties are broken by a hash, which lets a hot key span several partitions."""
    return (
        df.withColumn("_tie", row_hash(df))
        .orderBy(*map(asc_nulls_last, keys), "_tie")
        .drop("_tie")
    )


def project(
    df: DataFrame, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns. An unknown name is an error, so a typo cannot leave a label-leaking column in place."""
    rename = dict(rename or {})
    require_columns(df, [*drop, *rename], "the table")
    return df.drop(*drop).withColumnsRenamed(rename)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def value_ranges(df: DataFrame, column: str, num_ranges: int) -> list[tuple[int, int]]:
    """Split the span of an integer column into ``num_ranges`` ascending, inclusive ``(start, end)`` ranges."""
    low, high = (bound or 0 for bound in df.agg(F.min(column), F.max(column)).first())
    boundaries = [
        low + (high - low + 1) * index // num_ranges for index in range(num_ranges + 1)
    ]
    return [
        (start, next_start - 1) for start, next_start in zip(boundaries, boundaries[1:])
    ]


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` by ascending ranges of an integer column. Nulls go in the first batch."""
    ranges = value_ranges(df, column, num_batches)
    conditions = [col(column).between(start, end) for start, end in ranges]
    return [df.filter(conditions[0] | isnull(column)), *map(df.where, conditions[1:])]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown would otherwise inline the expression into every downstream filter that references the column.
    Spark does not push those filters through a generator.
    """
    return df.withColumn(name, explode_outer(array(expr)))
