"""Column profiling and the effect on features of filling versus keeping nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit
from pyspark.sql.types import IntegralType, NumericType, StructField

from riskloom.functions.measures import mean, most_frequent, rate
from riskloom.functions.predicates import not_null
from riskloom.operators.rows import collect_low_cardinality_codes, union_by_name
from riskloom.operators.sizing import (
    largest_task_share,
    estimate_partition_count,
    scaled_shuffle_partitions,
    small_input_splits,
    repartition_by_size,
)
from riskloom.operators.skew import row_hash
from riskloom.plans.features.ledger import CODE_FEATURES
from riskloom.schemas import PAIR_KEYS, quoted
from riskloom.sources.workspace import materialize

_MEANS = {
    "txn_amt_mean": "tx_amt",
    "eb_check_sum": "eb_check",
    "mb_check_sum": "mb_check",
}
# Integers are profiled separately because casting large ones to double loses precision.
_KIND_TYPES = {"whole": "bigint", "fractional": "double", "text": "string"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of ``tables``: row, null, fill value and distinct counts, plus the numeric min and max."""
    return union_by_name(_profile_large_table(name, df) for name, df in tables.items())


def _profile_large_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table in small chunks if it is large, since a task keeps every distinct value it sees in memory.

    A chunk is the columns of one kind in a small input split, so each column is read once and only value counts are
    shuffled. Rows are repartitioned first only if the files cannot be split that finely, as with large row groups.
    """
    if not (num_partitions := estimate_partition_count(df)):
        return _profile_table(table_name, df)
    columns_by_kind: dict[str, list[str]] = {}
    for field in df.schema.fields:
        columns_by_kind.setdefault(_column_kind(field), []).append(quoted(field.name))
    with scaled_shuffle_partitions(df):
        with small_input_splits(df.sparkSession):
            if largest_task_share(df) <= len(columns_by_kind) / num_partitions:
                return materialize(
                    union_by_name(
                        _profile_table(table_name, df.select(*columns))
                        for columns in columns_by_kind.values()
                    )
                )
        return materialize(
            _profile_table(table_name, repartition_by_size(df, row_hash(df)))
        )


def _column_kind(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "whole"
    return "fractional" if isinstance(field.dataType, NumericType) else "text"


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Count each column's values in one scan and derive all statistics, including exact distinct counts, from that."""
    fields = df.schema.fields
    kinds = list(dict.fromkeys(map(_column_kind, fields)))

    def build_stack_row(position: int, field: StructField) -> str:
        cast_exprs = (
            f"{_KIND_TYPES[kind]}({quoted(field.name) if kind == _column_kind(field) else 'NULL'})"
            for kind in kinds
        )
        return f"{position}, {', '.join(cast_exprs)}"

    stack_args = ", ".join(
        build_stack_row(position, field) for position, field in enumerate(fields)
    )
    unpivoted = df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (position, {', '.join(kinds)})"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("cells"))
    placeholder_rows = df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS position",
        "0L AS cells",
        *(f"{sql_type}(NULL) AS {kind}" for kind, sql_type in _KIND_TYPES.items()),
    )
    return (
        union_by_name([value_counts, placeholder_rows])
        .withColumn("number", F.expr("coalesce(double(whole), fractional)"))
        .groupBy("position")
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr("sum(IF(number IS NULL AND text IS NULL, cells, 0)) AS null_count"),
            F.expr("sum(IF(number = 0 OR text = '', cells, 0)) AS default_count"),
            F.expr("count(number) + count(text) AS distinct_count"),
            F.expr("min(number) FILTER (WHERE NOT isnan(number)) AS min_number"),
            F.expr("max(number) FILTER (WHERE NOT isnan(number)) AS max_number"),
        )
        .select(
            lit(table_name).alias("table_name"),
            get(lit(df.columns), "position").alias("column_name"),
            "*",
        )
        .drop("position")
    )


def compare_null_policies(ledger: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the per-pair means and most frequent codes that differ between ignoring nulls and filling them with 0."""
    codes = collect_low_cardinality_codes(ledger, CODE_FEATURES)
    measures = {}
    for feature, name in _MEANS.items():
        measures[f"raw_{feature}"], measures[f"filled_{feature}"] = mean(name), rate(
            name
        )
    for name in CODE_FEATURES:
        measures[f"raw_{name}"] = most_frequent(name, codes.get(name))
        measures[f"filled_{name}"] = most_frequent(name, codes.get(name), null_as=0)
    pair_stats = (
        ledger.filter(not_null(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )

    features = [*_MEANS, *CODE_FEATURES]
    stack_args = ", ".join(
        f"'{feature}', double(raw_{feature}), double(filled_{feature})"
        for feature in features
    )
    return pair_stats.selectExpr(
        *PAIR_KEYS,
        f"stack({len(features)}, {stack_args}) AS (feature, raw_value, filled_value)",
    ).filter(
        "raw_value IS NULL OR (raw_value <> filled_value "
        f"AND abs(raw_value - filled_value) > {tolerance} * greatest(abs(raw_value), abs(filled_value)))"
    )
