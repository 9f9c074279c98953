"""Missing value handling: fill nulls with a default per type, or normalize missing value markers to null."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from riskloom.schemas import quoted

# Strings that represent a missing value in the bank's CSV extracts. Matched exactly.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def fill_nulls(
    df: DataFrame, as_text: Iterable[str] = (), only: Iterable[str] | None = None
) -> DataFrame:
    """Fill nulls with 0 in numeric columns and '' in string columns. NaN and other types are left unchanged.

    Columns in ``as_text`` are cast to string first. Use this for numeric columns where null is meaningful: an alert
    without a date must not become an alert on day 0. ``only`` restricts the fill to the given columns.
    """
    text_columns = {name.lower() for name in as_text}

    def build_fill_expr(field: StructField) -> str:
        name = quoted(field.name)
        if field.name.lower() in text_columns or isinstance(field.dataType, StringType):
            return f"coalesce(CAST({name} AS STRING), '') AS {name}"
        if isinstance(field.dataType, NumericType):
            return f"coalesce({name}, CAST(0 AS {field.dataType.simpleString()})) AS {name}"
        return name

    return _rewrite_columns(df, build_fill_expr, only)


def null_if_missing_sql(
    string_expr: str, markers: Iterable[str] = MISSING_MARKERS
) -> str:
    """Build a Spark SQL expression that returns ``string_expr``, or null if its value is one of ``markers``."""
    literals = ", ".join(
        "'" + marker.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for marker in markers
    )
    return (
        f"IF({string_expr} IN ({literals}), NULL, {string_expr})"
        if literals
        else string_expr
    )


def missing_to_null(
    df: DataFrame,
    markers: Iterable[str] = MISSING_MARKERS,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Replace NaN and strings in ``markers`` with null. ``only`` restricts this to the given columns."""
    markers = tuple(markers)

    def build_nullify_expr(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            return f"{null_if_missing_sql(name, markers)} AS {name}"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return f"IF(isnan({name}), NULL, {name}) AS {name}"
        return name

    return _rewrite_columns(df, build_nullify_expr, only)


def _rewrite_columns(
    df: DataFrame, build_expr: Callable[[StructField], str], only: Iterable[str] | None
) -> DataFrame:
    selected = {name.lower() for name in (df.columns if only is None else only)}
    fields = df.schema.fields
    return df.selectExpr(
        *[
            build_expr(field) if field.name.lower() in selected else quoted(field.name)
            for field in fields
        ]
    )
