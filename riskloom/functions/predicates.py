"""Row predicates shared by features, rules and filters. Null values never match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, when

from riskloom.functions.numbers import to_number
from riskloom.schemas import quoted


def equals(col_name: str, value: str | float) -> Column:
    """Check that a column equals ``value``. Numeric comparisons cast strings: '2.0' equals 2, and 'D' never matches."""
    return (
        col(col_name).try_cast("string" if isinstance(value, str) else "double")
        == value
    )


def in_range(col_name: str, low: float, high: float) -> Column:
    """Check that a column, parsed as a number, is between ``low`` and ``high`` inclusive."""
    return to_number(col_name).between(low, high)


def not_null(*col_names: str) -> Column:
    """Check that all the columns are non-null."""
    return expr(
        " AND ".join(f"{quoted(col_name)} IS NOT NULL" for col_name in col_names)
    )


def not_empty(*col_names: str) -> Column:
    """Check that all the string columns are non-null and non-empty."""
    return expr(" AND ".join(f"{quoted(col_name)} <> ''" for col_name in col_names))


def presence_label(col_name: str) -> Column:
    """Return 0 if the column is null or an empty string, otherwise 1; never null. Numeric 0 counts as present."""
    return expr(f"IF(CAST({quoted(col_name)} AS STRING) <> '', 1, 0)")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the matching conditions in order, or '' if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
