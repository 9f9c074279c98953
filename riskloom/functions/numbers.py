"""Numeric parsing of dirty strings, and number formatting.

The ``*_sql`` functions take and return Spark SQL, for use in scorecard rules, saved models and generated selects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schemas import quoted

# A plain cast would also accept 'NaN', 'Infinity', '1d' and '0x1p3', and is slow on invalid input.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses an ASCII decimal (optional sign, fraction and exponent) as a double; null if invalid."""
    return f"CASE WHEN {expr} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({expr} AS DOUBLE) END"


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses optionally signed ASCII digits as a 64-bit integer; null if invalid."""
    return f"CASE WHEN {expr} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({expr} AS BIGINT) END"


def parse_as_type_sql(expr: str, data_type: str) -> str:
    """Return SQL that parses ``expr`` as ``data_type``; null if invalid. '2.0' and '2e0' are integers; '2.5' is not."""
    if data_type in ("double", "float"):
        return f"CAST({parse_double_sql(expr)} AS {data_type})"
    if data_type not in ("tinyint", "smallint", "int", "bigint"):
        return f"try_cast({expr} AS {data_type})"
    double_sql = f"try_cast({expr} AS DOUBLE)"
    integral_sql = (
        f"CASE WHEN {expr} RLIKE r'{_DECIMAL_PATTERN}' AND {double_sql} % 1 = 0 AND abs({double_sql}) < {2**53} "
        f"THEN try_cast({double_sql} AS {data_type}) END"
    )
    return (
        f"coalesce({parse_integer_sql(expr)}, {integral_sql})"
        if data_type == "bigint"
        else integral_sql
    )


def is_finite_sql(expr: str) -> str:
    """Return a SQL predicate that is false for NaN or infinite values and null for null input."""
    return f"abs({expr}) < double('inf')"


def to_number(col_name: str) -> Column:
    """Parse a column as a double. Invalid values such as '14:30' or full-width digits become null."""
    return F.expr(parse_double_sql(f"CAST({quoted(col_name)} AS STRING)"))


def is_finite(col_name: str) -> Column:
    """Check that a column is neither NaN nor infinite, returning null for null input."""
    return F.expr(is_finite_sql(quoted(col_name)))


def format_two_decimals(col_name: str) -> Column:
    """Format a column to two decimal places, rounding its exact binary value half to even: 0.615 becomes 0.61.

    Java prints only enough digits to uniquely identify a double, so the integer and fractional parts of large values
    are converted separately. From 2^63 upward, digits after the 17th are zeros.
    """
    col_sql = quoted(col_name)
    fraction_sql = f"CAST(format_number({col_sql} % 1, '0.00') AS DECIMAL(3, 2))"
    large_value_sql = f"string(CAST(bigint({col_sql}) AS DECIMAL(19)) + {fraction_sql})"
    return F.expr(
        f"CASE WHEN abs({col_sql}) > 1e9 AND abs({col_sql}) < {2**63}D THEN {large_value_sql} "
        f"WHEN {is_finite_sql(col_sql)} THEN format_number({col_sql}, '0.00') "
        f"WHEN isnan({col_sql}) THEN 'nan' WHEN {col_sql} > 0 THEN 'inf' WHEN {col_sql} < 0 THEN '-inf' END"
    )
