"""Test helpers for building small DataFrames and comparing results."""

import csv
import io
import math
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schemas import to_ddl
from riskloom.sources.bank import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


@contextmanager
def stop_at(function, seen_as=InterruptedError):
    """Patch ``function`` to raise ``InterruptedError`` and assert that the enclosed job fails with ``seen_as``."""
    with mock.patch(function, side_effect=InterruptedError), pytest.raises(seen_as):
        yield


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def largest_partition_share(df):
    """Return the fraction of rows in the largest output partition of the final stage."""
    hashed_df = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns).alias("row")
    )
    partition_sizes = [
        row[1]
        for row in hashed_df.groupBy("task").agg(count("*"), F.max("row")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def read_csv_parts(directory):
    """Return a list of records for each CSV file in ``directory``, ordered by file name."""
    contents = [path.read_bytes().decode() for path in sorted(directory.glob("*.csv"))]
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in contents]


def make_arrow_table(fields, rows):
    """Build an Arrow table from tuples or dicts; missing dict keys become null.

    ``fields`` is a DDL string or a mapping of column names to types.
    """
    schema = to_arrow_schema(
        StructType.fromDDL(fields if isinstance(fields, str) else to_ddl(fields))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, fields, rows):
    schema = StructType.fromDDL(fields if isinstance(fields, str) else to_ddl(fields))
    return spark.createDataFrame(make_arrow_table(fields, rows), schema)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the bank tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def _row_sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(
                f"of {len(actual)} and {len(expected)} rows, first got\n{actual_row}\ninstead of\n{expected_row}"
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same schema and rows as the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(df, expected.fetchall())
