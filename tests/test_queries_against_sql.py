"""Compare every query that has a SQL equivalent against DuckDB."""

import importlib
import importlib.util

import pytest

from riskloom.cli import discover_queries
from riskloom.session import settings
from tests.support import assert_matches_sql


def discover_queries_with_sql():
    for name, query in discover_queries().items():
        module_name = f"{query.__module__.rpartition('.')[0]}.sql"
        sql = importlib.util.find_spec(module_name) and getattr(
            importlib.import_module(module_name), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


QUERIES_WITH_SQL = list(discover_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_bank_tables(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_skewed_dirty_data_without_broadcast_in_non_utc_zone(
    spark, awkward_dir, as_if_large, query, sql
):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
