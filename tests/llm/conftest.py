"""Fixtures for the corpus operator tests."""

import pytest

from riskloom.session import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
