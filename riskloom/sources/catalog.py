"""Metastore-agnostic helpers for tables in the session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import quoted
from riskloom.session import map_concurrently
from riskloom.sources.bank import Bank
from riskloom.sources.files import qualify_path
from riskloom.sources.workspace import new_temp_path


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table with its registered schema."""
    return spark.read.table(f"{quoted(database)}.{quoted(table)}")


def create_database(spark: SparkSession) -> str:
    """Create a uniquely named database located in the workspace and return its name."""
    name = f"riskloom_{uuid.uuid4().hex[:12]}"
    location = (
        new_temp_path(spark, "database").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def register_tables(bank: Bank, tables: Iterable[str]) -> str:
    """Register Parquet tables as external tables in a new database, without copying data. Return the database name."""
    database = create_database(bank.spark)

    def register(table: str) -> None:
        bank.spark.catalog.createTable(
            f"{database}.{table}",
            path=qualify_path(bank.spark, bank.path(table)),
            source="parquet",
        )

    map_concurrently(bank.spark, register, tables)
    return database
