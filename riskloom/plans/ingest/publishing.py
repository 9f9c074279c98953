"""Publish copies of the raw tables for downstream teams and tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.numbers import to_number
from riskloom.operators.nulls import fill_nulls
from riskloom.sources.csv import read_written_csv, write_csv
from riskloom.sources.parquet import write_table


def publish_filled_ledger(ledger: DataFrame, table_path: str) -> DataFrame:
    """Write the ledger with the ``filled`` profile applied and a parsed hour column added, and return the table."""
    return write_table(
        fill_nulls(ledger).withColumn("tx_time_num", to_number("tx_time")), table_path
    )


def export_csv(df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with ``df`` as CSV and return the data read back from the written files.

    The round trip preserves ``df``, except that empty strings are read back as null.
    """
    write_csv(df, output_path)
    return read_written_csv(df.sparkSession, output_path, df.schema)
