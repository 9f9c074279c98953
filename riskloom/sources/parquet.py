"""Writers for path-based Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.schemas import quoted
from riskloom.sources.files import escape_glob, require_replaceable


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, so that downstream steps do not recompute it."""
    if mode == "overwrite":
        require_replaceable(df.sparkSession, path)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df


def write_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the ``partition_col`` partitions present in ``df``, and return the full table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .selectExpr(*map(quoted, df.columns))
    )
