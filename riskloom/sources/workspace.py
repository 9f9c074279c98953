"""Intermediate results on shared storage, where they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``. Only a local session may leave
it unset.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.sizing import is_broadcastable
from riskloom.sources.files import make_temporary_folder, temporary_folder
from riskloom.sources.parquet import write_table

_workspace_dirs: dict[tuple[str, str | None], str] = {}


def _own_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (sc.applicationId, configured_dir)
    if cache_key not in _workspace_dirs:
        parent = configured_dir or sc.getCheckpointDir()
        if parent is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can read and write"
                )
            parent = f"file:{Path(tempfile.gettempdir()).as_posix()}"
        _workspace_dirs[cache_key] = make_temporary_folder(spark, parent, "riskloom")
    return _workspace_dirs[cache_key]


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_own_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path on shared storage that is cleaned up when the context exits."""
    with temporary_folder(spark, _own_folder(spark), "scratch") as folder:
        yield f"{folder}/{purpose}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_own_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, so downstream plans get accurate sizes and column pruning."""
    return write_table(df, new_temp_path(df.sparkSession, "table"), mode="error")


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its inputs are small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df)
