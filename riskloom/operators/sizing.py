"""Input size estimates that drive broadcast decisions and partition counts."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskloom.session import settings

_BYTES_PER_TASK = 32 * 1024 * 1024
# In a chain of aggregations and windows, rows can take up to 50 times their Parquet size in memory.
BYTES_PER_PARTITION = 4 * 1024 * 1024
_STORED_INPUTS = ("LogicalRelation", "HiveTableRelation", "DataSourceV2Relation")


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest input of ``df``, from plan statistics. Does not trigger a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether every input of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        largest_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before adaptive query execution (AQE) coalesces partitions."""
    return df.sparkSession._jconf.numShufflePartitions()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a partition count for work that AQE cannot size: one per core, or more for large inputs."""
    num_tasks = min(
        math.ceil(largest_input_bytes(df) / _BYTES_PER_TASK), get_shuffle_partitions(df)
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, num_tasks)


def estimate_partition_count(df: DataFrame, fraction: float = 1) -> int | None:
    """Estimate the partition count that keeps memory per task constant when processing a ``fraction`` of ``df``.

    Returns None if one partition per core is enough, or if ``df`` reads no stored table of known size.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    spark = df.sparkSession
    inputs = map(leaves.apply, range(leaves.size()))
    unknown_size = spark._jconf.defaultSizeInBytes()
    sizes = [
        int(str(leaf.stats().sizeInBytes()))
        for leaf in inputs
        if leaf.nodeName() in _STORED_INPUTS
    ]
    num_partitions = math.ceil(
        fraction
        * max((size for size in sizes if size < unknown_size), default=0)
        / BYTES_PER_PARTITION
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_size(
    df: DataFrame, *keys: Column | str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from its input size or that of ``like``.

    AQE alone would never exceed the session's shuffle partition count, and would coalesce by compressed size.
    """
    num_partitions = estimate_partition_count(df if like is None else like)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def scaled_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager in which jobs use small shuffle partitions, as many as the input of ``df`` needs."""
    if not (num_partitions := estimate_partition_count(df)):
        return nullcontext()
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(
            max(num_partitions, get_shuffle_partitions(df))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * BYTES_PER_PARTITION),
    }
    return settings(df.sparkSession, conf_overrides)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which jobs read files in splits of at most ``BYTES_PER_PARTITION``.

    Only tiny shuffle partitions are coalesced: narrow rows compress so well that a few megabytes would overload a task.
    """
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": str(
            min(BYTES_PER_PARTITION, spark._jconf.filesMaxPartitionBytes())
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            BYTES_PER_PARTITION // 4
        ),
    }
    return settings(spark, conf_overrides)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``. For a Parquet table, only footers are read."""
    task_counts = df.select(spark_partition_id().alias("task")).groupBy("task").count()
    return task_counts.agg(F.max("count") / F.sum("count")).first()[0] or 0.0
