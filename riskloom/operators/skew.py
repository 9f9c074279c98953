"""Hot key detection and salting to mitigate data skew.

One merchant, one biller or the null key can account for a third of a table. Aggregations tolerate this because Spark
aggregates partially before it shuffles. Joins and windows do not, and AQE's skew handling covers neither a full outer
join nor a join whose other side comes directly from an aggregation. Hot keys are therefore detected up front and
salted. Detection only affects how the work is partitioned: results are the same whichever keys it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    try_divide,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType

from riskloom.operators.sizing import (
    is_broadcastable,
    estimate_partition_count,
    get_shuffle_partitions,
    repartition_by_size,
)
from riskloom.schemas import quoted

SALT_COLUMN = "_salt"
PROBE_FRACTION = 0.01
_EXACT_TYPES = (IntegralType, StringType, BinaryType)


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly, including exact duplicates.

    The hash must be deterministic across task retries. It therefore uses a row's values and input partition ID, but not
    row order or floating-point columns, whose last digits can vary when a sum is recomputed.
    """
    hash_columns = [
        quoted(field.name)
        for field in df.schema.fields
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return expr(f"xxhash64({', '.join([*hash_columns, 'spark_partition_id()'])})")


@dataclass(frozen=True)
class HotKeys:
    """The keys with more rows than half an average shuffle partition, and the number of salt buckets for each.

    Key shares sum to one, so ``table`` has fewer rows than twice the partition count and is safe to broadcast. It is
    None if no key is hot. ``share`` is an approximate upper bound on the fraction of rows that have a hot key.
    """

    keys: Sequence[str]
    table: DataFrame | None = None
    share: float = 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate the hot keys of ``df`` from a sample of its key columns."""
        sample_df = (
            df.select(*map(quoted, keys))
            .toDF(*_hot_key_column_names(keys))
            .sample(PROBE_FRACTION, seed=0)
        )
        return replace(
            cls.counted(
                sample_df.groupBy(*sample_df.columns).count(), sample_df.columns
            ),
            keys=keys,
        )

    @classmethod
    def counted(cls, counts: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Find the hot keys from a table with one row per key and a ``count`` column."""
        total = counts.agg(F.sum("count")).scalar()
        total_buckets = 2.0 * max(
            get_shuffle_partitions(counts), estimate_partition_count(counts) or 0
        )
        salt_buckets = ceil(try_divide(col("count") * total_buckets, total)).cast("int")
        arrow_table = (
            counts.select(*map(quoted, keys), salt_buckets)
            .toDF(*_hot_key_column_names(keys), "_ways")
            .filter("_ways > 1")
            .toArrow()
        )
        hot_keys_df = (
            counts.sparkSession.createDataFrame(arrow_table)
            if arrow_table.num_rows
            else None
        )
        return cls(
            keys, hot_keys_df, sum(arrow_table["_ways"].to_pylist()) / total_buckets
        )

    @classmethod
    def unless_small(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Like ``of``, but skip sampling and report no hot keys if ``df`` is small enough to broadcast."""
        return cls(keys) if is_broadcastable(df) else cls.of(df, keys)

    def __bool__(self) -> bool:
        return self.table is not None

    def scatter(
        self, df: DataFrame, salt_column: str = SALT_COLUMN, by: Column | None = None
    ) -> DataFrame:
        """Add ``salt_column``: for hot keys, a bucket chosen from the hash ``by`` (default ``row_hash``); else 0."""
        if not self:
            return df
        salt = coalesce(
            pmod(row_hash(df) if by is None else by, col("_ways")).cast("int"), lit(0)
        )
        return (
            self._with_ways(df, null_safe=True)
            .withColumn(salt_column, salt)
            .drop("_ways")
        )

    def replicate(
        self,
        df: DataFrame,
        salt_column: str = SALT_COLUMN,
        null_safe: bool = False,
        flag: str | None = None,
    ) -> DataFrame:
        """Replicate each hot-key row for every salt that ``scatter`` assigns. The ``flag`` column marks these rows."""
        if not self:
            return df
        replicated = self._with_ways(df, null_safe).withColumn(
            salt_column, expr("explode(sequence(0, nvl(_ways, 1) - 1))")
        )
        return (
            replicated.withColumn(flag, isnotnull("_ways")) if flag else replicated
        ).drop("_ways")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-hot rows and hot rows (None if no key is hot), without a shuffle."""
        if not self:
            return df, None
        hot_keys_df = broadcast(self.table)
        join_condition = self._matches(null_safe=True)
        return df.join(hot_keys_df, join_condition, "left_anti"), df.join(
            hot_keys_df, join_condition, "left_semi"
        )

    def salted(self, salt_column: str = SALT_COLUMN) -> list[str]:
        """Return the join keys for joining the outputs of ``scatter`` and ``replicate``."""
        return [*self.keys, salt_column] if self else list(self.keys)

    def _matches(self, null_safe: bool) -> Column:
        operator = "<=>" if null_safe else "="
        column_pairs = zip(self.keys, _hot_key_column_names(self.keys))
        return expr(
            " AND ".join(
                f"{quoted(key)} {operator} {hot_column}"
                for key, hot_column in column_pairs
            )
        )

    def _with_ways(self, df: DataFrame, null_safe: bool) -> DataFrame:
        return df.join(broadcast(self.table), self._matches(null_safe), "left").drop(
            *_hot_key_column_names(self.keys)
        )


def apply_per_key(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations and windows that each group by ``keys`` and possibly more columns.

    Non-hot rows are shuffled once by ``keys``, and the whole chain reuses that partitioning. Hot rows are shuffled at
    each step by its finer grouping, so ``transform`` must reduce a key's rows before applying a window over that key.
    """
    if is_broadcastable(df):
        return transform(df)
    non_hot_df, hot_df = HotKeys.of(df, keys).split(df)
    result = transform(repartition_by_size(non_hot_df, *keys))
    return result if hot_df is None else result.unionByName(transform(hot_df))


def _hot_key_column_names(keys: Sequence[str]) -> list[str]:
    return [f"_hot_{index}" for index in range(len(keys))]
