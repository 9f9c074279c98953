"""Labelled monthly features, stored in a table partitioned by period."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.calendar import period_of_day
from riskloom.functions.predicates import not_null
from riskloom.operators.nulls import fill_nulls
from riskloom.plans.features.ledger import (
    FEATURE_INPUTS,
    FEATURE_TYPES,
    compute_ledger_features,
)
from riskloom.plans.masters import with_label
from riskloom.schemas import PAIR_KEYS, to_ddl
from riskloom.sources import files
from riskloom.sources.parquet import write_table
from riskloom.sources.workspace import new_temp_path

_KEYS = ["period", *PAIR_KEYS]
_COLUMN_TYPES = {
    "period": "int",
    **dict.fromkeys(PAIR_KEYS, "string"),
    **FEATURE_TYPES,
    "y": "int",
}


def monthly_features(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute ``filled`` features per pair and month with transactions; ``y`` flags an alert in that month."""
    transactions = ledger.filter(not_null("tx_date")).select(
        period_of_day("tx_date").alias("period"), *PAIR_KEYS, *FEATURE_INPUTS
    )
    monthly_alerts = fill_nulls(
        alerts.withColumn("period", period_of_day("data_dt")), only=PAIR_KEYS
    )
    return with_label(
        compute_ledger_features(fill_nulls(transactions), _KEYS), monthly_alerts, _KEYS
    )


def backfill(
    ledger: DataFrame,
    alerts: DataFrame,
    table_path: str,
    periods: Sequence[int] | None = None,
    rebuild: bool = False,
    periods_per_commit: int = 3,
) -> DataFrame:
    """Backfill ``periods`` (yyyymm; all by default) into ``table_path`` and return the full table.

    All pending periods are aggregated together to keep the number of scans constant, then committed in batches. A
    period is complete once its partition contains a marker file. Completed periods are skipped, so a restart builds
    only the remaining ones; set ``rebuild`` to overwrite them. All other partitions are left unchanged.
    """
    spark = ledger.sparkSession
    if periods is None:
        period_rows = (
            ledger.select(period_of_day("tx_date")).dropna().distinct().collect()
        )
        periods = [
            *(row[0] for row in period_rows),
            *_list_stored_periods(spark, table_path),
        ]
    pending = [
        period
        for period in sorted(set(periods))
        if rebuild or not files.exists(spark, _marker_path(table_path, period))
    ]
    if pending:
        features = monthly_features(ledger.filter(_period_filter(pending)), alerts)
        if len(pending) > periods_per_commit:
            features = write_table(
                features,
                new_temp_path(spark, "periods"),
                partition_by=["period"],
                mode="error",
            )
        for start in range(0, len(pending), periods_per_commit):
            batch = pending[start : start + periods_per_commit]
            _overwrite_periods(
                table_path, batch, features.filter(col("period").isin(batch))
            )
    if not files.exists(spark, table_path):
        return spark.createDataFrame([], to_ddl(_COLUMN_TYPES))
    return (
        spark.read.schema(to_ddl(_COLUMN_TYPES))
        .parquet(files.escape_glob(table_path))
        .select(*_COLUMN_TYPES)
    )


def _overwrite_periods(
    table_path: str, periods: Sequence[int], features: DataFrame
) -> None:
    spark = features.sparkSession
    features.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("period").parquet(table_path)
    for period in sorted({*periods} & {*_list_stored_periods(spark, table_path)}):
        if files.exists(spark, _marker_path(table_path, period)):
            # Dynamic overwrite left the old marker in place, so the period has no transactions now. Clear its stale rows.
            write_table(
                features.drop("period").filter("false"), f"{table_path}/period={period}"
            )
        files.create_json(spark, _marker_path(table_path, period), {"period": period})


def _period_filter(periods: Sequence[int]) -> Column:
    """Build a filter for ``periods`` in any year, with a ``tx_date`` range since the derived month can't be pushed down."""

    def first_epoch_day(period: int) -> int:
        month = np.datetime64((period // 100 - 1970) * 12 + period % 100 - 1, "M")
        return int(month.astype("datetime64[D]").astype(np.int64))

    in_range = col("tx_date").between(
        first_epoch_day(min(periods)), first_epoch_day(max(periods) + 1) - 1
    )
    return in_range & period_of_day("tx_date").isin(*periods)


def _list_stored_periods(spark: SparkSession, table_path: str) -> list[int]:
    return [
        int(name.removeprefix("period="))
        for name in files.list_folder(spark, table_path)
        if name.startswith("period=")
    ]


def _marker_path(table_path: str, period: int) -> str:
    return f"{table_path}/period={period}/_FINISHED.json"
