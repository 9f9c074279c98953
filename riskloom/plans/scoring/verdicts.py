"""Maintain the latest prediction per account-customer pair and build the daily review queue."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from riskloom.functions.calendar import day_of
from riskloom.functions.predicates import not_null
from riskloom.operators.joins import lookup
from riskloom.operators.rows import top_rows
from riskloom.plans.masters import get_first_alerts
from riskloom.plans.scoring.responses import CALL_ORDER, get_valid_scores
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.files import escape_glob, get_size_bytes
from riskloom.sources.parquet import write_table
from riskloom.sources.upsert import UpsertTable, count_retained_layers

MERGE_CALLS_FROM = 16
_IDS = ("response_id", "request_id")


def merge_responses(requests: DataFrame, responses: DataFrame, table: str) -> None:
    """Upsert a batch of ``responses`` into the current predictions table. Batches may overlap or arrive out of order.

    Processed calls are stored alongside the table and referenced in its commit. Later batches are deduplicated against
    them, so no call is counted twice, and a merge that fails before committing marks no calls as processed.
    """
    spark = requests.sparkSession
    target = UpsertTable(spark, table, PAIR_KEYS)
    processed_folders = target.notes.get("counted_calls", [])
    id_ranges = responses.selectExpr(
        *[f"array(min({name}), max({name})) AS {name}" for name in _IDS]
    ).first()
    # IDs increase over time, so filtering on the batch's ID range lets the scans below skip most of the history.
    in_response_range, in_request_range = (
        col(name).between(*id_ranges[name]) for name in _IDS
    )
    calls = get_valid_scores(responses).distinct()
    if processed_folders:
        calls = calls.join(
            _read_processed_ids(target, processed_folders).filter(in_response_range),
            "response_id",
            "left_anti",
        )
    request_pairs = requests.filter(in_request_range & not_null(*PAIR_KEYS)).select(
        "request_id", *PAIR_KEYS
    )
    batch_folder = _new_id_folder()
    calls = write_table(
        lookup(calls, request_pairs, ["request_id"], "inner", like=responses),
        f"{table}/{batch_folder}",
        mode="error",
    )

    latest = struct(*CALL_ORDER, "risk_label", "risk_score").alias("latest")
    updates = calls.select(
        *PAIR_KEYS,
        latest,
        col("risk_score").alias("max_score"),
        lit(1).alias("scored_calls"),
    )
    if target.exists:
        updates = updates.unionByName(target.read(keys_in=calls))
    merged = updates.groupBy(*PAIR_KEYS).agg(
        F.max("latest").alias("latest"),
        F.max("max_score").alias("max_score"),
        F.sum("scored_calls").alias("scored_calls"),
    )
    target.upsert(
        merged,
        counted_calls=_compact_id_folders(target, [*processed_folders, batch_folder]),
    )


def _read_processed_ids(target: UpsertTable, folders: list[str]) -> DataFrame:
    paths = [escape_glob(f"{target.path}/{folder}") for folder in folders]
    return target.spark.read.schema("response_id bigint").parquet(*paths)


def _compact_id_folders(target: UpsertTable, folders: list[str]) -> list[str]:
    """Compact the newest processed-ID ``folders`` using the table's layer compaction policy; return the updated list."""
    sizes = [
        get_size_bytes(target.spark, f"{target.path}/{folder}") for folder in folders
    ]
    num_retained = count_retained_layers(sizes, MERGE_CALLS_FROM)
    if num_retained == len(folders):
        return folders
    compacted_folder = _new_id_folder()
    _read_processed_ids(target, folders[num_retained:]).orderBy(
        "response_id"
    ).write.parquet(f"{target.path}/{compacted_folder}")
    return [*folders[:num_retained], compacted_folder]


def _new_id_folder() -> str:
    return f"calls/{uuid.uuid4().hex[:12]}"


def read_current_predictions(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest prediction, maximum score and prediction count for each scored account-customer pair."""
    stored = UpsertTable(spark, table, PAIR_KEYS).read()
    return stored.select(
        *PAIR_KEYS,
        "latest.response_id",
        "latest.risk_label",
        "latest.risk_score",
        "max_score",
        "scored_calls",
    )


def get_max_request_scores(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each scored request with non-null pair keys, along with its maximum score as ``top_score``."""
    scores = (
        get_valid_scores(responses)
        .groupBy("request_id")
        .agg(F.max("risk_score").alias("top_score"))
    )
    return (
        requests.filter(not_null(*PAIR_KEYS))
        .select("request_id", "submitted_at", *PAIR_KEYS)
        .join(scores, "request_id")
    )


def build_daily_review_queue(
    requests: DataFrame, responses: DataFrame, alerts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` highest-scoring account-customer pairs with no alert on or before that day."""
    daily_scores = (
        get_max_request_scores(requests, responses)
        .groupBy(*PAIR_KEYS, day_of("submitted_at").alias("queue_day"))
        .agg(F.max("top_score").alias("top_score"), count("*").alias("requests"))
    )
    unalerted = daily_scores.join(get_first_alerts(alerts), PAIR_KEYS, "left").filter(
        "first_alert_dt IS NULL OR queue_day < first_alert_dt"
    )
    queue = top_rows(
        unalerted, ["queue_day"], [desc("top_score"), *PAIR_KEYS], top_n, "queue_rank"
    )
    return queue.select("queue_day", "queue_rank", *PAIR_KEYS, "top_score", "requests")
