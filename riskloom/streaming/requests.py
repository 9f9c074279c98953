"""Streaming jobs over the scoring service's request and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.calendar import epoch_micros
from riskloom.operators.joins import lookup
from riskloom.operators.rows import union_by_name
from riskloom.plans.scoring.scorecard import (
    STANDARD_SCORECARD,
    PREDICTION_COLUMNS,
    Scorer,
)
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.upsert import DELETED, UpsertTable
from riskloom.sources.workspace import materialize_unless_small
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import Target

MATCH_KEYS = ["request_id", "response_id"]


def score_requests(
    requests: Feed,
    accounts: DataFrame,
    target: Target,
    scorer: Scorer = STANDARD_SCORECARD,
) -> StreamingQuery:
    """Append a prediction for each incoming request, and flag whether its pair exists in the account master."""
    known_pairs_df = materialize_unless_small(
        accounts.selectExpr(*PAIR_KEYS, "true AS known").distinct()
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        joined_df = lookup(
            scorer(batch_df).select("request_id", *PAIR_KEYS, *PREDICTION_COLUMNS),
            known_pairs_df,
            PAIR_KEYS,
            like=batch_df,
        )
        return joined_df.selectExpr(
            "request_id", "known IS NOT NULL AS known_account", *PREDICTION_COLUMNS
        )

    return target.append_batches(requests.stream(), score_batch)


def match_responses(
    requests: Feed, responses: Feed, target: Target, timeout_seconds: int = 60
) -> StreamingQuery:
    """Join each request to the responses received within ``timeout_seconds``, or mark it timed out if there are none.

    A request is marked as timed out until a match arrives and retracts that row. Unlike a stream-stream outer join,
    this does not wait for the watermark, so the newest requests are reported too and late responses still match.
    """
    timeout_us = timeout_seconds * 1_000_000
    requests_df = requests.stream().select(
        "request_id", timestamp_micros(epoch_micros("submitted_at")).alias("sent")
    )
    responses_df = responses.thinned("response_id").select(
        col("request_id").alias("answers"),
        "response_id",
        "status",
        timestamp_micros(epoch_micros("received_at")).alias("ended"),
    )
    # Adding a time bucket to the join key spreads the responses to an endlessly retried request across many tasks.
    buckets_expr = f"sequence(unix_micros(sent) DIV {timeout_us}, (unix_micros(sent) + {timeout_us}) DIV {timeout_us})"
    bucketed_requests_df = requests.watermarked(requests_df, "sent").selectExpr(
        "*", f"explode({buckets_expr}) AS open_slot"
    )
    bucketed_responses_df = responses.watermarked(responses_df, "ended").selectExpr(
        "*", f"unix_micros(ended) DIV {timeout_us} AS slot"
    )
    join_condition = expr(
        "answers = request_id AND slot = open_slot "
        f"AND ended >= sent AND ended <= sent + INTERVAL {timeout_seconds} SECONDS"
    )
    matches_df = bucketed_requests_df.join(
        bucketed_responses_df, join_condition
    ).selectExpr(
        *MATCH_KEYS,
        "status",
        "(unix_micros(ended) - unix_micros(sent)) / 1000 AS wait_ms",
    )
    return target.upsert(
        union_by_name([matches_df, requests_df.select("request_id")]),
        MATCH_KEYS,
        _build_match_changes,
        "append",
    )


def _build_match_changes(events: DataFrame, _: UpsertTable) -> DataFrame:
    """Convert new requests and matches to upserts. Each match is deduplicated and deletes its request's timeout row."""
    event_row = "request_id, response_id, status, wait_ms, false"
    timeout_row = "request_id, NULL, NULL, NULL, response_id IS NOT NULL"
    return (
        events.selectExpr(f"stack(2, {event_row}, {timeout_row})")
        .toDF(*events.columns, DELETED)
        .groupBy(*events.columns)
        .agg(isnull("response_id").alias("timed_out"), F.max(DELETED).alias(DELETED))
    )
