"""Tables maintained incrementally from the ledger stream using Spark's built-in stateful operators.

Map-side partial aggregation runs before the state update, so even the largest account does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    timestamp_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.calendar import hour_number, period_of_day
from riskloom.functions.measures import row_count, total, sum_where
from riskloom.functions.predicates import equals, not_empty, not_null
from riskloom.operators.joins import lookup
from riskloom.plans.features.ledger import compute_ledger_features
from riskloom.plans.masters import get_alerted_accounts
from riskloom.plans.postings import is_outgoing
from riskloom.schemas import PAIR_KEYS, VIRTUAL_COUNTERPARTY
from riskloom.sources.workspace import materialize_unless_small
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import Target

HOURLY_KEYS = ["hour_number", "channel_code"]
VELOCITY_KEYS = ["acct_nbr", "window_start"]
# Longer spans duplicate fewer payments across overlapping spans, but make each state row wider.
_WINDOWS_PER_SPAN = 8


def deduplicate_stream(ledger: Feed, df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate transactions across micro-batches, keeping the first row of each. The state holds only the keys."""
    if ledger.max_delay is None:
        return df.dropDuplicates(["txn_id", *extra_keys])
    watermarked_df = ledger.watermarked(
        df.withColumn("_loaded", expr("timestamp_seconds(load_dt * 86400L)")), "_loaded"
    )
    return watermarked_df.dropDuplicates(["txn_id", *extra_keys, "_loaded"]).drop(
        "_loaded"
    )


def land_ledger(ledger: Feed, target: Target) -> StreamingQuery:
    """Append deduplicated transactions to a table partitioned by ``period`` (yyyymm, or 0 if the date is missing)."""
    period = coalesce(period_of_day("tx_date"), lit(0))
    return target.append(
        deduplicate_stream(ledger, ledger.thinned("txn_id")).withColumn(
            "period", period
        ),
        partition_by=["period"],
    )


def keep_features(ledger: Feed, target: Target) -> StreamingQuery:
    """Maintain the 13 features of each pair, skipping nulls. Each micro-batch upserts the pairs it changed."""
    return target.upsert(
        compute_ledger_features(ledger.stream().filter(not_null(*PAIR_KEYS))), PAIR_KEYS
    )


def monitor_channels(ledger: Feed, target: Target) -> StreamingQuery:
    """Maintain hourly volume per channel, with shared-device and virtual counts. Late rows update their hour."""
    hourly_df = (
        _with_event_time(ledger, ledger.stream().fillna(0, ["channel_code"]))
        .groupBy("booked_at", "channel_code")
        .agg(
            row_count().alias("txns"),
            total("tx_amt").alias("txn_amt_sum"),
            expr("count_if(same_number_ip = 1 OR same_number_uuid = 1) AS shared_txns"),
            count_if(equals("own_trans_id", VIRTUAL_COUNTERPARTY)).alias(
                "virtual_txns"
            ),
        )
    )
    return target.upsert(
        hourly_df.selectExpr(
            "unix_seconds(booked_at) DIV 3600 AS hour_number", "* EXCEPT (booked_at)"
        ),
        HOURLY_KEYS,
    )


def flag_velocity(
    ledger: Feed,
    target: Target,
    payments: int = 5,
    hours: int = 24,
    every_hours: int = 6,
) -> StreamingQuery:
    """Flag each sliding window of ``hours`` in which an account made at least ``payments`` outgoing payments.

    Grouping by window would shuffle and store a payment once per window that contains it. Instead, payments are grouped
    by a span of consecutive windows, with a count and a sum per window, and the windows are then exploded into rows.
    """
    stride = _WINDOWS_PER_SPAN * every_hours
    offsets = range(0, stride, every_hours)

    def aggregate_window(offset: int) -> Column:
        in_window = col("hour_in_span").between(offset, offset + hours - 1)
        return struct(
            expr(f"unix_seconds(span.start) DIV 3600 + {offset}").alias("window_start"),
            count_if(in_window).alias("out_txns"),
            sum_where(in_window, "tx_amt").alias("out_amt"),
        )

    outgoing_df = _with_event_time(
        ledger, ledger.thinned("txn_id").filter(is_outgoing() & not_empty("acct_nbr"))
    )
    spans_df = (
        outgoing_df.select("txn_id", "booked_at", "acct_nbr", "tx_amt")
        .dropDuplicates(["txn_id", "booked_at"])
        .withColumn(
            "span",
            window("booked_at", f"{offsets[-1] + hours} hours", f"{stride} hours"),
        )
        .withColumn(
            "hour_in_span",
            expr("(unix_seconds(booked_at) - unix_seconds(span.start)) DIV 3600"),
        )
        .groupBy("acct_nbr", "span")
        .agg(array(*map(aggregate_window, offsets)).alias("windows"))
    )
    # Spans also include empty windows, which must never be flagged.
    flagged_df = spans_df.select("acct_nbr", inline("windows")).filter(
        col("out_txns") >= max(payments, 1)
    )
    return target.upsert(flagged_df, VELOCITY_KEYS)


def raise_watchlist_hits(
    ledger: Feed, alerts: DataFrame, target: Target
) -> StreamingQuery:
    """Append a hit for each side of a transaction whose account was reported on or before the posting date.

    Hot keys are detected per micro-batch, so skew handling also covers merchants that appear after the query starts.
    """
    watchlist_df = materialize_unless_small(
        get_alerted_accounts(alerts).withColumnRenamed("acct_nbr", "watched_acct")
    )

    def find_hits(batch_df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, 'holder', acct_nbr, 'counterparty', own_trans_acct) AS (side, watched_acct)"
        sides_df = batch_df.selectExpr(
            "txn_id", "tx_date", "tx_amt", unpivot_expr
        ).filter(not_empty("watched_acct"))
        return (
            lookup(sides_df, watchlist_df, ["watched_acct"], "inner")
            .filter("tx_date >= first_alert_dt")
            .selectExpr(
                "txn_id",
                "side",
                "watched_acct",
                "tx_date - first_alert_dt AS days_since_alert",
                "tx_amt",
            )
        )

    postings_df = ledger.thinned("txn_id").select(
        "txn_id", "tx_date", "load_dt", "tx_amt", "acct_nbr", "own_trans_acct"
    )
    return target.append_batches(deduplicate_stream(ledger, postings_df), find_hits)


def _with_event_time(ledger: Feed, df: DataFrame) -> DataFrame:
    """Add the hour-truncated event time ``booked_at`` and any watermark, dropping rows without a valid day and hour."""
    timestamped_df = df.withColumn(
        "booked_at", timestamp_seconds(hour_number() * 3600)
    ).filter(not_null("booked_at"))
    return ledger.watermarked(timestamped_df, "booked_at")
