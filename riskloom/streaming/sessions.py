"""Sessionization of account activity.

Spark's session windows are emitted only after the watermark closes them, and they drop late rows. Here the output
table serves as the state instead: a session is an interval with running totals, and intervals merge in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.calendar import hour_number
from riskloom.functions.measures import row_count, sum_where
from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.rows import union_by_name
from riskloom.plans.postings import is_incoming, is_outgoing
from riskloom.sources.upsert import DELETED, UpsertTable
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import Target

SESSION_KEYS = ["acct_nbr", "first_hour"]
_SUM_COLUMNS = ("txns", "out_amt", "in_amt")


def keep_sessions(ledger: Feed, target: Target, gap_hours: int = 2) -> StreamingQuery:
    """Maintain open and closed sessions, each a sequence of an account's postings at most ``gap_hours`` apart."""

    def merge_batch(batch_df: DataFrame, sessions_table: UpsertTable) -> DataFrame:
        intervals_df = _aggregate_hourly_activity(batch_df).withColumn(
            "stored", lit(False)
        )
        if sessions_table.exists:
            min_hour, max_hour = (
                hour or 0
                for hour in batch_df.agg(
                    F.min("first_hour"), F.max("first_hour")
                ).first()
            )
            within_gap = expr(
                f"last_hour >= {min_hour - gap_hours} AND first_hour <= {max_hour + gap_hours}"
            )
            stored_df = sessions_table.read(
                within_gap, keys_in=batch_df.select("acct_nbr")
            )
            intervals_df = union_by_name(
                [intervals_df, stored_df.withColumn("stored", lit(True))]
            )
        return _merge_sessions(intervals_df, gap_hours)

    postings_df = ledger.stream().select(
        "acct_nbr", hour_number().alias("first_hour"), "drcr", "tx_amt"
    )
    return target.upsert(
        postings_df.filter(not_empty("acct_nbr") & not_null("first_hour")),
        SESSION_KEYS,
        merge_batch,
        "append",
    )


def _aggregate_hourly_activity(postings_df: DataFrame) -> DataFrame:
    return postings_df.groupBy(*SESSION_KEYS).agg(
        col("first_hour").alias("last_hour"),
        row_count().alias("txns"),
        sum_where(is_outgoing(), "tx_amt").alias("out_amt"),
        sum_where(is_incoming(), "tx_amt").alias("in_amt"),
    )


def _merge_sessions(intervals_df: DataFrame, gap_hours: int) -> DataFrame:
    """Return the sessions that contain a new interval, plus a tombstone for each stored session they supersede.

    An account has at most two intervals per hour regardless of its posting volume, which limits window skew.
    """
    account_window = Window.partitionBy("acct_nbr").orderBy("first_hour", "stored")
    max_prev_end = F.max("last_hour").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        max_prev_end.isNull() | (col("first_hour") - max_prev_end > gap_hours),
        col("first_hour"),
    )
    merged_df = (
        intervals_df.withColumn("opening", session_start)
        .withColumn(
            "start",
            F.max("opening").over(
                account_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("acct_nbr", "start")
        .agg(
            F.max("last_hour").alias("last_hour"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            expr(
                "collect_set(first_hour) FILTER (WHERE stored OR first_hour = start) AS first_hours"
            ),
            bool_and("stored").alias("unchanged"),
        )
    )
    return (
        merged_df.filter("NOT unchanged")
        .withColumn("first_hour", explode("first_hours"))
        .selectExpr(
            *SESSION_KEYS,
            "last_hour",
            *_SUM_COLUMNS,
            f"first_hour <> start AS {DELETED}",
        )
    )
