"""Daily risk alarms: one per account and day whose total scorecard points reach a threshold."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.predicates import not_empty, not_null
from riskloom.operators.rows import union_by_name, top_rows
from riskloom.plans.scoring.scorecard import STANDARD_SCORECARD, Scorecard
from riskloom.sources.upsert import UpsertTable
from riskloom.streaming.feeds import Feed
from riskloom.streaming.ledger import deduplicate_stream
from riskloom.streaming.sinks import Target

_ACCOUNT_DAY_KEYS = ["acct_nbr", "tx_date"]


def raise_alarms(
    ledger: Feed,
    target: Target,
    scorecard: Scorecard = STANDARD_SCORECARD,
    limit: int = 100,
) -> StreamingQuery:
    """Maintain each account's daily points and the first transaction, in ``txn_id`` order, to reach ``limit``.

    Late data can change that trigger. It is always among the day's first N scoring transactions, where N is the number
    needed to reach the limit with the lowest-scoring rule, so only those and the daily total are stored.
    """
    min_points = min(rule.points for rule in scorecard.rules)
    if min_points <= 0:
        raise ValueError("an alarm needs a scorecard whose rules all add points")
    max_candidates = math.ceil(limit / min_points)

    def merge_batch(batch_df: DataFrame, daily_table: UpsertTable) -> DataFrame:
        earliest_df = top_rows(
            batch_df, _ACCOUNT_DAY_KEYS, ["txn_id"], max_candidates, "place"
        )
        dfs = [
            batch_df.selectExpr(*_ACCOUNT_DAY_KEYS, "points AS day_points"),
            earliest_df.selectExpr(
                *_ACCOUNT_DAY_KEYS, "array(struct(txn_id, points)) AS earliest"
            ),
        ]
        if daily_table.exists:
            dates = [
                row.tx_date for row in batch_df.select("tx_date").distinct().collect()
            ]
            dfs.append(daily_table.read(col("tx_date").isin(dates), keys_in=batch_df))
        merged_df = (
            union_by_name(dfs)
            .groupBy(*_ACCOUNT_DAY_KEYS)
            .agg(
                F.sum("day_points").alias("day_points"),
                expr(
                    f"slice(sort_array(flatten(collect_list(earliest))), 1, {max_candidates}) AS earliest"
                ),
            )
        )
        return merged_df.withColumn(
            "trigger",
            when(col("day_points") >= limit, _first_txn_reaching_limit(limit)),
        )

    postings_df = ledger.thinned("txn_id").filter(
        not_empty("acct_nbr") & not_null("tx_date")
    )
    points = scorecard.points().cast("bigint").alias("points")
    scored_df = postings_df.select(
        "txn_id", *_ACCOUNT_DAY_KEYS, "load_dt", points
    ).filter("points > 0")
    return target.upsert(
        deduplicate_stream(ledger, scored_df).drop("load_dt"),
        _ACCOUNT_DAY_KEYS,
        merge_batch,
        "append",
    )


def current_alarms(spark: SparkSession, table: str) -> DataFrame:
    """Return the account-days that have reached the limit so far."""
    alarms_df = UpsertTable(spark, table, _ACCOUNT_DAY_KEYS).read(
        isnotnull("trigger.txn_id")
    )
    return alarms_df.selectExpr(
        *_ACCOUNT_DAY_KEYS,
        "trigger.txn_id AS trigger_txn_id",
        "trigger.points AS trigger_points",
        "day_points",
    )


def _first_txn_reaching_limit(limit: int) -> Column:
    """Return the first transaction in ``earliest`` at which the running total reaches ``limit``, with that total."""

    def accumulate(acc: Column, txn: Column) -> Column:
        next_acc = struct(
            txn["txn_id"].alias("txn_id"),
            (acc["points"] + txn["points"]).alias("points"),
        )
        return when(acc["points"] >= limit, acc).otherwise(next_acc)

    return aggregate("earliest", expr("struct(0L AS txn_id, 0L AS points)"), accumulate)
