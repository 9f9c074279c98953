"""Estimate active accounts per channel from stored HyperLogLog sketches, one per channel and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, hll_union_agg

from riskloom.functions.predicates import not_empty, not_null
from riskloom.plans.sketches.summaries import SKETCH_BITS
from riskloom.sources.upsert import UpsertTable
from riskloom.sources.workspace import materialize

WINDOW_DAYS = (1, 7, 30)
_KEYS = ["channel_code", "tx_date"]


def store_daily_sketches(ledger: DataFrame, table: str) -> None:
    """Merge the accounts in ``ledger`` into the stored sketches. Idempotent; late-arriving rows update their own day."""
    transactions = ledger.filter(not_empty("acct_nbr") & not_null("tx_date")).fillna(
        0, ["channel_code"]
    )
    sketches = transactions.groupBy(*_KEYS).agg(
        hll_sketch_agg("acct_nbr", SKETCH_BITS).alias("sketch")
    )
    target = UpsertTable(ledger.sparkSession, table, _KEYS)
    if target.exists:
        sketches = materialize(sketches)
        combined = sketches.unionByName(target.read(keys_in=sketches))
        sketches = combined.groupBy(*_KEYS).agg(hll_union_agg("sketch").alias("sketch"))
    target.upsert(sketches)


def estimate_active_accounts(spark: SparkSession, table: str) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day active accounts for each stored channel and day. Reads only the sketches."""
    exploded_sketches = (
        UpsertTable(spark, table, _KEYS)
        .read()
        .withColumn("age", expr(f"explode(sequence(0, {max(WINDOW_DAYS) - 1}))"))
        .withColumn("tx_date", expr("tx_date + age"))
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS active_{days}d"
        )
        for days in WINDOW_DAYS
    ]
    return (
        exploded_sketches.groupBy(*_KEYS)
        .agg(*estimates)
        .filter(f"active_{min(WINDOW_DAYS)}d > 0")
    )
