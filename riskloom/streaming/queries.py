"""Queries that replay the bank's tables through the streaming jobs. Each returns its job's final output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.sizing import estimate_task_count
from riskloom.schemas import LEDGER, to_ddl
from riskloom.session import map_concurrently
from riskloom.sources.bank import Bank
from riskloom.sources.upsert import UpsertTable
from riskloom.sources.workspace import new_temp_path
from riskloom.streaming import alarms, ledger, requests, sessions
from riskloom.streaming.feeds import Feed, replay_table
from riskloom.streaming.sinks import BATCH, Target


def _create_ledger_source(spark: SparkSession, data_dir: str) -> Feed:
    return replay_table(Bank(spark, data_dir), "savings_txns")


def _run_until_caught_up(
    job: Callable[..., StreamingQuery], source: Feed, *other_inputs: Feed | DataFrame
) -> str:
    """Run ``job`` until it has consumed all of ``source``, and return its table's path in the shared workspace."""
    job_dir = new_temp_path(source.spark, job.__name__)
    target = Target(
        f"{job_dir}/table",
        f"{job_dir}/checkpoint",
        partitions=estimate_task_count(source.delivered()),
    )
    job(source, *other_inputs, target).awaitTermination()
    return target.table


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ledger, partitioned by month."""
    table_path = _run_until_caught_up(
        ledger.land_ledger, _create_ledger_source(spark, data_dir)
    )
    return spark.read.schema(to_ddl({**LEDGER, "period": "int"})).parquet(table_path)


def stream_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 features of each account, computed incrementally."""
    table_path = _run_until_caught_up(
        ledger.keep_features, _create_ledger_source(spark, data_dir)
    )
    return UpsertTable(spark, table_path).read()


def stream_channel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly volume per channel."""
    table_path = _run_until_caught_up(
        ledger.monitor_channels, _create_ledger_source(spark, data_dir)
    )
    return UpsertTable(spark, table_path).read()


def stream_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour windows in which an account made at least five payments."""
    table_path = _run_until_caught_up(
        ledger.flag_velocity, _create_ledger_source(spark, data_dir)
    )
    return UpsertTable(spark, table_path).read()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity sessions."""
    table_path = _run_until_caught_up(
        sessions.keep_sessions, _create_ledger_source(spark, data_dir)
    )
    return UpsertTable(spark, table_path).read()


def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that involve a previously reported account."""
    table_path = _run_until_caught_up(
        ledger.raise_watchlist_hits,
        _create_ledger_source(spark, data_dir),
        Bank(spark, data_dir).alerts,
    )
    return spark.read.parquet(table_path).drop(BATCH)


def stream_daily_risk_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account's points reached 100."""
    return alarms.current_alarms(
        spark,
        _run_until_caught_up(
            alarms.raise_alarms, _create_ledger_source(spark, data_dir)
        ),
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard scorecard's prediction for each request."""
    bank = Bank(spark, data_dir)
    table_path = _run_until_caught_up(
        requests.score_requests, replay_table(bank, "score_requests"), bank.accounts
    )
    return spark.read.parquet(table_path).drop(BATCH)


def stream_request_response_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request joined to the responses received within one minute, or marked as timed out."""
    bank = Bank(spark, data_dir)
    sources = map_concurrently(
        spark,
        lambda table: replay_table(bank, table),
        ["score_requests", "score_responses"],
    )
    return UpsertTable(
        spark, _run_until_caught_up(requests.match_responses, *sources)
    ).read()
