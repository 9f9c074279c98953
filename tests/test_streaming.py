"""Test streaming jobs with out-of-order input and failures before and after a commit."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.schemas import ALERTS, LEDGER, REQUESTS, RESPONSES
from riskloom.session import settings
from riskloom.sources.bank import TABLES, Bank
from riskloom.sources.upsert import UpsertTable
from riskloom.streaming import alarms, ledger, requests, sessions, sql
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import BATCH, Target
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    stop_at,
)


class FileFeed:
    """File-based stream source that tests write Parquet files to."""

    def __init__(self, spark, folder, schema, max_delay=None):
        folder.mkdir()
        self.folder = folder
        self.feed = Feed(spark, str(folder), schema, max_delay=max_delay)

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.feed.fields, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def target(tmp_path):
    return Target(str(tmp_path / "table"), str(tmp_path / "checkpoint"))


def upserted(spark, table):
    return UpsertTable(spark, table).read()


def appended(spark, table):
    return spark.read.parquet(table).drop(BATCH)


def make_posting(txn_id, hour, day=100, **overrides):
    return {
        "txn_id": txn_id,
        "acct_nbr": "A",
        "tx_date": day,
        "tx_time": str(hour),
        "drcr": 1,
        "tx_amt": 1.0,
        "load_dt": day,
        **overrides,
    }


@pytest.mark.parametrize(
    ("job", "static_table", "read", "expected"),
    [
        pytest.param(
            ledger.land_ledger, None, appended, sql.STREAM_LEDGER_INGEST, id="landing"
        ),
        pytest.param(
            ledger.keep_features,
            None,
            upserted,
            sql.STREAM_ACCOUNT_FEATURES,
            id="features",
        ),
        pytest.param(
            ledger.monitor_channels,
            None,
            upserted,
            sql.STREAM_CHANNEL_HOURLY,
            id="channels",
        ),
        pytest.param(
            ledger.flag_velocity,
            None,
            upserted,
            sql.STREAM_VELOCITY_WINDOWS,
            id="velocity",
        ),
        pytest.param(
            sessions.keep_sessions,
            None,
            upserted,
            sql.STREAM_ACTIVITY_SESSIONS,
            id="sessions",
        ),
        pytest.param(
            alarms.raise_alarms,
            None,
            alarms.current_alarms,
            sql.STREAM_DAILY_RISK_ALARM,
            id="alarms",
        ),
        pytest.param(
            ledger.raise_watchlist_hits,
            "account_alerts",
            appended,
            sql.STREAM_WATCHLIST_HITS,
            id="watchlist",
        ),
        pytest.param(
            requests.score_requests,
            "accounts",
            appended,
            sql.STREAM_REQUEST_SCORING,
            id="scoring",
        ),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward_dir, tmp_path, target, job, static_table, read, expected
):
    source_table = (
        "score_requests" if job is requests.score_requests else "savings_txns"
    )
    rows = generate_edge_case_tables()[source_table]
    source = FileFeed(spark, tmp_path / "feed", TABLES[source_table])
    static_dfs = [Bank(spark, awkward_dir).read(static_table)] if static_table else []
    source.deliver(rows[::2])
    job(source.feed, *static_dfs, target).awaitTermination()
    # Simulate a crash after the table is written but before Spark commits the batch to the checkpoint.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    source.deliver(rows[1::2])
    job(source.feed, *static_dfs, target).awaitTermination()
    assert_matches_sql(read(spark, target.table), expected, awkward_dir)


def test_initially_empty_stream_distributes_later_hot_key_across_tasks(
    spark, tmp_path, as_if_large
):
    source = FileFeed(spark, tmp_path / "feed", LEDGER)
    alerts = make_df(spark, ALERTS, [("A", "C", 1)])
    target = Target(
        str(tmp_path / "table"),
        str(tmp_path / "checkpoint"),
        every="1 second",
        partitions=6,
    )
    query = ledger.raise_watchlist_hits(source.feed, alerts, target)
    try:
        pq.write_table(
            make_arrow_table(
                LEDGER, [make_posting(txn_id, 1) for txn_id in range(6000)]
            ),
            source.folder / ".draft",
        )
        (source.folder / ".draft").rename(source.folder / "0.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    rows_per_task = [
        pq.read_metadata(part).num_rows
        for part in (tmp_path / "table").glob("*/part-*")
    ]
    assert sum(rows_per_task) == 6000 and max(rows_per_task) < 3000


def test_late_row_merges_two_sessions_even_after_failed_write(spark, tmp_path, target):
    def read_sessions():
        return upserted(spark, target.table).select("first_hour", "last_hour", "txns")

    source = FileFeed(spark, tmp_path / "feed", LEDGER)
    source.deliver(
        [make_posting(1, 22), make_posting(2, 2, day=101), make_posting(3, 5, day=101)]
    )
    sessions.keep_sessions(source.feed, target).awaitTermination()
    source.deliver([make_posting(4, 0, day=101)])
    with stop_at("riskloom.sources.files.create_json", StreamingQueryException):
        sessions.keep_sessions(source.feed, target).awaitTermination()
    assert_rows_equal(
        read_sessions(), [(2422, 2422, 1), (2426, 2426, 1), (2429, 2429, 1)]
    )
    sessions.keep_sessions(source.feed, target).awaitTermination()
    assert_rows_equal(read_sessions(), [(2422, 2426, 3), (2429, 2429, 1)])

    with pytest.raises(FileNotFoundError, match="without its checkpoint"):
        sessions.keep_sessions(
            source.feed, Target(target.table, str(tmp_path / "another"))
        )


def test_velocity_state_is_not_duplicated_per_sliding_window(spark, tmp_path, target):
    source = FileFeed(spark, tmp_path / "feed", LEDGER)
    rows = [
        make_posting(hour, hour % 24, day=hour // 24, acct_nbr=f"A{hour}")
        for hour in range(96)
    ]
    source.deliver(rows)
    query = ledger.flag_velocity(source.feed, target, payments=1)
    query.awaitTermination()
    assert upserted(spark, target.table).count() == 4 * len(rows)
    assert max(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ) < 1.5 * len(rows)


@pytest.mark.parametrize(
    ("payments", "hours", "every_hours"), [(5, 24, 6), (0, 7, 5), (2, 30, 1)]
)
def test_velocity_windows_handle_duplicate_late_and_invalid_rows(
    spark, tmp_path, target, payments, hours, every_hours
):
    # Synthetic data: hours before and after the Unix epoch with a long gap, plus rows that must be filtered out.
    amount_by_hour = {
        hour: None if hour < -40 else float(hour)
        for hour in [*range(-70, 50, 3), 47, 48, 200]
    }
    rows = [
        make_posting(hour, hour % 24, day=hour // 24, tx_amt=amount)
        for hour, amount in amount_by_hour.items()
    ]
    invalid_fields = [
        {"acct_nbr": None},
        {"acct_nbr": ""},
        {"tx_date": None},
        {"tx_time": "24"},
        {"tx_time": None},
        {"drcr": 2},
    ]
    invalid_rows = [
        make_posting(1000 + i, 3, day=0, **overrides)
        for i, overrides in enumerate(invalid_fields)
    ]
    source = FileFeed(spark, tmp_path / "feed", LEDGER)
    for batch in (2 * rows[::2] + invalid_rows, rows):
        source.deliver(batch)
        ledger.flag_velocity(
            source.feed, target, payments, hours, every_hours
        ).awaitTermination()

    expected = []
    for start in range(-120, 201, every_hours):
        window_amounts = [
            amount or 0.0
            for hour, amount in amount_by_hour.items()
            if start <= hour < start + hours
        ]
        if window_amounts and len(window_amounts) >= payments:
            expected.append(("A", start, len(window_amounts), sum(window_amounts)))
    assert_rows_equal(upserted(spark, target.table), expected)


def test_alarm_is_raised_at_threshold_and_updated_by_late_row(spark, tmp_path, target):
    source = FileFeed(spark, tmp_path / "feed", LEDGER)
    virtual_txns = [
        make_posting(txn_id, 12, own_trans_id="ID99999") for txn_id in range(10, 20)
    ]
    for rows, expected in [
        (virtual_txns[:6], []),
        (virtual_txns[5:], [("A", 100, 16, 105, 150)]),
        ([make_posting(1, 3, same_number_ip=1)], [("A", 100, 12, 105, 210)]),
    ]:
        source.deliver(rows)
        alarms.raise_alarms(source.feed, target).awaitTermination()
        assert_rows_equal(alarms.current_alarms(spark, target.table), expected)


@pytest.mark.parametrize("max_delay", [None, "1 day"])
def test_timeout_is_retracted_when_response_arrives_in_later_batch(
    spark, tmp_path, target, max_delay
):
    def make_response(response_id, request_id, latency_seconds):
        return (
            response_id,
            request_id,
            submitted_at + timedelta(seconds=latency_seconds),
            500,
        )

    submitted_at = datetime(2024, 11, 3, 1, 59, 30)
    request_source = FileFeed(spark, tmp_path / "asked", REQUESTS, max_delay)
    response_source = FileFeed(spark, tmp_path / "answered", RESPONSES, max_delay)
    for new_request_ids, new_responses, expected in [
        ([1], [make_response(20, 2, 0)], [(1, None, None, None, True)]),
        (
            [2, 3],
            [
                make_response(10, 1, 60),
                make_response(20, 2, 0),
                make_response(30, 3, 60.001),
            ],
            [
                (1, 10, 500, 60000.0, False),
                (2, 20, 500, 0.0, False),
                (3, None, None, None, True),
            ],
        ),
    ]:
        request_source.deliver(
            [(request_id, submitted_at) for request_id in new_request_ids]
        )
        response_source.deliver(new_responses)
        requests.match_responses(
            request_source.feed, response_source.feed, target
        ).awaitTermination()
        assert_rows_equal(upserted(spark, target.table), expected)


@pytest.mark.parametrize(
    "job",
    [
        ledger.land_ledger,
        ledger.monitor_channels,
        ledger.flag_velocity,
        alarms.raise_alarms,
    ],
)
def test_watermark_evicts_old_state(spark, tmp_path, target, job):
    source = FileFeed(spark, tmp_path / "feed", LEDGER, max_delay="45 days")
    source.deliver([make_posting(1, 3, day=100), make_posting(2, 3, day=200)])
    query = job(source.feed, target)
    query.awaitTermination()
    removed_counts = [
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    ]
    assert removed_counts and all(removed_counts)


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, tmp_path, target, as_if_large
):
    source = FileFeed(spark, tmp_path / "feed", LEDGER)
    source.deliver([make_posting(txn_id % 2 * txn_id, 3) for txn_id in range(4000)])
    query = ledger.land_ledger(source.feed, target)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    assert_rows_equal(
        appended(spark, target.table).select("txn_id"),
        [(txn_id,) for txn_id in (0, *range(1, 4000, 2))],
    )
