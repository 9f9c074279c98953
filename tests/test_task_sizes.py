"""Check that task count, not task size, grows with the ledger, regardless of the shuffle partition setting."""

from unittest import mock

import pytest

from riskloom.cli import discover_queries
from riskloom.operators import sizing
from riskloom.sources.bank import Bank
from tests.support import assert_rows_equal

NUM_PARTITIONS = 40
JOBS = [
    "trailing_window_features",
    "request_history_features",
    "scorecard_rule_mining",
    "transaction_history_features",
    "funds_holding_time",
    "balance_breaks",
    "pass_through_days",
    "dormant_reactivations",
    "one_sided_transfers",
    "source_column_profile",
]


def simulate_large_ledger(spark, data_dir, monkeypatch):
    ledger_bytes = sizing.largest_input_bytes(Bank(spark, data_dir).ledger)
    monkeypatch.setattr(
        sizing, "BYTES_PER_PARTITION", ledger_bytes // NUM_PARTITIONS, raising=False
    )


def get_max_stage_tasks(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


@pytest.mark.parametrize("name", JOBS)
def test_task_count_scales_with_ledger_size_without_changing_results(
    spark, awkward_dir, monkeypatch, request, name
):
    query = discover_queries()[name]
    expected = query(spark, awkward_dir).collect()
    request.getfixturevalue("as_if_large")
    simulate_large_ledger(spark, awkward_dir, monkeypatch)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    try:
        assert_rows_equal(query(spark, awkward_dir), expected)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_stage_tasks(spark, name) >= NUM_PARTITIONS


def test_transaction_model_trains_on_small_partitions(spark, awkward_dir, monkeypatch):
    simulate_large_ledger(spark, awkward_dir, monkeypatch)
    mock_train = mock.Mock(side_effect=InterruptedError)
    monkeypatch.setattr(
        "riskloom.plans.models.records.train_transaction_model", mock_train
    )
    with pytest.raises(InterruptedError):
        discover_queries()["transaction_risk_model"](spark, awkward_dir)
    assert mock_train.call_args.args[0].rdd.getNumPartitions() >= NUM_PARTITIONS / 2
