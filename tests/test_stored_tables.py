"""Test incrementally maintained tables with replayed, overlapping and out-of-order batches and mid-run failures."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import year

from riskloom.plans.features import labels, monthly, steps, store
from riskloom.plans.features import sql as feature_sql
from riskloom.plans.scoring import sql as scoring_sql
from riskloom.plans.scoring import verdicts
from riskloom.schemas import ALERTS, LEDGER, SchemaError
from riskloom.session import settings
from riskloom.sources import workspace
from riskloom.sources.bank import Bank
from riskloom.sources.upsert import DELETED, UpsertTable
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, make_df, stop_at

COMMIT_PATCH_TARGET = "riskloom.sources.files.create_json"


def test_upsert_updates_inserts_deletes_and_compacts(spark, tmp_path):
    def make_changes(*rows):
        return make_df(spark, f"k string, v int, {DELETED} boolean", rows)

    table = UpsertTable(spark, str(tmp_path), ["k"], compact_from=3)
    table.upsert(make_changes(("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_changes(("a", 2), ("b", 1, True), (None, 2), ("c", 2)))
    stale_snapshot = UpsertTable(spark, str(tmp_path), ["k"])
    assert table.unused_folders() == []

    table.upsert(make_changes(("b", 3), ("c", 2, True)))
    assert len(table.unused_folders()) == 3
    assert_rows_equal(
        UpsertTable(spark, str(tmp_path), ["k"]).read(), [("a", 2), ("b", 3), (None, 2)]
    )
    assert_rows_equal(stale_snapshot.read(), [("a", 2), ("c", 2), (None, 2)])
    with pytest.raises(FileExistsError):
        stale_snapshot.upsert(make_changes(("z", 9)))
    with pytest.raises(SchemaError, match="keyed by"):
        UpsertTable(spark, str(tmp_path), ["v"])


def test_small_upserts_on_large_base_bound_layer_count_and_lookups_prune_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.upsert.PARTITION_BYTES", 100_000)
    table = UpsertTable(spark, str(tmp_path), ["k"], compact_from=8)
    table.upsert(spark.range(50_000).selectExpr("id AS k", "xxhash64(id) AS v"))
    base_files = set(table.read().inputFiles())
    for step in range(50):
        table.upsert(
            spark.sql(f"SELECT {step}L AS k, 0L AS v, {step == 3} AS {DELETED}")
        )
        assert table.layer_count <= 8
    assert (
        base_files <= set(table.read().inputFiles()) and table.read().count() == 49_999
    )
    lookup_df = table.read(keys_in=make_df(spark, "k int", [(2,), (3,), (777,)]))
    assert len(base_files & set(lookup_df.inputFiles())) <= 3 < len(base_files)
    assert_rows_equal(lookup_df.selectExpr("k", "v = 0"), [(2, True), (777, False)])


def test_counted_call_directories_are_compacted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(verdicts, "MERGE_CALLS_FROM", 3)
    bank = Bank(spark, awkward_dir)
    table_path = str(tmp_path)
    for remainder in (0, 1, 2, 0):
        verdicts.merge_responses(
            bank.requests,
            bank.responses.filter(f"pmod(response_id, 3) = {remainder}"),
            table_path,
        )
    assert len(UpsertTable(spark, table_path).notes["counted_calls"]) < 3
    assert_matches_sql(
        verdicts.read_current_predictions(spark, table_path),
        scoring_sql.LATEST_SCORE_UPSERT,
        awkward_dir,
    )


def test_feature_store_handles_failed_commits_replays_and_overlaps(
    spark, awkward_dir, tmp_path
):
    ledger = Bank(spark, awkward_dir).ledger
    table_path = str(tmp_path)
    # The first range extends past the loaded data; the days not yet loaded must not be marked as merged.
    store.merge_deliveries(ledger.filter("load_dt <= 20025"), table_path, 0, 30000)
    rows_before_failure = store.read_stored_features(spark, table_path).collect()
    with stop_at(COMMIT_PATCH_TARGET):
        store.merge_deliveries(ledger, table_path, 20026, 30000)
    assert_rows_equal(
        store.read_stored_features(spark, table_path), rows_before_failure
    )

    store.merge_deliveries(ledger, table_path, 20023, 30000)
    store.merge_deliveries(ledger, table_path, 0, 30000)
    assert UpsertTable(spark, table_path).version == 2
    assert_matches_sql(
        store.read_stored_features(spark, table_path),
        feature_sql.FEATURE_STORE_UPSERT,
        awkward_dir,
    )


def test_features_handle_high_cardinality_codes(spark, tmp_path):
    # The first batch has a few transaction types; the second has hundreds.
    transactions = [
        {**row, "trn_code": row["txn_id"] % (3 if row["load_dt"] <= 20022 else 300)}
        for row in generate_edge_case_tables()["savings_txns"]
    ]
    data_dir = write_tables(tmp_path, {"savings_txns": transactions})
    table_path = str(tmp_path / "store")
    for first_day, last_day in [(0, 20022), (20023, 30000)]:
        store.merge_deliveries(
            Bank(spark, data_dir).ledger, table_path, first_day, last_day
        )
    assert_matches_sql(
        store.read_stored_features(spark, table_path),
        feature_sql.FEATURE_STORE_UPSERT,
        data_dir,
    )
    assert_matches_sql(
        steps.transaction_features(spark, data_dir),
        feature_sql.TRANSACTION_FEATURES,
        data_dir,
    )


def test_label_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    bank = Bank(spark, awkward_dir)
    table_path = str(tmp_path)
    null_key_rows = [(None, "C1", 5), ("A1", None, None)]
    alerts = bank.alerts.dropna(subset=["acct_nbr", "cust_id"]).union(
        make_df(spark, "a string, c string, d int", null_key_rows)
    )
    labels.create_labels(bank.accounts, table_path)
    with stop_at(COMMIT_PATCH_TARGET):
        labels.merge_alerts(alerts.dropna(), table_path)
    assert labels.read_labels(spark, table_path).filter("y = 1").isEmpty()

    for batch in (alerts.filter("data_dt > 20025 OR acct_nbr IS NULL"), alerts):
        labels.create_labels(bank.accounts, table_path)
        labels.merge_alerts(batch, table_path)
    assert_matches_sql(
        labels.read_labels(spark, table_path),
        feature_sql.ALERT_LABEL_UPSERT,
        awkward_dir,
    )
    assert_rows_equal(labels.read_quarantined_alerts(spark, table_path), null_key_rows)


def test_late_and_duplicate_responses_do_not_overwrite_latest_predictions(
    spark, awkward_dir, tmp_path
):
    bank = Bank(spark, awkward_dir)
    table_path = str(tmp_path)
    verdicts.merge_responses(
        bank.requests, bank.responses.filter(year("received_at") == 2025), table_path
    )
    with stop_at(COMMIT_PATCH_TARGET):
        verdicts.merge_responses(bank.requests, bank.responses, table_path)
    verdicts.merge_responses(bank.requests, bank.responses, table_path)
    assert_matches_sql(
        verdicts.read_current_predictions(spark, table_path),
        scoring_sql.LATEST_SCORE_UPSERT,
        awkward_dir,
    )


def test_backfill_builds_only_incomplete_or_requested_periods(
    spark, awkward_dir, tmp_path
):
    def list_part_files(period):
        return sorted((tmp_path / f"period={period}").glob("*.parquet"))

    bank = Bank(spark, awkward_dir)
    table_path = str(tmp_path)
    monthly.backfill(bank.ledger, bank.alerts, table_path, [202410])
    with stop_at(COMMIT_PATCH_TARGET):
        monthly.backfill(bank.ledger, bank.alerts, table_path, [202412])
    october_files = list_part_files(202410)
    uncommitted_files = list_part_files(202412)
    assert october_files and uncommitted_files and not list_part_files(202411)

    monthly.backfill(bank.ledger, bank.alerts, table_path)
    assert (
        list_part_files(202410) == october_files
        and list_part_files(202412) != uncommitted_files
    )
    november_files = list_part_files(202411)
    rebuilt_df = monthly.backfill(
        bank.ledger, bank.alerts, table_path, [202410], rebuild=True
    )
    assert (
        list_part_files(202410) != october_files
        and list_part_files(202411) == november_files
    )
    assert_matches_sql(rebuilt_df, feature_sql.MONTHLY_FEATURE_BACKFILL, awkward_dir)

    without_october_df = monthly.backfill(
        bank.ledger.filter("tx_date > 20050"),
        bank.alerts,
        table_path,
        [202410],
        rebuild=True,
    )
    assert (
        without_october_df.filter("period = 202410").isEmpty()
        and list_part_files(202411) == november_files
    )


def test_outlier_dates_get_separate_periods(spark, tmp_path):
    period_by_day = {20030: 202411, 20241103: 5738804, -1: 196912, -800_000: -22091}
    ledger = make_df(
        spark, LEDGER, [{"acct_nbr": "A", "tx_date": day} for day in period_by_day]
    )
    features_df = monthly.backfill(ledger, make_df(spark, ALERTS, []), str(tmp_path))
    assert_rows_equal(
        features_df.select("period", "txn_count"),
        [(period, 1) for period in period_by_day.values()],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in workspace.materialize(spark.range(3)).inputFiles()
            )


def test_checkpoint_dir_is_required_outside_local_mode(monkeypatch):
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master, applicationId=master, getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    monkeypatch.setattr(
        workspace, "make_temporary_folder", lambda spark, parent, prefix: parent
    )
    assert workspace.new_temp_path(
        make_fake_session("local[2]"), "anything"
    ).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(make_fake_session("yarn"), "anything")
