"""Tests for the command-line interface."""

import json
import shlex

import pytest

from riskloom import cli
from riskloom.sources.upsert import UpsertTable
from tests.support import read_csv_parts

STREAM_ARGS = "--output {out} --checkpoint {out}-checkpoint"
JOB_ARGS = {
    "features-from-catalog": "--job-name nightly --database {database} --accounts accounts --alerts account_alerts "
    "--customers bank_customers --ledger savings_txns --output {out}",
    "features-from-csv": "--accounts {csv}/accounts --alerts {csv}/account_alerts --customers {csv}/bank_customers "
    "--ledger {csv}/savings_txns --output {out}",
    "merge-deliveries": "--data {data} --output {out} --first-load-dt 20020 --last-load-dt 20030",
    "backfill-months": "--data {data} --output {out} --periods 202410,202411 --rebuild",
    "merge-alerts": "--data {data} --batch {data}/account_alerts.parquet --output {out}",
    "merge-responses": "--data {data} --batch {data}/score_responses.parquet --output {out}",
    "merge-sketches": "--batch {data}/savings_txns.parquet --output {out}",
    "infer-ledger-files": "--folder {csv} --output {out}",
    "validate-ledger": "--data {data} --output {out}",
    "validate-requests": "--data {data} --output {out}",
    "publish-ledger": "--data {data} --output {out}",
    "write-reports": "--data {data} --output {out}",
    "route-failures": "--data {data} --output {out}",
    "score-remotely": "--data {data} --url https://model.example --output {out} --commits 2",
    "train-account-model": "--data {data} --output {out}",
    "train-transaction-model": "--data {data} --output {out}",
    "train-surrogate": "--data {data} --output {out} --held-out-from 2024-12-01",
    "stream-ledger": "--job channels --feed {feeds}/savings_txns --max-delay '60 days' "
    + STREAM_ARGS,
    "stream-watchlist": "--data {data} --feed {feeds}/savings_txns " + STREAM_ARGS,
    "stream-scoring": "--data {data} --feed {feeds}/score_requests " + STREAM_ARGS,
    "stream-matching": "--requests {feeds}/score_requests --responses {feeds}/score_responses "
    + STREAM_ARGS,
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_shows_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.discover_queries().keys()


def test_read_stored_shows_latest_rows_without_key_arguments(spark, tmp_path, capsys):
    for state in ("stale", "current"):
        UpsertTable(spark, str(tmp_path), ["id"]).upsert(
            spark.sql(f"SELECT 1 AS id, '{state}' AS state")
        )
    cli.main(["read-stored", "--path", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert "current" in stdout and "stale" not in stdout


def test_query_writes_output_and_refuses_to_overwrite(awkward_dir, tmp_path):
    args = [
        "query",
        "--name",
        "heavy_counterparties",
        "--data",
        awkward_dir,
        "--output",
        str(tmp_path / "out"),
        "--csv",
    ]
    cli.main(args)
    assert read_csv_parts(tmp_path / "out")[0][0] == [
        "own_trans_id",
        "estimated_txns",
        "total_txns",
    ]
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(args)


def test_score_ledger_loads_rules_from_file(spark, awkward_dir, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            {
                "threshold": 40,
                "rules": [
                    {"name": "large", "condition": "tx_amt >= 10000", "points": 40}
                ],
            }
        )
    )
    cli.main(
        [
            "score-ledger",
            "--data",
            awkward_dir,
            "--rules",
            str(rules_path),
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    labels_df = (
        spark.read.parquet(str(tmp_path / "scores"))
        .select("risk_label", "explanation")
        .distinct()
    )
    assert dict(labels_df.collect()) == {"high": "large", "low": ""}


def test_invalid_input_exits_with_clear_error_message(awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="no query 'nope'"):
        cli.main(["query", "--name", "nope", "--data", awkward_dir])
    (tmp_path / "a.csv").write_text("ACCT_NBR\nA1\n")
    input_args = [
        arg
        for name in ("accounts", "alerts", "customers", "ledger")
        for arg in (f"--{name}", str(tmp_path / "a.csv"))
    ]
    with pytest.raises(SystemExit, match=r"lacks the column\(s\) cust_id"):
        cli.main(["features-from-csv", *input_args, "--output", str(tmp_path / "out")])
