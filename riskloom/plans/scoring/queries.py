"""Entry points that run the scoring jobs on a directory of bank tables. Output is written to the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.rows import split_by_range
from riskloom.plans.scoring import custom, records, remote, reports, verdicts
from riskloom.plans.scoring.responses import decode_responses
from riskloom.plans.scoring.scorecard import (
    STANDARD_SCORECARD,
    PREDICTION_COLUMNS,
    score_ledger,
)
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.bank import Bank
from riskloom.sources.workspace import new_temp_path

NUM_UPSERT_BATCHES = 3


def scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's input record for every transaction."""
    bank = Bank(spark, data_dir)
    return records.build_ledger_records(bank.ledger, bank.accounts, bank.customers)


def scoring_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every request to the model's JSON payload format, and also write the payloads as JSON Lines."""
    requests = Bank(spark, data_dir).requests
    records.write_payloads(requests, new_temp_path(spark, "payloads"))
    return records.encode_requests(requests)


def ledger_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with the standard scorecard and return the persisted predictions."""
    bank = Bank(spark, data_dir)
    scored = score_ledger(
        bank.ledger,
        bank.accounts,
        bank.customers,
        new_temp_path(spark, "ledger-scores"),
    )
    return scored.selectExpr(
        "txn_id",
        *PAIR_KEYS,
        "int(is_digital) AS is_digital",
        "aum_amt",
        *PREDICTION_COLUMNS,
    )


def batch_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the standard scorecard."""
    return STANDARD_SCORECARD(Bank(spark, data_dir).requests).select(
        "request_id", *PREDICTION_COLUMNS
    )


def custom_scorer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the example Python scorer, returning its prediction or error."""
    scorer = custom.make_python_scorer(custom.make_flag_share_scorer())
    return scorer(Bank(spark, data_dir).requests).select(
        "request_id", "outcome", *PREDICTION_COLUMNS, "error"
    )


def _load_decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_responses(
        Bank(spark, data_dir).responses.drop("received_at").distinct()
    )


def parse_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every response into an outcome and typed prediction columns."""
    return _load_decoded_responses(spark, data_dir).select(
        "response_id", "request_id", "outcome", *PREDICTION_COLUMNS
    )


def route_score_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call's outcome with its HTTP status and error."""
    decoded = decode_responses(Bank(spark, data_dir).responses)
    return decoded.select(
        "response_id", "request_id", "outcome", "status", "error"
    ).distinct()


def format_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report text for every call, including calls superseded by a later one."""
    return reports.format_reports(_load_decoded_responses(spark, data_dir)).select(
        "response_id", "request_id", "outcome", "report"
    )


def request_risk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user-facing report for each request."""
    bank = Bank(spark, data_dir)
    return reports.write_reports(
        bank.requests, bank.responses, new_temp_path(spark, "reports")
    )


def scoring_calls_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every request to a service that replays recorded responses, and return its logged call and report."""
    bank = Bank(spark, data_dir)
    service = remote.make_replay_service(bank.requests, bank.responses)
    return remote.call_and_report(
        bank.requests, service, new_temp_path(spark, "calls-and-reports")
    )


def score_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the backlog of requests that have no prediction yet."""
    bank = Bank(spark, data_dir)
    backlog = reports.route_failures(
        bank.requests, bank.responses, new_temp_path(spark, "failures")
    )
    return backlog.select(
        "request_id", "attempts", "last_outcome", "last_status", "last_error"
    )


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses in three batches and return the current predictions."""
    bank = Bank(spark, data_dir)
    table_path = new_temp_path(spark, "verdicts")
    for batch in split_by_range(bank.responses, "response_id", NUM_UPSERT_BATCHES):
        verdicts.merge_responses(bank.requests, batch, table_path)
    return verdicts.read_current_predictions(spark, table_path)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten highest-scoring accounts that had no alert yet."""
    bank = Bank(spark, data_dir)
    return verdicts.build_daily_review_queue(bank.requests, bank.responses, bank.alerts)
