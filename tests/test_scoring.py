"""Tests for payloads, responses, scorers and calibration. All requests and responses are synthetic."""

import io
import json
import math
import random
import urllib.error
import urllib.response

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import lit

from riskloom.plans.scoring import queries, remote, reports, sql
from riskloom.plans.scoring.custom import make_model_scorer, make_python_scorer
from riskloom.plans.scoring.records import UNENCODABLE_PATH
from riskloom.plans.scoring.responses import (
    decode_responses,
    get_latest_calls,
    get_valid_scores,
)
from riskloom.plans.scoring.scorecard import Rule, Scorecard, score_ledger
from riskloom.schemas import REQUESTS, RESPONSES, SCORING_FIELDS
from riskloom.sources.bank import Bank
from tests.support import assert_rows_equal, connect_duckdb, make_df, get_query_plan

FAILED_RESULT = ("exception", None, None, None)


def test_payloads_round_trip_to_request_fields(spark, awkward_dir):
    payloads = dict(queries.scoring_payload_json(spark, awkward_dir).collect())
    keys = [
        name if name in ("mb_check", "eb_check") else name.upper()
        for name in SCORING_FIELDS
    ]
    assert None in payloads.values()
    for request_id, _, *values in (
        connect_duckdb(awkward_dir).sql("FROM score_requests").fetchall()
    ):
        if all(math.isfinite(value) for value in values if isinstance(value, float)):
            assert list(json.loads(payloads[request_id]).items()) == list(
                zip(keys, values)
            )
        else:
            assert payloads[request_id] is None


def test_response_must_be_single_strict_json_object_with_required_keys(spark):
    other_fields = '"risk_label": "low", "explanation": "e"'
    cases = {
        f' {{{other_fields}, "risk_score": 1e2}}\n': ("ok", "low", 100.0, "e"),
        f'{{"risk_score": "x", {other_fields}, "risk_score": 0.5}}': (
            "ok",
            "low",
            0.5,
            "e",
        ),
        f'{{{other_fields}, "risk_score": 0.1234567890123456789, "risk_label": null}}': (
            "ok",
            None,
            0.1234567890123456789,
            "e",
        ),
        '{"risk_label": 1.0, "risk_score": 0, "explanation": {"why": [true]}}': (
            "ok",
            "1.0",
            0.0,
            '{"why":[true]}',
        ),
        f'{{"risk_score": 0.5, {other_fields}, "risk_score": "x"}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": true}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": NaN}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": [1]}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": 01}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": 1,}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": 1}}]': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": 1}},{{}}': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": 1}},null]': FAILED_RESULT,
        f'{{{other_fields}, "risk_score": 1, "more": [1,}}': FAILED_RESULT,
        '{"risk_label": "low", "risk_score": 1, "inner": {"explanation": "e"}}': FAILED_RESULT,
        "{'risk_label': 'low', 'risk_score': 1, 'explanation': 'e'}": FAILED_RESULT,
        "null": FAILED_RESULT,
    }
    decoded = decode_responses(
        make_df(
            spark,
            "body string, status int, error string",
            [(body, 200) for body in cases],
        )
    )
    assert {row.body: tuple(row[3:]) for row in decoded.collect()} == cases


def test_response_body_is_parsed_once_despite_filter(spark, awkward_dir):
    assert (
        get_query_plan(get_valid_scores(Bank(spark, awkward_dir).responses)).count(
            "from_json("
        )
        == 1
    )


def test_formats_report_for_each_outcome(spark):
    responses = [
        ('{"risk_label": null, "risk_score": 0.125, "explanation": "50%"}', 200, None),
        (None, 503, None),
        ("oops", 200, None),
        ("ignored", 500, "timed out"),
    ]
    formatted = reports.format_reports(
        decode_responses(
            make_df(spark, "body string, status int, error string", responses)
        )
    )
    assert [row.report for row in formatted.collect()] == [
        "🌟 風險標籤: None\n\n🌟 信心水準: 0.12\n\n🌟 解釋:\n50%",
        "❌ 錯誤！Status: 503\n內容: ",
        "❌ 發生錯誤: invalid response",
        "❌ 發生錯誤: timed out",
    ]


def test_reports_and_failures_are_partitioned_by_outcome(spark, awkward_dir, tmp_path):
    def get_partition_values(name):
        return {path.name.partition("=")[2] for path in (tmp_path / name).glob("*=*")}

    bank = Bank(spark, awkward_dir)
    reports.write_reports(bank.requests, bank.responses, str(tmp_path))
    backlog = reports.route_failures(bank.requests, bank.responses, str(tmp_path))
    assert (
        get_partition_values("reports")
        == get_partition_values("retry") | {"ok"}
        == {"ok", "exception", "status_error", "unanswered"}
    )
    assert set(SCORING_FIELDS) < set(backlog.columns)
    lines = [
        line
        for part in (tmp_path / "payloads").glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    payloads = [
        row.payload.encode()
        for row in queries.scoring_payload_json(spark, awkward_dir).dropna().collect()
    ]
    assert sorted(lines) == sorted(payloads)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/orphans"),
        bank.responses.filter("request_id = -1").distinct(),
    )


def test_rerun_with_custom_scorecard_overwrites_scores(spark, awkward_dir, tmp_path):
    bank = Bank(spark, awkward_dir)
    inputs = bank.ledger, bank.accounts, bank.customers, str(tmp_path)
    txn_count = score_ledger(*inputs).count()
    scorecard = Scorecard(
        [Rule("rich", "aum_amt > 1e7", 60), Rule("online", "is_digital = '1'", 10)],
        threshold=70,
    )
    scores = score_ledger(*inputs, scorecard)
    assert scores.count() == txn_count
    predictions = scores.select("risk_label", "risk_score", "explanation").distinct()
    assert_rows_equal(
        predictions,
        [
            ("low", 0.0, ""),
            ("low", 0.1, "online"),
            ("low", 0.6, "rich"),
            ("high", 0.7, "rich,online"),
        ],
    )


def test_python_scorer_isolates_errors_per_record(spark):
    def score(record):
        if record["emp_no"] == "no verdict":
            return {"risk_label": "low"}
        return {
            "risk_label": len(record),
            "risk_score": 1 / record["tx_amt"],
            "explanation": record["pb_bal"],
        }

    request_rows = [
        {"request_id": 1, "tx_amt": 4.0},
        {"request_id": 2, "tx_amt": 0.0},
        {"request_id": 3, "emp_no": "no verdict"},
    ]
    scored = (
        make_python_scorer(score)(make_df(spark, REQUESTS, request_rows).coalesce(1))
        .drop("submitted_at", *SCORING_FIELDS)
        .collect()
    )
    assert tuple(scored[0]) == (1, "ok", "25", 0.25, None, None)
    assert [tuple(row[1:5]) for row in scored[1:]] == [FAILED_RESULT, FAILED_RESULT]
    assert "division by zero" in scored[1].error and scored[2].error == "'risk_score'"


def test_fitted_classifier_can_replace_scorecard(spark):
    train_df = spark.range(40).selectExpr(
        "double(id) AS tx_amt", "double(id >= 20) AS label"
    )
    stages = [
        VectorAssembler(inputCols=["tx_amt"], outputCol="features"),
        DecisionTreeClassifier(maxBins=64),
    ]
    scorer = make_model_scorer(Pipeline(stages=stages).fit(train_df), lit("amount"))
    requests = make_df(spark, "request_id long, tx_amt double", [(1, 3.0), (2, 30.0)])
    assert_rows_equal(
        scorer(requests),
        [(1, 3.0, "low", 0.0, "amount"), (2, 30.0, "high", 1.0, "amount")],
    )


def test_remote_calls_are_retried_and_rerun_resends_only_failures(spark, tmp_path):
    def make_flaky_transport():
        seen = set()

        def respond(body):
            case = json.loads(body)["EMP_NO"]
            is_first_attempt = case not in seen
            seen.add(case)
            if case == "down":
                raise TimeoutError("no answer")
            if case == "refused" or (case == "flaky" and is_first_attempt):
                return (400 if case == "refused" else 503), "no"
            return 200, '{"risk_label": "first", "risk_score": 0.5, "explanation": "e"}'

        return respond

    def healthy_transport(body):
        return 200, '{"risk_label": "second", "risk_score": 0.5, "explanation": "e"}'

    request_rows = [
        {"request_id": i, "emp_no": case}
        for i, case in enumerate(["fine", "flaky", "down", "refused"])
    ]
    requests = make_df(
        spark, REQUESTS, [*request_rows, {"request_id": 4, "tx_amt": math.nan}]
    )
    policy = remote.CallPolicy(tasks=2, pause_seconds=0)
    first_run = remote.score_remotely(
        requests,
        remote.make_remote_service(make_flaky_transport(), policy),
        str(tmp_path),
    )
    assert_rows_equal(
        first_run.select("request_id", "outcome", "attempts"),
        [
            (0, "ok", 1),
            (1, "ok", 2),
            (2, "exception", 3),
            (3, "status_error", 1),
            (4, "exception", 0),
        ],
    )
    healthy_service = remote.make_remote_service(healthy_transport, policy)
    assert remote.score_remotely(requests, healthy_service, str(tmp_path)).count() == 5
    call_log = remote.score_remotely(
        requests, healthy_service, str(tmp_path), resend_failures=True, commits=2
    )
    assert call_log.select("response_id").distinct().count() == 8 and call_log.dtypes[
        :6
    ] == list(RESPONSES.items())
    latest_calls = get_latest_calls(call_log)
    assert_rows_equal(
        latest_calls.select("request_id", "risk_label"),
        enumerate(["first", "first", "second", "second", None]),
    )


def test_call_and_report_formats_all_outcomes_and_quarantines_unencodable_requests(
    spark, tmp_path
):
    # The responses are synthetic.
    ok_body = '{"risk_label": "low", "risk_score": 0.125, "explanation": "calm"}'
    responses = {"fine": (200, ok_body), "busy": (503, "wait")}
    request_rows = [
        {"request_id": i, "emp_no": case}
        for i, case in enumerate(["fine", "busy", "down"])
    ]
    requests = make_df(
        spark, REQUESTS, [*request_rows, {"request_id": 3, "tx_amt": math.inf}]
    )
    service = remote.make_remote_service(
        lambda body: responses[json.loads(body)["EMP_NO"]],
        remote.CallPolicy(2, attempts=1),
    )
    assert_rows_equal(
        remote.call_and_report(requests, service, str(tmp_path)).select(
            "request_id", "report"
        ),
        [
            (0, "🌟 風險標籤: low\n\n🌟 信心水準: 0.12\n\n🌟 解釋:\ncalm"),
            (1, "❌ 錯誤！Status: 503\n內容: wait"),
            (2, "❌ 發生錯誤: 'down'"),
            (3, "❌ 發生錯誤: unencodable request"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/payloads/{UNENCODABLE_PATH}"),
        requests.filter("request_id = 3"),
    )


def test_http_transport_posts_json_and_returns_error_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.method, request.get_header("Content-type"), timeout) == (
            "POST",
            "application/json",
            5,
        )
        if request.data == b"{}":
            raise urllib.error.HTTPError(
                request.full_url, 422, "no", {}, io.BytesIO(b"empty")
            )
        return urllib.response.addinfourl(
            io.BytesIO(request.data), {}, request.full_url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    post = remote.make_http_transport(
        "https://model.example/predict", timeout_seconds=5
    )
    assert [post('{"a": "櫃"}'), post("{}")] == [(200, '{"a": "櫃"}'), (422, "empty")]


def compute_isotonic_fit(counts):
    """Compute isotonic regression in closed form: at each score, the max over starts of the min mean over ends."""
    counts = sorted(counts)

    def positive_rate(start, end):
        return sum(row[2] for row in counts[start:end]) / sum(
            row[1] for row in counts[start:end]
        )

    return [
        (
            *row,
            max(
                min(positive_rate(start, end + 1) for end in range(index, len(counts)))
                for start in range(index + 1)
            ),
        )
        for index, row in enumerate(counts)
    ]
