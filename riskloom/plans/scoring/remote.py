"""Sending whole request logs to the bank's remote risk model."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_replace, sha2, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.operators.joins import lookup
from riskloom.operators.rows import top_row, value_ranges
from riskloom.plans.scoring.records import encode_requests
from riskloom.plans.scoring.reports import write_reports
from riskloom.plans.scoring.responses import CALL_ORDER, decode_responses
from riskloom.plans.scoring.scorecard import PREDICTION_COLUMNS
from riskloom.schemas import RESPONSES
from riskloom.sources.upsert import UpsertTable
from riskloom.sources.workspace import materialize

# Sends one JSON body and returns the status and body of the answer; raises if the call breaks off.
Transport = Callable[[str], tuple[int, str]]
# Turns each ``request_id`` and ``payload`` into one row of ``_CALLS``. A null payload is not to be sent.
Service = Callable[[DataFrame], DataFrame]

UNENCODABLE_ERROR = "unencodable request"
UNRECORDED_ERROR = "no recorded answer"
_CALL_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "attempts": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class CallPolicy:
    """How hard the service is pressed: at most ``tasks`` times ``threads`` calls are open at a time.

    ``tasks`` is one per core by default. A call that breaks off or gets one of ``retry_statuses`` is made up to
    ``attempts`` times, with a pause that starts at ``pause_seconds`` and doubles.
    """

    tasks: int | None = None
    threads: int = 4
    attempts: int = 3
    pause_seconds: float = 0.5
    retry_statuses: tuple[int, ...] = (408, 429, 500, 502, 503, 504)


DEFAULT_CALL_POLICY = CallPolicy()


def make_http_transport(
    url: str, timeout_seconds: float = 30, headers: Mapping[str, str] | None = None
) -> Transport:
    """A transport that posts to ``url``."""
    all_headers = {"Content-Type": "application/json", **(headers or {})}

    def post(body: str) -> tuple[int, str]:
        request = urllib.request.Request(url, body.encode(), all_headers, method="POST")
        try:
            answer = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode(errors="replace")

    return post


def make_remote_service(
    transport: Transport, policy: CallPolicy = DEFAULT_CALL_POLICY
) -> Service:
    """A service that gives each request the ``status``, ``body`` and ``error`` of its last attempt.

    The calls are made whenever its result is computed, and again by a retried task, so write it once and read that.
    """
    # Only plain values and nested functions travel to the executors, which therefore need not have this package.
    threads = policy.threads
    attempts = policy.attempts
    pause = policy.pause_seconds
    retried = policy.retry_statuses
    schema = _CALL_SCHEMA

    def call(request: Mapping) -> dict:
        result = {"attempts": 0}
        for attempt in range(attempts if request["payload"] is not None else 0):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            try:
                status, body = transport(request["payload"])
            except Exception as error:
                result = {
                    "attempts": attempt + 1,
                    "error": str(error) or type(error).__name__,
                }
            else:
                result = {"attempts": attempt + 1, "status": status, "body": body}
                if status not in retried:
                    break
        return {
            "request_id": request["request_id"],
            "received_at": time.time_ns() // 1000,
            **result,
        }

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(call, batch.to_pylist())), schema
                )

    def service(payloads: DataFrame) -> DataFrame:
        tasks = policy.tasks or payloads.sparkSession.sparkContext.defaultParallelism
        calls = from_arrow_schema(schema, prefer_timestamp_ntz=True)
        return payloads.repartition(tasks, "request_id").mapInArrow(call_all, calls)

    return service


def make_replay_service(requests: DataFrame, responses: DataFrame) -> Service:
    """A service for rehearsals, which answers a payload as the logs say that the model first answered it."""

    def by_form(payloads: DataFrame) -> DataFrame:
        by_value = regexp_replace("payload", r'(?<=[A-Z]":)-0\.0,', "0.0,")
        return materialize(
            payloads.select("request_id", unhex(sha2(by_value, 256)).alias("form"))
        )

    first_calls = top_row(responses, ["request_id"], CALL_ORDER).join(
        by_form(encode_requests(requests)), "request_id"
    )
    answers = materialize(
        top_row(first_calls, ["form"], CALL_ORDER).drop("request_id", "received_at")
    )
    return lambda payloads: lookup(by_form(payloads), answers, ["form"]).selectExpr(
        "request_id",
        "convert_timezone('UTC', localtimestamp()) AS received_at",
        "int(form IS NOT NULL) AS attempts",
        "status",
        "body",
        f"IF(response_id IS NULL, '{UNRECORDED_ERROR}', error) AS error",
    )


def score_remotely(
    requests: DataFrame,
    service: Service,
    table: str,
    resend_failures: bool = False,
    commits: int = 1,
) -> DataFrame:
    """Send the requests that the log at ``table`` has no call for, add every call to it, and return the log.

    The log has the columns of the response table, so every job on responses can read it, and also each call's
    ``attempts``, ``outcome`` and verdict. With ``resend_failures``, requests without a verdict are sent again. Calls
    are stored in ``commits`` steps, by request id, so that a stop loses those of one step at most.
    """
    log = UpsertTable(requests.sparkSession, table, ["request_id", "response_id"])
    for first, last in value_ranges(requests, "request_id", commits):
        step = col("request_id").between(first, last)
        due = requests.where(step)
        if log.exists:
            settled = log.read(
                step & (col("outcome") == "ok") if resend_failures else step
            )
            due = due.join(settled, "request_id", "left_anti")
        calls = service(encode_requests(due)).withColumns(
            {
                "response_id": xxhash64(lit(log.version), "request_id"),
                "error": expr(f"IF(attempts = 0, '{UNENCODABLE_ERROR}', error)"),
            }
        )
        log.upsert(
            decode_responses(calls).select(
                *RESPONSES, "attempts", "outcome", *PREDICTION_COLUMNS
            )
        )
    return log.read()


def call_and_report(
    requests: DataFrame,
    service: Service,
    output: str,
    resend_failures: bool = False,
    commits: int = 1,
) -> DataFrame:
    """Take ``requests`` through ``service`` to the log ``calls``, and from there to their senders' reports.

    Returns each request with its last call's ``status``, ``body`` and ``error``, its ``outcome`` and its ``report``.
    """
    log = score_remotely(
        requests, service, f"{output}/calls", resend_failures, commits
    ).select(*RESPONSES)
    reported = log.join(
        write_reports(requests, log, output), ["request_id", "response_id"]
    )
    return reported.select("request_id", "status", "body", "error", "outcome", "report")
