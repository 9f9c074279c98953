"""User-facing reports and the retry backlog for scoring requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from riskloom.functions.numbers import format_two_decimals
from riskloom.operators.joins import distinct_lookup
from riskloom.plans.scoring.records import write_payloads
from riskloom.plans.scoring.responses import (
    CALL_ORDER,
    decode_responses,
    get_latest_calls,
)
from riskloom.session import run_concurrently
from riskloom.sources.parquet import write_table
from riskloom.sources.workspace import materialize_unless_small


@dataclass(frozen=True)
class ReportTemplates:
    """Format strings for the reports shown to branch staff.

    ``verdict`` takes label, score and explanation; ``status_error`` status and body; ``exception`` the error.
    """

    verdict: str = "🌟 風險標籤: %s\n\n🌟 信心水準: %s\n\n🌟 解釋:\n%s"
    status_error: str = "❌ 錯誤！Status: %s\n內容: %s"
    exception: str = "❌ 發生錯誤: %s"
    null_value: str = "None"
    unusable_body: str = "invalid response"


DEFAULT_REPORT_TEMPLATES = ReportTemplates()


def format_reports(
    decoded: DataFrame, templates: ReportTemplates = DEFAULT_REPORT_TEMPLATES
) -> DataFrame:
    """Add a ``report`` column with the formatted text for each decoded call."""

    def fill_null(col_name: str, default: str) -> Column:
        return coalesce(col_name, lit(default))

    outcome = col("outcome")
    prediction_args = (
        fill_null("risk_label", templates.null_value),
        format_two_decimals("risk_score"),
        fill_null("explanation", templates.null_value),
    )
    return decoded.withColumn(
        "report",
        when(outcome == "ok", format_string(templates.verdict, *prediction_args))
        .when(
            outcome == "status_error",
            format_string(templates.status_error, "status", fill_null("body", "")),
        )
        .when(
            outcome == "exception",
            format_string(
                templates.exception, fill_null("error", templates.unusable_body)
            ),
        ),
    )


def build_request_reports(
    requests: DataFrame,
    responses: DataFrame,
    templates: ReportTemplates = DEFAULT_REPORT_TEMPLATES,
) -> DataFrame:
    """Return each request with the outcome and report of its latest call, or outcome 'unanswered' if it has none."""
    reports = format_reports(decode_responses(get_latest_calls(responses)), templates)
    return (
        requests.select("request_id")
        .join(
            reports.select("request_id", "response_id", "outcome", "report"),
            "request_id",
            "left",
        )
        .fillna("unanswered", ["outcome"])
    )


def write_reports(
    requests: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write request payloads to ``payloads`` and reports to ``reports``, partitioned by outcome; return the reports."""
    _, reports = run_concurrently(
        requests.sparkSession,
        lambda: write_payloads(requests, f"{output_dir}/payloads"),
        lambda: write_table(
            build_request_reports(requests, responses),
            f"{output_dir}/reports",
            partition_by=["outcome"],
        ),
    )
    return reports


def get_retry_backlog(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests with no successful call, with their attempt count and latest failure details."""
    calls = (
        decode_responses(responses)
        .select("request_id", *CALL_ORDER, "outcome", "status", "error")
        .distinct()
    )
    call_summary = calls.groupBy("request_id").agg(
        count("*").alias("_calls"),
        expr("bool_or(outcome = 'ok') AS _scored"),
        F.max(struct(*CALL_ORDER, "outcome", "status", "error")).alias("_last"),
    )
    return (
        requests.join(call_summary, "request_id", "left")
        .filter("_scored IS NOT TRUE")
        .selectExpr(
            "* EXCEPT (_calls, _scored, _last)",
            "coalesce(_calls, 0) AS attempts",
            "coalesce(_last.outcome, 'unanswered') AS last_outcome",
            "_last.status AS last_status",
            "_last.error AS last_error",
        )
    )


def find_orphan_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the deduplicated responses that have no matching request.

    The anti join uses only ids, so few response bodies are shuffled.
    """
    orphan_ids = (
        responses.select("request_id")
        .distinct()
        .join(requests, "request_id", "left_anti")
    )
    return distinct_lookup(
        responses, materialize_unless_small(orphan_ids), ["request_id"], "inner"
    ).select(*responses.columns)


def route_failures(
    requests: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the backlog to ``retry``, partitioned by last outcome, and return it. Orphan responses go to ``orphans``."""
    backlog, _ = run_concurrently(
        requests.sparkSession,
        lambda: write_table(
            get_retry_backlog(requests, responses),
            f"{output_dir}/retry",
            partition_by=["last_outcome"],
        ),
        lambda: write_table(
            find_orphan_responses(requests, responses), f"{output_dir}/orphans"
        ),
    )
    return backlog
