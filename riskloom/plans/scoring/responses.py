"""Parse the remote model's raw responses into typed predictions. Failed calls are recorded as outcomes, never raised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from riskloom.operators.rows import with_column_evaluated_once, top_row

CALL_ORDER = ["received_at", "response_id"]

# from_json stops after the first JSON value and ignores trailing content. To detect it, the body is parsed as the
# first element of an array whose second element must be a sentinel the body cannot contain: its own hash.
# The score is parsed as a variant to distinguish the number 0.5 from the string "0.5".
_PARSED_BODY = """from_json(
    concat('[', body, ',{"risk_label":"', xxhash64(body), '"}]'),
    'array<struct<risk_label: string, risk_score: variant, explanation: string>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_IS_VALID_PREDICTION = """get(_parsed, 1).risk_label = string(xxhash64(body))
    AND substring_index(schema_of_variant(get(_parsed, 0).risk_score), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')
    AND (get(_parsed, 0).risk_label IS NOT NULL OR array_contains(json_object_keys(body), 'risk_label'))
    AND (get(_parsed, 0).explanation IS NOT NULL OR array_contains(json_object_keys(body), 'explanation'))"""
_OUTCOME = f"""CASE WHEN error IS NOT NULL OR status IS NULL THEN 'exception'
    WHEN status <> 200 THEN 'status_error' WHEN {_IS_VALID_PREDICTION} THEN 'ok' ELSE 'exception' END"""


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and the three prediction columns to a DataFrame with ``status``, ``body`` and ``error``.

    The outcome is 'exception' for a call with an error or no status, 'status_error' for a non-200 status, 'ok' for a
    body that is a single JSON object with all three keys and a numeric score, and 'exception' for any other body. The
    prediction columns are null unless the outcome is 'ok'. Each body is parsed once, regardless of downstream filters.
    """
    parsed = with_column_evaluated_once(
        responses,
        "_parsed",
        expr(f"IF(status = 200 AND error IS NULL, {_PARSED_BODY}, NULL)"),
    )
    return (
        with_column_evaluated_once(parsed, "outcome", expr(_OUTCOME))
        .selectExpr(
            "*",
            "IF(outcome = 'ok', get(_parsed, 0).risk_label, NULL) AS risk_label",
            "IF(outcome = 'ok', try_cast(get(_parsed, 0).risk_score AS DOUBLE), NULL) AS risk_score",
            "IF(outcome = 'ok', get(_parsed, 0).explanation, NULL) AS explanation",
        )
        .drop("_parsed")
    )


def get_valid_scores(responses: DataFrame) -> DataFrame:
    """Return the calls with a valid prediction, without their response bodies. Duplicates are kept."""
    decoded = decode_responses(responses.filter("status = 200 AND error IS NULL"))
    return decoded.filter("outcome = 'ok'").select(
        "request_id", *CALL_ORDER, "risk_label", "risk_score"
    )


def get_latest_calls(
    calls: DataFrame, keys: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the latest call for each key."""
    return top_row(calls, keys, [desc(name) for name in CALL_ORDER])
