"""DuckDB reference SQL for the scoring queries."""

from riskloom.plans.scoring.reports import DEFAULT_REPORT_TEMPLATES
from riskloom.plans.sql import (
    ACCOUNT_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    FIRED_RULES,
    FIRST_ALERTS,
    POINTS,
    TRANSACTIONS,
    PREDICTION_EXPRS,
    PAIR_NOT_NULL,
    epoch_day_sql,
)
from riskloom.schemas import SCORING_FIELDS, NUMERIC_SCORING_FIELDS

_RECORDS = f"""{TRANSACTIONS} LEFT JOIN {ACCOUNT_ATTRIBUTES} USING (acct_nbr, cust_id)
    LEFT JOIN {CUSTOMER_ATTRIBUTES} USING (cust_id)"""

SCORING_RECORDS = f"""
SELECT txn_id, {", ".join(f"{name}::{dtype} AS {name}" for name, dtype in SCORING_FIELDS.items())} FROM {_RECORDS}"""

LEDGER_RISK_SCORING = f"""
SELECT txn_id, acct_nbr, cust_id, is_digital, aum_amt, {PREDICTION_EXPRS} FROM (SELECT *, {FIRED_RULES} FROM {_RECORDS})"""

BATCH_RISK_SCORE = f"SELECT request_id, {PREDICTION_EXPRS} FROM (SELECT *, {FIRED_RULES} FROM score_requests)"

_FLAGS = ("same_number_ip", "same_number_uuid", "cancel_no_contact", "is_digital")
CUSTOM_SCORER_OUTCOMES = f"""
WITH r AS (
    SELECT request_id,
        CASE {" ".join(f"WHEN coalesce({name}, '') NOT IN ('0', '1') THEN '{name}'" for name in _FLAGS)} END AS refused,
        ({" + ".join(f"({name} = '1')::INT" for name in _FLAGS)}) / 4 AS score,
        concat_ws(',', {", ".join(f"CASE WHEN {name} = '1' THEN '{name}' END" for name in _FLAGS)}) AS raised
    FROM score_requests)
SELECT request_id, CASE WHEN refused IS NULL THEN 'ok' ELSE 'exception' END AS outcome,
    CASE WHEN refused IS NULL THEN CASE WHEN score >= 0.5 THEN 'high' ELSE 'low' END END AS risk_label,
    CASE WHEN refused IS NULL THEN score END AS risk_score,
    CASE WHEN refused IS NULL THEN raised END AS explanation, refused AS "error"
FROM r"""

_DECODED_CALLS = """(
    SELECT *, CASE WHEN outcome = 'ok' THEN document ->> '$.risk_label' END AS risk_label,
        CASE WHEN outcome = 'ok' THEN (document ->> '$.risk_score')::DOUBLE END AS risk_score,
        CASE WHEN outcome = 'ok' THEN document ->> '$.explanation' END AS explanation
    FROM (SELECT *, CASE WHEN "error" IS NOT NULL OR status IS NULL THEN 'exception'
        WHEN status <> 200 THEN 'status_error'
            WHEN list_has_all(json_keys(document), ['risk_label', 'explanation'])
                AND json_type(document, '$.risk_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'ok'
            ELSE 'exception' END AS outcome
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM score_responses)))"""
_SCORED = f"""(
    SELECT request_id, response_id, received_at, risk_label, risk_score, submitted_at, acct_nbr, cust_id, first_alert_dt
    FROM {_DECODED_CALLS} JOIN score_requests USING (request_id) LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id)
    WHERE outcome = 'ok')"""
_REPORT = f"""CASE outcome
    WHEN 'ok' THEN printf('{DEFAULT_REPORT_TEMPLATES.verdict}',
        coalesce(risk_label, 'None'), printf('%.2f', risk_score), coalesce(explanation, 'None'))
    WHEN 'status_error' THEN printf('{DEFAULT_REPORT_TEMPLATES.status_error}', status::VARCHAR, coalesce(body, ''))
    WHEN 'exception' THEN printf('{DEFAULT_REPORT_TEMPLATES.exception}', coalesce("error", 'invalid response')) END AS report"""


def _is_latest_sql(keys: str) -> str:
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY received_at DESC, response_id DESC) = 1"


PARSE_SCORE_RESPONSES = f"SELECT response_id, request_id, outcome, risk_label, risk_score, explanation FROM {_DECODED_CALLS}"
ROUTE_SCORE_FAILURES = (
    f'SELECT response_id, request_id, outcome, status, "error" FROM {_DECODED_CALLS}'
)
FORMAT_RISK_REPORT = (
    f"SELECT response_id, request_id, outcome, {_REPORT} FROM {_DECODED_CALLS}"
)

REQUEST_RISK_REPORTS = f"""
SELECT request_id, response_id, coalesce(outcome, 'unanswered') AS outcome, {_REPORT}
FROM score_requests LEFT JOIN {_DECODED_CALLS} USING (request_id) QUALIFY {_is_latest_sql("request_id")}"""

_FINITE = " AND ".join(
    f"coalesce(isfinite(asked.{name}), true)" for name in NUMERIC_SCORING_FIELDS
)
SCORING_CALLS_TO_REPORTS = f"""
SELECT request_id, status, body, "error", outcome, {_REPORT} FROM (
    SELECT asked.request_id, status, body, coalesce(outcome, 'exception') AS outcome, risk_label, risk_score,
        explanation, CASE WHEN NOT ({_FINITE}) THEN 'unencodable request'
            WHEN response_id IS NULL THEN 'no recorded answer' ELSE "error" END AS "error"
    FROM score_requests AS asked LEFT JOIN (
        SELECT * FROM {_DECODED_CALLS} JOIN score_requests AS asked USING (request_id) WHERE {_FINITE}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(SCORING_FIELDS)} ORDER BY received_at, response_id) = 1
    ) AS answer ON {" AND ".join(f"asked.{name} IS NOT DISTINCT FROM answer.{name}" for name in SCORING_FIELDS)})"""

SCORE_RETRY_BACKLOG = f"""
SELECT request_id, count(response_id) OVER (PARTITION BY request_id) AS attempts,
    coalesce(outcome, 'unanswered') AS last_outcome, status AS last_status, "error" AS last_error
FROM score_requests LEFT JOIN {_DECODED_CALLS} USING (request_id)
QUALIFY {_is_latest_sql("request_id")} AND count(risk_score) OVER (PARTITION BY request_id) = 0"""

LATEST_SCORE_UPSERT = f"""
SELECT acct_nbr, cust_id, response_id, risk_label, risk_score, max(risk_score) OVER pair AS max_score,
    count(*) OVER pair AS scored_calls
FROM {_SCORED} WHERE {PAIR_NOT_NULL} WINDOW pair AS (PARTITION BY acct_nbr, cust_id)
QUALIFY {_is_latest_sql("acct_nbr, cust_id")}"""

REVIEW_QUEUE = f"""
SELECT queue_day,
    row_number() OVER (PARTITION BY queue_day ORDER BY top_score DESC, acct_nbr, cust_id)::INT AS queue_rank,
    acct_nbr, cust_id, top_score, requests
FROM (SELECT {epoch_day_sql("submitted_at")} AS queue_day, acct_nbr, cust_id, max(risk_score) AS top_score,
        count(DISTINCT request_id) AS requests
    FROM {_SCORED} WHERE {PAIR_NOT_NULL} AND coalesce({epoch_day_sql("submitted_at")} < first_alert_dt, true) GROUP BY ALL)
QUALIFY queue_rank <= 10"""

SCORE_THRESHOLD_CURVE = f"""
WITH p AS (SELECT max(risk_score) AS threshold, min(first_alert_dt) AS reported FROM {_SCORED}
    WHERE {PAIR_NOT_NULL} GROUP BY acct_nbr, cust_id)
SELECT DISTINCT threshold, count(reported) OVER w AS true_positives,
    count(*) OVER w - count(reported) OVER w AS false_positives,
        count(reported) OVER w / count(*) OVER w AS "precision",
    count(reported) OVER w / nullif(count(reported) OVER (), 0) AS recall
FROM p WINDOW w AS (ORDER BY threshold DESC)"""

SCORE_RANKING_QUALITY = f"""
WITH r AS (
    SELECT strftime(submitted_at, '%Y%m')::INT AS period, risk_score, (first_alert_dt IS NOT NULL)::INT AS y
    FROM {_SCORED} QUALIFY {_is_latest_sql("request_id")}),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
        abs(sum(y) OVER rising / nullif(sum(y) OVER whole, 0)
            - sum(1 - y) OVER rising / nullif(sum(1 - y) OVER whole, 0)) AS distance
    FROM r WINDOW whole AS (PARTITION BY period), rising AS (PARTITION BY period ORDER BY risk_score))
SELECT period, sum(y)::BIGINT AS positives, sum(1 - y)::BIGINT AS negatives,
    (sum(y * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc, max(distance) AS ks
FROM ranked GROUP BY 1"""

LATEST_SCORE_COUNTS = f"""
SELECT risk_score, count(*) AS pairs, count(first_alert_dt) AS alerted
FROM (FROM {_SCORED} WHERE {PAIR_NOT_NULL} QUALIFY {_is_latest_sql("acct_nbr, cust_id")}) GROUP BY 1"""

LATEST_REQUEST_SCORES = f"SELECT request_id, risk_score FROM {_SCORED} QUALIFY {_is_latest_sql('request_id')}"

SCORING_SERVICE_HEALTH = f"""
WITH r AS (
    SELECT {epoch_day_sql("submitted_at")} AS request_day, outcome,
        (epoch_us(received_at) - epoch_us(submitted_at)) / 1000 AS ms
    FROM score_requests LEFT JOIN {_DECODED_CALLS} USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, response_id) = 1)
SELECT request_day, count(*) AS requests, count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'status_error') AS status_errors, count(*) FILTER (outcome = 'exception') AS exceptions,
    count(*) - count(outcome) AS unanswered,
    list(ms ORDER BY ms NULLS LAST)[(count(ms) + 1) // 2] AS median_ms,
    list(ms ORDER BY ms NULLS LAST)[(95 * count(ms) + 99) // 100] AS p95_ms
FROM r GROUP BY 1"""

SCORECARD_BACKTEST = f"""
WITH t AS (
    SELECT acct_nbr, cust_id, first_alert_dt, {FIRED_RULES}
    FROM {TRANSACTIONS} LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id) WHERE {PAIR_NOT_NULL})
SELECT shared_ip, shared_uuid, early_morning, virtual_counterparty, {POINTS} AS points, count(*) AS txns,
    count(DISTINCT (acct_nbr, cust_id)) AS pairs, count(first_alert_dt) AS alerted_txns,
    count(DISTINCT (acct_nbr, cust_id)) FILTER (first_alert_dt IS NOT NULL) AS alerted_pairs,
    alerted_txns / txns / (SELECT nullif(count(first_alert_dt), 0) / count(*) FROM t) AS lift
FROM t GROUP BY 1, 2, 3, 4"""
