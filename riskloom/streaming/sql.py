"""DuckDB SQL queries that compute the expected final output of each streaming job."""

from riskloom.plans.sql import (
    FEATURES,
    FIRED_RULES,
    HOUR,
    POINTS,
    ALERTED_ACCOUNTS,
    TRANSACTIONS,
    PREDICTION_EXPRS,
    PAIR_NOT_NULL,
    period,
)

_TXNS_WITH_HOUR = f"""(SELECT *, 24 * tx_date::BIGINT + floor({HOUR})::BIGINT AS hour_number FROM savings_txns
    WHERE tx_date IS NOT NULL AND {HOUR} >= 0 AND {HOUR} < 24)"""

STREAM_LEDGER_INGEST = (
    f"SELECT *, coalesce({period('tx_date')}, 0) AS period FROM {TRANSACTIONS}"
)

STREAM_ACCOUNT_FEATURES = f"SELECT acct_nbr, cust_id, {FEATURES} FROM savings_txns WHERE {PAIR_NOT_NULL} GROUP BY 1, 2"

STREAM_CHANNEL_HOURLY = f"""
SELECT hour_number, coalesce(channel_code, 0) AS channel_code, count(*) AS txns,
    coalesce(sum(tx_amt), 0) AS txn_amt_sum,
    count(*) FILTER (same_number_ip = 1 OR same_number_uuid = 1) AS shared_txns,
    count(*) FILTER (own_trans_id = 'ID99999') AS virtual_txns
FROM {_TXNS_WITH_HOUR} GROUP BY 1, 2"""

STREAM_VELOCITY_WINDOWS = f"""
SELECT acct_nbr, 6 * floor(hour_number / 6)::BIGINT - back AS window_start, count(*) AS out_txns,
    coalesce(sum(tx_amt), 0) AS out_amt
FROM (SELECT DISTINCT *, unnest([0, 6, 12, 18]) AS back FROM {_TXNS_WITH_HOUR} WHERE drcr = 1 AND acct_nbr <> '')
GROUP BY 1, 2 HAVING count(*) >= 5"""

STREAM_ACTIVITY_SESSIONS = f"""
SELECT acct_nbr, min(hour_number) AS first_hour, max(hour_number) AS last_hour, count(*) AS txns,
    coalesce(sum(tx_amt) FILTER (drcr = 1), 0) AS out_amt, coalesce(sum(tx_amt) FILTER (drcr = 2), 0) AS in_amt
FROM (SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY acct_nbr ORDER BY hour_number) AS burst
    FROM (SELECT *, hour_number - lag(hour_number) OVER (PARTITION BY acct_nbr ORDER BY hour_number) AS pause
        FROM {_TXNS_WITH_HOUR} WHERE acct_nbr <> ''))
GROUP BY acct_nbr, burst"""

STREAM_WATCHLIST_HITS = f"""
SELECT txn_id, side, watched_acct, tx_date - first_alert_dt AS days_since_alert, tx_amt
FROM (SELECT txn_id, tx_date, tx_amt, unnest(['holder', 'counterparty']) AS side,
        unnest([acct_nbr, own_trans_acct]) AS watched_acct FROM {TRANSACTIONS})
    JOIN {ALERTED_ACCOUNTS} ON acct_nbr = watched_acct AND first_alert_dt <= tx_date"""

STREAM_DAILY_RISK_ALARM = f"""
SELECT acct_nbr, tx_date, min(txn_id) AS trigger_txn_id, min(so_far)::BIGINT AS trigger_points,
    max(so_far)::BIGINT AS day_points
FROM (SELECT *, sum({POINTS}) OVER (PARTITION BY acct_nbr, tx_date ORDER BY txn_id) AS so_far
    FROM (SELECT *, {FIRED_RULES} FROM {TRANSACTIONS} WHERE acct_nbr <> '' AND tx_date IS NOT NULL))
WHERE so_far >= 100 GROUP BY 1, 2"""

STREAM_REQUEST_SCORING = f"""
SELECT request_id, EXISTS (FROM accounts a WHERE a.acct_nbr = r.acct_nbr AND a.cust_id = r.cust_id) AS known_account,
    {PREDICTION_EXPRS}
FROM (SELECT *, {FIRED_RULES} FROM score_requests) r"""

STREAM_REQUEST_RESPONSE_MATCH = """
SELECT DISTINCT q.request_id, response_id, status, (epoch_us(received_at) - epoch_us(submitted_at)) / 1000 AS wait_ms,
    response_id IS NULL AS timed_out
FROM score_requests q LEFT JOIN score_responses a
    ON a.request_id = q.request_id AND received_at BETWEEN submitted_at AND submitted_at + INTERVAL 60 SECONDS"""
