"""DuckDB reference SQL that defines the expected results of the feature queries."""

from riskloom.operators.nulls import MISSING_MARKERS
from riskloom.plans.sql import (
    FEATURES,
    FILLED_LEDGER,
    FIRST_ALERTS,
    HOUR,
    TRANSACTIONS,
    PAIR_NOT_NULL,
    epoch_day_sql,
    period,
)

_FILLED_KEYS = "coalesce(acct_nbr, '') AS acct_nbr, coalesce(cust_id, '') AS cust_id"
_FILLED_ACCOUNTS = f"""(SELECT {_FILLED_KEYS}, coalesce(cancel_no_contact, 0) AS cancel_no_contact,
    coalesce(is_digital, 0) AS is_digital, coalesce(acct_open_dt, 0) AS acct_open_dt FROM accounts)"""
_FILLED_CUSTOMERS = """(SELECT coalesce(cust_id, '') AS cust_id, coalesce(aum_amt, 0) AS aum_amt,
    coalesce(date_of_birth, 0) AS date_of_birth, coalesce(yearlyincomelevel, 0) AS yearlyincomelevel,
    coalesce(cnty_cd, 0) AS cnty_cd FROM bank_customers)"""

FILL_NULLS_TEXT_OVERRIDE = f"SELECT {_FILLED_KEYS}, coalesce(data_dt::VARCHAR, '') AS data_dt FROM account_alerts"
PRESENCE_LABEL = (
    f"SELECT *, (data_dt <> '')::INT AS y FROM ({FILL_NULLS_TEXT_OVERRIDE})"
)
PROJECT_COLUMNS = f"SELECT acct_nbr, cust_id, y AS label FROM ({PRESENCE_LABEL})"
COERCE_NUMERIC = f"SELECT txn_id, tx_time, {HOUR} AS tx_time_num FROM savings_txns"
FILTER_EQUALS = "SELECT * FROM savings_txns WHERE own_trans_id = 'ID99999'"
FILTER_RANGE = f"SELECT * FROM savings_txns WHERE {HOUR} BETWEEN 0 AND 6"

TRANSACTION_FEATURES = (
    f"SELECT acct_nbr, cust_id, {FEATURES} FROM {FILLED_LEDGER} GROUP BY 1, 2"
)
JOIN_ACCOUNTS_ALERTS = f"""
SELECT * FROM {_FILLED_ACCOUNTS} FULL JOIN ({FILL_NULLS_TEXT_OVERRIDE}) USING (acct_nbr, cust_id)"""
JOIN_CUSTOMERS = f"""
SELECT cust_id, * EXCLUDE (cust_id)
FROM (SELECT * FROM ({JOIN_ACCOUNTS_ALERTS}) FULL JOIN {_FILLED_CUSTOMERS} USING (cust_id))"""
ATTACH_FEATURES = f"""
SELECT acct_nbr, * EXCLUDE (acct_nbr)
FROM (SELECT * FROM ({JOIN_CUSTOMERS}) FULL JOIN ({TRANSACTION_FEATURES}) USING (acct_nbr, cust_id))"""
FEATURE_TABLE_FILLED = f"""
SELECT * EXCLUDE (data_dt), coalesce(data_dt <> '', false)::INT AS y FROM ({ATTACH_FEATURES})"""


def _select_feature_sql(feature_name: str) -> str:
    return f"SELECT acct_nbr, cust_id, {feature_name} FROM ({TRANSACTION_FEATURES})"


TXN_COUNT = _select_feature_sql("txn_count")
TXN_AMOUNT_SUM = _select_feature_sql("txn_amt_sum")
TXN_AMOUNT_MEAN = _select_feature_sql("txn_amt_mean")
WEB_INQUIRY_MEAN = _select_feature_sql("eb_check_sum")
MOBILE_INQUIRY_MEAN = _select_feature_sql("mb_check_sum")
SHARED_IP_RATE = _select_feature_sql("ip_rate")
SHARED_UUID_RATE = _select_feature_sql("uuid_rate")
VIRTUAL_COUNTERPARTY_COUNT = _select_feature_sql("virtual_id")
OUTGOING_COUNT = _select_feature_sql("drcr_out")
INCOMING_COUNT = _select_feature_sql("drcr_in")
EARLY_MORNING_COUNT = _select_feature_sql("tx_time")
DOMINANT_CHANNEL = _select_feature_sql("channel_code")
DOMINANT_TXN_TYPE = _select_feature_sql("trn_code")


def _nullify_missing_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN {name} NOT IN {MISSING_MARKERS} THEN {name} END AS {name}"
        for name in columns
    )


FEATURE_TABLE_RAW = f"""
WITH a AS (SELECT * REPLACE ({_nullify_missing_sql("acct_nbr", "cust_id")}) FROM accounts),
e AS (SELECT * REPLACE ({_nullify_missing_sql("acct_nbr", "cust_id")}) FROM account_alerts),
c AS (SELECT * REPLACE ({_nullify_missing_sql("cust_id")}, nullif(aum_amt, 'NaN'::DOUBLE) AS aum_amt) FROM bank_customers),
t AS (SELECT * REPLACE ({_nullify_missing_sql("acct_nbr", "cust_id")}, nullif(tx_amt, 'NaN'::DOUBLE) AS tx_amt) FROM savings_txns),
f AS (SELECT acct_nbr, cust_id, {FEATURES} FROM t WHERE {PAIR_NOT_NULL} GROUP BY 1, 2),
ae AS (
    SELECT coalesce(a.acct_nbr, e.acct_nbr) AS acct_nbr, coalesce(a.cust_id, e.cust_id) AS cust_id,
        a.* EXCLUDE (acct_nbr, cust_id), data_dt
    FROM a FULL JOIN e ON a.acct_nbr IS NOT DISTINCT FROM e.acct_nbr AND a.cust_id IS NOT DISTINCT FROM e.cust_id),
base AS (
    SELECT acct_nbr, coalesce(ae.cust_id, c.cust_id) AS cust_id, ae.* EXCLUDE (acct_nbr, cust_id), c.* EXCLUDE (cust_id)
    FROM ae FULL JOIN c ON ae.cust_id IS NOT DISTINCT FROM c.cust_id)
SELECT * EXCLUDE (data_dt), (data_dt IS NOT NULL)::INT AS y FROM base FULL JOIN f USING (acct_nbr, cust_id)"""
KEY_ORDERED_OUTPUT = f"SELECT * FROM ({FEATURE_TABLE_RAW}) ORDER BY acct_nbr NULLS LAST, cust_id NULLS LAST"

FEATURE_STORE_UPSERT = f"""
SELECT acct_nbr, cust_id, {FEATURES}, max(load_dt) AS last_load_dt
FROM (SELECT DISTINCT * FROM {FILLED_LEDGER}) GROUP BY 1, 2"""

MONTHLY_FEATURE_BACKFILL = f"""
WITH f AS (
    SELECT {period("tx_date")} AS period, acct_nbr, cust_id, {FEATURES} FROM {FILLED_LEDGER}
    WHERE txn_id IN (SELECT txn_id FROM savings_txns WHERE tx_date IS NOT NULL) GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT {period("data_dt")} AS period, {_FILLED_KEYS}, 1 AS reported FROM account_alerts)
SELECT f.*, coalesce(reported, 0) AS y FROM f LEFT JOIN e USING (period, acct_nbr, cust_id)"""

ALERT_LABEL_UPSERT = f"""
SELECT acct_nbr, cust_id, bool_or(master) AS in_accounts, count(DISTINCT data_dt) AS alert_days,
    min(data_dt) AS first_alert_dt, max(data_dt) AS last_alert_dt, (count(data_dt) > 0)::INT AS y
FROM (SELECT acct_nbr, cust_id, data_dt, false AS master FROM account_alerts
    UNION ALL SELECT acct_nbr, cust_id, NULL, true FROM accounts)
WHERE {PAIR_NOT_NULL} GROUP BY 1, 2"""

CUSTOMER_FEATURES = f"""
WITH f AS (
    SELECT cust_id, {FEATURES} FROM {FILLED_LEDGER}
    WHERE txn_id IN (SELECT txn_id FROM savings_txns WHERE cust_id IS NOT NULL) GROUP BY 1),
n AS (SELECT cust_id, count(DISTINCT acct_nbr) AS account_count FROM savings_txns GROUP BY 1)
SELECT *, (EXISTS (FROM account_alerts e WHERE e.cust_id = n.cust_id AND data_dt IS NOT NULL))::INT AS y
FROM n JOIN f USING (cust_id)"""

PRE_ALERT_FEATURES = f"""
WITH p AS (
    SELECT DISTINCT acct_nbr, cust_id, first_alert_dt
    FROM accounts LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id) WHERE {PAIR_NOT_NULL}),
used AS (
    SELECT txn_id FROM savings_txns JOIN p USING (acct_nbr, cust_id)
    WHERE tx_date IS NOT NULL AND coalesce(tx_date < first_alert_dt, true)),
f AS (SELECT acct_nbr, cust_id, {FEATURES} FROM {FILLED_LEDGER} WHERE txn_id IN (FROM used) GROUP BY 1, 2)
SELECT *, (first_alert_dt IS NOT NULL)::INT AS y FROM p LEFT JOIN f USING (acct_nbr, cust_id)"""

TRAILING_WINDOW_FEATURES = f"""
WITH d AS (SELECT DISTINCT acct_nbr, cust_id, tx_date FROM savings_txns)
SELECT d.acct_nbr, d.cust_id, d.tx_date,
    count(*) FILTER (t.tx_date > d.tx_date - 7) AS txn_count_7d, count(*) AS txn_count_30d,
    coalesce(sum(tx_amt) FILTER (t.tx_date > d.tx_date - 7), 0) AS txn_amt_7d, coalesce(sum(tx_amt), 0) AS txn_amt_30d,
    avg(coalesce(same_number_ip, 0)) AS ip_rate_30d, avg(coalesce(same_number_uuid, 0)) AS uuid_rate_30d,
    count(DISTINCT own_trans_acct) FILTER (t.tx_date > d.tx_date - 7) AS counterparties_7d
FROM d JOIN {TRANSACTIONS} t
    ON t.acct_nbr = d.acct_nbr AND t.cust_id = d.cust_id AND t.tx_date BETWEEN d.tx_date - 29 AND d.tx_date
GROUP BY 1, 2, 3"""

TRANSACTION_HISTORY_FEATURES = f"""
SELECT txn_id, acct_nbr, count(*) OVER w AS prior_count, avg(tx_amt) OVER w AS prior_mean_amt,
    max(tx_amt) OVER w AS prior_max_amt, tx_date - max(tx_date) OVER w AS days_since_previous,
    CASE WHEN own_trans_acct IS NOT NULL
        THEN row_number() OVER (PARTITION BY acct_nbr, own_trans_acct ORDER BY tx_date, txn_id) = 1
    END AS new_counterparty
FROM {TRANSACTIONS} WHERE acct_nbr <> '' AND tx_date IS NOT NULL
WINDOW w AS (PARTITION BY acct_nbr ORDER BY tx_date, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

REQUEST_HISTORY_FEATURES = f"""
WITH r AS (
    SELECT request_id, acct_nbr, cust_id, {epoch_day_sql("submitted_at")} AS asked_on, first_alert_dt
    FROM score_requests LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id))
SELECT request_id, count(txn_id) AS txn_count,
    avg(coalesce(tx_amt, 0)) FILTER (txn_id IS NOT NULL) AS txn_amt_mean,
    avg(coalesce(same_number_ip, 0)) FILTER (txn_id IS NOT NULL) AS ip_rate,
    avg(coalesce(same_number_uuid, 0)) FILTER (txn_id IS NOT NULL) AS uuid_rate,
    max(tx_date) AS last_tx_date, coalesce(bool_or(first_alert_dt < asked_on), false) AS already_alerted
FROM r LEFT JOIN {TRANSACTIONS} t ON t.acct_nbr = r.acct_nbr AND t.cust_id = r.cust_id AND load_dt < asked_on
GROUP BY 1"""

CHANNEL_FREQUENCY = f"""
SELECT acct_nbr, cust_id, channel_code, count(*) AS tx_count,
    count(*) / sum(count(*)) OVER (PARTITION BY acct_nbr, cust_id) AS share
FROM {FILLED_LEDGER} GROUP BY 1, 2, 3"""

TOP_ROW_PER_GROUP = f"""
SELECT * EXCLUDE (share) FROM ({CHANNEL_FREQUENCY})
QUALIFY row_number() OVER (PARTITION BY acct_nbr, cust_id ORDER BY tx_count DESC, channel_code) = 1"""

TXN_TYPE_FREQUENCY = f"""
SELECT *, row_number() OVER (PARTITION BY acct_nbr, cust_id ORDER BY tx_count DESC, trn_code)::INT AS type_rank,
    count(*) OVER (PARTITION BY acct_nbr, cust_id, tx_count) > 1 AS tied
FROM (SELECT acct_nbr, cust_id, trn_code, count(*) AS tx_count FROM savings_txns
    WHERE {PAIR_NOT_NULL} AND trn_code IS NOT NULL GROUP BY ALL)"""

NATURAL_OUTER_JOIN = """
SELECT acct_nbr, cust_id, tx_date,
    nullif(count(*) FILTER (drcr = 1), 0) AS drcr_out, sum(coalesce(tx_amt, 0)) FILTER (drcr = 1) AS out_amt,
    nullif(count(*) FILTER (drcr = 2), 0) AS drcr_in, sum(coalesce(tx_amt, 0)) FILTER (drcr = 2) AS in_amt
FROM savings_txns WHERE drcr IN (1, 2) GROUP BY ALL"""
