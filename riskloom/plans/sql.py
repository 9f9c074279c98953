"""DuckDB SQL fragments shared by the packages' ``sql`` modules."""


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN TRY_CAST({trim_sql(expr)} AS DOUBLE) END"


def period(epoch_day: str) -> str:
    return f"strftime(DATE '1970-01-01' + {epoch_day}, '%Y%m')::INT"


def epoch_day_sql(timestamp: str) -> str:
    return f"({timestamp}::DATE - DATE '1970-01-01')::INT"


def most_frequent(code: str) -> str:
    entries = f"map_entries(histogram({code}))"
    return f"list_min([entry.key FOR entry IN {entries} IF entry.value = list_max(map_values(histogram({code})))])"


HOUR = number("tx_time")
TRANSACTIONS = "(SELECT DISTINCT * FROM savings_txns)"
PAIR_NOT_NULL = "acct_nbr IS NOT NULL AND cust_id IS NOT NULL"
FIRST_ALERTS = """(SELECT acct_nbr, cust_id, min(data_dt) AS first_alert_dt FROM account_alerts
    WHERE data_dt IS NOT NULL GROUP BY ALL)"""
ALERTED_ACCOUNTS = """(SELECT acct_nbr, min(data_dt) AS first_alert_dt FROM account_alerts
    WHERE data_dt IS NOT NULL AND acct_nbr <> '' GROUP BY ALL)"""
ACCOUNT_ATTRIBUTES = f"""(SELECT acct_nbr, cust_id, max(cancel_no_contact) AS cancel_no_contact,
    max(is_digital) AS is_digital, max(acct_open_dt) AS acct_open_dt FROM accounts WHERE {PAIR_NOT_NULL} GROUP BY ALL)"""
CUSTOMER_ATTRIBUTES = """(SELECT cust_id, max(aum_amt) AS aum_amt, max(date_of_birth) AS date_of_birth,
    max(yearlyincomelevel) AS yearlyincomelevel, max(cnty_cd) AS cnty_cd FROM bank_customers GROUP BY ALL)"""

FILLED_LEDGER = """(SELECT txn_id, coalesce(acct_nbr, '') AS acct_nbr, coalesce(cust_id, '') AS cust_id,
    coalesce(tx_date, 0) AS tx_date, coalesce(tx_time, '') AS tx_time, coalesce(drcr, 0) AS drcr,
    coalesce(tx_amt, 0) AS tx_amt, coalesce(pb_bal, 0) AS pb_bal, coalesce(own_trans_acct, '') AS own_trans_acct,
    coalesce(own_trans_id, '') AS own_trans_id, coalesce(channel_code, 0) AS channel_code,
    coalesce(trn_code, 0) AS trn_code, coalesce(branch_no, '') AS branch_no, coalesce(emp_no, '') AS emp_no,
    coalesce(mb_check, 0) AS mb_check, coalesce(eb_check, 0) AS eb_check,
    coalesce(same_number_ip, 0) AS same_number_ip, coalesce(same_number_uuid, 0) AS same_number_uuid,
    coalesce(day_of_week, 0) AS day_of_week, load_dt FROM savings_txns)"""

FEATURES = f"""count(*) AS txn_count, coalesce(sum(tx_amt), 0) AS txn_amt_sum, avg(tx_amt) AS txn_amt_mean,
    avg(eb_check) AS eb_check_sum, avg(mb_check) AS mb_check_sum,
    coalesce(sum(same_number_ip), 0) / count(*) AS ip_rate, coalesce(sum(same_number_uuid), 0) / count(*) AS uuid_rate,
    nullif(count(*) FILTER (own_trans_id = 'ID99999'), 0) AS virtual_id,
    nullif(count(*) FILTER (drcr = 1), 0) AS drcr_out, nullif(count(*) FILTER (drcr = 2), 0) AS drcr_in,
    nullif(count(*) FILTER ({HOUR} BETWEEN 0 AND 6), 0) AS tx_time,
    {most_frequent("channel_code")} AS channel_code, {most_frequent("trn_code")} AS trn_code"""

FIRED_RULES = f"""coalesce(same_number_ip::VARCHAR = '1', false) AS shared_ip,
    coalesce(same_number_uuid::VARCHAR = '1', false) AS shared_uuid,
    coalesce({HOUR} BETWEEN 0 AND 6, false) AS early_morning,
    coalesce(own_trans_id = 'ID99999', false) AS virtual_counterparty"""
POINTS = "(35 * shared_ip::INT + 25 * shared_uuid::INT + 25 * early_morning::INT + 15 * virtual_counterparty::INT)"
PREDICTION_EXPRS = f"""CASE WHEN {POINTS} >= 50 THEN 'high' ELSE 'low' END AS risk_label, {POINTS} / 100 AS risk_score,
    concat_ws(',', CASE WHEN shared_ip THEN 'shared_ip' END, CASE WHEN shared_uuid THEN 'shared_uuid' END,
        CASE WHEN early_morning THEN 'early_morning' END,
        CASE WHEN virtual_counterparty THEN 'virtual_counterparty' END) AS explanation"""
