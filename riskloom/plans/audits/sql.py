"""DuckDB reference queries that define the expected audit results."""

from riskloom.plans.sql import TRANSACTIONS, PAIR_NOT_NULL, most_frequent
from riskloom.schemas import SCORING_FIELDS
from riskloom.sources.bank import EXTRACTS, TABLES


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    default, numeric_expr = (
        ("''", "NULL::DOUBLE")
        if data_type == "string"
        else ("0", f"nullif({column}::DOUBLE, 'NaN'::DOUBLE)")
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(*) FILTER ({column} = {default}) AS default_count, count(DISTINCT {column}) AS distinct_count,
    min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number FROM {table}"""


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column, data_type)
    for table in EXTRACTS
    for column, data_type in TABLES[table].items()
)


def _null_policy_comparison_sql(feature: str, column: str) -> str:
    aggregate_sql = most_frequent if feature == column else "avg({})".format
    return f"""
SELECT acct_nbr, cust_id, '{feature}' AS feature, {aggregate_sql(column)}::DOUBLE AS raw_value,
    {aggregate_sql(f"coalesce({column}, 0)")}::DOUBLE AS filled_value
FROM savings_txns WHERE {PAIR_NOT_NULL} GROUP BY 1, 2"""


NULL_POLICY_DIFFERENCES = f"""
SELECT * FROM ({_null_policy_comparison_sql("txn_amt_mean", "tx_amt")} UNION ALL {_null_policy_comparison_sql("eb_check_sum", "eb_check")}
    UNION ALL {_null_policy_comparison_sql("mb_check_sum", "mb_check")} UNION ALL {_null_policy_comparison_sql("channel_code", "channel_code")}
    UNION ALL {_null_policy_comparison_sql("trn_code", "trn_code")})
WHERE raw_value IS NULL
    OR (isfinite(raw_value) AND abs(raw_value - filled_value) > 1e-9 * greatest(abs(raw_value), abs(filled_value)))"""


def _row_count_sql(table: str) -> str:
    keys_match = "t.acct_nbr IS NOT DISTINCT FROM p.acct_nbr AND t.cust_id IS NOT DISTINCT FROM p.cust_id"
    return f"(SELECT count(*) FROM {table} t WHERE {keys_match})"


KEY_COVERAGE_AUDIT = f"""
WITH p AS (SELECT acct_nbr, cust_id FROM accounts UNION SELECT acct_nbr, cust_id FROM account_alerts
    UNION SELECT acct_nbr, cust_id FROM savings_txns),
flags AS (
    SELECT {_row_count_sql("accounts")} > 0 AS in_accounts, {_row_count_sql("account_alerts")} > 0 AS in_alerts,
        {_row_count_sql("savings_txns")} AS postings,
        EXISTS (FROM bank_customers c WHERE c.cust_id = p.cust_id) AS has_customer,
        acct_nbr IS NULL OR cust_id IS NULL AS null_key FROM p)
SELECT in_accounts, in_alerts, postings > 0 AS in_ledger, has_customer, null_key, count(*) AS pairs,
    sum(postings)::BIGINT AS ledger_rows FROM flags GROUP BY ALL"""


def _fill_null_keys_sql(table: str) -> str:
    return f"(SELECT * REPLACE (coalesce(acct_nbr, '') AS acct_nbr, coalesce(cust_id, '') AS cust_id) FROM {table})"


JOIN_FANOUT_AUDIT = f"""
WITH a AS {_fill_null_keys_sql("accounts")}, e AS {_fill_null_keys_sql("account_alerts")}, l AS {_fill_null_keys_sql("savings_txns")},
undated AS (FROM e WHERE data_dt IS NULL),
p AS (SELECT acct_nbr, cust_id FROM a UNION SELECT acct_nbr, cust_id FROM e),
n AS (
    SELECT *, {_row_count_sql("a")} AS account_rows, {_row_count_sql("e")} AS alert_rows,
        (SELECT count(*) FROM bank_customers c WHERE coalesce(c.cust_id, '') = p.cust_id) AS customer_rows,
        {_row_count_sql("l")} AS postings, {_row_count_sql("undated")} AS undated_rows FROM p)
SELECT * EXCLUDE (postings, undated_rows),
    greatest(account_rows, 1) * greatest(alert_rows, 1) * greatest(customer_rows, 1) AS output_rows,
    (output_rows - 1) * postings AS excess_txns, undated_rows BETWEEN 1 AND alert_rows - 1 AS mixed_label
FROM n WHERE output_rows > 1"""

NULL_SAFE_OUTER_JOIN = """
SELECT coalesce(a.acct_nbr, r.acct_nbr) AS acct_nbr, coalesce(a.cust_id, r.cust_id) AS cust_id,
    a.cancel_no_contact AS cancel_no_contact_x, a.is_digital AS is_digital_x, a.acct_open_dt AS acct_open_dt_x,
    request_id, r.cancel_no_contact AS cancel_no_contact_y, r.is_digital AS is_digital_y,
    r.acct_open_dt AS acct_open_dt_y
FROM accounts a FULL JOIN score_requests r
    ON a.acct_nbr IS NOT DISTINCT FROM r.acct_nbr AND a.cust_id IS NOT DISTINCT FROM r.cust_id"""

BALANCE_BREAKS = f"""
SELECT *, pb_bal - expected_bal AS gap
FROM (SELECT txn_id, acct_nbr, lag(txn_id) OVER w AS previous_txn_id,
        lag(pb_bal) OVER w + CASE drcr WHEN 1 THEN -tx_amt WHEN 2 THEN tx_amt END AS expected_bal, pb_bal
    FROM {TRANSACTIONS} WHERE acct_nbr <> '' AND tx_date IS NOT NULL
    WINDOW w AS (PARTITION BY acct_nbr ORDER BY tx_date, txn_id))
WHERE isfinite(gap) AND abs(gap) > 0.005"""

ONE_SIDED_TRANSFERS = f"""
WITH t AS (
    FROM {TRANSACTIONS} WHERE acct_nbr <> '' AND own_trans_acct <> '' AND acct_nbr <> own_trans_acct
        AND tx_date IS NOT NULL AND tx_amt > 0 AND isfinite(tx_amt)
        AND acct_nbr IN (SELECT acct_nbr FROM accounts) AND own_trans_acct IN (SELECT acct_nbr FROM accounts)),
paid AS (
    SELECT acct_nbr AS payer, own_trans_acct AS payee, tx_date, tx_amt, count(*) AS n FROM t
        WHERE drcr = 1 GROUP BY ALL),
got AS (
    SELECT own_trans_acct AS payer, acct_nbr AS payee, tx_date, tx_amt, count(*) AS n FROM t
        WHERE drcr = 2 GROUP BY ALL)
SELECT payer, payee, tx_date, tx_amt, coalesce(paid.n, 0) AS out_txns, coalesce(got.n, 0) AS in_txns
FROM paid FULL JOIN got USING (payer, payee, tx_date, tx_amt) WHERE out_txns <> in_txns"""

MISSPELT_LEDGER_KEYS = """
SELECT l.acct_nbr, l.cust_id, a.acct_nbr AS master_acct_nbr, a.cust_id AS master_cust_id, ledger_rows
FROM (SELECT acct_nbr, cust_id, count(*) AS ledger_rows
        FROM savings_txns ANTI JOIN accounts USING (acct_nbr, cust_id) GROUP BY ALL) l
    JOIN (SELECT DISTINCT acct_nbr, cust_id FROM accounts) a
    ON upper(trim(l.acct_nbr, ' ')) = upper(trim(a.acct_nbr, ' '))
        AND upper(trim(l.cust_id, ' ')) = upper(trim(a.cust_id, ' '))
QUALIFY count(*) OVER (PARTITION BY l.acct_nbr, l.cust_id) = 1"""

RESUBMITTED_REQUESTS = f"""
SELECT request_id, first_value(request_id) OVER alike AS first_request_id FROM score_requests
WINDOW alike AS (PARTITION BY {", ".join(SCORING_FIELDS)} ORDER BY submitted_at, request_id)
QUALIFY request_id <> first_request_id"""
