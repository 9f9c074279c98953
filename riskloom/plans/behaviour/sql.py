"""DuckDB reference queries that define the expected results of the behaviour reports."""

from riskloom.plans.sql import (
    CUSTOMER_ATTRIBUTES,
    FIRST_ALERTS,
    TRANSACTIONS,
    PAIR_NOT_NULL,
    period,
)

COUNTERPARTY_PROFILE = f"""
SELECT own_trans_id, own_trans_id = 'ID99999' AS is_virtual, count(*) AS txns,
    count(DISTINCT (acct_nbr, cust_id)) FILTER (drcr = 1) AS payer_pairs,
    count(DISTINCT (acct_nbr, cust_id)) FILTER (drcr = 2) AS payee_pairs,
    count(DISTINCT (acct_nbr, cust_id)) FILTER (first_alert_dt IS NOT NULL) AS alerted_pairs,
    coalesce(sum(tx_amt) FILTER (drcr = 1), 0) AS received_amt, coalesce(sum(tx_amt) FILTER (drcr = 2), 0) AS sent_amt
FROM {TRANSACTIONS} LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id)
WHERE {PAIR_NOT_NULL} AND own_trans_id IS NOT NULL GROUP BY 1"""

TOP_PAYEES = f"""
SELECT acct_nbr, row_number() OVER (PARTITION BY acct_nbr ORDER BY paid_amt DESC, own_trans_acct)::INT AS payee_rank,
    own_trans_acct, txns, paid_amt, paid_amt / sum(paid_amt) OVER (PARTITION BY acct_nbr) AS share
FROM (SELECT acct_nbr, own_trans_acct, count(*) AS txns, sum(tx_amt) AS paid_amt FROM {TRANSACTIONS}
    WHERE drcr = 1 AND tx_amt > 0 AND isfinite(tx_amt) AND acct_nbr <> '' AND own_trans_acct <> '' GROUP BY ALL)
QUALIFY payee_rank <= 3"""

PASS_THROUGH_DAYS = f"""
SELECT acct_nbr, tx_date, count(*) FILTER (drcr = 2) AS in_txns, count(*) FILTER (drcr = 1) AS out_txns,
    sum(tx_amt) FILTER (drcr = 2) AS in_amt, sum(tx_amt) FILTER (drcr = 1) AS out_amt
FROM {TRANSACTIONS} WHERE acct_nbr <> '' AND tx_date IS NOT NULL AND tx_amt > 0 AND isfinite(tx_amt)
GROUP BY 1, 2 HAVING in_amt >= 10000 AND 9 * in_amt <= 10 * out_amt AND 10 * out_amt <= 11 * in_amt"""

DORMANT_REACTIVATIONS = f"""
WITH woken AS (
    SELECT acct_nbr, tx_date AS wake_dt,
        tx_date - lag(tx_date) OVER (PARTITION BY acct_nbr ORDER BY tx_date) AS gap_days
    FROM (SELECT DISTINCT acct_nbr, tx_date FROM savings_txns WHERE acct_nbr <> '' AND tx_date IS NOT NULL)
    QUALIFY gap_days >= 30)
SELECT woken.acct_nbr, wake_dt, gap_days, count(*) AS week_txns,
    coalesce(sum(tx_amt) FILTER (drcr = 1), 0) AS week_out_amt,
    EXISTS (FROM accounts a WHERE a.acct_nbr = woken.acct_nbr AND cancel_no_contact = 1) AS dormancy_lifted
FROM woken JOIN {TRANSACTIONS} t ON t.acct_nbr = woken.acct_nbr AND tx_date BETWEEN wake_dt AND wake_dt + 6
GROUP BY 1, 2, 3"""

AVERAGE_DAILY_BALANCE = f"""
WITH closings AS (
    SELECT acct_nbr, tx_date, arg_max(pb_bal, txn_id) AS balance FROM savings_txns
    WHERE acct_nbr <> '' AND tx_date IS NOT NULL AND isfinite(pb_bal) GROUP BY ALL),
calendar AS (
    SELECT acct_nbr, unnest(generate_series(min(tx_date), (SELECT max(tx_date) FROM savings_txns)))::INT AS tx_date
    FROM closings GROUP BY 1)
SELECT acct_nbr, {period("calendar.tx_date")} AS period, count(*)::INT AS covered_days, avg(balance) AS avg_balance,
    min(balance) AS min_balance, max(balance) AS max_balance
FROM calendar ASOF JOIN closings USING (acct_nbr, tx_date) GROUP BY 1, 2"""

PEER_PERCENTILES = f"""
SELECT acct_nbr, cust_id, yearlyincomelevel, txn_amt_sum,
    percent_rank() OVER (PARTITION BY yearlyincomelevel ORDER BY txn_amt_sum) AS band_percentile,
    percent_rank() OVER (ORDER BY txn_amt_sum) AS bank_percentile
FROM (SELECT acct_nbr, cust_id, coalesce(sum(tx_amt), 0) AS txn_amt_sum FROM savings_txns
    WHERE {PAIR_NOT_NULL} GROUP BY ALL)
    LEFT JOIN {CUSTOMER_ATTRIBUTES} USING (cust_id)"""
