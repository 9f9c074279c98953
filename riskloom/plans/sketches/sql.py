"""DuckDB reference SQL for the exact values that the ledger summaries approximate."""

from riskloom.plans.sql import PAIR_NOT_NULL

HEAVY_COUNTERPARTIES = """
SELECT own_trans_id, count(*) AS estimated_txns, (sum(count(*)) OVER ())::BIGINT AS total_txns
FROM savings_txns WHERE own_trans_id IS NOT NULL GROUP BY 1 QUALIFY 200 * estimated_txns >= total_txns"""

EXACT_COUNTERPARTY_COUNTS = f"""
SELECT acct_nbr, cust_id, count(*) AS txn_count, count(DISTINCT own_trans_acct) FILTER (drcr = 1) AS payees,
    count(DISTINCT own_trans_acct) FILTER (drcr = 2) AS payers FROM savings_txns WHERE {PAIR_NOT_NULL} GROUP BY ALL"""

SORTED_AMOUNTS = """
SELECT coalesce(channel_code, 0) AS channel_code, drcr, list(tx_amt ORDER BY tx_amt) AS amounts
FROM savings_txns WHERE drcr IN (1, 2) AND isfinite(tx_amt) GROUP BY 1, 2"""

EXACT_ACTIVE_ACCOUNTS = """
WITH seen AS (SELECT DISTINCT coalesce(channel_code, 0) AS channel_code, tx_date, acct_nbr FROM savings_txns
    WHERE acct_nbr <> '' AND tx_date IS NOT NULL)
SELECT d.channel_code, d.tx_date, count(DISTINCT acct_nbr) FILTER (seen.tx_date = d.tx_date) AS active_1d,
    count(DISTINCT acct_nbr) FILTER (seen.tx_date > d.tx_date - 7) AS active_7d, count(DISTINCT acct_nbr) AS active_30d
FROM (SELECT DISTINCT channel_code, tx_date FROM seen) d
    JOIN seen ON seen.channel_code = d.channel_code AND seen.tx_date BETWEEN d.tx_date - 29 AND d.tx_date
GROUP BY 1, 2"""
