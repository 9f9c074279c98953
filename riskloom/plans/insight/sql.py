"""DuckDB reference SQL for the label and drift analyses."""

from riskloom.plans.sql import (
    ACCOUNT_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    FIRST_ALERTS,
    HOUR,
    TRANSACTIONS,
    PAIR_NOT_NULL,
    period,
)

_LABELLED = f"{TRANSACTIONS} LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id)"
_FEATURES = f"""(
    SELECT acct_nbr, cust_id, count(*)::DOUBLE AS txn_count, avg(coalesce(tx_amt, 0)) AS txn_amt_mean,
        avg(coalesce(eb_check, 0)::DOUBLE) AS eb_check_sum, avg(coalesce(mb_check, 0)::DOUBLE) AS mb_check_sum,
        avg(coalesce(same_number_ip, 0)::DOUBLE) AS ip_rate, avg(coalesce(same_number_uuid, 0)::DOUBLE) AS uuid_rate,
        count(*) FILTER (own_trans_id = 'ID99999') AS virtual_id, count(*) FILTER (drcr = 1) AS drcr_out,
        count(*) FILTER (drcr = 2) AS drcr_in, count(*) FILTER ({HOUR} BETWEEN 0 AND 6) AS tx_time,
        (count(first_alert_dt) > 0)::INT AS y
    FROM savings_txns LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id) WHERE {PAIR_NOT_NULL} GROUP BY 1, 2)"""
_UNPIVOTED_FEATURES = f"(UNPIVOT {_FEATURES} ON COLUMNS(* EXCLUDE (acct_nbr, cust_id, y)) INTO NAME feature VALUE x)"

FEATURE_LABEL_CONTRAST = f"""
SELECT feature, y, count(*) AS pairs, avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value,
    median(x) AS median_value, max(x) AS max_value FROM {_UNPIVOTED_FEATURES} GROUP BY 1, 2"""

FEATURE_CORRELATIONS = f"""
WITH v AS (UNPIVOT {_FEATURES} ON COLUMNS(* EXCLUDE (acct_nbr, cust_id)) INTO NAME feature VALUE x)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM v a JOIN v b USING (acct_nbr, cust_id) WHERE a.feature < b.feature GROUP BY 1, 2"""

FEATURE_INFORMATION_VALUE = f"""
WITH bins AS (
    SELECT feature, bin, min(x) AS low_value, sum(y)::BIGINT AS alerted, sum(1 - y)::BIGINT AS "others"
    FROM (SELECT *, (10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1)
        // count(*) OVER (PARTITION BY feature))::INT AS bin FROM {_UNPIVOTED_FEATURES}) GROUP BY 1, 2),
shares AS (
    SELECT *, (alerted + 0.5) / sum(alerted + 0.5) OVER (PARTITION BY feature) AS p,
        ("others" + 0.5) / sum("others" + 0.5) OVER (PARTITION BY feature) AS q FROM bins)
SELECT * EXCLUDE (p, q), ln(p / q) AS woe, sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS information_value
FROM shares"""

ALERT_RATE_CUBE = f"""
SELECT coalesce(d1, 'all') AS is_digital, coalesce(d2, 'all') AS cancel_no_contact,
    coalesce(d3, 'all') AS yearlyincomelevel, coalesce(d4, 'all') AS cnty_cd,
    count(*) AS pairs, count(first_alert_dt) AS alerted, alerted / pairs AS alert_rate
FROM (SELECT coalesce(is_digital::VARCHAR, 'unknown') AS d1, coalesce(cancel_no_contact::VARCHAR, 'unknown') AS d2,
        coalesce(yearlyincomelevel::VARCHAR, 'unknown') AS d3, coalesce(cnty_cd::VARCHAR, 'unknown') AS d4,
            first_alert_dt
    FROM {ACCOUNT_ATTRIBUTES} LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id)
        LEFT JOIN {CUSTOMER_ATTRIBUTES} USING (cust_id))
GROUP BY CUBE (d1, d2, d3, d4) HAVING pairs > 0"""

BRANCH_STAFF_EXPOSURE = f"""
SELECT ['employee', 'branch', 'bank'][1 + grouping(branch_no) + grouping(emp_no)] AS grain, branch_no, emp_no,
    count(*) AS txns, count(first_alert_dt) AS alerted_txns,
    count(DISTINCT (acct_nbr, cust_id)) FILTER (first_alert_dt IS NOT NULL) AS alerted_pairs,
    coalesce(sum(tx_amt) FILTER (first_alert_dt IS NOT NULL), 0) AS alerted_amt
FROM {_LABELLED} GROUP BY ROLLUP (branch_no, emp_no)"""

HOUR_WEEKDAY_ACTIVITY = f"""
SELECT *, alerted_txns / nullif(sum(alerted_txns) OVER (), 0) AS alerted_share,
    other_txns / nullif(sum(other_txns) OVER (), 0) AS other_share
FROM (SELECT CASE WHEN day_of_week BETWEEN 0 AND 6 THEN day_of_week ELSE -1 END AS day_of_week,
        CASE WHEN {HOUR} >= 0 AND {HOUR} < 24 THEN floor({HOUR})::INT ELSE -1 END AS tx_hour,
        count(first_alert_dt) AS alerted_txns, count(*) - count(first_alert_dt) AS other_txns
    FROM {_LABELLED} GROUP BY 1, 2)"""

ALERT_LEAD_UP = f"""
SELECT tx_date - first_alert_dt AS day_offset, count(DISTINCT (acct_nbr, cust_id)) AS active_pairs, count(*) AS txns,
    coalesce(sum(tx_amt) FILTER (drcr = 1), 0) AS out_amt, coalesce(sum(tx_amt) FILTER (drcr = 2), 0) AS in_amt,
    avg(coalesce(same_number_ip, 0)) AS ip_rate, avg(coalesce(same_number_uuid, 0)) AS uuid_rate
FROM {_LABELLED} WHERE day_offset IS NOT NULL GROUP BY 1"""

MONTHLY_INPUT_DRIFT = f"""
WITH v AS (
    SELECT {period("tx_date")} AS booked, field, x FROM {TRANSACTIONS} UNPIVOT INCLUDE NULLS (x FOR field IN
        (channel_code, trn_code, drcr, mb_check, eb_check, same_number_ip, same_number_uuid))
            WHERE tx_date IS NOT NULL),
months AS (SELECT booked AS period, lag(booked) OVER (ORDER BY booked) AS previous_period FROM v GROUP BY booked),
shares AS (
    SELECT field, period, previous_period, now / sum(now) OVER w AS p, earlier / sum(earlier) OVER w AS q
    FROM (SELECT field, period, previous_period, x, count(*) FILTER (booked = period) + 0.5 AS now,
            count(*) FILTER (booked = previous_period) + 0.5 AS earlier
        FROM v JOIN months ON booked BETWEEN previous_period AND period GROUP BY ALL)
    WINDOW w AS (PARTITION BY field, period))
SELECT field, period, previous_period, count(*) AS categories, sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL"""

SCORECARD_RULE_MINING = f"""
WITH signed AS (
    SELECT DISTINCT acct_nbr, cust_id, first_alert_dt IS NOT NULL AS alerted, list_sort(list_distinct([
        IF(same_number_ip = 1, 'shared_ip', NULL), IF(same_number_uuid = 1, 'shared_uuid', NULL),
        IF({HOUR} BETWEEN 0 AND 6, 'early_morning', NULL), IF(own_trans_id = 'ID99999', 'virtual_counterparty', NULL),
        IF(mb_check > 0, 'mobile_inquiry', NULL), IF(eb_check > 0, 'web_inquiry', NULL),
        'drcr=' || drcr, 'channel_code=' || channel_code, 'trn_code=' || trn_code])) AS signs
    FROM {_LABELLED} WHERE {PAIR_NOT_NULL}),
covered AS (
    SELECT DISTINCT acct_nbr, cust_id, alerted, coalesce(array_to_string(
        [signs[i + 1] FOR i IN range(len(signs)) IF (subset >> i) & 1 = 1], ','), '') AS rule
    FROM (SELECT *, unnest(range(1 << len(signs))) AS subset FROM signed)),
counted AS (SELECT rule, count(*) AS pairs, count(*) FILTER (alerted) AS alerted_pairs FROM covered GROUP BY rule)
SELECT own.*, own.alerted_pairs / own.pairs / (bank.alerted_pairs / bank.pairs) AS lift
FROM counted own JOIN counted bank ON bank.rule = ''
WHERE own.alerted_pairs >= 3 AND 50 * own.alerted_pairs >= bank.alerted_pairs
    AND own.alerted_pairs * bank.pairs >= 2 * own.pairs * bank.alerted_pairs
"""
