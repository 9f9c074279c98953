"""DuckDB SQL reference implementations of the network queries."""

from riskloom.plans.sql import ALERTED_ACCOUNTS, TRANSACTIONS

_COUNTERPARTY_EDGES = f"""(SELECT acct_nbr AS src, own_trans_acct AS dst, drcr, tx_date, tx_amt FROM {TRANSACTIONS}
    WHERE acct_nbr <> '' AND own_trans_acct <> '' AND acct_nbr <> own_trans_acct
        AND own_trans_id IS DISTINCT FROM 'ID99999')"""
_TRANSFERS = f"(FROM {_COUNTERPARTY_EDGES} WHERE drcr = 1)"


def _internal_links_sql(condition: str) -> str:
    return f"""
SELECT DISTINCT unnest([acct_nbr, own_trans_acct]) AS src, unnest([own_trans_acct, acct_nbr]) AS dst FROM savings_txns
WHERE {condition} AND acct_nbr <> '' AND own_trans_acct <> '' AND acct_nbr <> own_trans_acct
    AND acct_nbr IN (SELECT acct_nbr FROM accounts) AND own_trans_acct IN (SELECT acct_nbr FROM accounts)"""


INTERNAL_LINKS = _internal_links_sql("true")

SHARED_DEVICE_RINGS = f"""
WITH RECURSIVE links AS ({_internal_links_sql("(same_number_ip = 1 OR same_number_uuid = 1)")}),
reach AS (SELECT src AS acct_nbr, src AS other FROM links
    UNION SELECT acct_nbr, dst FROM reach JOIN links ON src = other)
SELECT reach.acct_nbr, min(other) AS ring_id, count(*) AS ring_size, count(first_alert_dt) AS alerted_members
FROM reach LEFT JOIN {ALERTED_ACCOUNTS} r ON r.acct_nbr = other GROUP BY 1"""

ALERT_HOP_DISTANCE = f"""
WITH RECURSIVE arcs AS (SELECT DISTINCT src, dst FROM {_TRANSFERS}),
reach(acct_nbr, hops, nearest_source) USING KEY (acct_nbr) AS (
    SELECT acct_nbr, 0, acct_nbr FROM {ALERTED_ACCOUNTS}
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_source) FROM reach JOIN arcs ON src = acct_nbr
    WHERE dst NOT IN (SELECT acct_nbr FROM recurring.reach) GROUP BY dst)
SELECT * FROM reach"""

FUNDS_TRACE = f"""
WITH RECURSIVE arcs AS (SELECT DISTINCT src, dst, tx_date FROM {_TRANSFERS}),
reach AS (
    SELECT acct_nbr, true AS is_source, first_alert_dt - 14 AS since FROM {ALERTED_ACCOUNTS}
    UNION SELECT dst, false, tx_date FROM reach JOIN arcs ON src = acct_nbr AND tx_date >= since)
SELECT acct_nbr, bool_or(is_source) AS is_source, min(since) AS exposed_from FROM reach GROUP BY 1"""

_RISK_STEPS = ", ".join(
    f"""step{step + 1} AS MATERIALIZED (
    SELECT n.acct_nbr, n.is_source, n.neighbours, 0.15 * n.risk + 0.85 * sum(p.risk / p.neighbours) AS risk
    FROM step0 n JOIN links ON dst = n.acct_nbr JOIN step{step} p ON p.acct_nbr = src GROUP BY 1, 2, 3, n.risk)"""
    for step in range(10)
)
ALERT_RISK_PROPAGATION = f"""
WITH links AS MATERIALIZED (SELECT src, dst FROM {_TRANSFERS} UNION SELECT dst, src FROM {_TRANSFERS}),
step0 AS MATERIALIZED (
    SELECT *, is_source::INT::DOUBLE AS risk
    FROM (SELECT src AS acct_nbr, src IN (SELECT acct_nbr FROM {ALERTED_ACCOUNTS}) AS is_source, count(*) AS neighbours
        FROM links GROUP BY src)),
{_RISK_STEPS}
SELECT * FROM step10"""

ROUND_TRIP_CYCLES = f"""
WITH legs AS (SELECT src, dst, count(*) AS txns, sum(tx_amt) AS amount FROM {_TRANSFERS}
    WHERE tx_amt > 0 AND isfinite(tx_amt) GROUP BY ALL)
SELECT a.src AS acct_a, b.src AS acct_b, c.src AS acct_c, a.txns + b.txns + c.txns AS txns,
    least(a.amount, b.amount, c.amount) AS circled_amt
FROM legs a JOIN legs b ON b.src = a.dst JOIN legs c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src"""

SHARED_COUNTERPARTY_PAIRS = f"""
WITH telling AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS counterparties
    FROM (FROM (SELECT DISTINCT src, dst FROM {_COUNTERPARTY_EDGES}) QUALIFY count(*) OVER (PARTITION BY dst) <= 50))
SELECT a.src AS acct_a, b.src AS acct_b, count(*) AS shared,
    count(*) / (max(a.counterparties + b.counterparties) - count(*)) AS similarity
FROM telling a JOIN telling b ON a.dst = b.dst AND a.src < b.src GROUP BY 1, 2 HAVING count(*) >= 2"""
