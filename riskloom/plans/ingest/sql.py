"""DuckDB reference SQL for the validation and export queries."""

from collections.abc import Mapping

from riskloom.operators.nulls import MISSING_MARKERS
from riskloom.plans.sql import FILLED_LEDGER, HOUR
from riskloom.schemas import ACCOUNTS, SCORING_FIELDS

FILL_NULLS_BY_TYPE = f"SELECT *, {HOUR} AS tx_time_num FROM {FILLED_LEDGER}"

LEDGER_VALIDATION = f"""
SELECT txn_id, count(*) AS copies, faults, faults = '' AS accepted
FROM (SELECT txn_id, concat_ws(',',
    CASE WHEN trim(coalesce(acct_nbr, ''), ' ') = '' OR trim(coalesce(cust_id, ''), ' ') = '' THEN 'key' END,
    CASE WHEN tx_date IS NULL THEN 'date' END,
    CASE WHEN {HOUR} >= 0 AND {HOUR} < 24 THEN NULL ELSE 'hour' END,
    CASE WHEN drcr IN (1, 2) THEN NULL ELSE 'direction' END,
    CASE WHEN isfinite(tx_amt) THEN NULL ELSE 'amount' END,
    CASE WHEN mb_check < 0 OR eb_check < 0 THEN 'inquiries' END,
    CASE WHEN same_number_ip NOT IN (0, 1) OR same_number_uuid NOT IN (0, 1) THEN 'flag' END,
    CASE WHEN day_of_week < 0 OR day_of_week > 6 THEN 'weekday' END) AS faults FROM savings_txns)
GROUP BY txn_id, faults"""


def _flag_check_sql(column: str) -> str:
    return f"CASE WHEN trim({column}, ' ') IN ('0', '1') THEN NULL ELSE '{column}' END"


REQUEST_VALIDATION = f"""
SELECT request_id, direction AS drcr, concat_ws(',',
    CASE WHEN trim(coalesce(acct_nbr, ''), ' ') = '' THEN 'acct_nbr' END,
    CASE WHEN trim(coalesce(cust_id, ''), ' ') = '' THEN 'cust_id' END,
    CASE WHEN direction IS NULL THEN 'drcr' END,
    CASE WHEN isfinite(tx_amt) THEN NULL ELSE 'tx_amt' END,
    {_flag_check_sql("same_number_ip")}, {_flag_check_sql("same_number_uuid")},
    CASE WHEN day_of_week IN (0, 1, 2, 3, 4, 5, 6) THEN NULL ELSE 'day_of_week' END,
    {_flag_check_sql("cancel_no_contact")}, {_flag_check_sql("is_digital")}) AS bad_fields, bad_fields = '' AS accepted
FROM (SELECT *, CASE WHEN trim(drcr, ' ') IN ('1', 'D', 'd') THEN 1 WHEN trim(drcr, ' ') IN ('2', 'C', 'c') THEN 2 END
    AS direction FROM score_requests)"""


def _empty_to_null_sql(fields: Mapping[str, str]) -> str:
    return ", ".join(
        f"nullif({name}, '') AS {name}" if dtype == "string" else name
        for name, dtype in fields.items()
    )


CSV_EXPORT_ROUND_TRIP = (
    f"SELECT request_id, {_empty_to_null_sql(SCORING_FIELDS)} FROM score_requests"
)
CSV_SINK = f"SELECT {_empty_to_null_sql(ACCOUNTS)} FROM accounts"
CATALOG_SCAN = "SELECT * FROM accounts"
CSV_SCAN = f"""
SELECT CASE WHEN cust_id NOT IN {MISSING_MARKERS} THEN cust_id END AS cust_id,
    nullif(aum_amt, 'NaN'::DOUBLE) AS aum_amt,
    date_of_birth::BIGINT AS date_of_birth, yearlyincomelevel::BIGINT AS yearlyincomelevel, cnty_cd::BIGINT AS cnty_cd
FROM bank_customers"""
