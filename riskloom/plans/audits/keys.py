"""Join key audits for the four extracts: orphan keys retained by outer joins and row duplication from join fan-out."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, translate, trim

from riskloom.functions.predicates import not_null
from riskloom.operators.joins import lookup, outer_join
from riskloom.operators.nulls import fill_nulls
from riskloom.operators.rows import union_by_name
from riskloom.schemas import ACCOUNT_FIELDS, PAIR_KEYS
from riskloom.sources.workspace import materialize_unless_small


def audit_key_coverage(
    accounts: DataFrame, alerts: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count account-customer pairs and their ledger rows, grouped by which tables contain the pair."""
    flags = _count_rows_per_pair(accounts, alerts, customers, ledger).selectExpr(
        "account_rows > 0 AS in_accounts",
        "alert_rows > 0 AS in_alerts",
        "ledger_rows > 0 AS in_ledger",
        "customer_rows > 0 AS has_customer",
        "acct_nbr IS NULL OR cust_id IS NULL AS null_key",
        "ledger_rows",
    )
    return flags.groupBy(*flags.columns[:-1]).agg(
        count("*").alias("pairs"), F.sum("ledger_rows").alias("ledger_rows")
    )


def audit_join_fanout(
    accounts: DataFrame, alerts: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return pairs that fan out to multiple rows in the ``filled`` feature table, with their excess transaction count.

    ``mixed_label`` flags pairs with both a dated and an undated alert, which produce conflicting labels.
    """
    counts = _count_rows_per_pair(
        *[
            fill_nulls(df, only=PAIR_KEYS)
            for df in (accounts, alerts, customers, ledger)
        ]
    )
    output_rows = "greatest(account_rows, 1) * greatest(alert_rows, 1) * greatest(customer_rows, 1)"
    return counts.filter(
        f"account_rows + alert_rows > 0 AND {output_rows} > 1"
    ).selectExpr(
        *PAIR_KEYS,
        "account_rows",
        "alert_rows",
        "customer_rows",
        f"{output_rows} AS output_rows",
        f"({output_rows} - 1) * ledger_rows AS excess_txns",
        "dated_alerts > 0 AND dated_alerts < alert_rows AS mixed_label",
    )


def find_misspelt_keys(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find ledger pairs missing from the account master that match exactly one master pair once trimmed and uppercased.

    Each becomes an orphan row in the feature table, and its ``ledger_rows`` are not attributed to the correct account.
    """
    normalized_keys = {
        f"tidy_{name}": translate(trim(name), ascii_lowercase, ascii_uppercase)
        for name in PAIR_KEYS
    }
    raw_key = struct(*PAIR_KEYS)
    unambiguous_master_keys = (
        accounts.filter(not_null(*PAIR_KEYS))
        .withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(F.min(raw_key).alias("master"), F.max(raw_key).alias("last"))
        .filter("master = last")
    )
    ledger_counts = materialize_unless_small(
        ledger.filter(not_null(*PAIR_KEYS))
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("ledger_rows"))
    )
    return (
        lookup(
            ledger_counts.withColumns(normalized_keys),
            unambiguous_master_keys,
            list(normalized_keys),
            "inner",
        )
        .filter(raw_key != col("master"))
        .selectExpr(
            *PAIR_KEYS,
            *[f"master.{name} AS master_{name}" for name in PAIR_KEYS],
            "ledger_rows",
        )
    )


def join_master_to_requests(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Outer join master account fields (suffix _x) to staff-entered request fields (suffix _y) on null-safe keys."""
    return outer_join(
        accounts,
        requests.select(*PAIR_KEYS, "request_id", *ACCOUNT_FIELDS),
        PAIR_KEYS,
        null_safe=True,
    )


def _count_rows_per_pair(
    accounts: DataFrame, alerts: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count each pair's rows in the four tables, aggregating a union of the keys to avoid full outer joins."""
    keys = union_by_name(
        [
            accounts.selectExpr(*PAIR_KEYS, "true AS account_rows"),
            alerts.selectExpr(
                *PAIR_KEYS, "true AS alert_rows", "data_dt AS dated_alerts"
            ),
            ledger.selectExpr(*PAIR_KEYS, "true AS ledger_rows"),
        ]
    )
    pair_counts = keys.groupBy(*PAIR_KEYS).agg(
        *[count(name).alias(name) for name in keys.columns if name not in PAIR_KEYS]
    )
    customer_counts = customers.groupBy("cust_id").agg(
        count("*").alias("customer_rows")
    )
    return lookup(
        materialize_unless_small(pair_counts), customer_counts, ["cust_id"]
    ).fillna(0, ["customer_rows"])
