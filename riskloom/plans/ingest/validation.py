"""Validate the ledger and scoring requests, splitting each into accepted and quarantined records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnull, trim

from riskloom.functions.calendar import hour_of_day
from riskloom.functions.numbers import is_finite_sql
from riskloom.functions.predicates import matching_condition_names
from riskloom.schemas import (
    DIRECTION_ALIASES,
    INCOMING,
    LEDGER,
    OUTGOING,
    SCORING_FIELDS,
    quoted,
    require_columns,
    require_types,
)
from riskloom.session import map_concurrently
from riskloom.sources.parquet import write_table


def get_ledger_checks() -> dict[str, Column]:
    """Return the failure condition for each ledger validation rule. Nulls pass the last three rules."""
    return {
        "key": expr("(trim(acct_nbr) <> '' AND trim(cust_id) <> '') IS NOT TRUE"),
        "date": isnull("tx_date"),
        "hour": isnull(hour_of_day()),
        "direction": expr(f"(drcr IN ({OUTGOING}, {INCOMING})) IS NOT TRUE"),
        "amount": expr(f"({is_finite_sql('tx_amt')}) IS NOT TRUE"),
        "inquiries": expr("mb_check < 0 OR eb_check < 0"),
        "flag": expr("same_number_ip NOT IN (0, 1) OR same_number_uuid NOT IN (0, 1)"),
        "weekday": expr("day_of_week NOT BETWEEN 0 AND 6"),
    }


def validate_ledger(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Validate each transaction against the ranges that features and scoring assume, and return the results.

    Writes the deduplicated transactions, unchanged apart from the added ``copies`` and ``faults`` columns, to
    ``postings/status=accepted`` or ``postings/status=quarantined``, and the failure count per rule to
    ``rule_counts``. Raises ``SchemaError`` before processing if a column is missing or has the wrong type.
    """
    require_types(ledger, LEDGER, "the ledger")
    checks = get_ledger_checks()
    validated = (
        ledger.groupBy(*map(quoted, ledger.columns))
        .agg(count("*").alias("copies"))
        .withColumn("faults", matching_condition_names(checks))
        .withColumn("status", expr("IF(faults = '', 'accepted', 'quarantined')"))
    )
    stored = write_table(validated, f"{output_dir}/postings", partition_by=["status"])
    failure_counts = stored.filter("status = 'quarantined'").selectExpr(
        *[f"count_if(find_in_set('{rule}', faults) > 0) AS {rule}" for rule in checks]
    )
    write_table(
        failure_counts.unpivot([], list(checks), "rule", "txns"),
        f"{output_dir}/rule_counts",
    )
    return stored.selectExpr("txn_id", "copies", "faults", "faults = '' AS accepted")


def parse_request_direction() -> Column:
    """Map a request's ``drcr`` to the ledger direction code, or null if the value is unrecognised."""
    cases = " ".join(
        f"WHEN trim(drcr) IN {aliases} THEN {code}"
        for code, aliases in DIRECTION_ALIASES.items()
    )
    return expr(f"CASE {cases} END")


def get_request_checks() -> dict[str, Column]:
    """Return the failure condition for each validated request field. Surrounding spaces are ignored; nulls fail."""

    def is_not_true(condition: str) -> Column:
        return expr(f"({condition}) IS NOT TRUE")

    def is_invalid_flag(column: str) -> Column:
        return is_not_true(f"trim({column}) IN ('0', '1')")

    return {
        "acct_nbr": is_not_true("trim(acct_nbr) <> ''"),
        "cust_id": is_not_true("trim(cust_id) <> ''"),
        "drcr": isnull(parse_request_direction()),
        "tx_amt": is_not_true(is_finite_sql("tx_amt")),
        "same_number_ip": is_invalid_flag("same_number_ip"),
        "same_number_uuid": is_invalid_flag("same_number_uuid"),
        "day_of_week": is_not_true(
            "day_of_week BETWEEN 0 AND 6 AND day_of_week = rint(day_of_week)"
        ),
        "cancel_no_contact": is_invalid_flag("cancel_no_contact"),
        "is_digital": is_invalid_flag("is_digital"),
    }


def validate_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Validate each scoring request and return the results.

    Writes valid requests to ``accepted``, with strings trimmed and a numeric direction code. Writes invalid requests
    to ``quarantine``, unchanged apart from the added ``bad_fields`` column.
    """
    require_columns(requests, ["request_id", *SCORING_FIELDS], "the request log")
    validated = requests.withColumn(
        "bad_fields", matching_condition_names(get_request_checks())
    )
    trimmed_columns = {
        name: trim(name) for name, dtype in SCORING_FIELDS.items() if dtype == "string"
    }
    splits = {
        "accepted": validated.filter("bad_fields = ''")
        .withColumns({**trimmed_columns, "drcr": parse_request_direction()})
        .drop("bad_fields"),
        "quarantine": validated.filter("bad_fields <> ''"),
    }
    valid, invalid = map_concurrently(
        requests.sparkSession,
        lambda name: write_table(splits[name], f"{output_dir}/{name}"),
        splits,
    )
    results = valid.selectExpr("request_id", "drcr", "'' AS bad_fields").unionByName(
        invalid.select(
            "request_id", parse_request_direction().alias("drcr"), "bad_fields"
        )
    )
    return results.withColumn("accepted", expr("bad_fields = ''"))
