"""The labelled account feature table and the two jobs that export it as CSV."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.predicates import not_null, presence_label
from riskloom.operators.joins import attach_features, outer_join
from riskloom.operators.nulls import fill_nulls, missing_to_null
from riskloom.operators.rows import order_by_keys, project
from riskloom.operators.skew import HotKeys
from riskloom.plans.features.ledger import (
    BANK_RULES,
    FEATURE_INPUTS,
    FEATURE_TYPES,
    FeatureRules,
    compute_ledger_features,
)
from riskloom.plans.features.untyped import UntypedFeatures
from riskloom.schemas import PAIR_KEYS, SchemaError, require_columns
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.catalog import read_table
from riskloom.sources.csv import read_cells, read_csv, write_csv
from riskloom.sources.workspace import materialize, materialize_unless_small

Profile = Literal["filled", "raw"]

COMPLETION_MARKER = "_COMPLETE.json"
INVALID_CELLS_DIR = "_bad_cells"


def build_feature_table(
    accounts: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    ledger: DataFrame,
    profile: Profile = "filled",
    rules: FeatureRules = BANK_RULES,
) -> DataFrame:
    """Build a table of the keys, the other account, alert and customer columns, the 13 ledger features and ``y``.

    The ``filled`` profile first fills numeric nulls with 0 and string nulls with '', including in keys. The ``raw``
    profile keeps nulls: means and modes ignore them, account, alert and customer joins are null-safe, and transactions
    with a null key column are dropped. Both profiles use full outer joins, so unmatched rows from any table are kept
    and duplicate keys multiply rows. The label ``y`` indicates whether the row has an alert date; the date itself is
    dropped to prevent label leakage.
    """
    require_columns(accounts, PAIR_KEYS, "the account table")
    require_columns(alerts, [*PAIR_KEYS, "data_dt"], "the alert table")
    require_columns(customers, ["cust_id"], "the customer table")
    require_columns(ledger, [*PAIR_KEYS, *FEATURE_INPUTS], "the ledger")
    ledger = ledger.select(*PAIR_KEYS, *FEATURE_INPUTS)

    if profile == "filled":
        accounts, customers, ledger = map(fill_nulls, (accounts, customers, ledger))
        alerts = fill_nulls(alerts, as_text=["data_dt"])
    elif profile == "raw":
        accounts, alerts, customers, ledger = map(
            missing_to_null, (accounts, alerts, customers, ledger)
        )
        ledger = ledger.filter(not_null(*PAIR_KEYS))
    else:
        raise ValueError(f"the profile is 'filled' or 'raw', not {profile!r}")

    return _build_labelled_table(
        accounts,
        alerts,
        customers,
        compute_ledger_features(ledger, rules=rules),
        null_safe=profile == "raw",
    )


def _build_labelled_table(
    accounts: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    features: DataFrame,
    null_safe: bool,
) -> DataFrame:
    hot_customers = _find_hot_customers(accounts, alerts)
    base = build_account_base(accounts, alerts, customers, null_safe, hot_customers)
    if "y" in map(str.lower, base.columns):
        raise SchemaError("the input already has a column named like the label: y")
    joined = attach_features(
        base,
        features,
        on=PAIR_KEYS,
        like=_get_hot_key_source(union_pair_keys(accounts, alerts), hot_customers),
    )
    return project(joined.withColumn("y", presence_label("data_dt")), drop=["data_dt"])


def build_account_base(
    accounts: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    null_safe: bool = False,
    hot_customers: HotKeys | None = None,
) -> DataFrame:
    """Join accounts to alerts and then to customers, keeping unmatched rows from all three tables.

    Pass ``hot_customers`` to reuse hot ``cust_id`` values already detected across accounts and alerts.
    """
    hot_keys = (
        _find_hot_customers(accounts, alerts)
        if hot_customers is None
        else hot_customers
    )
    accounts_with_alerts = outer_join(
        accounts,
        alerts,
        PAIR_KEYS,
        null_safe=null_safe,
        left_like=_get_hot_key_source(accounts, hot_keys),
    )
    return outer_join(
        accounts_with_alerts,
        customers,
        ["cust_id"],
        null_safe=null_safe,
        left_like=hot_keys,
    )


def _find_hot_customers(accounts: DataFrame, alerts: DataFrame) -> HotKeys:
    return HotKeys.unless_small(union_pair_keys(accounts, alerts), ["cust_id"])


def _get_hot_key_source(
    pairs: DataFrame, hot_customers: HotKeys
) -> DataFrame | HotKeys:
    """Return ``pairs`` for skew detection, or no hot keys if no customer is hot: a hot pair implies a hot customer."""
    return pairs if hot_customers else HotKeys(PAIR_KEYS)


def union_pair_keys(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union the key columns of both tables so that hot keys can be detected without computing a join."""
    return accounts.select(*PAIR_KEYS).union(alerts.select(*PAIR_KEYS))


def run_catalog_job(
    spark: SparkSession,
    job_name: str,
    database: str,
    accounts_table: str,
    alerts_table: str,
    customers_table: str,
    ledger_table: str,
    output_path: str,
    single_file: bool = True,
) -> DataFrame:
    """Build the ``filled`` table from four catalog tables, write it to ``output_path`` as CSV, and return it.

    By default the output is a single file with a header, regardless of size. If ``single_file`` is false, each task
    writes its own part file. The joins and aggregation run in parallel either way. The completion marker is written
    last: output without it is incomplete, and the next run overwrites any partial output.
    """
    inputs = [
        read_table(spark, database, name)
        for name in (accounts_table, alerts_table, customers_table, ledger_table)
    ]
    feature_table = materialize(build_feature_table(*inputs))
    write_csv(_with_file_headers(feature_table), output_path, single_file=single_file)
    num_files = sum(
        name.endswith(".csv") for name in files.list_folder(spark, output_path)
    )
    files.create_json(
        spark,
        f"{output_path}/{COMPLETION_MARKER}",
        {"job": job_name, "rows": feature_table.count(), "files": num_files},
    )
    return feature_table


def is_complete(spark: SparkSession, output_path: str) -> bool:
    """Return whether a catalog job has finished writing ``output_path``."""
    return files.exists(spark, f"{output_path}/{COMPLETION_MARKER}")


def run_file_job(
    spark: SparkSession,
    accounts_path: str,
    alerts_path: str,
    customers_path: str,
    ledger_path: str,
    output_path: str,
    multiline_ledger: bool | None = None,
) -> DataFrame:
    """Build and return the ``raw`` table from four CSV extracts, overwriting ``output_path`` with CSV sorted by key.

    Columns are resolved by name. Keys are read as strings, while code and pass-through column types are inferred from
    all their values, so a code such as 'ATM' is preserved. Unparseable values in numeric ledger columns are treated as
    null; their counts per pair and column are written as CSV to ``INVALID_CELLS_DIR`` under ``output_path``.

    The ledger is parsed once, and only its per-pair aggregates are materialized. Set ``multiline_ledger`` to specify
    whether its values contain line breaks and skip auto-detection.
    """
    key_types = dict.fromkeys(PAIR_KEYS, "string")
    *master_tables, ledger_aggregates = run_concurrently(
        spark,
        lambda: materialize_unless_small(
            read_csv(spark, accounts_path, key_types, infer=True)
        ),
        lambda: materialize_unless_small(
            read_csv(spark, alerts_path, {**key_types, "data_dt": "string"}, infer=True)
        ),
        lambda: materialize_unless_small(
            read_csv(spark, customers_path, {"cust_id": "string"}, infer=True)
        ),
        lambda: UntypedFeatures.of(
            read_cells(
                spark,
                ledger_path,
                [*PAIR_KEYS, *FEATURE_INPUTS],
                multiline=multiline_ledger,
            )
        ),
    )
    # Materialize first: a global sort reads its input twice, once to sample the range partition bounds.
    feature_table = materialize(
        _build_labelled_table(
            *master_tables,
            ledger_aggregates.features().drop("bad_cells"),
            null_safe=True,
        )
    )
    write_csv(
        _with_file_headers(order_by_keys(feature_table, PAIR_KEYS)).withColumnRenamed(
            "y", "Y"
        ),
        output_path,
    )
    write_csv(
        ledger_aggregates.bad_cells(),
        f"{output_path}/{INVALID_CELLS_DIR}",
        mode="error",
    )
    return feature_table


def _with_file_headers(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: name.upper() for name in [*PAIR_KEYS, *FEATURE_TYPES]}
    )
