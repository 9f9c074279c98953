"""Statistics relating the numeric account features to the label."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, ln, stddev_samp

from riskloom.functions.predicates import not_null
from riskloom.operators.nulls import fill_nulls
from riskloom.operators.running import cumulative_counts
from riskloom.plans.features.ledger import compute_ledger_features
from riskloom.plans.masters import with_label
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.workspace import checkpoint

NUMERIC_FEATURES = (
    "txn_count",
    "txn_amt_mean",
    "eb_check_sum",
    "mb_check_sum",
    "ip_rate",
    "uuid_rate",
    "virtual_id",
    "drcr_out",
    "drcr_in",
    "tx_time",
)


def build_labelled_features(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row per account-customer pair with label ``y`` and the numeric features as doubles (nulls as 0)."""
    features = compute_ledger_features(
        fill_nulls(ledger.filter(not_null(*PAIR_KEYS))), names=NUMERIC_FEATURES
    )
    return with_label(features, alerts).selectExpr(
        *[f"double(nvl({name}, 0)) AS {name}" for name in NUMERIC_FEATURES], "y"
    )


def summarize_by_label(df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median per feature and label ``y``."""
    unpivoted = _unpivot_features(df)
    group_keys = ["feature", "y"]
    stats = unpivoted.groupBy(*group_keys).agg(
        count("*").alias("pairs"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    histogram = cumulative_counts(
        unpivoted.groupBy(*group_keys, "value").count(), group_keys, "value", ["count"]
    )
    middle_values = histogram.filter(
        "2 * count_below <= count_total AND 2 * (count_below + count) >= count_total"
    )
    medians = middle_values.groupBy(*group_keys).agg(avg("value").alias("median_value"))
    return stats.join(medians, group_keys).select(
        *stats.columns[:-1], "median_value", "max_value"
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of all columns in one pass; null where either column is constant."""
    columns = sorted(df.columns)
    stddevs = [
        f"IF(min({name}) < max({name}), stddev_pop({name}), NULL) AS {name}"
        for name in columns
    ]
    covariances = [
        f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in combinations(columns, 2)
    ]
    stack_rows = [
        f"'{a}', '{b}', try_divide({a}_{b}, {a} * {b})"
        for a, b in combinations(columns, 2)
    ]
    return df.selectExpr(*covariances, *stddevs).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature_a, feature_b, correlation)"
    )


def compute_information_values(df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Bin each feature by exact quantiles and compute weight of evidence per bin and information value per feature.

    Tied values share a bin. Class counts are smoothed by adding 0.5, so that single-class bins stay finite.
    """
    unpivoted = _unpivot_features(df)
    histogram = unpivoted.groupBy("feature", "value").agg(
        count("*").alias("count"), F.sum("y").alias("alerted")
    )
    binned = (
        cumulative_counts(histogram, ["feature"], "value", ["count"])
        .groupBy(
            "feature",
            expr(f"int({num_bins} * count_below DIV count_total)").alias("bin"),
        )
        .agg(
            F.min("value").alias("low_value"),
            F.sum("alerted").alias("alerted"),
            expr("sum(count - alerted) AS others"),
        )
    )
    feature_window = Window.partitionBy("feature")
    p, q = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(feature_window)
        for name in ("alerted", "others")
    )
    with_woe = binned.withColumns({"woe": ln(p / q), "excess": p - q})
    return with_woe.withColumn(
        "information_value", expr("sum(excess * woe)").over(feature_window)
    ).drop("excess")


def _unpivot_features(df: DataFrame) -> DataFrame:
    """Unpivot to one row per pair and feature.

    The computed values become shuffle keys, so they are checkpointed first to keep them stable.
    """
    return checkpoint(df).unpivot("y", None, "feature", "value")
