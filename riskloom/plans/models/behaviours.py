"""Models on six behavioural account features: interpretable risk weights, segmentation and anomaly scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, ln

from riskloom.functions.measures import rate, row_count
from riskloom.functions.predicates import not_null
from riskloom.plans.masters import with_label
from riskloom.plans.postings import is_outgoing
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.parquet import write_table
from riskloom.sources.workspace import checkpoint

BEHAVIOUR_FEATURES = (
    "log_txn_count",
    "out_share",
    "eb_check_sum",
    "mb_check_sum",
    "ip_rate",
    "uuid_rate",
)
_SCALED_COLUMNS = [f"scaled_{name}" for name in BEHAVIOUR_FEATURES]


@dataclass(frozen=True)
class BehaviourFeatures:
    """Behavioural features per account-customer pair, both raw and standardised (z-scores) as ``scaled_<name>``.

    A constant feature is scaled to 0 and has zeros in ``correlation``.
    """

    table: DataFrame
    correlation: np.ndarray

    @classmethod
    def of(cls, ledger: DataFrame) -> BehaviourFeatures:
        features = checkpoint(
            ledger.filter(not_null(*PAIR_KEYS))
            .groupBy(*PAIR_KEYS)
            .agg(
                row_count().alias("txn_count"),
                ln(row_count()).alias("log_txn_count"),
                rate(is_outgoing().cast("int")).alias("out_share"),
                rate("eb_check").alias("eb_check_sum"),
                rate("mb_check").alias("mb_check_sum"),
                rate("same_number_ip").alias("ip_rate"),
                rate("same_number_uuid").alias("uuid_rate"),
            )
        )
        upper_indices = np.triu_indices(len(BEHAVIOUR_FEATURES))
        means, has_variance, covariances = features.selectExpr(
            _array_sql([f"avg({name})" for name in BEHAVIOUR_FEATURES]),
            _array_sql(
                [
                    f"nvl(min({name}) < max({name}), false)"
                    for name in BEHAVIOUR_FEATURES
                ]
            ),
            _array_sql(
                [
                    f"nvl(covar_samp({BEHAVIOUR_FEATURES[a]}, {BEHAVIOUR_FEATURES[b]}), 0)"
                    for a, b in zip(*upper_indices)
                ]
            ),
        ).first()
        cov_matrix = np.zeros((len(BEHAVIOUR_FEATURES), len(BEHAVIOUR_FEATURES)))
        cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
        scales = np.array(
            [
                variance**-0.5 if varies else 0
                for variance, varies in zip(cov_matrix.diagonal(), has_variance)
            ]
        )
        scaled_exprs = [
            (
                f"({name} - {mean}D) * {scale}D AS scaled_{name}"
                if scale
                else f"0D AS scaled_{name}"
            )
            for name, mean, scale in zip(BEHAVIOUR_FEATURES, means, scales)
        ]
        return cls(
            features.selectExpr("*", *scaled_exprs),
            cov_matrix * np.outer(scales, scales),
        )


def fit_risk_weights(
    features: BehaviourFeatures, alerts: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression on the scaled features and return its weights and intercept.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of the squared weights. Returns no rows unless both
    classes are present.
    """
    labelled = checkpoint(
        with_label(_with_feature_vector(features.table), alerts).select("features", "y")
    )
    weights = {}
    if labelled.select("y").distinct().count() == 2:
        model = LogisticRegression(
            labelCol="y", regParam=2 * l2_penalty, standardization=False, tol=1e-10
        ).fit(labelled)
        weights = dict(
            zip(BEHAVIOUR_FEATURES, model.coefficients.toArray()),
            intercept=model.intercept,
        )
    columns = {
        "term": pa.array(weights, pa.string()),
        "weight": pa.array(weights.values(), pa.float64()),
    }
    return alerts.sparkSession.createDataFrame(pa.table(columns))


def compute_anomaly_scores(features: BehaviourFeatures) -> DataFrame:
    """Compute each pair's squared Mahalanobis distance from the mean, ignoring zero-variance components."""
    eigenvalues, eigenvectors = np.linalg.eigh(features.correlation)
    nonzero = eigenvalues > 1e-10
    whitened = [
        " + ".join(
            f"{loading}D * {name}" for loading, name in zip(component, _SCALED_COLUMNS)
        )
        for component in (eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])).T
    ]
    score_sql = " + ".join(
        [f"pow({coordinate}, 2)" for coordinate in whitened] or ["0D"]
    )
    return features.table.selectExpr(
        *PAIR_KEYS, "txn_count", f"{score_sql} AS anomaly_score"
    )


def segment(
    features: BehaviourFeatures, summary_path: str, num_segments: int = 8
) -> DataFrame:
    """Return each pair's k-means ``segment`` and its ``distance`` from the segment mean in scaled feature space.

    Writes each segment's size and feature means to ``summary_path``.
    """
    centroids = _fit_kmeans_centroids(features, num_segments)
    while True:
        distances_sql = _array_sql(
            [_squared_distance_sql(centroid) for centroid in centroids]
        )
        assignments = features.table.selectExpr(
            "*", f"{distances_sql} AS distances"
        ).selectExpr(
            "*", "int(array_position(distances, array_min(distances))) - 1 AS segment"
        )
        summary = assignments.groupBy("segment").agg(
            row_count().alias("pairs"),
            *[avg(name).alias(name) for name in BEHAVIOUR_FEATURES],
            array(*map(avg, _SCALED_COLUMNS)).alias("scaled_mean"),
        )
        summary = checkpoint(summary)
        means = {row.segment: row.scaled_mean for row in summary.collect()}
        # K-means can leave a cluster empty. Reseed it with the point farthest from its nearest centroid, if any.
        farthest_point = (
            None if len(means) == num_segments else _find_farthest_point(assignments)
        )
        if farthest_point is None:
            break
        centroids = [centroids[index] for index in sorted(means)] + [farthest_point]

    write_table(summary.drop("scaled_mean"), summary_path)
    distances_to_means_sql = _array_sql(
        [
            _squared_distance_sql(means.get(index, centroid))
            for index, centroid in enumerate(centroids)
        ]
    )
    return assignments.selectExpr(
        *PAIR_KEYS,
        "txn_count",
        "segment",
        f"sqrt({distances_to_means_sql}[segment]) AS distance",
    )


def _fit_kmeans_centroids(
    features: BehaviourFeatures, num_segments: int
) -> list[np.ndarray]:
    """Fit k-means on the distinct feature vectors, weighted by count, since many pairs have identical features."""
    points = checkpoint(features.table.groupBy(*_SCALED_COLUMNS).count())
    k = min(num_segments, points.count())
    if k < 2:
        return [np.zeros(len(BEHAVIOUR_FEATURES))]
    return (
        KMeans(k=k, weightCol="count", initSteps=5, tol=1e-2, seed=1)
        .fit(_with_feature_vector(points))
        .clusterCenters()
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_SCALED_COLUMNS)))


def _find_farthest_point(assignments: DataFrame) -> list[float] | None:
    candidates = assignments.filter("array_min(distances) > 1e-24")
    return candidates.selectExpr(
        f"max_by({_array_sql(_SCALED_COLUMNS)}, array_min(distances))"
    ).first()[0]


def _squared_distance_sql(point: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - {coordinate}D, 2)"
        for name, coordinate in zip(_SCALED_COLUMNS, point)
    )


def _array_sql(exprs: Sequence[str]) -> str:
    return f"array({', '.join(exprs)})"
