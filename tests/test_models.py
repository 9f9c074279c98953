"""Tests that validate models against NumPy reference calculations and held-out data."""

import numpy as np
import pytest

from riskloom.plans.models import queries, records
from riskloom.plans.models.behaviours import (
    BEHAVIOUR_FEATURES,
    BehaviourFeatures,
    compute_anomaly_scores,
    fit_risk_weights,
    segment,
)
from riskloom.plans.scoring.sql import LATEST_REQUEST_SCORES
from riskloom.plans.sql import FIRST_ALERTS, PAIR_NOT_NULL
from riskloom.schemas import ALERTS, LEDGER, PAIR_KEYS, SCORING_FIELDS
from riskloom.sources.bank import EXTRACTS, Bank
from tests.support import assert_rows_equal, connect_duckdb, make_df


def compute_auc(scored_pdf):
    num_positives = scored_pdf.y.sum()
    u_statistic = (
        scored_pdf.risk_score.rank()[scored_pdf.y == 1].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(scored_pdf) - num_positives))


def load_scaled_behaviours(data_dir):
    """Return labels and standardised behaviour features for each account-customer pair in the ledger, sorted by key."""
    relation = connect_duckdb(data_dir).sql(f"""
        SELECT (count(first_alert_dt) > 0)::INT, ln(count(*)), avg(coalesce(drcr = 1, false)::INT),
            avg(coalesce(eb_check, 0)), avg(coalesce(mb_check, 0)),
            avg(coalesce(same_number_ip, 0)), avg(coalesce(same_number_uuid, 0))
        FROM savings_txns LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id)
        WHERE {PAIR_NOT_NULL} GROUP BY acct_nbr, cust_id ORDER BY acct_nbr, cust_id""")
    values = np.array(relation.fetchall())
    return values[:, 0], (values[:, 1:] - values[:, 1:].mean(0)) / values[:, 1:].std(
        0, ddof=1
    )


def to_sorted_pandas(df):
    return df.toPandas().sort_values(PAIR_KEYS, ignore_index=True)


def make_ledger(spark, *inquiry_counts):
    """Build a ledger with one posting per account-customer pair.

    Both inquiry count columns are equal, so the features vary along only one direction.
    """
    rows = [
        {"acct_nbr": f"A{index:02}", "cust_id": "C", "eb_check": n, "mb_check": n}
        for index, n in enumerate(inquiry_counts)
    ]
    return make_df(spark, LEDGER, rows)


@pytest.fixture(params=["bank", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "bank" else awkward_dir


def test_weights_minimise_l2_regularised_log_loss(spark, folder):
    coefficients = dict(queries.alert_model_weights(spark, folder).collect())
    y, x = load_scaled_behaviours(folder)
    weights = np.array([coefficients[name] for name in BEHAVIOUR_FEATURES])
    residuals = 1 / (1 + np.exp(-x @ weights - coefficients["intercept"])) - y
    assert len(coefficients) == 7
    assert (
        np.abs([residuals.mean(), *(x.T @ residuals / len(y) + 0.01 * weights)]).max()
        < 1e-6
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, folder):
    _, x = load_scaled_behaviours(folder)
    expected = (x @ np.linalg.inv(np.cov(x.T)) * x).sum(1)
    scores_pdf = to_sorted_pandas(queries.account_anomaly_scores(spark, folder))
    assert scores_pdf.anomaly_score.to_numpy() == pytest.approx(expected)


def test_segments_are_compact_and_distances_are_measured_from_centroids(spark, folder):
    _, x = load_scaled_behaviours(folder)
    segments_pdf = to_sorted_pandas(queries.behaviour_segments(spark, folder))
    assert set(segments_pdf.segment) == set(range(8))
    centroids = np.array(
        [x[segments_pdf.segment == segment_id].mean(0) for segment_id in range(8)]
    )
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(x - centroids[segments_pdf.segment], axis=1), abs=1e-9
    )
    assert (segments_pdf.distance**2).sum() <= 0.6 * (x**2).sum()


@pytest.mark.parametrize("inquiries", [[3], [1, 1, 2, 9], [*[0] * 40, *range(1, 8)]])
def test_models_handle_few_distinct_feature_vectors(spark, tmp_path, inquiries):
    features = BehaviourFeatures.of(make_ledger(spark, *inquiries))
    assert sum(
        row.anomaly_score for row in compute_anomaly_scores(features).collect()
    ) == pytest.approx(len(inquiries) - 1)
    assert fit_risk_weights(features, make_df(spark, ALERTS, [])).isEmpty()
    segments_pdf = to_sorted_pandas(segment(features, str(tmp_path)))
    assert (
        len(set(zip(inquiries, segments_pdf.segment)))
        == len(set(segments_pdf.segment))
        == len(set(inquiries))
    )
    segment_sizes_df = spark.read.parquet(str(tmp_path)).select("eb_check_sum", "pairs")
    assert_rows_equal(
        segment_sizes_df,
        [(float(value), inquiries.count(value)) for value in set(inquiries)],
    )


def test_transaction_model_generalises_and_scores_dirty_data_after_reload(
    spark, data_root, awkward_dir, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    ledger_scores_df = records.train_and_score_ledger(
        *map(Bank(spark, data_dir).read, EXTRACTS), str(tmp_path)
    )
    expected = connect_duckdb(data_dir).sql(
        f"""
        SELECT DISTINCT txn_id, (first_alert_dt IS NOT NULL)::INT, cust_id SIMILAR TO '.*[01]'
        FROM savings_txns LEFT JOIN {FIRST_ALERTS} USING (acct_nbr, cust_id) WHERE {PAIR_NOT_NULL}"""
    )
    assert_rows_equal(
        ledger_scores_df.select("txn_id", "y", "held_out"), expected.fetchall()
    )
    assert compute_auc(ledger_scores_df.where("held_out").toPandas()) > 0.75

    requests_df = Bank(spark, awkward_dir).requests.drop(*PAIR_KEYS)
    scored_pdf = records.load_scorer(f"{tmp_path}/model")(requests_df).toPandas()
    assert (
        len(scored_pdf) == requests_df.count()
        and scored_pdf.risk_score.between(0, 1).all()
    )
    assert ((scored_pdf.risk_score >= 0.5) == (scored_pdf.risk_label == "high")).all()
    assert all(
        len(set(text.split(",")) & set(SCORING_FIELDS)) == 3
        for text in scored_pdf.explanation
    )
    assert scored_pdf.explanation.nunique() > 5


def test_surrogate_outperforms_mean_baseline_on_held_out_requests(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.remote_score_surrogate(spark, data_dir)
    assert_rows_equal(
        result.select("request_id", "logged_score").dropna(),
        connect_duckdb(data_dir).sql(LATEST_REQUEST_SCORES).fetchall(),
    )
    result_pdf = result.toPandas()
    train_scores = result_pdf[~result_pdf.held_out].logged_score.dropna()
    held_out_pdf = result_pdf[result_pdf.held_out].dropna()
    assert result_pdf.predicted_score.between(
        train_scores.min(), train_scores.max()
    ).all()
    assert (
        (held_out_pdf.predicted_score - held_out_pdf.logged_score) ** 2
    ).mean() < 0.35 * ((train_scores.mean() - held_out_pdf.logged_score) ** 2).mean()


def test_surrogate_predictions_stay_in_range_on_dirty_data(spark, awkward_dir):
    assert (
        queries.remote_score_surrogate(spark, awkward_dir)
        .toPandas()
        .predicted_score.between(-0.025, 1)
        .all()
    )
