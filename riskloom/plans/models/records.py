"""Models trained on the 25-field scoring record: the in-house transaction model and a remote model surrogate."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from riskloom.functions.numbers import is_finite
from riskloom.functions.predicates import not_null
from riskloom.operators.sizing import (
    estimate_partition_count,
    scaled_shuffle_partitions,
    repartition_by_size,
)
from riskloom.plans.masters import with_label
from riskloom.plans.models.linear import (
    ModelInputs,
    attribute_terms,
    holds,
    magnitude,
    save_pipeline,
)
from riskloom.plans.scoring.records import build_ledger_records
from riskloom.plans.scoring.responses import get_latest_calls, get_valid_scores
from riskloom.plans.scoring.scorecard import PREDICTION_COLUMNS, Scorer
from riskloom.schemas import (
    DIRECTION_ALIASES,
    EARLY_MORNING,
    OUTGOING,
    PAIR_KEYS,
    SCORING_FIELDS,
    VIRTUAL_COUNTERPARTY,
)
from riskloom.sources.parquet import write_table
from riskloom.sources.workspace import materialize

# try_cast is much faster than strict numeric validation, and sufficient because each feature handles invalid values.
_NUMERIC_CASTS = {name: f"try_cast({name} AS DOUBLE)" for name in SCORING_FIELDS}

# Keys and the transaction date are excluded because they would not generalize to other accounts or later months.
MODEL_INPUTS = ModelInputs(
    numbers={
        "tx_time": holds(
            f"{_NUMERIC_CASTS['tx_time']} BETWEEN {EARLY_MORNING[0]} AND {EARLY_MORNING[1]}"
        ),
        "drcr": holds(f"trim(drcr) IN {DIRECTION_ALIASES[OUTGOING]}"),
        "tx_amt": magnitude("abs(tx_amt)", typical=3_000),
        "pb_bal": magnitude("pb_bal", typical=70_000),
        "own_trans_acct": holds("own_trans_acct <> ''"),
        "own_trans_id": holds(f"trim(own_trans_id) = '{VIRTUAL_COUNTERPARTY}'"),
        "emp_no": holds("emp_no <> ''"),
        **{
            name: magnitude(f"greatest({_NUMERIC_CASTS[name]}, 0)")
            for name in ("mb_check", "eb_check")
        },
        **{
            name: holds(f"{_NUMERIC_CASTS[name]} = 1")
            for name in ("same_number_ip", "same_number_uuid")
        },
        **attribute_terms(_NUMERIC_CASTS),
    },
    # Normalize numeric codes so that '17' and '17.0' are the same category. Other codes are only trimmed.
    codes={
        name: f"nvl(string({_NUMERIC_CASTS[name]}), trim({name}))"
        for name in ("channel_code", "trn_code", "branch_no", "day_of_week", "cnty_cd")
    },
)


def train_transaction_model(
    records: DataFrame, path: str, num_reasons: int = 3
) -> None:
    """Fit an L2-regularized logistic regression on label ``y``, weighted by ``weight``, and save it to ``path``.

    The saved pipeline also outputs an explanation: the ``num_reasons`` features with the largest absolute contribution
    to a record's log odds, relative to the average training record.
    """
    regression = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    model = MODEL_INPUTS.fit(regression, MODEL_INPUTS.prepare(records, "y", "weight"))
    contributions = model.contributions_sql()
    top_feature_exprs = [
        f"elt(int(array_position(pulls, ranked[{rank}])), {', '.join(map(repr, contributions))})"
        for rank in range(num_reasons)
    ]
    pipeline = model.giving(
        f"{model.probability_sql} AS risk_score",
        "IF(risk_score >= 0.5, 'high', 'low') AS risk_label",
        f"array({', '.join(f'abs({contribution})' for contribution in contributions.values())}) AS pulls",
        "sort_array(pulls, false) AS ranked",
        f"array_join(array_distinct(array({', '.join(top_feature_exprs)})), ',') AS explanation",
    )
    save_pipeline(records.sparkSession, pipeline, path)


def load_scorer(path: str) -> Scorer:
    """Load the transaction model at ``path`` as a scorer that is interchangeable with a scorecard."""
    model = PipelineModel.load(path)
    return lambda records: model.transform(records).select(
        *records.columns, *PREDICTION_COLUMNS
    )


def train_and_score_ledger(
    accounts: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    ledger: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Train the transaction model, save it to ``model``, and write every transaction's prediction to ``scores``.

    Customers whose id ends in 0 or 1 are held out of training. Labels are assigned per account-customer pair, so each
    pair's sample weights sum to one; otherwise a single high-volume merchant would dominate training.
    """
    transactions = ledger.filter(not_null(*PAIR_KEYS))
    pairs = with_label(
        transactions.groupBy(*PAIR_KEYS).count().withColumn("weight", 1 / col("count")),
        alerts,
    )
    with scaled_shuffle_partitions(ledger):
        records = build_ledger_records(transactions, accounts, customers, pairs)
        records = materialize(
            records.withColumn("held_out", expr("right(cust_id, 1) IN ('0', '1')"))
        )
    train_df = records.filter("NOT held_out")
    # Repartition large inputs: a Parquet split grows many times over when parsed, and every iteration reads it.
    train_transaction_model(
        (
            repartition_by_size(train_df, "txn_id")
            if estimate_partition_count(train_df)
            else train_df
        ),
        f"{output_dir}/model",
    )
    scored = load_scorer(f"{output_dir}/model")(records)
    return write_table(
        scored.select("txn_id", "y", "held_out", *PREDICTION_COLUMNS),
        f"{output_dir}/scores",
    )


def train_surrogate_model(
    requests: DataFrame,
    responses: DataFrame,
    path: str,
    holdout_start: str = "2024-12-01",
) -> DataFrame:
    """Fit a surrogate to the remote model's logged scores, save it to ``path``, and predict a score for every request.

    Requests submitted on or after ``holdout_start`` are held out. Predictions are clipped to the training score range.
    """
    logged_scores = get_latest_calls(get_valid_scores(responses)).selectExpr(
        "request_id", "risk_score AS logged_score"
    )
    is_held_out = to_date("submitted_at") >= lit(holdout_start).cast("date")
    dataset = materialize(
        requests.join(logged_scores, "request_id", "left").withColumn(
            "held_out", is_held_out
        )
    )
    train_df = dataset.filter(~col("held_out") & is_finite("logged_score"))
    min_score, max_score = train_df.agg(
        F.min("logged_score"), F.max("logged_score")
    ).first()
    if min_score is None:
        raise ValueError(f"no request before {holdout_start} has a score to learn from")
    model = MODEL_INPUTS.fit(
        LinearRegression(solver="normal", regParam=1e-4),
        MODEL_INPUTS.prepare(train_df, "logged_score"),
    )
    pipeline = model.giving(
        f"least(greatest({model.sum_sql}, {min_score}D), {max_score}D) AS predicted_score"
    )
    save_pipeline(requests.sparkSession, pipeline, path)
    return pipeline.transform(dataset).select(
        "request_id", "held_out", "logged_score", "predicted_score"
    )
