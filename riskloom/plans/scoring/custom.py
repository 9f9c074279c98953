"""Scoring with a user-defined Python function or Spark ML classifier."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StringType, StructType

from riskloom.plans.scoring.scorecard import PREDICTION_COLUMNS, Scorer
from riskloom.schemas import SCORING_FIELDS

# Takes a mapping of the 25 fields (None for null) and returns a mapping of risk_label, risk_score and explanation.
RecordScorer = Callable[[Mapping[str, Any]], Mapping[str, Any]]

_RESULT_SCHEMA = (
    StructType()
    .add("outcome", StringType())
    .add("risk_label", StringType())
    .add("risk_score", DoubleType())
    .add("explanation", StringType())
    .add("error", StringType())
)


def make_python_scorer(score_record: RecordScorer) -> Scorer:
    """Create a scorer that runs ``score_record`` in an Arrow UDF and also adds ``outcome`` and ``error`` columns.

    If it raises or returns an invalid prediction, the record's outcome is 'exception' and ``error`` holds the message.
    Other records are not affected.
    """
    result_type = to_arrow_type(_RESULT_SCHEMA)

    def to_safe_str(value: Any) -> str | None:
        return None if value is None else str(value).encode(errors="replace").decode()

    def try_score(record: Mapping[str, Any]) -> tuple:
        try:
            prediction = score_record(record)
            return (
                "ok",
                to_safe_str(prediction["risk_label"]),
                float(prediction["risk_score"]),
                to_safe_str(prediction["explanation"]),
                None,
            )
        except Exception as error:
            return "exception", None, None, None, to_safe_str(error)

    def to_list(column: pa.Array) -> list:
        # Strings convert several times faster via NumPy. Numeric columns cannot use it: nulls would become NaN.
        return (
            column.to_pylist()
            if pa.types.is_primitive(column.type)
            else column.to_numpy(zero_copy_only=False).tolist()
        )

    def score_batch(records: pa.Array) -> pa.Array:
        rows = zip(*map(to_list, records.flatten()))
        return pa.array(
            [try_score(dict(zip(SCORING_FIELDS, row))) for row in rows], result_type
        )

    def scorer(records: DataFrame) -> DataFrame:
        result_col = arrow_udf(score_batch, _RESULT_SCHEMA)(struct(*SCORING_FIELDS))
        return (
            records.withColumn("_result", result_col)
            .select("*", "_result.*")
            .drop("_result")
        )

    return scorer


def make_model_scorer(
    model: Transformer, explanation: Column, threshold: float = 0.5
) -> Scorer:
    """Create a scorer from a fitted Spark ML binary classification pipeline, using the class 1 probability as the score.

    ``explanation`` may reference the input columns and any columns that the pipeline adds.
    """

    def scorer(records: DataFrame) -> DataFrame:
        score = vector_to_array("probability")[1]
        prediction_exprs = (
            when(score >= threshold, "high").otherwise("low"),
            score,
            explanation,
        )
        return (
            model.transform(records)
            .withColumns(dict(zip(PREDICTION_COLUMNS, prediction_exprs)))
            .select(*records.columns, *PREDICTION_COLUMNS)
        )

    return scorer


def make_flag_share_scorer(
    flags: Sequence[str] = (
        "same_number_ip",
        "same_number_uuid",
        "cancel_no_contact",
        "is_digital",
    ),
) -> RecordScorer:
    """Create an example scorer whose score is the fraction of ``flags`` that are set.

    The scorer raises ``ValueError`` for the first flag that is not exactly '0' or '1'.
    """

    def score_record(record: Mapping[str, Any]) -> dict[str, Any]:
        for name in flags:
            if record[name] not in ("0", "1"):
                raise ValueError(name)
        active_flags = [name for name in flags if record[name] == "1"]
        score = len(active_flags) / len(flags)
        return {
            "risk_label": "high" if score >= 0.5 else "low",
            "risk_score": score,
            "explanation": ",".join(active_flags),
        }

    return score_record
