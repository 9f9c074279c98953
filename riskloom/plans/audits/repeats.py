"""Content-based detection of duplicates resubmitted under a new ID, which ID uniqueness checks miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, to_json, unhex

from riskloom.functions.csv_text import split_records
from riskloom.operators.joins import lookup
from riskloom.operators.rows import with_column_evaluated_once
from riskloom.schemas import SCORING_FIELDS
from riskloom.sources.workspace import materialize


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same records as a file with a lower ID. Loading both would double-count the ``records``.

    Line endings, empty lines and a byte-order mark are ignored. Files without records are excluded.
    """
    non_empty_files = with_column_evaluated_once(
        files, "lines", split_records("csv_text")
    ).filter("size(lines) > 1")
    file_digests = non_empty_files.select(
        "file_id", expr("size(lines) - 1 AS records"), _digest(col("lines"))
    )
    return _find_duplicates_by_digest(file_digests, ["file_id"]).selectExpr(
        "file_id", "first.file_id AS first_file_id", "records"
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Find requests whose 25 scoring fields exactly match an earlier request, incurring a redundant paid model call."""
    request_digests = requests.select(
        "request_id", "submitted_at", _digest(struct(*SCORING_FIELDS))
    )
    duplicates = _find_duplicates_by_digest(
        request_digests, ["submitted_at", "request_id"]
    )
    return duplicates.selectExpr("request_id", "first.request_id AS first_request_id")


def _digest(content: Column) -> Column:
    return unhex(sha2(to_json(content), 256)).alias("digest")


def _find_duplicates_by_digest(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Join each duplicate to the ``first`` row with its digest, so n copies give n - 1 rows and no text is shuffled."""
    df = materialize(df)
    first_occurrences = df.groupBy("digest").agg(
        F.min(struct(*order_by)).alias("first"), count("*").alias("copies")
    )
    return lookup(
        df, first_occurrences.filter("copies > 1"), ["digest"], "inner"
    ).filter(struct(*order_by) > col("first"))
