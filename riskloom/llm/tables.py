"""Corpus tables and the shared helpers that operators use to read, materialize and filter them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riskloom.session import settings
from riskloom.sources.files import escape_glob
from riskloom.sources.workspace import new_temp_path, scratch_path

_SLICE_BYTES = 64 * 1024
_SLICES_PER_MERGE = 256


@dataclass(frozen=True)
class Corpus:
    """A corpus stored as a folder with one ``<table>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )

    @property
    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) labels for a subset of the documents."""
        return self._read("labels", "doc_id long, quality int, toxic int")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training data."""
        return self._read("benchmark", "item_id long, text string")

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return self._read("pages", "page_id long, url string, html string")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null becomes empty) and ``extra_columns``, to avoid column name collisions."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def content_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, used to identify exact duplicates."""
    return unhex(substring(sha2("text", 256), 1, 32)).alias("content")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the ``text`` with the smallest ``content_digest``.

    The result is partitioned by ``doc_id``, so joining or grouping on that key does not shuffle the texts again.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL").repartition("doc_id")
    return texts.groupBy("doc_id").agg(
        F.min(struct(content_digest(), "text"))["text"].alias("text")
    )


def select_null_id_docs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the rows with a null id, which ``deduplicate_by_id`` drops."""
    return select_texts(docs).filter("doc_id IS NULL")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def stored(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files.

    ``large_rows`` keeps row groups small for megabyte-sized rows, which writers and readers would otherwise buffer by
    the thousand.
    """
    return _materialize_at(df, new_temp_path(df.sparkSession, "corpus"), large_rows)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but delete the files on exit. Use for large tables read only inside the ``with`` block."""
    with scratch_path(df.sparkSession, "corpus") as path:
        yield _materialize_at(df, path)


def _materialize_at(df: DataFrame, path: str, large_rows: bool = False) -> DataFrame:
    spark = df.sparkSession
    options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1 if large_rows else 100,
    }
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def sum_batches(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    zeros: np.ndarray,
) -> np.ndarray:
    """Accumulate every batch of ``df`` into an array like ``zeros``, using ``add_batch`` to update it in place.

    Each task splits its partial sum into slices, and each slice is tree-aggregated across tasks independently. A merge
    therefore holds at most 16 MB regardless of array and input size, and the driver receives each slice only once.
    Slices are added in partition order, so floating-point rounding is reproducible when a merge is retried.
    """
    shape = zeros.shape
    dtype = zeros.dtype
    slice_size = _SLICE_BYTES // zeros.itemsize

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(math.prod(shape), dtype)
        for batch in batches:
            add_batch(total.reshape(shape), batch)
        if starts := [
            start
            for start in range(0, len(total), slice_size)
            if total[start : start + slice_size].any()
        ]:
            yield pa.record_batch(
                {
                    "start": starts,
                    "total": [total[i : i + slice_size].tobytes() for i in starts],
                }
            )

    def merge_slices(slices: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer(), dtype)
            for part in slices.sort_by("node")["total"]
        )
        return pa.table(
            {
                "start": slices["start"][:1],
                "total": [total.tobytes()],
                "node": slices["parent"][:1],
            }
        )

    partial_sums = df.mapInArrow(sum_partition, "start long, total binary").withColumn(
        "node", spark_partition_id()
    )
    num_nodes = df.rdd.getNumPartitions()
    while num_nodes > 1:
        num_nodes = math.ceil(num_nodes / _SLICES_PER_MERGE)
        grouped = partial_sums.withColumn(
            "parent", expr(f"node div {_SLICES_PER_MERGE}")
        ).groupBy("start", "parent")
        partial_sums = grouped.applyInArrow(
            merge_slices, "start long, total binary, node long"
        )
    result = zeros.flatten()
    slices = partial_sums.toArrow()
    for start, part in zip(slices["start"].to_pylist(), slices["total"]):
        result[start : start + slice_size] += np.frombuffer(part.as_buffer(), dtype)
    return result.reshape(shape)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` labelled documents with the smallest id hashes.

    Only ``quality`` values of 0 or 1 count as labels. Duplicate ids are reduced to their minimum label and text.
    """
    texts = select_texts(docs)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
