"""Tests for distributed array summation against a NumPy reference."""

import numpy as np
import pytest

from riskloom.llm.tables import sum_batches


@pytest.mark.parametrize("dtype", [np.int64, np.float32])
@pytest.mark.parametrize(("rows", "tasks"), [(0, 3), (2, 5), (100, 1), (100, 11)])
def test_multilevel_tree_aggregation_matches_numpy(
    spark, monkeypatch, rows, tasks, dtype
):
    monkeypatch.setattr("riskloom.llm.tables._SLICE_BYTES", 32)
    monkeypatch.setattr("riskloom.llm.tables._SLICES_PER_MERGE", 3)

    def count_squares(acc, batch):
        acc += np.bincount(batch["id"].to_numpy() ** 2 % 35, minlength=35).reshape(5, 7)

    actual = sum_batches(
        spark.range(rows, numPartitions=tasks), count_squares, np.zeros((5, 7), dtype)
    )
    assert actual.dtype == dtype
    assert (
        actual.tolist()
        == np.bincount(np.arange(rows) ** 2 % 35, minlength=35).reshape(5, 7).tolist()
    )
