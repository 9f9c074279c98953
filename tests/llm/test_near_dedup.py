"""Tests for near-duplicate detection against a brute-force all-pairs reference, and for SetSketch properties."""

import itertools

import numpy as np
import pytest

from riskloom.llm.near_dedup import NearDuplicateDetector
from riskloom.llm.setsketch import SetSketch
from riskloom.llm.text import mix64
from tests.llm.corpora import (
    TextGenerator,
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal


def shingle_set(text):
    tokens = tokenize_lowercase(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_dedup(rows, threshold_percent):
    shingles = {
        doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    null_id_rows = [
        (None, len(shingle_set(text)), None, True)
        for doc_id, text in rows
        if doc_id is None
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ] + null_id_rows


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_components_match_brute_force(spark):
    generator = TextGenerator()
    base_text = generator.text(10)
    texts = [
        make_numbered_words(0, 24),
        make_numbered_words(0, 21),
        make_numbered_words(100, 204),
        make_numbered_words(100, 188),
        "Two Words",
        " two\twords\n",
        "É",
        "é",
        base_text,
        base_text,
        *(generator.edited(base_text, edits) for edits in range(1, 7)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = (
        NearDuplicateDetector(percent=85).components(documents(spark, rows)).collect()
    )
    assert_rows_equal(actual, brute_force_dedup(rows, 85))
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[doc_id] for doc_id in range(8)] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_finds_all_matches_in_large_buckets(spark, as_if_large):
    generator = TextGenerator()
    base_text = generator.line(200)
    sliding_windows = [
        make_numbered_words(6 * step, 6 * step + 100) for step in range(25)
    ]
    texts = [
        *(generator.edited(base_text, 1 + i % 7) for i in range(120)),
        *[base_text] * 80,
        *sliding_windows,
    ]
    rows = list(zip(generator.random.sample(range(1000), len(texts)), texts))
    components_df = NearDuplicateDetector(
        percent=85, band_registers=1, small_bucket=1
    ).components(documents(spark, rows))
    assert_rows_equal(components_df, brute_force_dedup(rows, 85))


def test_empty_input_preserves_columns(spark):
    docs_df = documents(spark, [])
    deduped_df = NearDuplicateDetector().keep(docs_df)
    assert (deduped_df.columns, deduped_df.collect()) == (docs_df.columns, [])


def build_sketch_registers(sketch, start, stop):
    return sketch.registers(mix64(np.arange(start, stop)), np.array([0, stop - start]))


def test_merged_sketch_equals_sketch_of_union():
    sketch = SetSketch(1024)
    merged = sketch.merge(
        build_sketch_registers(sketch, 0, 700),
        build_sketch_registers(sketch, 300, 2000),
    )
    assert (merged == build_sketch_registers(sketch, 0, 2000)).all()
    assert (sketch.merge(merged, build_sketch_registers(sketch, 0, 0)) == merged).all()
    assert sketch.cardinality(merged)[0] == pytest.approx(2000, rel=0.1)


@pytest.mark.parametrize(
    ("first", "last"), [(0, 1000), (50, 1050), (0, 500), (600, 3000), (1000, 2000)]
)
def test_maximum_likelihood_estimate_is_close_to_true_jaccard(first, last):
    sketch = SetSketch(1024)
    true_jaccard = (min(last, 1000) - first) / max(last, 1000)
    sizes = np.array([1000]), np.array([last - first])
    estimate, evidence = sketch.compare(
        build_sketch_registers(sketch, 0, 1000),
        build_sketch_registers(sketch, first, last),
        *sizes,
        0.85,
    )
    assert estimate[0] == pytest.approx(true_jaccard, abs=0.04)
    assert (evidence[0] > 14) == (true_jaccard < 0.85)
