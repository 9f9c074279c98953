"""Tests for the queries and pipeline on the corpus tables against pure-Python reference implementations."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from riskloom.llm import queries
from riskloom.llm.tables import stored
from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.test_language_model import compute_unigram_scores
from tests.llm.test_line_dedup import normal_form
from tests.llm.test_quality import compute_reference_counts
from tests.support import assert_rows_equal, make_df

HIGH_CONFIDENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder):
    return read(folder, "documents", "doc_id", "text")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_contaminated_docs(folder, texts):
    """Return the IDs of documents that share a word 13-gram with a benchmark item."""

    def extract_ngrams(text):
        tokens = normal_form(text).split()
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read(folder, "benchmark", "text"))
    )
    return {doc_id for doc_id, text in texts if extract_ngrams(text) & benchmark_ngrams}


def test_secret_scan(spark, folder, texts):
    expected = []
    for doc_id, text in texts:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, regex, group, min_length) in enumerate(
                HIGH_CONFIDENCE_PATTERNS
            )
            for match in re.finditer(regex, text)
            if len(match[group]) >= min_length
        )
        counts = Counter(span[1] for span in spans)
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (
                doc_id,
                counts[0],
                counts[1],
                counts[2],
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_rows_equal(
        queries.secret_scan(spark, folder).drop("spans", "n_linked"), expected
    )


def test_assignment_min_length_applies_to_value_and_span_starts_at_key(spark, tmp_path):
    # These are fake credentials.
    rows = [(1, '😀 Token = "0123456789abcdef"'), (2, "password=elevenchars")]
    make_df(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(1, 1, "assign:2:27,hex:11:27"), (2, 0, "")]
    assert_rows_equal(
        queries.secret_scan(spark, str(tmp_path)).select(
            "doc_id", "n_assign", "spans", "base_sha256"
        ),
        [(*row, hashlib.sha256(row[2].encode()).hexdigest()) for row in expected],
    )


def test_suffix_array_dedup(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in test_suffix_dedup.brute_force(
            texts, 100
        )
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, folder), expected)


def test_near_duplicates(spark, folder, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, folder),
        test_near_dedup.brute_force_dedup(texts, 85),
    )


def test_warc_round_trip(spark, folder):
    expected = [
        (page_id, len(html.encode()))
        for page_id, html in read(folder, "pages", "page_id", "html")
    ]
    assert_rows_equal(
        queries.warc_round_trip(spark, folder).select("page_id", "payload_bytes"),
        expected,
    )


def test_quality_rules(spark, folder, texts):
    results = queries.quality_rules(spark, folder).collect()
    assert_rows_equal(
        [row[:6] for row in results],
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in texts],
    )


def test_benchmark_decontamination(spark, folder, texts):
    contaminated_ids = find_contaminated_docs(folder, texts)
    actual_df = queries.benchmark_decontamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows_equal(
        actual_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in texts]
    )


def test_language_model_scores(spark, folder, texts):
    unigram_scores = compute_unigram_scores(
        texts, lambda doc_id: assign_fold(doc_id, 7) != 2
    )
    expected = [
        (doc_id, not is_training, *rest)
        for doc_id, is_training, *rest in unigram_scores
    ]
    assert_rows_equal(
        queries.language_model_scores(spark, folder).drop("score"), expected
    )


def test_line_quality_scores(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = dict(read(folder, "labels", "doc_id", "quality"))
    results = queries.line_quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in results
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in results
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
