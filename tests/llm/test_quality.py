"""Tests for the quality rules and line CRF using reference counts, exhaustive enumeration and held-out documents."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.boosting import Booster
from riskloom.llm.line_quality import LineQualityCRF
from riskloom.llm.quality_rules import QualityRules, compute_text_stats
from riskloom.llm.ragged import PackedSequences
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    make_edge_case_rows,
    words,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Build 400 documents, every fourth one junk after a clean first line. Label the first 300 and add duplicate, null and orphan labels."""
    generator = TextGenerator()

    def make_text(doc_id):
        junk_lines = [
            generator.line(8),
            *(generator.junk(doc_id) for _ in range(2 + doc_id % 3)),
        ]
        return (
            "\n".join(junk_lines)
            if doc_id % 4 == 0
            else f"{generator.line(8)}\n{generator.text(2 + doc_id % 3, 40)}"
        )

    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(400)),
        *make_edge_case_rows(),
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)),
        (1, 1),
        (300, None),
        (None, 0),
        (9000, 0),
    ]
    return rows, documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a a a a ", "é#", "\n", "\r", "\x0b", "\xa0"])
        ).map("".join)
    )
)
def test_text_stats_match_reference_counts(texts):
    stats = compute_text_stats(pa.array(["before", *texts], pa.string())[1:])
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == [
        compute_reference_counts(text) for text in texts
    ]


def test_rules_compute_exact_counts_and_classify_held_out_documents(labelled):
    rows, docs_df, labels_df = labelled
    rules = QualityRules.fit(docs_df, labels_df, sample_size=250)
    results = rules.judge(docs_df).collect()
    assert_rows_equal(
        [row[:6] for row in results],
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in rows],
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in results
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert all(
        row.kept == (row.doc_id % 4 > 0)
        for row in results
        if row.doc_id in range(300, 400)
    )
    filtered_df = rules.keep(docs_df).drop("text")
    assert_rows_equal(
        filtered_df,
        [
            (row.doc_id, *["unrelated"] * len(CONFLICTING_COLUMNS))
            for row in results
            if row.kept
        ],
    )


def test_falls_back_to_fixed_rules_without_labels(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(
            [f"r{n}" for n in range(num_repeated // 2)] * 2
            + [f"w{n}" for n in range(num_unique)]
        )

    docs_df = documents(
        spark,
        [
            (1, make_text(0, 19)),
            (2, make_text(0, 20)),
            (3, make_text(30, 70)),
            (4, make_text(30, 69)),
        ],
    )
    rules = QualityRules.fit(docs_df.limit(0), make_df(spark, LABEL_SCHEMA, []))
    assert_rows_equal(rules.keep(docs_df).select("doc_id"), [(2,), (3,)])
    assert rules.judge(docs_df.limit(0)).collect() == []


def test_booster_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    labels = (np.sin(9 * features).sum(1) + features[:, 0] - features[:, 1] > 0).astype(
        int
    )
    model = Booster(trees=30).fit(features, labels, [1, -1, 0])

    def compute_slopes(feature_index):
        sweep = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(0, 1, 40)
        ]
        return np.diff([model.probability(batch) for batch in sweep], axis=0)

    assert compute_slopes(0).min() >= -1e-12 and compute_slopes(0).max() > 0
    assert compute_slopes(1).max() <= 1e-12 and compute_slopes(1).min() < 0
    assert compute_slopes(2).min() < 0 < compute_slopes(2).max()


def test_crf_flags_bad_lines_in_held_out_documents(labelled):
    rows, docs_df, labels_df = labelled
    results = (
        LineQualityCRF.fit(docs_df, labels_df, sample_lines=900)
        .score(docs_df)
        .collect()
    )
    assert_rows_equal(
        [(row.doc_id,) for row in results], [(doc_id,) for doc_id, _ in rows]
    )
    assert all(
        0 <= row.score <= 1 and (row.n_lines or row.score == 0) for row in results
    )
    for row in (row for row in results if row.doc_id in range(300, 400)):
        is_good = row.doc_id % 4 > 0
        assert (row.score >= 0.3, row.bad_lines) == (
            is_good,
            [] if is_good else list(range(1, row.n_lines)),
        )


def test_crf_gives_neutral_scores_without_labels(spark):
    crf = LineQualityCRF.fit(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert_rows_equal(
        crf.score(documents(spark, [(1, "a\n\nb"), (2, None)])),
        [(1, 0.5, 2, []), (2, 0.0, 0, [])],
    )
    assert crf.score(documents(spark, [])).collect() == []


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1])
    crf = LineQualityCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(8, 3))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for emissions in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(emissions))), int)
        weights = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        crf.forward_backward(features, PackedSequences.of(lengths)),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)
