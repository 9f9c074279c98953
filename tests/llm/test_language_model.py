"""Tests for the language model, checked against unigram counts, brute-force state path sums and held-out texts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from riskloom.llm.hidden_markov import HiddenMarkovModel
from riskloom.llm.language_model import train_and_score
from tests.llm.corpora import (
    TextGenerator,
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal

BASE_COLUMNS = (
    "doc_id",
    "training",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def compute_unigram_scores(rows, is_training):
    tokenized_docs = [[*tokenize_lowercase(text), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_training(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


def test_unigram_scores_are_exact_and_hmm_outperforms_them_on_held_out_texts(
    spark, as_if_large
):
    languages = [
        TextGenerator(1, "abcdefghijklM", 300),
        TextGenerator(2, "nopqrstuvwxyZ", 300),
    ]
    rows = [
        *((doc_id, languages[doc_id % 2].text(10)) for doc_id in range(300)),
        *make_edge_case_rows(),
    ]
    model, scores_df = train_and_score(
        documents(spark, rows), pmod("doc_id", lit(5)) != 0
    )
    actual = scores_df.collect()
    expected = compute_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 5 != 0
    )
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in actual], expected
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    held_out = [row for row in actual if row.doc_id in range(0, 300, 5)]
    assert all(row.score > row.base_score + 0.2 * row.n_tokens for row in held_out)

    first_words, second_words = (language.words(50) for language in languages)
    interleaved = " ".join(
        word for pair in zip(first_words, second_words) for word in pair
    )
    rescored = model.score(
        documents(
            spark,
            [rows[5], (1, " ".join(first_words + second_words)), (2, interleaved)],
        )
    ).collect()
    scores_by_id = {row.doc_id: row.score for row in rescored}
    assert scores_by_id[5] == pytest.approx(
        next(row.score for row in actual if row.doc_id == 5)
    )
    assert scores_by_id[1] > scores_by_id[2] + 10


@pytest.mark.parametrize(
    "rows", [[], [(1, "never seen"), (2, None)]], ids=["no rows", "no training rows"]
)
def test_handles_empty_training_set(spark, rows):
    actual = train_and_score(documents(spark, rows), lit(False), iterations=1)[
        1
    ].collect()
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in actual],
        compute_unigram_scores(rows, lambda _: False),
    )
    assert all(math.isfinite(row.score) for row in actual)


def test_forward_backward_matches_brute_force_path_enumeration():
    hmm = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))
    sequences = [[2], [0, 1, 3, 3, 2], [1, 0], [3, 1]]
    log_likelihoods, counts = [], hmm.no_counts()
    for symbols in sequences:
        paths = [
            np.array(path) for path in itertools.product(range(3), repeat=len(symbols))
        ]
        path_probs = [
            np.prod(
                [
                    hmm.initial[path[0]],
                    *hmm.transitions[path[:-1], path[1:]],
                    *hmm.emissions[symbols, path],
                ]
            )
            for path in paths
        ]
        log_likelihoods.append(math.log10(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(
                counts, (np.append(0, 1 + path[:-1]), path), prob / sum(path_probs)
            )
            np.add.at(counts, (4 + np.array(symbols), path), prob / sum(path_probs))
    batch = np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    assert hmm.log10_likelihoods(*batch) == pytest.approx(log_likelihoods)
    assert hmm.expected_counts(*batch) == pytest.approx(counts)


def test_em_iterations_never_decrease_likelihood():
    rng = np.random.default_rng(1)
    symbols = np.concatenate([rng.integers(0, 4, 40) + 3 * (i % 2) for i in range(30)])
    lengths = np.full(30, 40)
    hmm = HiddenMarkovModel.random(np.bincount(symbols), 3, seed=0)
    history = []
    for _ in range(6):
        history.append(hmm.log10_likelihoods(symbols, lengths).sum())
        hmm = HiddenMarkovModel.from_counts(
            hmm.expected_counts(symbols, lengths), smoothing=1e-9
        )
    assert history == sorted(history)
