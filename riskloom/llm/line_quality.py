"""Quality classifier that labels each line of a document good or bad with a linear-chain conditional random field (CRF).

A document's score is the length-weighted mean of its lines' marginal probabilities of being good. Scoring is a single
scan with no shuffle. Each row is scored independently from its full text, so duplicate rows get the same score and
``doc_id`` may be null. Blank lines are skipped, and null or entirely blank texts score 0.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from riskloom.llm import ragged
from riskloom.llm.boosting import sigmoid
from riskloom.llm.quality_rules import SYMBOLS
from riskloom.llm.ragged import PackedSequences
from riskloom.llm.tables import labelled_sample, select_texts
from riskloom.llm.text import (
    TokenizedTexts,
    iter_chunks,
    count_characters,
    first_occurrence_indices,
    duplicate_mask,
    split_lines,
)

_CHARACTER_CLASSES = (SYMBOLS, string.ascii_uppercase, string.digits, "!?", ".,;:")
_NUM_LINE_FEATURES = len(_CHARACTER_CLASSES) + 5
_NUM_TOTAL_FEATURES = 3 * _NUM_LINE_FEATURES + 1
_SCORES_SCHEMA = "doc_id long, score double, n_lines long, bad_lines array<int>"


@dataclass(frozen=True)
class LineQualityCRF:
    """A CRF where ``weights`` map features to the log-odds of a good line and ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 8_000,
        sample_lines: int = 100_000,
        l2: float = 0.1,
    ) -> LineQualityCRF:
        """Train on at most ``sample_size`` complete labelled documents, totalling at most ``sample_lines`` lines.

        ``labels.quality`` applies to documents, not lines. Every line of a good document is labelled good. A line of a
        bad document is labelled bad unless it is more typical of good documents, such as a valid heading above spam.
        Without labels, the model gives every line a probability of 0.5.
        """
        line_features, lengths, document_labels = _sample_training_lines(
            docs, labels, sample_size, sample_lines
        )
        if not len(line_features):
            return cls(np.zeros(_NUM_TOTAL_FEATURES), np.zeros((2, 2)))
        features = _with_context_features(line_features, lengths)
        line_labels = _infer_line_labels(
            features[:, : _NUM_LINE_FEATURES + 1],
            np.repeat(document_labels, lengths),
            l2,
        )
        return cls.from_lines(features, lengths, line_labels, l2)

    @classmethod
    def from_lines(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        line_labels: np.ndarray,
        l2: float,
    ) -> LineQualityCRF:
        """Fit the CRF to sequences of labelled lines by maximising the L2-regularised conditional likelihood."""
        sequences = PackedSequences.of(lengths)
        successors = np.flatnonzero(ragged.concat_ranges(0, lengths))
        transition_counts = np.bincount(
            2 * line_labels[successors - 1] + line_labels[successors], minlength=4
        )
        observed = np.concatenate([line_labels @ features, transition_counts])

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, expected_transitions, log_partition = cls._at(
                params
            ).forward_backward(features, sequences)
            expected = np.concatenate(
                [marginals @ features, expected_transitions.ravel()]
            )
            return (
                log_partition - observed @ params + l2 * params @ params / 2,
                expected - observed + l2 * params,
            )

        return cls._at(_minimise_bfgs(loss, np.zeros(len(observed))))

    @classmethod
    def _at(cls, params: np.ndarray) -> LineQualityCRF:
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def forward_backward(
        self, features: np.ndarray, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each line's probability of being good, expected transition counts and the log partition function."""
        log_odds = (features @ self.weights)[sequences.order]
        transition_factors = np.exp(self.transitions - self.transitions.max())
        emissions = np.exp(
            np.stack([np.minimum(-log_odds, 0), np.minimum(log_odds, 0)], 1)
        )
        forward = emissions.copy()
        scale = emissions.sum(1, keepdims=True)
        forward[sequences.first] /= scale[sequences.first]
        for prev, curr in sequences.steps:
            forward[curr] *= forward[prev] @ transition_factors
            scale[curr] = forward[curr].sum(1, keepdims=True)
            forward[curr] /= scale[curr]
        backward = np.ones_like(forward)
        pair_sums = np.zeros((2, 2))
        for prev, curr in reversed(sequences.steps):
            message = emissions[curr] * backward[curr] / scale[curr]
            backward[prev] = message @ transition_factors.T
            pair_sums += forward[prev].T @ message
        marginals = np.empty(len(log_odds))
        marginals[sequences.order] = np.clip(forward[:, 1] * backward[:, 1], 0, 1)
        log_offset = (
            np.maximum(log_odds, 0).sum()
            + (len(log_odds) - sequences.first.stop) * self.transitions.max()
        )
        return (
            marginals,
            pair_sums * transition_factors,
            np.log(scale).sum() + log_offset,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score``, non-blank line count ``n_lines`` and zero-based ``bad_lines``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                lines = _LineBatch.of(chunk["text"])
                offsets = ragged.lengths_to_offsets(lines.counts)
                sequences = PackedSequences.of(lines.counts)
                marginals, *_ = self.forward_backward(
                    _with_context_features(lines.features, lines.counts), sequences
                )
                total_length = np.maximum(ragged.segment_sums(lines.sizes, offsets), 1)
                score = (
                    ragged.segment_sums(marginals * lines.sizes, offsets, float)
                    / total_length
                )
                bad_indices = np.flatnonzero(marginals < 0.5)
                bad_lines = pa.ListArray.from_arrays(
                    np.searchsorted(bad_indices, offsets),
                    lines.numbers[bad_indices].astype(np.int32),
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": score,
                        "n_lines": lines.counts,
                        "bad_lines": bad_lines,
                    }
                )

        return select_texts(docs).mapInArrow(score_batches, _SCORES_SCHEMA)


@dataclass(frozen=True)
class _LineBatch:
    """The non-blank lines of a batch of texts: the count per text, and each line's number, length and features."""

    counts: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _LineBatch:
        lines, counts = split_lines(texts)
        words = TokenizedTexts.of(lines)
        sizes = pc.utf8_length(lines).to_numpy()
        word_count = np.maximum(words.counts, 1)
        repeats_previous_word = ~ragged.run_start_mask(words.codes, words.owners)
        features = [
            *np.sqrt(
                count_characters(lines, _CHARACTER_CLASSES) / np.maximum(sizes, 1)
            ),
            np.log1p(words.counts) / 5,
            np.log1p(words.characters() / word_count) / 2,
            1 - words.distinct() / word_count,
            ragged.counts(repeats_previous_word, words.offsets) / word_count,
            duplicate_mask(first_occurrence_indices(lines), ragged.owners(counts)),
        ]
        has_words = words.counts > 0
        line_numbers = ragged.concat_ranges(0, counts)
        counts = ragged.counts(has_words, ragged.lengths_to_offsets(counts))
        return cls(
            counts,
            line_numbers[has_words],
            sizes[has_words],
            np.stack(features, 1)[has_words],
        )


def _with_context_features(
    line_features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stack an intercept with the current, previous and next line's features. Boundary lines reuse their own."""
    index = np.arange(len(line_features))
    position = ragged.concat_ranges(0, lengths)
    prev_index = index - (position > 0)
    next_index = index + (position + 1 < np.repeat(lengths, lengths))
    return np.hstack(
        [
            np.ones((len(line_features), 1)),
            line_features,
            line_features[prev_index],
            line_features[next_index],
        ]
    )


def _sample_training_lines(
    docs: DataFrame, labels: DataFrame, sample_size: int, sample_lines: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample labelled documents and return their line features, line counts and document labels."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines = _LineBatch.of(chunk["text"])
            features = pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(lines.counts * _NUM_LINE_FEATURES),
                lines.features.ravel(),
            )
            yield chunk.select(["doc_id", "label"]).append_column("features", features)

    max_feature_values = sample_lines * _NUM_LINE_FEATURES
    table = (
        labelled_sample(docs, labels, sample_size)
        .mapInArrow(extract_features, "doc_id long, label int, features array<double>")
        .filter(size("features") <= max_feature_values)
        .withColumn(
            "used",
            F.sum(size("features")).over(Window.orderBy(xxhash64("doc_id"), "doc_id")),
        )
        .filter(col("used") <= max_feature_values)
        .toArrow()
    )
    line_features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    )
    return (
        line_features,
        pc.list_value_length(table["features"]).to_numpy() // _NUM_LINE_FEATURES,
        table["label"].to_numpy(),
    )


def _infer_line_labels(
    features: np.ndarray, weak_labels: np.ndarray, l2: float
) -> np.ndarray:
    """Return ``weak_labels``, set to 1 where logistic regression finds a line more typical of good documents."""

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params
        value = (
            np.logaddexp(0, log_odds).sum()
            - weak_labels @ log_odds
            + l2 * params @ params / 2
        )
        return value, (sigmoid(log_odds) - weak_labels) @ features + l2 * params

    if weak_labels.min() == weak_labels.max():
        return weak_labels
    return weak_labels | (
        sigmoid(features @ _minimise_bfgs(loss, np.zeros(features.shape[1])))
        > weak_labels.mean()
    )


def _minimise_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a convex ``loss``, which returns its value and gradient, using BFGS with backtracking line search."""
    value, gradient = loss(params)
    identity = inverse_hessian = np.eye(len(params))
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-6 * (1 + abs(value)):
            break
        step /= max(1, np.abs(step).max())
        while (trial := loss(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        params, (value, gradient) = params + step, trial
    return params
