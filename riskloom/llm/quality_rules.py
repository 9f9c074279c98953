"""Quality filtering with two fixed rules, then boosted trees over the statistics of the documents that pass them.

Scoring is a single scan with no shuffle. Each row's result depends only on its text, so duplicate rows get the same
result and ``doc_id`` may be null. A null text is treated as empty and fails the length rule. Texts are never truncated.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from riskloom.llm import ragged
from riskloom.llm.boosting import Booster, Forest
from riskloom.llm.tables import labelled_sample, select_texts
from riskloom.llm.text import (
    TokenizedTexts,
    iter_chunks,
    count_characters,
    first_occurrence_indices,
    hash_windows,
    mix64,
    duplicate_mask,
    split_lines,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Each feature is (numerator, denominator, monotonic constraint). The constraint is -1 if the score must be
# non-increasing in the feature, 1 if it must be non-decreasing, and 0 if it is unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_digits", "word_chars", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
_REPORTED_STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _REPORTED_STATS),
        "base_failed boolean, kept boolean, score double",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents that meet the minimum word count, the repetition limit and the score ``threshold``."""

    forest: Forest
    threshold: float = 0.5
    least_words: int = 20
    most_repeated_percent: int = 30

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 20_000,
        booster: Booster = Booster(),
    ) -> QualityRules:
        """Train on ``labels.quality`` for at most ``sample_size`` documents, collecting only their features.

        Without labels, every document scores 0.5, so only the fixed rules determine the result.
        """

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                features = pa.array(
                    list(_build_feature_matrix(compute_text_stats(chunk["text"])))
                )
                yield chunk.select(["doc_id", "label"]).append_column(
                    "features", features
                )

        sample = labelled_sample(docs, labels, sample_size)
        table = sample.mapInArrow(
            extract_features, "doc_id long, label int, features array<double>"
        ).toArrow()
        table = table.sort_by("doc_id")
        feature_matrix = (
            pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        return cls(
            booster.fit(
                feature_matrix,
                table["label"].to_numpy(),
                [constraint for *_, constraint in FEATURES],
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its main statistics, ``base_failed`` (fixed rules), ``kept`` and ``score``."""
        return (
            select_texts(docs)
            .select("doc_id", self._verdict().alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that pass the quality checks, preserving all columns."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        def score_chunk(texts: pa.Array) -> pa.StructArray:
            stats = compute_text_stats(texts)
            score = self.forest.probability(_build_feature_matrix(stats))
            failed = stats["n_words"] < self.least_words
            failed |= (
                100 * stats["n_repeat_words"]
                > self.most_repeated_percent * stats["n_words"]
            )
            result = {
                "base_failed": failed,
                "kept": ~failed & (score >= self.threshold),
                "score": score,
            }
            return pa.record_batch(
                {name: stats[name] for name in _REPORTED_STATS} | result
            ).to_struct_array()

        @arrow_udf(_RESULT_SCHEMA)
        def quality_verdict(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts})
            return pa.concat_arrays(
                [score_chunk(chunk["text"]) for chunk in iter_chunks([batch])]
            )

        return quality_verdict(coalesce(col("text").cast("string"), lit("")))


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts for each text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines that contain a word, and
    ``n_dup_lines`` those that also duplicate an earlier line. ``n_repeat_words`` counts the words covered by n-grams of
    ``REPEAT_WINDOW`` words that occur more than once in the text, including their first occurrence.
    """
    lines, line_counts = split_lines(texts)
    line_offsets = ragged.lengths_to_offsets(line_counts)
    line_tokens = TokenizedTexts.of(lines)
    words = TokenizedTexts(
        line_tokens.vocabulary, line_tokens.codes, line_tokens.offsets[line_offsets]
    )
    has_words = line_tokens.counts > 0
    is_duplicate = duplicate_mask(
        first_occurrence_indices(lines), ragged.owners(line_counts)
    )
    return dict(
        zip(_CHARACTER_CLASSES, count_characters(texts, _CHARACTER_CLASSES.values()))
    ) | {
        "n_words": words.counts,
        "n_distinct_words": words.distinct(),
        "word_chars": words.characters(),
        "n_lines": ragged.counts(has_words, line_offsets),
        "n_dup_lines": ragged.counts(has_words & is_duplicate, line_offsets),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    first_idx = first_occurrence_indices(
        hash_windows(mix64(words.owners << 32 | words.codes), REPEAT_WINDOW)[starts]
    )
    repeated_starts = starts[np.bincount(first_idx)[first_idx] > 1]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return ragged.counts(covered, words.offsets)


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            stats[numer] / (np.maximum(stats[denom], 1) if denom else 1)
            for numer, denom, _ in FEATURES
        ],
        1,
    )
