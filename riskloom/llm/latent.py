"""Latent semantic analysis using a distributed randomised SVD of the corpus's TF-IDF passage matrix.

Words are hashed into a fixed number of terms, so the model size is independent of the corpus. The passage matrix is
never materialised: each task multiplies its rows by a thin random matrix and then by their own transpose, and only
those products are summed (Halko, Martinsson and Tropp, 2011, using the single-pass Nystrom variant).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm import ragged
from riskloom.llm.tables import sum_batches, select_texts
from riskloom.llm.text import iter_chunks, hash_words, to_byte_buffer

PASSAGE_WORDS = 16

_VECTOR_BLOCK_SIZE = 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace punctuation with spaces, and return the word hashes and per-text word counts."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
    # U+2000 to U+203F (typographic spaces, dashes and quotes) are three-byte UTF-8 sequences starting with 0xE2 0x80.
    lead_positions = np.flatnonzero(data == 0xE2)
    data[lead_positions[data[lead_positions + 1] == 0x80][:, None] + np.arange(3)] = (
        ord(" ")
    )
    return hash_words(data, offsets)


def split_passages(
    hashes: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded rows of ``PASSAGE_WORDS`` hashes, and return the rows and per-text row counts."""
    num_passages = -(-word_counts // PASSAGE_WORDS)
    return (
        ragged.padded(hashes, word_counts, num_passages * PASSAGE_WORDS).reshape(
            -1, PASSAGE_WORDS
        ),
        num_passages,
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """Each term's passage-level IDF and embedding vector, whose norm equals that IDF. Term 0 is padding."""

    idf: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_terms: int = 1 << 15,
        rank: int = 64,
        drop_top: int = 8,
        passes: int = 1,
        seed: int = 0,
    ) -> LatentSpace:
        """Fit on every passage of ``docs``, using one scan for the IDF and ``passes`` scans for the singular vectors.

        The first ``drop_top`` components are dropped because they capture little more than the language. Each term
        vector is then scaled to its IDF, so the rare words that identify a passage are not lost when the small
        singular values are truncated.
        """
        texts = select_texts(docs).select("text")
        idf = _compute_idf(texts, num_terms)
        components, _ = truncated_svd(texts, idf, rank + drop_top, passes, seed)
        return cls(
            idf,
            (normalize_rows(components[:, -rank:]) * idf[:, None]).astype(np.float32),
        )

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        return self.idf[_hashes_to_terms(hashes, len(self.idf))]

    def embed(self, hashes: np.ndarray) -> np.ndarray:
        """Embed each row of word hashes as the sum of its term vectors."""
        return _sum_term_vectors(self.vectors, _hashes_to_terms(hashes, len(self.idf)))


def truncated_svd(
    texts: DataFrame, idf: np.ndarray, width: int, passes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``width`` leading right singular vectors and values of the row-normalised TF-IDF matrix A."""
    sketch = np.random.default_rng(seed).standard_normal((len(idf), width))
    for _ in range(passes):
        basis, _ = _orthonormalize(sketch, sketch)
        sketch = _gram_product(texts, idf, basis.astype(np.float32)).astype(float)
    nystrom_factor, _ = _orthonormalize(sketch, basis)
    return _orthonormalize(nystrom_factor, nystrom_factor)


def _orthonormalize(
    columns: np.ndarray, duals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply ``columns`` by an inverse square root of ``duals.T @ columns``, dropping negligible eigenvalues.

    Also return the square roots of the remaining eigenvalues in descending order.
    """
    eigvals, eigvecs = np.linalg.eigh(duals.T @ columns)
    top_indices = np.flatnonzero(eigvals > 1e-6 * eigvals.max(initial=0))[::-1]
    return columns @ (eigvecs[:, top_indices] / np.sqrt(eigvals[top_indices])), np.sqrt(
        eigvals[top_indices]
    )


def _compute_idf(texts: DataFrame, num_terms: int) -> np.ndarray:
    def accumulate_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks([batch]):
            passages, is_first = sorted_passage_terms(chunk["text"], num_terms)
            total[1:] += np.bincount(passages[is_first], minlength=num_terms)[1:]
            total[0] += len(passages)

    frequencies = sum_batches(
        texts, accumulate_frequencies, np.zeros(num_terms, np.int64)
    )
    return np.append(
        0, 1 + np.log((frequencies[0] + 1) / (frequencies[1:] + 1))
    ).astype(np.float32)


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A is the row-normalised TF-IDF passage matrix."""
    weighted_basis = texts.sparkSession.sparkContext.broadcast(basis * idf[:, None])

    def accumulate_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks([batch]):
            passages, is_first = sorted_passage_terms(chunk["text"], len(idf))
            tf = np.diff(np.flatnonzero(is_first), append=is_first.size)
            sq_norms = (
                idf[passages] ** 2 * np.repeat(tf, tf).reshape(passages.shape)
            ).sum(1, np.float32)
            _scatter_add_by_term(
                total,
                passages,
                _sum_term_vectors(weighted_basis.value, passages) / sq_norms[:, None],
            )

    return sum_batches(texts, accumulate_product, np.zeros_like(basis)) * idf[:, None]


def sorted_passage_terms(
    texts: pa.Array, num_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage as a sorted row of term ids, and a mask of each term's first occurrence in its row."""
    passages = np.sort(
        _hashes_to_terms(split_passages(*hash_normalized_words(texts))[0], num_terms), 1
    )
    return passages, np.diff(passages, prepend=-1) > 0


def _hashes_to_terms(hashes: np.ndarray, num_terms: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).astype(np.int64) * (num_terms - 1) >> 32) + (
        hashes > 0
    )


def _sum_term_vectors(vectors: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    total = np.empty((len(term_ids), vectors.shape[1]), np.float32)
    block_rows = _VECTOR_BLOCK_SIZE // term_ids.shape[1]
    for start in range(0, len(term_ids), block_rows):
        vectors.take(term_ids[start : start + block_rows].T, 0).sum(
            0, out=total[start : start + block_rows]
        )
    return total


def _scatter_add_by_term(
    total: np.ndarray, term_ids: np.ndarray, vectors: np.ndarray, threshold: int = 48
) -> None:
    """Add each row's vector to ``total`` at every term id in that row.

    The first ``threshold`` occurrences are vectorised across terms. Any further occurrences are summed term by term.
    """
    sort_keys = np.sort((term_ids << 32 | np.arange(len(term_ids))[:, None]).ravel())
    starts = np.flatnonzero(ragged.run_start_mask(sort_keys >> 32))
    counts = np.diff(starts, append=len(sort_keys))
    row_ids = sort_keys & 0xFFFFFFFF
    order = np.argsort(-counts)
    starts, counts = starts[order], counts[order]
    sums = vectors.take(row_ids[starts], 0)
    for occurrence in range(1, threshold):
        num_active = np.searchsorted(-counts, -occurrence)
        sums[:num_active] += vectors.take(row_ids[starts[:num_active] + occurrence], 0)
    for term in range(np.searchsorted(-counts, -threshold)):
        sums[term] += vectors.take(
            row_ids[starts[term] + threshold : starts[term] + counts[term]], 0
        ).sum(0)
    total[sort_keys[starts] >> 32] += sums
