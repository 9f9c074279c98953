"""Ragged arrays stored as one flat NumPy array, where sequence ``i`` spans ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def padded(
    values: np.ndarray, lengths: np.ndarray, new_lengths: np.ndarray
) -> np.ndarray:
    """Right-pad each sequence with zeros to its new length."""
    offsets = lengths_to_offsets(new_lengths)
    result = np.zeros(offsets[-1], values.dtype)
    result[concat_ranges(offsets[:-1], lengths)] = values
    return result


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any of ``columns``."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def iter_batch_slices(lengths: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of whole sequences totalling at most ``max_elements``. An oversized sequence gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class PackedSequences:
    """A time-major layout for vectorizing a recurrence across variable-length sequences.

    ``order`` indexes the first element of every sequence, longest sequence first, then every second element, and so on.
    ``first`` is the slice of ``order`` that holds the first elements. Each entry of ``steps`` is a pair of equal-length
    slices: the predecessors of that step's elements, and the elements themselves.
    """

    order: np.ndarray
    first: slice
    steps: list[tuple[slice, slice]]

    @classmethod
    def of(cls, lengths: np.ndarray) -> PackedSequences:
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        bounds = lengths_to_offsets(batch_sizes).tolist()
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]
        return cls(
            starts[concat_ranges(0, batch_sizes)] + owners(batch_sizes),
            slice(0, bounds[1]),
            steps,
        )
