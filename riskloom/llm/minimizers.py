"""Minimizers (short substrings shared by identical byte windows) and a lossless candidate filter built on them.

A window's minimizer is its fixed-length substring with the lowest hash. It depends only on the window's bytes, and
adjacent windows usually have the same one, so a single minimizer can represent a whole run of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm import ragged
from riskloom.llm.text import (
    iter_chunks,
    sliding_uint64,
    first_occurrence_indices,
    from_byte_buffer,
    to_byte_buffer,
    mix64,
)
from riskloom.operators.sizing import get_shuffle_partitions

MIN_MINIMIZER_BYTES = 12

_ORDER_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_GROUPS_PER_PARTITION = 8
_CACHE_SLOTS = 1 << 19
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("minimizer", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("shared", "?"),
    ]
)


@dataclass(frozen=True)
class WindowRuns:
    """Runs of ``length`` windows with the same ``minimizer`` hash, beginning at ``start`` in text index ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    minimizer: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_bytes: int, minimizer_bytes: int) -> WindowRuns:
        data, offsets = to_byte_buffer(texts)
        blocks = sliding_uint64(data).copy()
        min_keys = blocks * _ORDER_HASH_MULTIPLIER
        min_keys &= ~_POSITION_MASK
        min_keys |= np.arange(len(data), dtype=np.uint64)
        covered = 1
        num_candidates = window_bytes - minimizer_bytes + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step

        is_boundary = ragged.run_start_mask(min_keys)
        has_window = np.diff(offsets) >= window_bytes
        is_boundary[offsets[:-1][has_window]] = is_boundary[
            offsets[1:][has_window] - window_bytes + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + window_bytes <= offsets[text_idx + 1]
        start = boundaries[:-1][in_bounds]
        text_idx = text_idx[in_bounds]

        position = (min_keys[start] & _POSITION_MASK).astype(np.int64)
        minimizer = np.zeros(len(start), np.uint64)
        for byte_offset in (*range(0, minimizer_bytes - 8, 8), minimizer_bytes - 8):
            minimizer = mix64(minimizer ^ blocks[position + byte_offset])
        return cls(
            text_idx,
            start - offsets[text_idx],
            np.diff(boundaries)[in_bounds],
            minimizer,
        )


def find_repeat_candidates(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return runs (``doc_id``, ``start``, ``length``) of window starts that include every repeated window.

    A window cannot repeat if its minimizer (half the window's length) is selected only once in the corpus. Minimizers
    are shuffled in packed groups, each a fraction of a partition. Once a task has established that a minimizer is
    shared, it distributes further occurrences by position, so that a very common passage does not skew one group.
    """
    num_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(texts)
    minimizer_bytes = max(MIN_MINIMIZER_BYTES, window_bytes // 2)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent_once, sent_twice = np.zeros((2, _CACHE_SLOTS), np.uint64)
        for chunk in iter_chunks(batches):
            runs = WindowRuns.of(chunk["text"], window_bytes, minimizer_bytes)
            doc_id = chunk["doc_id"].to_numpy()[runs.owner]
            minimizer = runs.minimizer
            slot = (minimizer % _CACHE_SLOTS).astype(np.int64)
            first_idx = first_occurrence_indices(minimizer)
            is_redundant = (sent_twice[slot] == minimizer) | (
                first_idx < np.arange(len(first_idx))
            )
            cache_hit = sent_once[slot] == minimizer
            sent_twice[slot[cache_hit]], sent_once[slot] = (
                minimizer[cache_hit],
                minimizer,
            )
            is_shared = is_redundant | (np.bincount(first_idx)[first_idx] > 1)
            occurrences = np.rec.fromarrays(
                [minimizer, doc_id, runs.start, runs.length, is_shared],
                _OCCURRENCE_DTYPE,
            )
            yield _pack_occurrences(
                np.where(is_redundant, mix64(doc_id + runs.start // 4096), minimizer)
                % num_groups,
                occurrences,
            )

    def filter_shared(group: pa.Table) -> pa.Table:
        occurrences = to_byte_buffer(group["sightings"].combine_chunks())[0].view(
            _OCCURRENCE_DTYPE
        )
        first_idx = first_occurrence_indices(occurrences["minimizer"].copy())
        is_shared = occurrences["shared"] | (np.bincount(first_idx)[first_idx] > 1)
        return pa.table(
            {
                name: occurrences[name][is_shared].astype(np.int64)
                for name in ("doc_id", "start", "length")
            }
        )

    return (
        texts.mapInArrow(emit_occurrences, "group long, sightings binary")
        .groupBy("group")
        .applyInArrow(filter_shared, "doc_id long, start long, length long")
    )


def _pack_occurrences(group_ids: np.ndarray, occurrences: np.ndarray) -> pa.RecordBatch:
    sort_keys = np.sort(group_ids.astype(np.int64) << 32 | np.arange(len(group_ids)))
    group_starts = np.flatnonzero(ragged.run_start_mask(sort_keys >> 32))
    data = (
        np.frombuffer(occurrences, np.uint8)
        .reshape(-1, _OCCURRENCE_DTYPE.itemsize)
        .take(sort_keys & 0xFFFFFFFF, 0)
    )
    packed = from_byte_buffer(
        data.ravel(),
        np.append(group_starts, len(sort_keys)) * _OCCURRENCE_DTYPE.itemsize,
        pa.binary(),
    )
    return pa.record_batch(
        {"group": sort_keys[group_starts] >> 32, "sightings": packed}
    )
