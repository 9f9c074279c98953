"""Substring deduplication using distributed prefix doubling over the suffixes of all documents.

For a given prefix length, a suffix's rank is the first corpus position at which its prefix occurs. Seed ranks are
computed from the raw bytes. Each iteration then pairs the rank at a position with the rank a growing offset ahead,
sorts the pairs in Spark and re-ranks them, until the prefix length reaches the threshold or all prefixes are unique.
Any position that differs from its rank then starts a duplicate substring. Prefixes are compared by bytes and ranks;
hashes are only used for partitioning.

Three optimizations keep the data far below one row per byte without changing the result:

* Later copies of whole documents, and windows that the prefilter in ``minimizers`` proves unique, are not ranked.
* A position that equals its own rank is not stored.
* Within a duplicate substring, ranks increase in step with positions, so one row encodes a run of ``length`` positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    octet_length,
    sort_array,
    struct,
)

from riskloom.llm import ragged
from riskloom.llm.minimizers import (
    MIN_MINIMIZER_BYTES,
    WindowRuns,
    find_repeat_candidates,
)
from riskloom.llm.tables import (
    content_digest,
    deduplicate_by_id,
    stored,
    select_texts,
    select_null_id_docs,
)
from riskloom.llm.text import (
    iter_chunks,
    first_occurrence_indices,
    from_byte_buffer,
    to_byte_buffer,
)
from riskloom.operators.joins import lookup
from riskloom.operators.skew import HotKeys

Batches = Iterator[pa.RecordBatch]

_POSITIONS_SCHEMA = "doc_id long, start long, length long"
_RANKS_SCHEMA = f"{_POSITIONS_SCHEMA}, rank_doc long, rank_start long"
_PAIRS_SCHEMA = f"{_RANKS_SCHEMA}, next_doc long, next_start long"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may overlap,
    never cross document boundaries, and are matched against the original input. Prefix doubling starts from prefixes
    of ``seed_bytes``.

    Returns each ``doc_id`` with ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``), the ``kept`` bytes,
    and those bytes decoded as ``text``, where partially removed characters become U+FFFD.

    Null text is treated as empty, and texts are never truncated. Rows that share an id count as one document (see
    ``deduplicate_by_id``). Rows with a null id cannot be ordered and pass through unchanged. Other columns are ignored.
    """
    if not MIN_MINIMIZER_BYTES <= seed_bytes <= min_bytes:
        raise ValueError(
            f"seed_bytes must lie between {MIN_MINIMIZER_BYTES} and min_bytes"
        )
    duplicate_runs = stored(_duplicate_document_runs(docs, min_bytes))
    unique_docs = (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .join(duplicate_runs, "doc_id", "left_anti")
    )
    candidate_spans = stored(
        _merge_covered_spans(find_repeat_candidates(unique_docs, min_bytes), min_bytes)
    )
    doc_bytes = deduplicate_by_id(docs).selectExpr("doc_id", "binary(text) AS bytes")
    region_sql = "struct(span.start AS start, substring(bytes, int(span.start + 1), int(span.end - span.start)) AS bytes)"
    regions = doc_bytes.join(candidate_spans, "doc_id").selectExpr(
        "doc_id", f"inline(transform(spans, span -> {region_sql}))"
    )

    ranks = _compute_seed_ranks(stored(regions), seed_bytes)
    prefix_length = seed_bytes
    while prefix_length < min_bytes:
        offset = min(prefix_length, min_bytes - prefix_length)
        pairs = stored(
            _partition_by_document(ranks).mapInArrow(
                partial(_pair_ranks, offset=offset), _PAIRS_SCHEMA
            )
        )
        ranks = _prefix_doubling_ranks(pairs, offset)
        prefix_length = prefix_length + offset
        if pairs.isEmpty():
            break

    removed_spans = stored(
        _merge_covered_spans(
            ranks.select(*duplicate_runs.columns).unionByName(duplicate_runs), min_bytes
        )
    )
    null_id_docs = select_null_id_docs(docs).selectExpr(
        "doc_id", "binary(text) AS bytes"
    )
    return _remove_spans(
        doc_bytes.join(removed_spans, "doc_id", "left").unionByName(
            null_id_docs, allowMissingColumns=True
        )
    )


def _duplicate_document_runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return a single run of all window starts for each exact duplicate of a document with a smaller id."""
    fingerprint = struct(
        content_digest(), octet_length("text").cast("long").alias("size")
    )
    fingerprints = stored(
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", fingerprint.alias("text"))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    ).filter(col("text.size") >= min_bytes)
    canonical_ids = fingerprints.groupBy("text.content").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicates = fingerprints.join(canonical_ids, "doc_id", "left_anti")
    return duplicates.selectExpr(
        "doc_id", "0L AS start", f"text.size - {min_bytes - 1} AS length"
    )


def _compute_seed_ranks(regions: DataFrame, seed_bytes: int) -> DataFrame:
    """Rank positions by their first ``seed_bytes`` bytes.

    Positions are shuffled in runs that share a minimizer, so each run's bytes are sent only once.
    """

    def split_into_runs(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "bytes"):
            data, offsets = to_byte_buffer(chunk["bytes"])
            runs = WindowRuns.of(chunk["bytes"], seed_bytes, MIN_MINIMIZER_BYTES)
            doc_id, start = (
                column[runs.owner]
                for column in _columns_to_numpy(chunk, "doc_id", "start")
            )
            run_sizes = runs.length + seed_bytes - 1
            run_bytes = data[
                ragged.concat_ranges(offsets[runs.owner] + runs.start, run_sizes)
            ]
            yield _to_record_batch(
                bucket=runs.minimizer.view(np.int64),
                doc_id=doc_id,
                start=start + runs.start,
                length=runs.length,
                bytes=from_byte_buffer(
                    run_bytes, ragged.lengths_to_offsets(run_sizes), pa.binary()
                ),
            )

    def extract_prefixes(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = to_byte_buffer(batch["bytes"])
        return sliding_window_view(data, seed_bytes)[
            ragged.concat_ranges(offsets[:-1], batch["length"].to_numpy())
        ]

    return _rerank(
        regions.mapInArrow(
            split_into_runs, f"bucket long, {_POSITIONS_SCHEMA}, bytes binary"
        ),
        extract_prefixes,
    )


def _prefix_doubling_ranks(pairs: DataFrame, offset: int) -> DataFrame:
    """Rank the longer prefixes that ``pairs`` represent. The rank is unchanged if both halves first occur together."""

    def build_pair_keys(batch: pa.RecordBatch) -> np.ndarray:
        length = batch["length"].to_numpy()
        keys = np.repeat(
            np.stack(
                _columns_to_numpy(
                    batch, "rank_doc", "next_doc", "rank_start", "next_start"
                ),
                1,
            ),
            length,
            0,
        )
        index_in_run = ragged.concat_ranges(0, length)
        keys[:, 2] += index_in_run
        keys[:, 3] += index_in_run
        return keys.view(np.uint8)

    is_aligned = expr(f"rank_doc = next_doc AND next_start = rank_start + {offset}")
    unaligned = pairs.filter(~is_aligned).withColumn(
        "bucket", expr("xxhash64(rank_doc, next_doc, next_start - rank_start)")
    )
    return _rerank(unaligned, build_pair_keys).unionByName(
        pairs.filter(is_aligned).drop("next_doc", "next_start")
    )


def _rerank(
    runs: DataFrame, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Map each position in ``runs`` to the first position with the same key, omitting those that map to themselves.

    ``key_fn`` returns one row of bytes per position, and equal keys must share a ``bucket``. Spark sorts the buckets
    and tasks stream through them. Hot buckets are instead exploded into individual positions, whose first occurrences
    are aggregated and attached with a salted join.
    """

    def expand_runs(
        batch: pa.RecordBatch,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        doc_id, start, length = _columns_to_numpy(batch, "doc_id", "start", "length")
        keys = key_fn(batch)
        row_idx = ragged.owners(length)
        keys = from_byte_buffer(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1], pa.binary()
        )
        return keys, row_idx, doc_id[row_idx], ragged.concat_ranges(start, length)

    def rank_sorted_buckets(batches: Batches) -> Batches:
        # The last bucket may continue in the next batch; carry over only its rows that contain a first occurrence.
        carryover = None
        for batch in batches:
            rows = batch if carryover is None else pa.concat_batches([carryover, batch])
            keys, row_idx, doc_id, position = expand_runs(rows)
            first_idx = first_occurrence_indices(keys)
            distance = np.arange(len(first_idx)) - first_idx
            run_starts = np.flatnonzero(
                ragged.run_start_mask(row_idx, distance, row_idx[first_idx])
            )
            lengths = np.diff(run_starts, append=len(first_idx))
            is_first = distance[run_starts] == 0
            bucket = rows["bucket"].to_numpy()
            source_rows = np.unique(row_idx[run_starts[is_first]])
            carryover = rows.take(source_rows[bucket[source_rows] == bucket[-1]])
            emit_mask = ~is_first & (row_idx[run_starts] >= len(rows) - len(batch))
            start_idx = run_starts[emit_mask]
            rank_idx = first_idx[run_starts[emit_mask]]
            yield _to_record_batch(
                doc_id=doc_id[start_idx],
                start=position[start_idx],
                length=lengths[emit_mask],
                rank_doc=doc_id[rank_idx],
                rank_start=position[rank_idx],
            )

    def explode_positions(batches: Batches) -> Batches:
        for keys, _, doc_id, position in map(expand_runs, batches):
            yield _to_record_batch(key=keys, doc_id=doc_id, start=position)

    regular_runs, hot_runs = HotKeys.unless_small(runs, ["bucket"]).split(runs)
    sorted_runs = regular_runs.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start"
    )
    ranks = sorted_runs.mapInArrow(rank_sorted_buckets, _RANKS_SCHEMA)
    if hot_runs is None:
        return ranks
    hot_positions = stored(
        hot_runs.mapInArrow(explode_positions, "key binary, doc_id long, start long")
    )
    first_positions = hot_positions.groupBy("key").agg(
        expr("min(struct(doc_id AS rank_doc, start AS rank_start)) AS rank")
    )
    hot_ranks = lookup(hot_positions, first_positions, ["key"], "inner").selectExpr(
        "doc_id", "start", "1L AS length", "rank.*"
    )
    return ranks.unionByName(
        hot_ranks.filter("doc_id <> rank_doc OR start <> rank_start")
    )


def _pair_ranks(batches: Batches, offset: int) -> Batches:
    """Yield runs of positions with their rank and the rank ``offset`` bytes ahead, wherever either one is stored."""
    for batch in _rebatch_by_document(batches):
        doc_id, start, length, rank_doc, rank_start = _columns_to_numpy(
            batch, *batch.schema.names
        )
        position = _encode_positions(doc_id, start)
        shift = rank_start - start
        first_rows = np.flatnonzero(
            ragged.run_start_mask(
                rank_doc, shift, position - ragged.lengths_to_offsets(length)[:-1]
            )
        )
        run_start = position[first_rows]
        rank_doc = rank_doc[first_rows]
        shift = shift[first_rows]
        run_end = run_start + np.add.reduceat(length, first_rows)
        run_bounds = np.concatenate([run_start, run_end])
        splits = np.sort(
            np.concatenate(
                [run_bounds, np.maximum(run_bounds - offset, run_bounds >> 32 << 32)]
            )
        )
        splits = splits[ragged.run_start_mask(splits)]

        segment_doc = doc_id[ragged.run_start_mask(doc_id)][splits[:-1] >> 32]
        segment_start = splits[:-1] & 0xFFFFFFFF
        columns = {
            "doc_id": segment_doc,
            "start": segment_start,
            "length": np.diff(splits),
        }
        emit_mask = False
        for column_prefix, lookahead in (("rank", 0), ("next", offset)):
            run_idx = np.searchsorted(run_start, splits[:-1] + lookahead, "right") - 1
            in_run = (run_idx >= 0) & (splits[:-1] + lookahead < run_end[run_idx])
            columns[f"{column_prefix}_doc"] = np.where(
                in_run, rank_doc[run_idx], segment_doc
            )
            columns[f"{column_prefix}_start"] = (
                segment_start + lookahead + np.where(in_run, shift[run_idx], 0)
            )
            emit_mask |= in_run
        yield _to_record_batch(**columns).filter(emit_mask)


def _merge_covered_spans(runs: DataFrame, window_bytes: int) -> DataFrame:
    """Return each ``doc_id`` with the sorted, maximal ``spans`` covered by the windows that start in ``runs``."""

    def merge_intervals(batches: Batches) -> Batches:
        for batch in _rebatch_by_document(batches):
            doc_id, start, length = _columns_to_numpy(
                batch, "doc_id", "start", "length"
            )
            position = _encode_positions(doc_id, start)
            max_end = np.maximum.accumulate(position + length + window_bytes - 1)
            first_rows = np.flatnonzero(np.append(True, position[1:] > max_end[:-1]))
            ends = np.maximum.reduceat(max_end, first_rows) & 0xFFFFFFFF
            yield _to_record_batch(
                doc_id=doc_id[first_rows], start=start[first_rows], end=ends
            )

    spans = _partition_by_document(runs).mapInArrow(
        merge_intervals, "doc_id long, start long, end long"
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    starts = "concat(array(0L), removed.end)"
    ends = "concat(removed.start, array(n_bytes))"
    # Casting between binary and string preserves the bytes, even when a multi-byte character is split.
    kept_sql = f"zip_with({starts}, {ends}, (first, last) -> string(substring(bytes, int(first + 1), int(last - first))))"
    return (
        docs.selectExpr(
            "doc_id",
            "bytes",
            "bigint(length(bytes)) AS n_bytes",
            "nvl(spans, array()) AS removed",
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "removed",
            f"binary(array_join({kept_sql}, '')) AS kept",
        )
        .withColumn("text", expr("make_valid_utf8(string(kept))"))
    )


def _partition_by_document(runs: DataFrame) -> DataFrame:
    return runs.repartition("doc_id").sortWithinPartitions("doc_id", "start")


def _rebatch_by_document(batches: Batches) -> Batches:
    """Rebatch rows sorted by ``doc_id`` so that no document is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        doc_id = batch["doc_id"].to_numpy()
        if last_doc_start := int(np.searchsorted(doc_id, doc_id[-1])):
            yield pa.concat_batches([*pending, batch[:last_doc_start]])
            pending = []
        pending.append(batch[last_doc_start:])
    if pending:
        yield pa.concat_batches(pending)


def _encode_positions(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Pack sorted positions into int64: the document's index in the batch in the high bits, ``start`` in the low."""
    return (np.cumsum(ragged.run_start_mask(doc_id)) - 1) << 32 | start


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(columns)
