"""Benchmark decontamination by latent semantic retrieval.

Documents are split into passages with 50% overlap, and benchmark items are split into segments the same way. A passage
is a candidate if its cosine similarity to a segment in the latent space is high enough. The item is then aligned with
the words around the passage by longest common subsequence and substring, and those words are searched for its answer.

The corpus is scanned once per block of items and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from riskloom.llm import ragged
from riskloom.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    split_passages,
    hash_normalized_words,
    normalize_rows,
)
from riskloom.llm.tables import stored, select_texts
from riskloom.llm.text import iter_chunks
from riskloom.operators.rows import union_by_name

_STRIDE = PASSAGE_WORDS // 2
_SHORT_ITEM_WORDS = 2 * PASSAGE_WORDS
_COSINE_BATCH_SIZE = 1 << 18
_EVIDENCE_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "common_share": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
    }
)
_LEAKS_SCHEMA = (
    "doc_id long, version long, item_id long, cosine double, common_share double, longest_run long, "
    "answer_found boolean"
)


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of benchmark items as word hashes, split into segments (``pieces``).

    For each segment, ``owner`` is the index of its item and ``start`` is its word offset within that item.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    pieces: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    @classmethod
    def of(
        cls,
        rows: Sequence[tuple[int | None, str, str]],
        min_words: int,
        answer_words: int,
    ) -> BenchmarkBlock:
        ids, texts, answers = zip(*rows)
        hashes, counts = hash_normalized_words(pa.array(texts, pa.string()))
        answer_hashes, answer_counts = hash_normalized_words(
            pa.array(answers, pa.string())
        )
        words = np.split(hashes, np.cumsum(counts)[:-1])
        answers = [
            answer if len(answer) else item_words[-answer_words:]
            for item_words, answer in zip(
                words, np.split(answer_hashes, np.cumsum(answer_counts)[:-1])
            )
        ]
        lengths = np.maximum(counts, PASSAGE_WORDS)
        segment_counts = np.where(counts >= min_words, -(-lengths // _STRIDE) - 1, 0)
        item_indices = ragged.owners(segment_counts)
        starts = np.minimum(
            ragged.concat_ranges(0, segment_counts) * _STRIDE,
            lengths[item_indices] - PASSAGE_WORDS,
        )
        word_indices = (ragged.lengths_to_offsets(lengths)[item_indices] + starts)[
            :, None
        ] + np.arange(PASSAGE_WORDS)
        return cls(
            list(ids),
            words,
            answers,
            ragged.padded(hashes, counts, lengths)[word_indices],
            item_indices,
            starts,
        )


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that leak benchmark items.

    A document leaks an item if, ignoring case and punctuation, the text near a candidate passage contains:

    * ``run_words`` consecutive words of the item, or all of a shorter item; or
    * a fraction ``share`` of its words in order, and at least ``common_words``; or
    * its answer and a fraction ``answered_share`` of its words in order, again at least ``common_words``.

    A candidate passage must reach the ``cosine`` similarity threshold with a segment and contain words covering a
    fraction ``evidence`` of the segment's IDF weight. For items up to two passages long, the cosine threshold is scaled
    by the square root of ``answered_share``.
    The answer is the benchmark's ``answer`` column, falling back to the item's last ``answer_words`` words. Items
    shorter than ``least_words``, including null items, are inconclusive and skipped. At most ``block_characters``
    characters of items are broadcast at a time.

    Each row is evaluated on its full text, so duplicate rows get the same result and any ID may be null. Null or empty
    text, or an empty benchmark, produces no leaks. Ties between matches are broken by reporting the first.
    """

    cosine: float = 0.45
    evidence: float = 0.25
    run_words: int = 13
    share: float = 0.65
    answered_share: float = 0.5
    common_words: int = 10
    answer_words: int = 4
    least_words: int = 5
    block_characters: int = 4_000_000

    def leaks(
        self, docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None = None
    ) -> DataFrame:
        """Return the contaminated ``doc_id`` and ``item_id`` pairs with their match evidence.

        The evidence columns are ``cosine``, ``common_share``, ``longest_run`` and ``answer_found``. ``version`` is a
        hash of the text that distinguishes rows with the same ID. ``space`` is fitted on ``docs`` if not provided.
        """
        sc = docs.sparkSession.sparkContext
        broadcast_space = sc.broadcast(space or LatentSpace.fit(docs))
        texts_df = select_texts(docs).withColumn("version", xxhash64("text"))

        def search_block(block: BenchmarkBlock) -> DataFrame:
            broadcast_block = sc.broadcast(block)

            def search_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                queries = normalize_rows(
                    broadcast_space.value.embed(broadcast_block.value.pieces)
                )
                for chunk in iter_chunks(batches):
                    yield self._search(
                        chunk, broadcast_space.value, broadcast_block.value, queries
                    )

            leaks_df = stored(texts_df.mapInArrow(search_batches, _LEAKS_SCHEMA))
            broadcast_block.unpersist()
            return leaks_df

        return union_by_name(map(search_block, self._blocks(benchmark)))

    def keep(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, preserving all columns."""
        contaminated_df = self.leaks(docs, benchmark).select(
            struct("doc_id", "version").alias("document")
        )
        rows_df = select_texts(docs, struct("*").alias("row"))
        rows_df = rows_df.select(
            struct("doc_id", xxhash64("text").alias("version")).alias("document"), "row"
        )
        return rows_df.join(contaminated_df, "document", "left_anti").select("row.*")

    def _blocks(self, benchmark: DataFrame) -> Iterator[BenchmarkBlock]:
        answer_sql = "answer" if "answer" in benchmark.columns else "NULL"
        items_df = benchmark.selectExpr(
            "bigint(item_id)", "nvl(string(text), '')", f"nvl(string({answer_sql}), '')"
        )
        rows, block_size = [], 0
        for item_id, text, answer in items_df.toLocalIterator():
            if rows and block_size + len(text) + len(answer) > self.block_characters:
                yield BenchmarkBlock.of(rows, self.least_words, self.answer_words)
                rows, block_size = [], 0
            rows.append((item_id, text, answer))
            block_size += len(text) + len(answer) + PASSAGE_WORDS
        yield BenchmarkBlock.of(
            rows or [(None, "", "")], self.least_words, self.answer_words
        )

    def _search(
        self,
        chunk: pa.RecordBatch,
        space: LatentSpace,
        block: BenchmarkBlock,
        queries: np.ndarray,
    ) -> pa.RecordBatch:
        hashes, counts = hash_normalized_words(chunk["text"])
        passages, passage_counts = split_passages(hashes, counts)
        half_passages = passages.reshape(-1, _STRIDE)
        offsets = ragged.lengths_to_offsets(counts)
        doc_indices = ragged.owners(2 * passage_counts)
        half_positions = ragged.concat_ranges(0, 2 * passage_counts)
        passage_starts = np.flatnonzero(half_positions[1:])
        best_matches: dict[tuple[int, int | None], dict] = {}
        seen_regions = set()
        for half_idx, segment_idx, cosine in self._candidates(
            half_passages, passage_starts, space, block, queries
        ):
            doc_idx, item_idx = doc_indices[half_idx], block.owner[segment_idx]
            start = half_positions[half_idx] * _STRIDE - block.start[segment_idx]
            length = len(block.words[item_idx])
            margin = PASSAGE_WORDS + length // 2
            key = (doc_idx, block.ids[item_idx])
            region = (doc_idx, item_idx, 2 * start // margin)
            if (
                region in seen_regions
                or key in best_matches
                and best_matches[key]["longest_run"] == length
            ):
                continue
            seen_regions.add(region)
            context = hashes[offsets[doc_idx] : offsets[doc_idx + 1]][
                max(start - margin, 0) : start + length + margin
            ]
            alignment = self._aligned(
                block.words[item_idx], block.answers[item_idx], context
            )
            if alignment and (
                key not in best_matches
                or alignment["common_share"] > best_matches[key]["common_share"]
            ):
                best_matches[key] = alignment | {
                    "item_id": block.ids[item_idx],
                    "cosine": cosine,
                }
        doc_keys = chunk.select(["doc_id", "version"]).take(
            pa.array([doc_idx for doc_idx, _ in best_matches], pa.int64())
        )
        evidence = pa.RecordBatch.from_pylist(
            list(best_matches.values()), _EVIDENCE_SCHEMA
        )
        return pa.record_batch(
            [*doc_keys.columns, *evidence.columns],
            [*doc_keys.schema.names, *_EVIDENCE_SCHEMA.names],
        )

    def _candidates(
        self,
        half_passages: np.ndarray,
        passage_starts: np.ndarray,
        space: LatentSpace,
        block: BenchmarkBlock,
        queries: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the first half-passage index, matching segment index and cosine similarity of each candidate."""
        vectors = space.embed(half_passages)
        weights = space.weights(block.pieces)
        # Relax the threshold for short items: with few segments, a loose paraphrase may leave none mostly intact.
        min_overlap = np.array(
            [
                self.answered_share if len(item_words) <= _SHORT_ITEM_WORDS else 1
                for item_words in block.words
            ]
        )[block.owner]
        # A segment shorter than a passage has a lower maximum similarity, so scale its threshold down.
        thresholds = (
            self.cosine * np.sqrt(min_overlap * (weights > 0).mean(1))
        ).astype(np.float32)
        embeddings = normalize_rows(
            vectors[passage_starts] + vectors[passage_starts + 1]
        )
        batch_size = _COSINE_BATCH_SIZE // (len(queries) + 1) + 1
        for start in range(0, len(passage_starts), batch_size):
            cosines = embeddings[start : start + batch_size] @ queries.T
            passage_idx, segment_idx = np.unravel_index(
                np.flatnonzero(cosines >= thresholds), cosines.shape
            )
            half_idx = passage_starts[start + passage_idx]
            segment_weights = weights[segment_idx]
            words = np.hstack([half_passages[half_idx], half_passages[half_idx + 1]])
            is_present = (
                words[:, :, None] == block.pieces[segment_idx][:, None, :]
            ).any(1)
            mask = (is_present * segment_weights).sum(
                1
            ) >= self.evidence * segment_weights.sum(1)
            yield from zip(
                half_idx[mask],
                segment_idx[mask],
                cosines[passage_idx[mask], segment_idx[mask]].tolist(),
            )

    def _aligned(
        self, item: np.ndarray, answer: np.ndarray, words: np.ndarray
    ) -> dict | None:
        """Align ``item`` with ``words`` and return the overlap metrics, or None if they are below the thresholds."""
        lcs_length, longest_run = longest_common_lengths(item.tolist(), words.tolist())
        answer_found = longest_common_lengths(answer.tolist(), words.tolist())[
            1
        ] == len(answer)
        min_lcs_length = max(
            self.common_words,
            len(item) * (self.answered_share if answer_found else self.share),
        )
        if longest_run < min(self.run_words, len(item)) and lcs_length < min_lcs_length:
            return None
        return {
            "common_share": lcs_length / len(item),
            "longest_run": longest_run,
            "answer_found": answer_found,
        }


def longest_common_lengths(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the lengths of the longest common subsequence (bit-parallel LCS) and the longest common substring."""
    positions: dict[int, list[int]] = defaultdict(list)
    for pos, word in enumerate(pattern):
        positions[word].append(pos)
    unmatched = full_mask = (1 << len(pattern)) - 1
    run_lengths: dict[int, int] = {}
    longest_run = 0
    for word in words:
        run_lengths = {
            pos: run_lengths.get(pos - 1, 0) + 1 for pos in positions.get(word, ())
        }
        if run_lengths:
            longest_run = max(longest_run, *run_lengths.values())
            matches = unmatched & sum(1 << pos for pos in run_lengths)
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(pattern) - unmatched.bit_count(), longest_run
