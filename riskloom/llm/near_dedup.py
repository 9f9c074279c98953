"""Near-duplicate detection using LSH banding of SetSketch registers, a likelihood filter and exact verification.

Exact duplicates are removed first. The remaining documents share a bucket if they match on a whole band of registers.
Small buckets generate all pairs. In a large bucket, members are paired only with a hub, the most representative member,
which links most of a large near-duplicate cluster with one comparison per document. Any missing links between members
that are not yet connected are then found by exact prefix filtering on their rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, size, struct

from riskloom.llm import ragged
from riskloom.llm.linking import (
    label_components,
    with_both_ends,
    with_duplicate_key_counts,
)
from riskloom.llm.setsketch import SetSketch
from riskloom.llm.tables import content_digest, deduplicate_by_id, stored, select_texts
from riskloom.llm.text import (
    iter_chunks,
    first_occurrence_indices,
    from_byte_buffer,
    hash_windows,
    hash_words,
    to_byte_buffer,
    mix64,
)
from riskloom.operators.joins import lookup


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` ASCII-lowercased words; a shorter text forms a single shingle. The number of bands is
    chosen so that a pair at the threshold shares no bucket with probability below ``miss``, and the likelihood filter
    rejects a pair only at the same odds. Every link is verified on the full shingle sets. ``small_bucket`` affects
    performance only, not the result.

    Null texts and texts without words have no shingles and are never linked. Texts are never truncated. Rows with the
    same id count as one document (see ``deduplicate_by_id``). Rows with a null id are never linked and always kept.
    """

    percent: int = 80
    shingle_words: int = 5
    band_registers: int = 5
    miss: float = 1e-6
    small_bucket: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss)
            / math.log1p(-((self.percent / 100) ** self.band_registers))
        )

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (minimum connected id) and a ``kept`` flag."""
        sketches = stored(self._sketches(docs))
        documents = _min_row_per_key(
            sketches.filter("doc_id IS NOT NULL"),
            "doc_id",
            "content",
            "n_shingles",
            "registers",
        )
        unique_docs = stored(
            _min_row_per_key(
                documents.filter("n_shingles > 0"),
                "content",
                "doc_id",
                "n_shingles",
                "registers",
            )
        )
        components = self._groups(unique_docs, docs).withColumnRenamed("node", "doc_id")
        by_content = unique_docs.join(components, "doc_id", "left").selectExpr(
            "content", "nvl(least, doc_id) AS least"
        )
        return (
            lookup(documents.drop("registers"), by_content, ["content"], like=sketches)
            .unionByName(sketches.filter("doc_id IS NULL"), allowMissingColumns=True)
            .selectExpr("doc_id", "n_shingles", "nvl(least, doc_id) AS component_id")
            .withColumn("kept", expr("doc_id <=> component_id"))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows with the minimum id in their component, preserving all columns."""
        return docs.join(
            stored(self.components(docs).filter("NOT kept").select("doc_id")),
            "doc_id",
            "left_anti",
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the offsets that delimit the texts."""
        (words, word_counts), width = (
            hash_words(*to_byte_buffer(pc.ascii_lower(texts))),
            self.shingle_words,
        )
        lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
        counts = np.maximum(lengths - width + 1, 0)
        windows = hash_windows(ragged.padded(words, word_counts, lengths), width)
        hashes = windows[
            ragged.concat_ranges(ragged.lengths_to_offsets(lengths)[:-1], counts)
        ]
        is_first = ~_duplicate_hash_mask(hashes, np.arange(len(counts)), counts)
        return hashes[is_first], ragged.lengths_to_offsets(
            ragged.counts(is_first, ragged.lengths_to_offsets(counts))
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                hashes, offsets = self.shingles(chunk["text"])
                sketches = self.sketch.registers(hashes, offsets).view(np.uint8)
                registers = from_byte_buffer(
                    sketches.ravel(),
                    np.arange(len(offsets)) * sketches.shape[1],
                    pa.binary(),
                )
                with_counts = chunk.select(["doc_id", "content"]).append_column(
                    "n_shingles", pa.array(np.diff(offsets))
                )
                yield with_counts.append_column("registers", registers)

        texts = select_texts(docs).select("*", content_digest())
        return texts.mapInArrow(
            sketch_batches,
            "doc_id long, content binary, n_shingles long, registers binary",
        )

    def _groups(self, unique_docs: DataFrame, docs: DataFrame) -> DataFrame:
        """Return each linked document (``node``) with the minimum id in its connected component (``least``)."""
        members = stored(self._bucket_members(unique_docs))
        texts = stored(
            deduplicate_by_id(docs).join(members.select("doc_id").distinct(), "doc_id")
        )
        small_buckets = members.filter(col("count") <= self.small_bucket)
        sources, targets = (
            small_buckets.selectExpr("bucket", f"doc_id AS {side}")
            for side in ("src", "dst")
        )
        candidates = (
            sources.join(targets, "bucket").filter("src < dst").select("src", "dst")
        )
        large_buckets = members.filter(col("count") > self.small_bucket)
        if large_buckets.isEmpty():
            return label_components(self._confirmed(candidates, unique_docs, texts))

        prefixes = stored(
            self._prefixes(texts.join(large_buckets, "doc_id", "left_semi"))
        )
        edges = self._confirmed(
            candidates.unionByName(_pair_with_hubs(large_buckets, prefixes)),
            unique_docs,
            texts,
        )
        components = label_components(edges)
        cross_edges = self._confirmed(
            _cross_group_candidate_pairs(prefixes, components), unique_docs, texts
        )
        return (
            components
            if cross_edges.isEmpty()
            else label_components(
                cross_edges.unionByName(components.toDF("src", "dst"))
            )
        )

    def _bucket_members(self, unique_docs: DataFrame) -> DataFrame:
        """Return ``bucket``, ``doc_id`` and the bucket size (``count``) for LSH buckets with more than one member."""
        band_bytes = 2 * self.band_registers
        bands = unique_docs.selectExpr(
            "doc_id", "registers", f"explode(sequence(0, {self.bands - 1})) AS band"
        )
        bucket_expr = f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
        return with_duplicate_key_counts(
            bands.selectExpr(bucket_expr, "doc_id"), "bucket"
        )

    def _confirmed(
        self, pairs: DataFrame, unique_docs: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Prefilter ``pairs`` by their sketches, verify them on the full shingle sets and materialize the result."""

        def filter_by_sketch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                registers = (
                    to_byte_buffer(batch[f"{side}_registers"])[0]
                    for side in ("src", "dst")
                )
                sketches = (
                    data.view(np.uint16).reshape(len(batch), -1) for data in registers
                )
                sizes = (
                    batch[f"{side}_n_shingles"].to_numpy() for side in ("src", "dst")
                )
                _, log_ratio = self.sketch.compare(
                    *sketches, *sizes, self.percent / 100
                )
                yield batch.select(["src", "dst"]).filter(
                    log_ratio <= -math.log(self.miss)
                )

        def verify_jaccard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "src_text"):
                hashes, offsets = self.shingles(
                    pa.concat_arrays([chunk["src_text"], chunk["dst_text"]])
                )
                sizes = np.diff(offsets)
                in_both = _duplicate_hash_mask(
                    hashes, np.tile(np.arange(len(chunk)), 2), sizes
                )
                intersection = ragged.counts(in_both, offsets)[len(chunk) :]
                union = sizes.reshape(2, -1).sum(0) - intersection
                yield chunk.select(["src", "dst"]).filter(
                    100 * intersection >= self.percent * union
                )

        size_cols = "src_n_shingles, dst_n_shingles"
        candidates = (
            with_both_ends(
                pairs.distinct(),
                unique_docs.select("doc_id", "n_shingles", "registers"),
            )
            .filter(
                f"100 * least({size_cols}) >= {self.percent} * greatest({size_cols})"
            )
            .mapInArrow(filter_by_sketch, "src long, dst long")
        )
        return stored(
            with_both_ends(candidates, texts).mapInArrow(
                verify_jaccard, "src long, dst long"
            )
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return each document's prefix: its rarest shared shingles, enough to overlap with any near duplicate.

        If a row's ``shingle`` is the rarest one a pair has in common, their intersection is limited to it and the more
        frequent shingles, so the other document can have at most ``reach`` shingles. ``typical`` is the mean document
        frequency of the document's shingles.
        """

        def extract_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                hashes, offsets = self.shingles(chunk["text"])
                shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                yield chunk.select(["doc_id"]).append_column("shingles", shingles)

        doc_shingles = texts.mapInArrow(
            extract_shingles, "doc_id long, shingles array<long>"
        )
        postings = doc_shingles.withColumn("size", size("shingles")).withColumn(
            "shingle", explode("shingles")
        )
        rank_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            with_duplicate_key_counts(postings.drop("shingles"), "shingle")
            .withColumns(
                {
                    "rest": row_number().over(rank_window),
                    "typical": F.sum("count").over(full_window) / col("size"),
                }
            )
            .filter(f"100L * rest >= {self.percent}L * size")
            .withColumn(
                "reach", expr(f"rest * {100 + self.percent}L div {self.percent} - size")
            )
            .select("doc_id", "shingle", "size", "reach", "typical")
        )


def _pair_with_hubs(large_buckets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each member of a large bucket with its hub. Documents without a prefix match no member and are skipped."""
    members = large_buckets.join(
        prefixes.select("doc_id", "typical").distinct(), "doc_id"
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("typical", "doc_id"))["doc_id"].alias("dst")
    )
    pairs = lookup(members, hubs, ["bucket"], "inner", like=large_buckets)
    return pairs.selectExpr("doc_id AS src", "dst").filter("src <> dst")


def _cross_group_candidate_pairs(
    prefixes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return pairs from different components that share a prefix shingle and satisfy each other's ``reach`` bound.

    Components are aggregated per shingle before the join, so pairs within a component are never generated. The smaller
    document of a matching pair satisfies ``size <= reach``, which holds only for documents with few unshared shingles.
    """
    labelled = prefixes.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    postings = stored(
        labelled.selectExpr(
            "shingle", "doc_id", "nvl(least, doc_id) AS group", "size", "reach"
        )
    )
    smaller_docs = postings.filter("size <= reach").toDF(
        "shingle", "dst", "dst_group", "dst_size", "dst_reach"
    )
    bounds = F.min("dst_size").alias("low"), F.max("dst_reach").alias("high")
    return (
        postings.join(
            stored(smaller_docs.groupBy("shingle", "dst_group").agg(*bounds)), "shingle"
        )
        .filter("group <> dst_group AND size BETWEEN low AND high AND low <= reach")
        .join(smaller_docs, ["shingle", "dst_group"])
        .filter("size BETWEEN dst_size AND dst_reach AND dst_size <= reach")
        .selectExpr("least(doc_id, dst) AS src", "greatest(doc_id, dst) AS dst")
    )


def _min_row_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    return (
        df.groupBy(key).agg(F.min(struct(*columns)).alias("row")).select(key, "row.*")
    )


def _duplicate_hash_mask(
    hashes: np.ndarray, set_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag hashes already seen in the same set. Each run of ``counts[i]`` hashes belongs to set ``set_ids[i]``."""
    return first_occurrence_indices(
        hashes + np.repeat(mix64(set_ids), counts)
    ) < np.arange(len(hashes))
