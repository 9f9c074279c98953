"""Fuzzy line deduplication with SimHash and MinHash, using only built-in Spark functions.

Each line is normalised to its lowercase words (runs of letters and digits), and exact duplicates are reduced to their
first occurrence. Two normalised lines are linked if they share an LSH bucket (a SimHash block or a MinHash band) and
their edit similarity meets the threshold. Only the earliest occurrence in each connected component is kept.

To avoid all-pairs comparison, the lines in a bucket are compared with a hub (pivot line), initially the most frequent
one. More hubs are sampled while many lines remain unmatched. Lines that match a hub are connected through it and never
compared with each other. A line from another component is compared with them only if the triangle inequality allows a
link. Lines that match no hub are compared pairwise if they are not yet connected and pass the length and character
count filters. Those in the same component are searched as a batch, stopping at the first link. No link between two
components is lost, so the choice of hubs affects only performance.

Comparisons between unlinked lines near the threshold can grow quadratically with bucket size. They are distributed
across tasks and evaluated in the task that generates them, so these pairs are never shuffled or materialised.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.linking import (
    label_components,
    with_both_ends,
    with_duplicate_key_counts,
)
from riskloom.llm.tables import stored, stored_meanwhile, select_texts
from riskloom.operators.joins import lookup
from riskloom.operators.rows import union_by_name
from riskloom.operators.sizing import get_shuffle_partitions
from riskloom.operators.skew import HotKeys
from riskloom.session import settings

_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "number"]
_FORM = ["form_0", "form_1"]
_LINE = [*_PLACE, "occurrences", "length"]
_ENDS = ["src", "dst", "src_length", "dst_length"]
_WORD = r"[\p{L}\p{M}\p{N}]+"

# Each sum packs the vote counters for eight bits, one per byte. After adding a bias, a majority sets the byte's bit 6.
_LANES = 0x0101_0101_0101_0101
_MAJORITY_BIT = 6
_MOST_VOTES = 127
# Updating all of a sketch's aggregates costs more than processing one word, so each row carries several words.
_WORDS_PER_ROW = 8

# Hub sampling stops once unmatched lines can form at most this many pairs per line, or after this many stalled rounds.
_FEW_STRAYS = 8
_FRUITLESS_DRAWS = 3

# In lines of up to this many characters, a few edits can change every word bigram.
_SHORT_LINE = 40
# Sentinel shard index (``share``) for the character trigrams of a short line.
_TRIPLES = -1
# Buckets are shuffled in batches to bound disk usage.
_BUCKETS_AT_ONCE = 15
# Lines are split into blocks of about this many characters, so that each pair of blocks can run in a separate task.
_BLOCK_CHARACTERS = 20_000
# Connected lines are searched in batches (``pack``), each a single row of at most roughly this many characters.
_PACK_CHARACTERS = 250_000
# Characters are binned by code point modulo this value. Up to 128 bins are counted exactly; more bins prune more pairs.
_CHARACTER_CLASSES = 47
# Binary search steps needed to find a common prefix or suffix to within a few percent of the line length.
_HALVINGS = 5
# Up to this length, the exact edit distance is cheaper to compute than its upper bound.
_WORTH_BOUNDING = 1024
# In word-by-word comparisons, a changed word longer than this counts as fully replaced.
_LONG_WORD = 32
# Commons Lang (bundled with Spark) is several times faster than ``levenshtein``, but counts these characters twice.
_SURROGATE_PAIR = r"[\x{10000}-\x{10FFFF}]"
# Commons Lang's loop is twice as fast without a threshold, so use one only for texts longer than this multiple of it.
_WORTH_LIMITING = 3


def normalize_line(line: Column) -> Column:
    """Normalise a line to an array of lowercase words."""
    return regexp_extract_all(lower(line), lit(_WORD), 0)


@dataclass(frozen=True)
class FuzzyLineDeduplicator:
    """Deduplicates lines whose normalised edit distance is at most ``100 - percent`` percent of the longer line.

    Each SimHash has ``hashes`` times 64 bits, is computed from the line's distinct words, and is split into 32-bit
    blocks. By the pigeonhole principle, SimHashes that differ in fewer bits than there are blocks always share a block.
    Lines with more than 127 distinct words get one SimHash per equal-sized shard of them, so no line is truncated.

    Most near-duplicates differ in more bits than that, and blocks narrow enough to catch them would fill with unrelated
    lines. Each line therefore also gets ``bands`` MinHash bands over its word bigrams, and short lines get as many
    again over their character trigrams. Lines with Jaccard similarity J share a band with a probability of about
    1 - (1 - J ** 3) ** bands: 0.999 with 10% of the words replaced, 0.9 with 20%, and less if small edits affect more.

    Texts are split on line feeds, and lines are ordered by ``doc_id`` and then line number. Lines without words are
    always kept, and null texts stay null. Duplicate rows count as one document and all get the same result. Different
    texts with the same id are separate documents, ordered by hash. Rows with a null id cannot be ordered and pass
    through unchanged.
    """

    percent: int = 80
    hashes: int = 3
    bands: int = 24

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_lines``, zero-based ``removed`` line numbers and deduplicated ``text``."""
        rows = self._with_removed(docs.select(col("doc_id").cast("long"), "text"))
        n_lines = coalesce(array_size("lines"), lit(0)).cast("long")
        return rows.select("row.doc_id", n_lines.alias("n_lines"), "removed", "text")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return all columns of ``docs`` with ``text`` deduplicated, dropping documents that become blank."""
        rows = self._with_removed(docs).filter(
            (size("removed") == 0) | col("text").rlike(r"\S")
        )
        return rows.withColumn("row", col("row").withField("text", col("text"))).select(
            "row.*"
        )

    def simhashes(self, docs: DataFrame) -> DataFrame:
        """Return each normalised line's SimHashes, with the ``doc_id`` and ``number`` of its first occurrence."""
        simhash_cols = (f"simhash_{seed}" for seed in range(self.hashes))
        return (
            self._sketches(_distinct_normalized_lines(docs))
            .filter(f"share <> {_TRIPLES}")
            .select(*_LINE, *simhash_cols)
        )

    def _with_removed(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``lines``, sorted ``removed`` line numbers and deduplicated ``text``."""
        lines, candidates = self._lines(docs)
        earliest = candidates.select("id", "place")
        for components in self._merges(candidates, docs):
            labelled = earliest.join(
                components.toDF("id", "least"), "id", "left"
            ).selectExpr("nvl(least, id) AS id", "place")
            earliest = labelled.groupBy("id").agg(F.min("place").alias("place"))
        singletons = (
            lines.filter("share = 0")
            .select(*_PLACE)
            .join(candidates.select("place.*"), _PLACE, "left_anti")
        )
        retained = singletons.unionByName(earliest.select("place.*"))
        retained_by_doc = stored(
            retained.groupBy(*_DOCUMENT).agg(collect_set("number").alias("kept"))
        )
        rows = select_texts(docs, struct("*").alias("row")).select(
            "doc_id", xxhash64("text").alias("version"), "row"
        )
        return _remove_duplicate_lines(rows.join(retained_by_doc, _DOCUMENT, "left"))

    def _sketches(self, normalized_lines: DataFrame) -> DataFrame:
        """Compute the ``simhash_*`` and ``band_*`` columns of each line in a single pass over its words.

        Each vocabulary shard (``share``) gets a row with its SimHash, and the first also holds the MinHash bands of the
        whole line. Short lines get an extra row that holds only the bands of their character trigrams.
        """
        slots = range(_WORDS_PER_ROW)
        seeds = range(self.hashes)

        def sum_votes(seed: int, bit: int) -> Column:
            row_votes = " + ".join(
                f"(shiftright(hash_{slot}_{seed}, {bit}) & {_LANES})" for slot in slots
            )
            return expr(f"sum({row_votes}) AS votes_{seed}_{bit}")

        def minhash_sql(multiplier: int) -> str:
            products = ", ".join(f"shingle_{slot} * {multiplier}L" for slot in slots)
            return f"min(least({products}))"

        def simhash_sql(seed: int) -> str:
            vote_cols = ", ".join(f"votes_{seed}_{bit}" for bit in reversed(range(8)))
            bias = f"({1 << _MAJORITY_BIT} - voters div 2 - 1) * {_LANES}"
            majority_bits = f"shiftright(votes + {bias}, {_MAJORITY_BIT}) & {_LANES}"
            # Unrolling this loop would make the generated code too large for the JVM to compile.
            bits = f"aggregate(array({vote_cols}), 0L, (bits, votes) -> shiftleft(bits, 1) | ({majority_bits}))"
            return f"if(share = {_TRIPLES}, NULL, {bits}) AS simhash_{seed}"

        def hash_band(band_index: int) -> Column:
            rng = random.Random(band_index)
            multiplier_a, multiplier_b = (rng.getrandbits(63) | 1 for _ in range(2))
            # A permutation's min and max are different shingles, so one shared shingle never causes a bucket collision.
            # The max uses its own product because Spark multiplies faster than it reuses a common subexpression.
            min_and_max = f"{minhash_sql(multiplier_a)}, -{minhash_sql(-multiplier_a)}"
            return expr(
                f"if(share > 0, NULL, xxhash64({min_and_max}, {minhash_sql(multiplier_b)})) AS band_{band_index}"
            )

        hash_exprs = (
            f"if(at + {slot} < voters, xxhash64({seed}, hash_{slot}), 0) AS hash_{slot}_{seed}"
            for slot in slots
            for seed in seeds
        )
        # Disable ANSI mode: an odd multiplier permutes the hashes only if the product wraps. The sums cannot overflow.
        with settings(
            normalized_lines.sparkSession, {"spark.sql.ansi.enabled": "false"}
        ):
            return (
                _extract_simhash_features(normalized_lines)
                .selectExpr("*", *hash_exprs)
                .groupBy(*_FORM, *_LINE, "share", "voters")
                .agg(
                    *(sum_votes(seed, bit) for seed in seeds for bit in range(8)),
                    *map(hash_band, range(self.bands)),
                )
                .selectExpr(
                    *_LINE, "share", *map(simhash_sql, seeds), *self._band_names
                )
            )

    def _lines(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialise the positions of all first occurrences, and the candidates with ``id`` and shared ``buckets``."""
        simhash_blocks = [
            f"shiftright(simhash_{seed}, {shift})"
            for seed in range(self.hashes)
            for shift in (0, 32)
        ]
        bucket_exprs = [
            f"{index << 32}L + ({block} & {2**32 - 1})"
            for index, block in enumerate(simhash_blocks)
        ]
        bucket_exprs += self._band_names

        def find_collisions(sketches: DataFrame, start: int) -> DataFrame:
            batch = ", ".join(bucket_exprs[start : start + _BUCKETS_AT_ONCE])
            entries = sketches.selectExpr(
                f"explode(array({batch})) AS bucket", "id"
            ).filter("bucket IS NOT NULL")
            return stored(_drop_singleton_buckets(entries))

        sketches_with_id = self._sketches(_distinct_normalized_lines(docs)).withColumn(
            "id", monotonically_increasing_id()
        )
        # By default, Spark skips code generation for an aggregation with this many columns.
        codegen_conf = {
            "spark.sql.codegen.maxFields": str(100 + 8 * self.hashes + 3 * self.bands)
        }
        # Hashes rarely repeat, so Parquet would build a dictionary for each column only to discard it.
        parquet_conf = {"parquet.enable.dictionary": "false"}
        with settings(docs.sparkSession, codegen_conf | parquet_conf), stored_meanwhile(
            sketches_with_id
        ) as sketches:
            lines = stored(sketches.select("id", "share", *_LINE))
            collisions = union_by_name(
                find_collisions(sketches, start)
                for start in range(0, len(bucket_exprs), _BUCKETS_AT_ONCE)
            )
        candidates = collisions.join(lines, "id").groupBy(
            struct(*_PLACE).alias("place"), "occurrences", "length"
        )
        return lines, stored(
            candidates.agg(
                F.min("id").alias("id"), collect_set("bucket").alias("buckets")
            )
        )

    def _merges(self, candidates: DataFrame, docs: DataFrame) -> list[DataFrame]:
        """Return two ``node`` to ``least`` mappings: lines to components, then components to merged components."""
        with stored_meanwhile(
            _lookup_normalized_lines(candidates, docs)
        ) as normalized_lines:
            comparisons, unmatched = self._around_hubs(candidates, normalized_lines)
            components = label_components(
                comparisons.filter("distance >= 0").select("src", "dst")
            )
            hub_links = self._reached_hubs(comparisons, components, normalized_lines)
            pairs = self._stray_pairs(
                unmatched,
                _add_new_group_members(components, hub_links),
                normalized_lines,
                candidates,
            )
            extra_links = hub_links.unionByName(self._verified(pairs, normalized_lines))
        component_links = _with_group_ids(extra_links, components).selectExpr(
            "src_group AS src", "dst_group AS dst"
        )
        return [components, label_components(component_links)]

    def _around_hubs(
        self, candidates: DataFrame, normalized_lines: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Compare lines (``src``) with their buckets' hubs (``dst``); return the comparisons and the unmatched lines.

        Later hubs are sampled by hash from the unmatched lines, so larger clusters of near-duplicates get one sooner.
        They are compared only with unmatched lines. This is enough because, of any two lines in a bucket, the one that
        matches later has already been compared with the other's hub.
        """

        def select_hub(order_by: str) -> Column:
            return expr(
                f"min(struct({order_by}, src AS dst, src_length AS dst_length)) AS hub"
            )

        pair_budget = _FEW_STRAYS * candidates.count()
        unmatched = candidates.selectExpr(
            "explode(buckets) AS bucket", "id AS src", "length AS src_length", "*"
        )
        hubs = unmatched.groupBy("bucket").agg(select_hub("-occurrences, place"))
        hubs = stored(hubs.select("bucket", "hub.dst", "hub.dst_length"))
        comparisons: list[DataFrame] = []
        small_buckets: list[DataFrame] = []
        pair_counts: list[float] = []
        while True:
            hub_pairs = lookup(
                unmatched.select("bucket", "src", "src_length"),
                hubs,
                ["bucket"],
                "inner",
            ).filter("src <> dst")
            distinct_pairs = stored(
                hub_pairs.groupBy(*_ENDS).agg(collect_set("bucket").alias("buckets"))
            )
            similar_length = with_both_ends(
                distinct_pairs.filter(self._close_lengths_sql), normalized_lines
            )
            compared = stored(
                similar_length.selectExpr(
                    *distinct_pairs.columns,
                    f"{self._distance_sql(likely=True)} AS distance",
                )
            )
            pruned = distinct_pairs.filter(f"NOT {self._close_lengths_sql}").withColumn(
                "distance", lit(-1)
            )
            comparisons.append(compared.unionByName(pruned))
            unmatched = (
                comparisons[-1]
                .filter("distance < 0")
                .selectExpr("explode(buckets) AS bucket", "src", "src_length")
            )

            sampled = unmatched.groupBy("bucket").agg(
                select_hub(f"xxhash64({len(pair_counts)}, src)"),
                F.count("*").alias("size"),
            )
            hubs = stored(
                sampled.filter(f"size > {_FEW_STRAYS}").select(
                    "bucket", "hub.dst", "hub.dst_length", "size"
                )
            )
            pair_counts.append(
                hubs.selectExpr("nvl(sum(pow(size, 2)) / 2, 0)").first()[0]
            )
            stalled = (
                len(pair_counts) > _FRUITLESS_DRAWS
                and pair_counts[-1] > 0.75 * pair_counts[-1 - _FRUITLESS_DRAWS]
            )
            if pair_counts[-1] <= pair_budget or stalled:
                # Materialise each union so that downstream query plans do not grow with the number of rounds.
                return stored(union_by_name(comparisons)), stored(
                    union_by_name([*small_buckets, unmatched])
                )
            small_buckets.append(unmatched.join(hubs, "bucket", "left_anti"))

    def _stray_pairs(
        self,
        unmatched: DataFrame,
        components: DataFrame,
        normalized_lines: DataFrame,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        """Pair up each bucket's batches of unmatched lines (``*_lines``), filtering by length and character counts.

        A batch holds lines from one component and is identified by its smallest id, so two components do not produce a
        row for every pair of members. ``candidates`` lists all ``buckets`` of each ``id``, and is needed when lines
        also belong to buckets other than those in which they are unmatched.
        """
        unmatched = unmatched.withColumnRenamed("src", "id")
        if candidates is None:
            candidates = unmatched.groupBy("id").agg(
                collect_list("bucket").alias("buckets")
            )
        labelled = unmatched.join(
            components.toDF("id", "least"), "id", "left"
        ).selectExpr("*", "nvl(least, id) AS group")
        size_aggs = (
            _blocks(unmatched).alias("blocks"),
            _pack_count().alias("packs"),
            F.count("*").alias("size"),
        )
        bucket_sizes = (
            labelled.groupBy("bucket")
            .agg(*size_aggs, expr("min(group) < max(group) AS divided"))
            .filter("divided")
        )
        to_compare = stored(lookup(labelled, stored(bucket_sizes), ["bucket"], "inner"))
        # Counting a line's characters costs as much as one comparison, so only do it for large buckets.
        large_bucket_lines = normalized_lines.join(
            to_compare.filter(f"size > {_FEW_STRAYS}"), "id", "left_semi"
        )
        handled_buckets = "array_except(buckets, slice(unsettled.bucket, at + 1, size(unsettled))) AS done"
        batches = (
            to_compare.groupBy("id", "group", col("src_length").alias("length"))
            .agg(
                sort_array(collect_list(struct("bucket", "blocks", "packs"))).alias(
                    "unsettled"
                )
            )
            .join(candidates.select("id", "buckets"), "id")
            .join(normalized_lines, "id")
            .join(stored(_character_counts(large_bucket_lines)), "id", "left")
            .selectExpr("*", "posexplode(unsettled) AS (at, own)")
            .selectExpr(
                "id",
                "group",
                "own.*",
                f"struct(length, buckets, {handled_buckets}, counts, form) AS line",
            )
            .groupBy(
                "bucket", "blocks", "group", expr("pmod(xxhash64(id), packs) AS pack")
            )
            .agg(F.min("id").alias("id"), collect_list("line").alias("lines"))
            .withColumn("block", expr("int(pmod(xxhash64(group, pack), blocks))"))
        )
        num_partitions = get_shuffle_partitions(unmatched)
        join_keys = ["bucket", "src_block", "dst_block"]

        def build_join_side(side: str, other_blocks: str) -> DataFrame:
            prefixed_cols = (
                f"{name} AS {side}_{name}" for name in ("block", "group", "lines")
            )
            # These partitions are small but CPU-heavy, so adaptive query execution must not coalesce them.
            return batches.selectExpr(
                "bucket", f"id AS {side}", *prefixed_cols, other_blocks
            ).repartition(num_partitions, *join_keys)

        sources = build_join_side(
            "src", "explode(sequence(block, blocks - 1)) AS dst_block"
        )
        targets = build_join_side("dst", "explode(sequence(0, block)) AS src_block")
        return sources.join(targets, join_keys).filter(
            f"(src_block < dst_block OR src < dst) AND src_group <> dst_group AND {self._any_open_pair_sql()}"
        )

    def _reached_hubs(
        self, comparisons: DataFrame, components: DataFrame, normalized_lines: DataFrame
    ) -> DataFrame:
        """Materialise links from each line ``src`` to each hub ``dst`` of another component with a matching variant.

        A hub's variants are the lines that matched it. If a line and a variant were both compared with several hubs,
        each in a shared bucket, they are compared with each other only at the first of those hubs.
        """
        comparisons = comparisons.selectExpr(
            *_ENDS,
            "distance",
            "transform(buckets, one -> xxhash64(dst, one)) AS meetings",
        )
        hub_bucket_keys = collect_list("meetings")
        line_window = Window.partitionBy("src")
        preceding_window = line_window.orderBy("dst", "meetings").rowsBetween(
            Window.unboundedPreceding, -1
        )
        matched = comparisons.filter("distance >= 0")
        num_batches = greatest(_blocks(comparisons), _pack_count()).alias("packs")
        hub_aggs = (
            F.max("distance").alias("radius"),
            _blocks(comparisons).alias("dst_blocks"),
            num_batches,
        )
        unmatched = (
            comparisons.filter("distance < 0")
            .join(stored(matched.groupBy("dst").agg(*hub_aggs)), "dst")
            .withColumn(
                "slack", expr(self._allowed_sql("src_length", "dst_length + radius"))
            )
            .filter("abs(src_length - dst_length) <= slack + radius")
            .withColumn("misses", flatten(hub_bucket_keys.over(line_window)))
        )
        cross_component = with_both_ends(
            _with_group_ids(unmatched, components).filter("src_group <> dst_group"),
            normalized_lines,
        )
        in_range = cross_component.withColumn(
            "gap", expr(thresholded_edit_distance_sql("slack + radius"))
        ).filter("gap >= 0")
        line_cols = ["dst AS hub", "src", "src_length", "src_form", "meetings"]
        variants = (
            matched.withColumn(
                "earlier", flatten(hub_bucket_keys.over(preceding_window))
            )
            .join(normalized_lines.toDF("src", "src_form"), "src")
            .selectExpr(*line_cols, "earlier", "distance")
        )
        with stored_meanwhile(
            in_range.selectExpr(*line_cols, "misses", "gap", "dst_blocks", "packs")
        ) as nearby_lines:
            hub_links = _join_hub_variants(nearby_lines, variants).filter(
                self._reaches_a_variant_sql
            )
            return stored(hub_links.selectExpr("src", "hub AS dst"))

    def _verified(self, pairs: DataFrame, normalized_lines: DataFrame) -> DataFrame:
        """Materialise the ``pairs`` that are within the edit distance threshold.

        The text is looked up in ``normalized_lines`` unless the pairs carry their own batches of lines. The lines in a
        batch are already connected, so comparing two batches stops at the first link.
        """
        is_match = f"{self._distance_sql()} >= 0"
        if "src_lines" in pairs.columns:
            is_match = self._any_open_pair_sql(is_match)
        else:
            pairs = with_both_ends(pairs.select(*_ENDS).distinct(), normalized_lines)
        return stored(pairs.filter(is_match).select("src", "dst"))

    def _any_open_pair_sql(self, condition: str = "true") -> str:
        """Build SQL that checks if any pending pair from ``src_lines`` and ``dst_lines`` satisfies ``condition``.

        Two lines are compared only in their first shared bucket, and only if both are unmatched in every bucket they
        share. Otherwise the hubs of one of those buckets have already resolved the pair.
        """

        def bind_fields(*names: str) -> dict[str, str]:
            return {
                f"{side}_{name}": f"{side}_line.{name}"
                for side in ("src", "dst")
                for name in names
            }

        is_handled = "arrays_overlap(src_line.done, dst_line.buckets) OR arrays_overlap(dst_line.done, src_line.buckets)"
        content_filter = _let_sql(
            bind_fields("counts", "form"),
            f"{self._close_characters_sql} AND {condition}",
        )
        pair_filter = _let_sql(
            bind_fields("length"),
            f"{self._close_lengths_sql} AND NOT ({is_handled}) AND {content_filter}",
        )
        return f"exists(src_lines, src_line -> exists(dst_lines, dst_line -> {pair_filter}))"

    @property
    def _band_names(self) -> list[str]:
        return [f"band_{band_index}" for band_index in range(self.bands)]

    def _distance_sql(self, likely: bool = False) -> str:
        """Build SQL that returns an upper bound on the edit distance for matching lines, and -1 otherwise.

        The cost grows with the threshold, so when a match is ``likely`` the lines are first compared word by word, and
        then with a third of the threshold.
        """
        max_edits = self._allowed_sql("src_length", "dst_length")
        exact = thresholded_edit_distance_sql(max_edits)
        bound = edit_distance_bound_sql("src_form", "dst_form", useful=max_edits)
        if likely:
            exact = _let_sql(
                {"close": thresholded_edit_distance_sql(f"int({max_edits} div 3)")},
                f"if(close < 0, {exact}, close)",
            )
        bound = f"if(src_length > {_WORTH_BOUNDING}, {bound}, NULL)"
        distance = _let_sql(
            {"bound": bound}, f"if(bound <= {max_edits}, bound, {exact})"
        )
        if likely:
            distance = _let_sql(
                {"by_word": _word_edit_bound_sql()},
                f"if(by_word <= {max_edits}, by_word, {distance})",
            )
        return distance

    @property
    def _reaches_a_variant_sql(self) -> str:
        """SQL for whether a line matches any of a hub's ``variants``. They are connected, so one match is enough."""
        max_edits = self._allowed_sql("src_length", "variant.length")
        within_bounds = f"gap <= {max_edits} + variant.distance AND abs(src_length - variant.length) <= {max_edits}"
        distance = _let_sql(
            {"dst_length": "variant.length", "dst_form": "variant.form"},
            thresholded_edit_distance_sql(max_edits),
        )
        is_first_shared_hub = "arrays_overlap(meetings, variant.meetings) AND NOT arrays_overlap(misses, variant.earlier)"
        return f"exists(variants, variant -> {within_bounds} AND {is_first_shared_hub} AND {distance} >= 0)"

    @property
    def _close_lengths_sql(self) -> str:
        return f"abs(src_length - dst_length) <= {self._allowed_sql('src_length', 'dst_length')}"

    @property
    def _close_characters_sql(self) -> str:
        """SQL count filter: each unmatched character of the longer line costs one edit. True if counts are null."""
        overlap = "aggregate(zip_with(src_counts, dst_counts, (a, b) -> least(a, b)), 0, (total, n) -> total + n)"
        min_edits = f"nvl(greatest(src_length, dst_length) - {overlap}, 0)"
        return f"{min_edits} <= {self._allowed_sql('src_length', 'dst_length')}"

    def _allowed_sql(self, *lengths: str) -> str:
        return f"int(greatest({', '.join(lengths)}) * {100 - self.percent}L div 100)"


def edit_distance_bound_sql(
    left: str,
    right: str,
    chunk_size: int = 48,
    max_drift: int = 24,
    anchor_size: int = 8,
    useful: str | None = None,
) -> str:
    """Build Spark SQL for an upper bound on the edit distance, avoiding the quadratic cost of the exact distance.

    The bound is the sum of per-chunk distances. ``left`` is split every ``chunk_size`` characters, and ``right`` where
    the ``anchor_size`` characters after that split reappear, within ``max_drift``. Any split gives a valid bound; this
    one is tight for similar texts. Once the sum exceeds ``useful``, the remaining chunks count as deleted without being
    compared.
    """
    search_window = f"substr({right}, done.used + {chunk_size - max_drift + 1}, {2 * max_drift + anchor_size})"
    anchor_pos = f"instr({search_window}, substr({left}, start + {chunk_size + 1}, {anchor_size}))"
    right_size = f"if({anchor_pos} > 0, {anchor_pos} + {chunk_size - max_drift - 1}, {chunk_size})"
    left_chunk = f"substr({left}, start + 1, {chunk_size})"
    right_chunk = f"substr({right}, done.used + 1, taken)"
    cost = (
        f"if({left_chunk} = {right_chunk}, 0, levenshtein({left_chunk}, {right_chunk}))"
    )
    step = f"transform(array({right_size}), taken -> struct(done.used + taken AS used, done.cost + {cost} AS cost))[0]"
    if useful is not None:
        step = f"if(done.cost > {useful}, struct(done.used AS used, done.cost + {chunk_size} AS cost), {step})"
    return f"""aggregate(sequence(0, length({left}), {chunk_size}), struct(0 AS used, 0 AS cost), (done, start) -> {step},
        done -> done.cost + greatest(length({right}) - done.used, 0))"""


def thresholded_edit_distance_sql(threshold: str) -> str:
    """Build Spark SQL for the edit distance of ``src_form`` and ``dst_form``, or -1 if it exceeds ``threshold``.

    Requires the ``*_length`` columns. The common prefix and suffix need no edits and are stripped. Trimming the same
    number of characters from one end of both texts never increases their distance, so a pair is rejected early if just
    the prefixes or suffixes of the remainder exceed the threshold, which is much cheaper to check. The expression
    cannot be used inside an aggregate.
    """

    def levenshtein_sql(left: str, right: str) -> str:
        java_call = "int(java_method('org.apache.commons.lang3.StringUtils', 'getLevenshteinDistance', {}))"
        distance = f"""CASE WHEN wide THEN levenshtein(one, other, edits)
            WHEN length(one) > {_WORTH_LIMITING}L * edits OR length(other) > {_WORTH_LIMITING}L * edits
            THEN {java_call.format("one, other, edits")} ELSE {java_call.format("one, other")} END"""
        return _let_sql(
            {"one": left, "other": right, "found": distance},
            "if(found > edits, -1, found)",
        )

    affix_distances = (
        levenshtein_sql(
            f"{side}(ours, src_length - cut)", f"{side}(theirs, dst_length - cut)"
        )
        for side in ("left", "right")
    )
    affixes_differ = " OR ".join(f"{distance} < 0" for distance in affix_distances)
    max_length = "greatest(src_length, dst_length)"
    min_length = "least(src_length, dst_length)"
    bindings = {
        "edits": threshold,
        "head": _binary_search_length_sql(
            "startswith(dst_form, left(src_form, {}))", min_length
        ),
        "tail": _binary_search_length_sql(
            "endswith(dst_form, substr(src_form, src_length + 1 - {}))",
            f"{min_length} - head",
        ),
        "ours": "substr(src_form, head + 1, src_length - head - tail)",
        "theirs": "substr(dst_form, head + 1, dst_length - head - tail)",
        "cut": f"{max_length} - int(edits * 8L div 5) - 2",
        "wide": f"concat(ours, theirs) RLIKE r'{_SURROGATE_PAIR}'",
    }
    should_check_affixes = f"16 * (cut - head - tail) > {max_length} - cut"
    return _let_sql(
        bindings,
        f"if({should_check_affixes} AND ({affixes_differ}), -1, {levenshtein_sql('ours', 'theirs')})",
    )


def _word_edit_bound_sql() -> str:
    """Build Spark SQL that sums the edits between words at the same position in ``src_form`` and ``dst_form``.

    This is a linear-time upper bound on their edit distance. It is null if the word counts differ.
    """
    max_length = "greatest(length(one), length(other))"
    edits = f"CASE WHEN one = other THEN 0 WHEN {max_length} > {_LONG_WORD} THEN {max_length} ELSE levenshtein(one, other) END"
    total = f"aggregate(zip_with(ones, others, (one, other) -> {edits}), 0, (total, n) -> total + n)"
    bindings = {"ones": "split(src_form, ' ')", "others": "split(dst_form, ' ')"}
    return _let_sql(bindings, f"if(size(ones) = size(others), {total}, NULL)")


def _let_sql(bindings: dict[str, str], sql: str) -> str:
    """Wrap ``sql`` in let-style ``bindings``, each of which is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        sql = f"transform(array({value}), {name} -> {sql})[0]"
    return sql


def _binary_search_length_sql(condition: str, max_length: str) -> str:
    """Build a Spark SQL binary search for roughly the largest length up to ``max_length`` that meets ``condition``."""
    probe = f"(known + shiftright({max_length}, halvings))"
    return f"aggregate(sequence(1, {_HALVINGS}), 0, (known, halvings) -> if({condition.format(probe)}, {probe}, known))"


def _blocks(lines: DataFrame) -> Column:
    """Return an aggregate for the number of blocks to split a group of ``lines`` into.

    The count is capped at what is needed to give every task a pair of blocks, so the number of shuffled copies of each
    line does not grow with the group.
    """
    max_blocks = math.isqrt(2 * get_shuffle_partitions(lines)) + 1
    return expr(
        f"int(least(ceil(sum(src_length) / {_BLOCK_CHARACTERS}), {max_blocks}))"
    )


def _pack_count() -> Column:
    """Return an aggregate for the number of batches needed to hold a group of lines."""
    return expr(f"ceil(sum(src_length) / {_PACK_CHARACTERS})")


def _with_text_version(docs: DataFrame) -> DataFrame:
    return (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )


def _distinct_normalized_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised line (``form``) with its ``length``, ``occurrences`` and first position.

    The result is partitioned by the line hashes, so a grouping that includes them needs no second shuffle.
    """
    first_position = F.min(struct(*_PLACE)).alias("place")
    occurrences = F.count("*").alias("occurrences")
    return (
        _with_text_version(docs)
        .select(*_DOCUMENT, posexplode(split("text", "\n")).alias("number", "line"))
        .withColumn("form", array_join(normalize_line(col("line")), " "))
        .withColumns(
            {name: xxhash64(lit(seed), "form") for seed, name in enumerate(_FORM)}
        )
        .groupBy(*_FORM)
        .agg(first_position, occurrences, first("form").alias("form"))
        .filter("form <> ''")
        .select(
            *_FORM, "place.*", "occurrences", "form", length("form").alias("length")
        )
    )


def _extract_simhash_features(normalized_lines: DataFrame) -> DataFrame:
    """Explode each shard (``share``) into rows of ``shingle_*`` and word ``hash_*`` columns starting at offset ``at``.

    Only positions below ``voters`` contribute to the SimHash. Positions past the end repeat the last shingle, which
    does not affect the MinHash.
    """
    slots = range(_WORDS_PER_ROW)
    last_index = f"CASE share WHEN {_TRIPLES} THEN length + 1 WHEN 0 THEN size(words) ELSE voters - 1 END"

    def shard_start_sql(shard: str) -> str:
        return f"int(({shard} * size(vocabulary) + shares - 1) div shares)"

    def shingle_sql(slot: int) -> str:
        bigram_hash = f"xxhash64(get(words, at_{slot} - 1), 0, get(words, at_{slot}))"
        return f"if(share = {_TRIPLES}, xxhash64(substr(padded, at_{slot} + 1, 3)), {bigram_hash}) AS shingle_{slot}"

    return (
        normalized_lines.selectExpr("*", "split(form, ' ') AS words")
        .selectExpr("*", "array_distinct(words) AS vocabulary")
        .selectExpr("*", f"ceil(size(vocabulary) / {_MOST_VOTES}) AS shares")
        .selectExpr(
            "*",
            f"explode(sequence(if(length <= {_SHORT_LINE}, {_TRIPLES}, 0), shares - 1)) AS share",
        )
        .selectExpr("*", f"{shard_start_sql('share')} AS start")
        .selectExpr(
            "*",
            f"if(share = {_TRIPLES}, 0, {shard_start_sql('(share + 1)')} - start) AS voters",
        )
        .selectExpr(
            "*",
            f"{last_index} AS last",
            f"if(share = {_TRIPLES}, concat('  ', form, '  '), '') AS padded",
        )
        .selectExpr("*", f"explode(sequence(0, last, {_WORDS_PER_ROW})) AS at")
        .selectExpr("*", *(f"least(at + {slot}, last) AS at_{slot}" for slot in slots))
        .selectExpr("*", *map(shingle_sql, slots))
        .selectExpr(
            "*",
            *(
                f"xxhash64(get(vocabulary, start + at + {slot})) AS hash_{slot}"
                for slot in slots
            ),
        )
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop ``entries`` that are alone in their ``bucket``. A single shuffle handles all buckets except hot keys."""
    regular, hot = HotKeys.unless_small(entries, ["bucket"]).split(entries)
    collisions = regular.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    ).filter("count > 1")
    return (
        collisions
        if hot is None
        else collisions.unionByName(with_duplicate_key_counts(hot, "bucket"))
    ).drop("count")


def _lookup_normalized_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``id`` and normalised text (``form``) of each of ``lines``, looked up in ``docs``."""
    positions = lines.select("id", "place.*")
    positions_by_doc = positions.groupBy(*_DOCUMENT).agg(
        collect_list(struct("id", "number")).alias("wanted")
    )
    return (
        _with_text_version(docs)
        .join(positions_by_doc, _DOCUMENT)
        .dropDuplicates(_DOCUMENT)
        .withColumn("lines", split("text", "\n"))
        .select("lines", inline("wanted"))
        .select(
            "id", array_join(normalize_line(expr("lines[number]")), " ").alias("form")
        )
    )


def _character_counts(normalized_lines: DataFrame) -> DataFrame:
    """Return each ``id`` with a binned character histogram (``counts``) of its ``form``."""
    last_bin = _CHARACTER_CLASSES - 1
    binned_chars = f"array_join(transform(split(form, ''), one -> char(ascii(one) % {_CHARACTER_CLASSES})), '')"
    count = "octet_length(classes) - octet_length(replace(classes, char(class)))"
    counts = _let_sql(
        {"classes": binned_chars},
        f"transform(sequence(0, {last_bin}), class -> {count})",
    )
    return normalized_lines.selectExpr("id", f"{counts} AS counts")


def _join_hub_variants(nearby_lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Join each line near a ``hub`` to every batch of that hub's ``variants``, each sorted by descending distance."""
    num_partitions = get_shuffle_partitions(nearby_lines)
    join_keys = ["hub", "src_block", "dst_block"]
    hub_sizes = stored(
        nearby_lines.groupBy("hub", "dst_blocks", "packs").agg(
            _blocks(nearby_lines).alias("src_blocks")
        )
    )
    variant_struct = (
        "struct(distance, src_length AS length, src_form AS form, meetings, earlier)"
    )
    batches = (
        variants.join(hub_sizes, "hub")
        .groupBy(
            "hub",
            "src_blocks",
            "dst_blocks",
            expr("pmod(xxhash64(src), packs) AS pack"),
        )
        .agg(expr(f"sort_array(collect_list({variant_struct}), false) AS variants"))
        .withColumn("src_block", expr("explode(sequence(0, src_blocks - 1))"))
        .selectExpr(
            "hub", "src_block", "int(pack % dst_blocks) AS dst_block", "variants"
        )
    )
    lines = (
        nearby_lines.join(hub_sizes.select("hub", "src_blocks"), "hub")
        .withColumn("src_block", expr("int(pmod(xxhash64(src), src_blocks))"))
        .withColumn("dst_block", expr("explode(sequence(0, dst_blocks - 1))"))
    )
    return batches.repartition(num_partitions, *join_keys).join(
        lines.repartition(num_partitions, *join_keys), join_keys
    )


def _with_group_ids(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ids ``src_group`` and ``dst_group`` to ``pairs``. An unlinked line is its own component."""
    for side in ("src", "dst"):
        joined = pairs.join(components.toDF(side, f"{side}_group"), side, "left")
        pairs = joined.withColumn(f"{side}_group", coalesce(f"{side}_group", side))
    return pairs


def _add_new_group_members(components: DataFrame, links: DataFrame) -> DataFrame:
    """Extend ``components`` by assigning each unassigned ``src`` in ``links`` to a component that it links to."""
    assignments = (
        _with_group_ids(links, components)
        .groupBy("src")
        .agg(F.min("dst_group"))
        .toDF(*components.columns)
    )
    return components.unionByName(
        stored(assignments.join(components, "node", "left_anti"))
    )


def _remove_duplicate_lines(rows: DataFrame) -> DataFrame:
    """Remove every line that contains a word and is not listed in ``kept``. Rows with a null id are left unchanged."""
    lines = col("lines")
    line_numbers = sequence(lit(0), array_size(lines) - 1)
    not_retained = array_except(line_numbers, coalesce("kept", array()))
    removed = F.filter(not_retained, lambda i: lower(lines[i]).rlike(_WORD))
    deduplicated_text = array_join(
        transform(array_except(line_numbers, "removed"), lambda i: lines[i]), "\n"
    )
    return (
        rows.withColumn("lines", split("row.text", "\n")).withColumn(
            "removed", coalesce(when(col("doc_id").isNotNull(), removed), array())
        )
        # The explode blocks predicate pushdown, so a filter on the text does not compute the text a second time.
        .withColumn(
            "text",
            explode(
                array(
                    when(size("removed") > 0, deduplicated_text).otherwise(
                        col("row.text")
                    )
                )
            ),
        )
    )
