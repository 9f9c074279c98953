"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import itertools
import re
import timeit
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import broadcast, lit, xxhash64

from riskloom.llm import line_dedup
from riskloom.llm.line_dedup import (
    FuzzyLineDeduplicator,
    thresholded_edit_distance_sql,
    edit_distance_bound_sql,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, make_df, get_query_plan


def normal_form(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    columns = np.arange(len(right) + 1)
    right_codepoints = np.array([*map(ord, right)])
    costs = columns
    for row, character in enumerate(left, 1):
        costs = np.append(
            row,
            np.minimum(
                costs[1:] + 1, costs[:-1] + (right_codepoints != ord(character))
            ),
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs[-1]


def find_similar_pairs(spark, normalized_lines):
    """Return all pairs of ``normalized_lines`` with an edit similarity of at least 80%."""
    lines_df = make_df(
        spark, "a string", [(normalized,) for normalized in normalized_lines]
    )
    pairs_df = lines_df.repartition(8).crossJoin(broadcast(lines_df.toDF("b")))
    return pairs_df.where(
        "a < b AND levenshtein(a, b, int(greatest(length(a), length(b)) div 5)) >= 0"
    ).collect()


def brute_force_removed_lines(spark, rows):
    """Return the line numbers to remove for each ``doc_id``, using only edit similarity."""
    lines = {
        (doc_id, line_number): normalized
        for doc_id, text in rows
        for line_number, line in enumerate((text or "").split("\n"))
        if doc_id is not None and (normalized := normal_form(line))
    }
    first_positions = {}
    for position in sorted(lines):
        first_positions.setdefault(lines[position], position)
    components = {position: position for position in first_positions.values()}
    for pair in find_similar_pairs(spark, first_positions):
        low, high = sorted(
            components[first_positions[normalized]] for normalized in pair
        )
        components = {
            position: low if root == high else root
            for position, root in components.items()
        }
    removed = lines.keys() - set(components.values())
    return {
        doc_id: sorted(
            line_number for line_doc_id, line_number in removed if line_doc_id == doc_id
        )
        for doc_id, _ in rows
    }


def assert_matches_reference(spark, rows):
    docs_df = documents(spark, rows)
    removed = brute_force_removed_lines(spark, rows)
    expected = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed[doc_id]
        )
        expected.append((doc_id, len(lines), removed[doc_id], text and deduped_text))
    assert_rows_equal(FuzzyLineDeduplicator().rewrite(docs_df), expected)
    return removed


def test_keeps_one_line_per_duplicate_group(spark):
    generator = TextGenerator()
    long_lines = [generator.line(120) for _ in range(8)]
    texts = [
        "Home | About\n\n---\nfirst story\nHOME, about!",
        "home about\n\n---\nsecond story",
        "story first",
        "\n".join(long_lines),
        "\n".join(generator.edited(line, 1) for line in long_lines[:4]),
        "\n".join(f"inserted {line}" for line in long_lines[4:]),
        " ".join(f"w{i}" for i in range(40_000)),
    ]
    removed = assert_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_rows()]
    )
    assert [removed[doc_id] for doc_id in range(4)] == [[4], [0], [], []]
    assert len(removed[4]) >= 3 and len(removed[5]) >= 3


def test_deduplicates_lines_that_do_not_match_their_hub(spark, as_if_large):
    generator = TextGenerator()
    hub = generator.line(30)
    reversed_hub = " ".join(reversed(hub.split(" ")))
    texts = [
        *[hub] * 60,
        *(generator.edited(hub, 1) for _ in range(25)),
        reversed_hub,
        f"{reversed_hub} {hub.split()[0]}",
    ]
    removed = assert_matches_reference(spark, list(enumerate(texts)))
    assert (removed[85], removed[86]) == ([], [0])


def test_recall_is_at_least_90_percent_at_every_similarity_level(spark):
    # The lines, edits and typos are synthetic.
    generator, pairs = TextGenerator(), []
    for word_count, edits in [(60, 1), (40, 2), (30, 3), (20, 3), (7, 1), (200, 24)]:
        lines = [generator.line(word_count) for _ in range(100)]
        pairs += [
            (f"{edits} of {word_count} words", line, generator.edited(line, edits))
            for line in lines
        ]
    for word_count in (2, 3):
        lines = [generator.line(word_count) for _ in range(100)]
        pairs += [
            (f"a letter in {word_count} words", line, f"{line[0]}0{line[2:]}")
            for line in lines
        ]
    rows = [
        (doc_id, f"{line}\n{variant}")
        for doc_id, (_, line, variant) in enumerate(pairs)
    ]
    removed = dict(
        FuzzyLineDeduplicator()
        .rewrite(documents(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    hits_by_case = {case: [] for case, *_ in pairs}
    for doc_id, (case, *lines) in enumerate(pairs):
        left, right = map(normal_form, lines)
        if 0 < 5 * edit_distance(left, right) <= max(len(left), len(right)):
            hits_by_case[case].append(1 in removed[doc_id])
    assert min(map(len, hits_by_case.values())) >= 30
    assert {
        case: np.mean(hits)
        for case, hits in hits_by_case.items()
        if np.mean(hits) < 0.9
    } == {}


def stammered(words, *places):
    """Build a line that repeats the words at the indices in ``places``, changing its text but not its SimHash."""
    return " ".join(
        " ".join([word] * (1 + places.count(index))) for index, word in enumerate(words)
    )


def test_large_groups_in_one_bucket_skip_pairwise_verification(spark, monkeypatch):
    words = normal_form(TextGenerator().line(40)).split()
    repeat_indices = list(itertools.combinations(range(20), 2))
    texts = [
        stammered(order, *indices)
        for order in (words, words[::-1], sorted(words))
        for indices in repeat_indices
    ]
    original_verified = FuzzyLineDeduplicator._verified
    pair_counts = []

    def spy_verified(self, pairs, details):
        pair_counts.append(pairs.count())
        return original_verified(self, pairs, details)

    monkeypatch.setattr(FuzzyLineDeduplicator, "_verified", spy_verified)
    deduped_df = FuzzyLineDeduplicator().keep(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(0,), (len(repeat_indices),), (2 * len(repeat_indices),)],
    )
    assert sum(pair_counts) == 0


def test_links_distant_line_to_hub_through_intermediate_variant(spark):
    words = [f"word{i}" for i in range(10, 40)]
    hub, intermediate, distant = (
        stammered(words, *[0] * repeats) for repeats in (0, 6, 12)
    )
    assert 5 * edit_distance(hub, distant) > len(distant)
    assert assert_matches_reference(
        spark, list(enumerate([hub, hub, distant, intermediate]))
    ) == {0: [], 1: [0], 2: [0], 3: [0]}


def test_finds_all_matches_in_large_bucket_of_dissimilar_lines(spark):
    words = [letter * 4 for letter in "abcdefghijkl"]
    rng = np.random.default_rng(0)
    permutations = [list(rng.permutation(words)) for _ in range(60)]
    texts = [
        *map(stammered, permutations),
        *(stammered(order, 3) for order in permutations[:10]),
    ]
    removed = assert_matches_reference(spark, list(enumerate(texts)))
    assert all(removed[doc_id] == [0] for doc_id in range(60, 70))


def test_large_bucket_avoids_per_pair_text_shuffle_and_leaves_no_text_on_disk(
    spark, monkeypatch, tmp_path
):
    words = [letter * 4 for letter in "abcdefghijkl"]
    rng = np.random.default_rng(1)
    permutations = [list(rng.permutation(words)) for _ in range(80)]
    texts = [
        *map(stammered, permutations),
        *(stammered(order, 3) for order in permutations[:20]),
    ]
    original_join = line_dedup.with_both_ends
    shuffled_pair_counts = []

    def spy_join(pairs, details):
        shuffled_pair_counts.append(pairs.count())
        return original_join(pairs, details)

    monkeypatch.setattr(line_dedup, "with_both_ends", spy_join)
    monkeypatch.setattr(line_dedup, "_BLOCK_CHARACTERS", 100, raising=False)
    monkeypatch.setattr(
        "riskloom.sources.workspace._own_folder", lambda session: str(tmp_path)
    )
    assert_matches_reference(spark, list(enumerate(texts)))
    assert sum(shuffled_pair_counts) < 15 * len(texts)
    columns = {
        name
        for path in tmp_path.rglob("part-*.parquet")
        for name in pq.read_schema(path).names
    }
    assert columns and not columns & {"form", "band_0"}


def test_lines_near_large_group_are_not_paired_with_every_variant(spark, monkeypatch):
    words = [letter * 4 for letter in "abcdefghijklmnopqrstuvwxyz"]
    rng = np.random.default_rng(2)
    repeat_indices = [list(rng.integers(len(words), size=6)) for _ in range(70)]
    variants = [stammered(words, *indices) for indices in repeat_indices]
    distant_variants = [
        stammered(words, *indices, *[i] * 7)
        for i, indices in enumerate(repeat_indices[:10])
    ]
    nearby_lines = [
        stammered(words, *rng.integers(len(words), size=13)) for _ in range(60)
    ]
    texts = [*[stammered(words)] * 2, *variants, *distant_variants, *nearby_lines]
    original_join = line_dedup.with_both_ends
    shuffled_pairs = []
    original_around_hubs = FuzzyLineDeduplicator._around_hubs
    hub_pairs = []

    def spy_join(pairs, details):
        shuffled_pairs.extend(pairs.select("src", "dst").collect())
        return original_join(pairs, details)

    def spy_around_hubs(self, linked, details):
        hub_pairs_df, unmatched_df = original_around_hubs(self, linked, details)
        hub_pairs.extend(hub_pairs_df.select("src", "dst").collect())
        return hub_pairs_df, unmatched_df

    monkeypatch.setattr(line_dedup, "with_both_ends", spy_join)
    monkeypatch.setattr(FuzzyLineDeduplicator, "_around_hubs", spy_around_hubs)
    monkeypatch.setattr(line_dedup, "_BLOCK_CHARACTERS", 100)
    monkeypatch.setattr(line_dedup, "_PACK_CHARACTERS", 1500, raising=False)
    removed = assert_matches_reference(spark, list(enumerate(texts)))
    assert all(removed[doc_id] == [0] for doc_id in range(1, 82))
    assert shuffled_pairs and len(set(shuffled_pairs) - set(hub_pairs)) == 0


def test_small_bucket_retains_unmatched_lines_while_another_selects_more_hubs(spark):
    generator = TextGenerator()
    rows = [(line_id, generator.line(20), [int(line_id < 3)]) for line_id in range(40)]
    lines_df = make_df(spark, "id long, form string, buckets array<long>", rows)
    bucketed_df = lines_df.selectExpr(
        "id", "buckets", "length(form) AS length", "1 AS occurrences", "id AS place"
    )
    hub_pairs_df, unmatched_df = FuzzyLineDeduplicator()._around_hubs(
        bucketed_df, lines_df.select("id", "form")
    )
    assert hub_pairs_df.select("dst").distinct().count() > 2
    assert_rows_equal(unmatched_df.where("bucket = 1").select("src"), [(1,), (2,)])


def test_prunes_unmatched_pairs_by_character_counts(spark):
    words = [letter * 4 for letter in "abcdefghié語\U00020000"]
    lines = [stammered(words, *[index] * 9) for index in range(len(words))]
    lines.append(stammered(words, *[10] * 4, *[11] * 5))
    assert edit_distance(lines[10], lines[12]) == len(lines[12]) // 5
    details_df = make_df(spark, "id long, form string", enumerate(lines))
    unmatched_df = details_df.selectExpr(
        "0L AS bucket", "id AS src", "length(form) AS src_length"
    )
    pairs_df = FuzzyLineDeduplicator()._stray_pairs(
        unmatched_df, make_df(spark, "node long, least long", []), details_df
    )
    assert_rows_equal(pairs_df.select("src", "dst"), [(10, 12), (11, 12)])


def build_unmatched_lines(spark, normalized_lines):
    details_df = make_df(spark, "id long, form string", enumerate(normalized_lines))
    return (
        details_df.selectExpr(
            "0L AS bucket", "id AS src", "length(form) AS src_length"
        ),
        details_df,
    )


def test_emits_single_edge_between_two_components_of_unmatched_lines(spark):
    words = normal_form(TextGenerator().line(60)).split()
    unmatched_df, details_df = build_unmatched_lines(
        spark, [stammered(words, index) for index in range(60)]
    )
    components_df = make_df(
        spark, "node long, least long", [(node, node % 2) for node in range(60)]
    )
    pairs_df = FuzzyLineDeduplicator()._stray_pairs(
        unmatched_df, components_df, details_df
    )
    assert pairs_df.count() == 1
    assert [
        sorted(edge)
        for edge in FuzzyLineDeduplicator()._verified(pairs_df, details_df).collect()
    ] == [[0, 1]]


def test_finds_only_edge_between_components_in_any_batch(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK_CHARACTERS", 100)
    monkeypatch.setattr(line_dedup, "_PACK_CHARACTERS", 2000)
    words = [letter * 4 for letter in "abcdefghijklmnopqrst"]
    rng = np.random.default_rng(3)
    permutations = [list(rng.permutation(words)) for _ in range(48)]
    unmatched_df, details_df = build_unmatched_lines(
        spark,
        [
            *map(stammered, permutations),
            *(stammered(permutations[i], 3) for i in (9, 22)),
        ],
    )
    components_df = make_df(
        spark, "node long, least long", [(node, node % 6) for node in range(50)]
    )
    edges = (
        FuzzyLineDeduplicator()
        ._verified(
            FuzzyLineDeduplicator()._stray_pairs(
                unmatched_df, components_df, details_df
            ),
            details_df,
        )
        .collect()
    )
    assert sorted(sorted(node % 6 for node in edge) for edge in edges) == [
        [0, 3],
        [1, 4],
    ]


def test_skips_unmatched_pairs_already_resolved_by_hubs_of_another_bucket(spark):
    words = normal_form(TextGenerator().line(30)).split()
    unmatched_df, details_df = build_unmatched_lines(
        spark, [stammered(words, index) for index in range(3)]
    )
    bucketed_df = make_df(
        spark, "id long, buckets array<long>", [(0, [0, 1]), (1, [0, 1]), (2, [-1, 0])]
    )
    pairs_df = FuzzyLineDeduplicator()._stray_pairs(
        unmatched_df,
        make_df(spark, "node long, least long", []),
        details_df,
        bucketed_df,
    )
    assert_rows_equal(pairs_df.select("src", "dst"), [(0, 2), (1, 2)])


def test_variant_shared_by_two_hubs_is_searched_under_only_one(spark):
    words = [f"word{i}" for i in range(10, 40)]
    lines = [stammered(words, *[0] * repeats) for repeats in (0, 1, 6, 12)]
    rows = [
        (
            src,
            hub,
            len(lines[src]),
            len(lines[hub]),
            [hub],
            -1 if src == 3 else len(lines[src]) - len(lines[hub]),
        )
        for src, hub in itertools.product((2, 3), (0, 1))
    ]
    hub_pairs_df = make_df(
        spark,
        "src long, dst long, src_length int, dst_length int, buckets array<long>, distance int",
        rows,
    )
    components_df = make_df(spark, "node long, least long", [(0, 0), (1, 0), (2, 0)])
    details_df = make_df(spark, "id long, form string", enumerate(lines))
    assert_rows_equal(
        FuzzyLineDeduplicator()._reached_hubs(hub_pairs_df, components_df, details_df),
        [(3, 0)],
    )


def test_simhash_features_use_far_fewer_rows_than_words(spark):
    normalized_df = line_dedup._distinct_normalized_lines(
        documents(spark, [(1, TextGenerator().line(100))])
    )
    assert line_dedup._extract_simhash_features(normalized_df).count() < 20


def test_simhash_bits_are_majority_vote_of_distinct_word_hashes(spark):
    line = TextGenerator().line(127)
    words_df = make_df(
        spark, "word string", [(word,) for word in set(normal_form(line).split())]
    )
    hashes = words_df.select(
        *(xxhash64(lit(seed), xxhash64("word")) for seed in range(3))
    ).collect()
    simhashes_df = FuzzyLineDeduplicator().simhashes(documents(spark, [(1, line)]))
    for simhash, word_hashes in zip(simhashes_df.first()[-3:], zip(*hashes)):
        majority_bits = [
            2 * sum(word_hash >> bit & 1 for word_hash in word_hashes)
            > len(word_hashes)
            for bit in range(64)
        ]
        assert [simhash >> bit & 1 for bit in range(64)] == majority_bits
    assert not re.search("Python|Arrow|Pandas", get_query_plan(simhashes_df))


def test_simhash_is_computed_per_chunk_and_bands_cover_whole_line(spark):
    generator = TextGenerator()
    lines = ["one", "two words", normal_form(generator.line(600))]
    sketches = (
        FuzzyLineDeduplicator()
        ._sketches(
            line_dedup._distinct_normalized_lines(
                documents(spark, list(enumerate(lines)))
            )
        )
        .collect()
    )

    def compute_hashes(schema, rows, sql):
        return np.array(
            [
                value
                for (value,) in make_df(spark, schema, list(rows))
                .selectExpr(sql)
                .collect()
            ]
        )

    def compute_bands(shingles):
        multipliers = [
            [rng.getrandbits(63) | 1 for _ in range(2)]
            for rng in map(Random, range(24))
        ]
        extrema = [
            (int(min(shingles * a)), int(max(shingles * a)), int(min(shingles * b)))
            for a, b in multipliers
        ]
        return list(
            compute_hashes("a long, b long, c long", extrema, "xxhash64(a, b, c)")
        )

    expected = {}
    for doc_id, line in enumerate(lines):
        words = line.split()
        bigram_hashes = compute_hashes(
            "a string, b string",
            zip([None, *words], [*words, None]),
            "xxhash64(a, 0, b)",
        )
        word_hashes = compute_hashes(
            "word string", zip(dict.fromkeys(words)), "xxhash64(0, xxhash64(word))"
        )
        num_chunks = -(-len(word_hashes) // 127)
        for chunk in range(num_chunks):
            chunk_hashes = word_hashes[
                np.arange(len(word_hashes)) * num_chunks // len(word_hashes) == chunk
            ]
            simhash = sum(
                np.int64(2 * sum(chunk_hashes >> bit & 1) > len(chunk_hashes)) << bit
                for bit in range(64)
            )
            expected[doc_id, chunk] = simhash, (
                [None] * 24 if chunk else compute_bands(bigram_hashes)
            )
        if len(line) <= 40:
            trigrams = [
                (f"  {line}  "[start : start + 3],) for start in range(len(line) + 2)
            ]
            expected[doc_id, -1] = None, compute_bands(
                compute_hashes("triple string", trigrams, "xxhash64(triple)")
            )
    assert (2, 2) in expected
    assert {
        (row.doc_id, row.share): (row.simhash_0, list(row[-24:])) for row in sketches
    } == expected


def test_plan_splits_lines_once_and_shuffles_buckets_once(spark, monkeypatch):
    original_store = line_dedup.stored_meanwhile
    plans = []

    def spy_store(df):
        plans.append(get_query_plan(df))
        return original_store(df)

    monkeypatch.setattr(line_dedup, "stored_meanwhile", spy_store)
    FuzzyLineDeduplicator()._lines(documents(spark, [(1, "a b c")]))
    assert plans[0].count("split(form") == 1
    entries_df = line_dedup.stored(
        make_df(spark, "bucket long, id long", [(1, 1), (1, 2), (2, 3)])
    )
    assert (
        get_query_plan(line_dedup._drop_singleton_buckets(entries_df)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_drop_singleton_buckets_keeps_shared_buckets_under_skew(spark, as_if_large):
    shared_rows = [(0, i) for i in range(300)] + [(1 + i // 2, i) for i in range(20)]
    singleton_rows = [(100 + i, i) for i in range(50)]
    assert_rows_equal(
        line_dedup._drop_singleton_buckets(
            make_df(spark, "bucket long, id long", shared_rows + singleton_rows)
        ),
        shared_rows,
    )


def test_edit_distance_upper_bound_holds_and_is_tight_for_similar_lines(spark):
    generator = TextGenerator()
    line = generator.line(200)
    similar_lines = [
        generator.edited(line, 5).replace(" ", " one more ", insertions)
        for insertions in range(3)
    ]
    pairs = [
        (line, other)
        for other in (*similar_lines, "", line[:70], line * 2, generator.line(200))
    ] + [("", line)]
    results = (
        make_df(spark, "a string, b string", pairs)
        .selectExpr("a", "b", edit_distance_bound_sql("a", "b"))
        .collect()
    )
    assert all(bound >= edit_distance(a, b) for a, b, bound in results)
    assert all(bound < len(line) / 10 for _, b, bound in results if b in similar_lines)


def test_early_termination_preserves_edit_distance(spark):
    generator = TextGenerator()
    lines = [
        generator.line(word_count) for word_count in (1, 2, 5, 20, 60) for _ in range(8)
    ]
    pairs = [
        (line, generator.edited(line, len(line.split()) // divisor))
        for line in lines
        for divisor in (1, 3, 5, 9)
    ]
    pairs += [
        (line, other)
        for line in lines
        for other in (line[len(line) // 5 :], line[: -(len(line) // 5)], "")
    ]
    rows = [
        (a, b, len(a), len(b), max(len(a), len(b)) // 5)
        for pair in pairs
        for a, b in (pair, pair[::-1])
    ]
    pairs_df = make_df(
        spark,
        "src_form string, dst_form string, src_length int, dst_length int, most int",
        rows,
    )
    distance_exprs = thresholded_edit_distance_sql("most"), edit_distance_bound_sql(
        "src_form", "dst_form", useful="most"
    )
    for a, b, max_distance, actual, bound in pairs_df.selectExpr(
        "src_form", "dst_form", "most", *distance_exprs
    ).collect():
        exact = edit_distance(a, b)
        assert actual == (exact if exact <= max_distance else -1) and bound >= exact


def build_comparison_pairs(spark, pairs):
    rows = [(a, b, len(a), len(b), max(len(a), len(b)) // 5) for a, b in pairs]
    return make_df(
        spark,
        "src_form string, dst_form string, src_length int, dst_length int, most int",
        rows,
    )


def test_edit_distance_is_faster_than_builtin_levenshtein_on_long_lines(spark):
    generator = TextGenerator()
    line = generator.line(1500)
    pairs_df = build_comparison_pairs(spark, [(line, generator.edited(line, 100))])
    optimized_sql = thresholded_edit_distance_sql("most")
    builtin_sql = "levenshtein(src_form, dst_form, most)"

    def measure_seconds(distance_sql):
        return min(
            timeit.repeat(
                lambda: pairs_df.selectExpr(distance_sql).collect(), repeat=3, number=1
            )
        )

    actual, expected = pairs_df.selectExpr(optimized_sql, builtin_sql).first()
    assert actual == expected > 0
    assert measure_seconds(optimized_sql) < 0.75 * measure_seconds(builtin_sql)


def test_edit_distance_matches_levenshtein_with_common_prefix_or_suffix(spark):
    generator = TextGenerator()
    affixes = ["", "a" * 70, generator.line(40)]
    middles = ["", "a", "a" * 20, *map(generator.line, (2, 8, 12, 16, 40))]
    pairs = [
        (prefix + a + suffix, prefix + b + suffix)
        for prefix, suffix, a, b in itertools.product(
            affixes, affixes, middles, middles
        )
    ]
    distance_exprs = (
        thresholded_edit_distance_sql("most"),
        "levenshtein(src_form, dst_form, most)",
    )
    for actual, expected in (
        build_comparison_pairs(spark, pairs)
        .repartition(2)
        .selectExpr(*distance_exprs)
        .collect()
    ):
        assert actual == expected


def test_word_level_fast_path_preserves_match_result(spark):
    generator = TextGenerator()
    lines = [
        normal_form(generator.line(word_count))
        for word_count in (1, 5, 20, 60)
        for _ in range(5)
    ]
    pairs = [
        (line, generator.edited(line, len(line.split()) // divisor))
        for line in lines
        for divisor in (1, 3, 5, 9)
    ]
    pairs += [(line, " ".join(np.roll(line.split(), 1))) for line in lines]
    pairs += [(f"{'語' * 50} {line}", f"{'語' * 49}é {line}") for line in lines]
    distances_df = build_comparison_pairs(spark, pairs).selectExpr(
        "*", FuzzyLineDeduplicator()._distance_sql(likely=True)
    )
    for a, b, _, _, max_distance, actual in distances_df.collect():
        exact = edit_distance(a, b)
        assert (
            exact <= actual <= max_distance if exact <= max_distance else actual == -1
        )


def test_multibyte_character_counts_as_one_edit(spark):
    lines = [character * 20 for character in "aé語\U00020000"]
    pairs = [
        (line, other[:edits] + line[edits:])
        for line in lines
        for other in lines
        for edits in (4, 5)
    ]
    pairs_df = build_comparison_pairs(
        spark, [*pairs, *(pair[::-1] for pair in pairs)]
    ).repartition(2)
    for a, b, max_distance, actual in pairs_df.selectExpr(
        "src_form", "dst_form", "most", thresholded_edit_distance_sql("most")
    ).collect():
        exact = edit_distance(a, b)
        assert actual == (exact if exact <= max_distance else -1)


def test_keep_preserves_columns_and_drops_fully_duplicated_documents(spark):
    rows = [(1, "a b\nc d"), (2, "A B\n\nc d"), (3, "c d\ne f"), (4, ""), (5, None)]
    deduped_df = FuzzyLineDeduplicator().keep(documents(spark, rows))
    expected = [(1, "a b\nc d"), (3, "e f"), (4, ""), (5, None)]
    assert_rows_equal(
        deduped_df,
        [(*row, *["unrelated"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert FuzzyLineDeduplicator().rewrite(documents(spark, [])).collect() == []
