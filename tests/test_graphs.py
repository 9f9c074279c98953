"""Tests for graph operators on topologies absent from the bank tables: long chains, hubs and dense subgraphs."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, expr

from riskloom.operators.clustering import detect_communities, connected_components
from riskloom.operators.propagation import symmetrize_links, propagate_min_label
from riskloom.operators.triangles import find_directed_triangles
from riskloom.plans.network import queries, sql
from riskloom.sources.workspace import materialize
from tests.support import assert_rows_equal, connect_duckdb, make_df


def make_undirected_edges(spark, edges):
    return materialize(symmetrize_links(make_df(spark, "src int, dst int", edges)))


def get_sorted_groups(membership_df):
    groups = {}
    for node, group in membership_df.collect():
        groups.setdefault(group, []).append(node)
    return sorted(map(sorted, groups.values()))


def test_connected_components_handles_long_chain(spark):
    chain = [(n, n + 1) for n in range(1000)]
    star = [(2000, leaf) for leaf in range(2001, 2100)]
    components = get_sorted_groups(
        connected_components(
            make_undirected_edges(spark, [*chain, *star, (3000, 3001), (7, 7)])
        )
    )
    assert components == [list(range(1001)), list(range(2000, 2100)), [3000, 3001]]


def test_connected_components_handles_graph_too_large_for_one_task(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("riskloom.operators.clustering.ARCS_PER_TASK", 20)
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, leaf) for leaf in range(101, 300)]
    assert get_sorted_groups(
        connected_components(make_undirected_edges(spark, chain + star))
    ) == [list(range(61)), list(range(100, 300))]


def test_propagate_min_label_prefers_lower_cost_path_with_more_hops(spark):
    edges_df = make_df(
        spark,
        "src int, dst int, cost int",
        [*[(n, n + 1, 1) for n in range(12)], (0, 11, 50), (12, 0, 1), (99, 0, 1)],
    )
    seeds_df = make_df(spark, "node int, label int", [(0, 0), (77, 5)])
    labels_df = propagate_min_label(
        materialize(edges_df), seeds_df, expr("label + cost")
    )
    assert_rows_equal(
        labels_df.select("node", "label"), [*[(n, n) for n in range(13)], (77, 5)]
    )


def test_detect_communities_does_not_merge_cliques_sharing_a_hub(spark, as_if_large):
    cliques = [list(range(start, start + 6)) for start in range(0, 60, 6)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] + [
        (100, node) for node in range(0, 60, 2)
    ]
    communities = get_sorted_groups(
        detect_communities(make_undirected_edges(spark, edges))
    )
    assert [
        [node for node in group if node != 100]
        for group in communities
        if group != [100]
    ] == cliques


@pytest.mark.parametrize(
    ("tables", "least_modularity"), [("bank", 0.85), ("randomly linked", 0.1)]
)
def test_communities_are_modular_connected_and_labelled_by_min_member(
    spark, data_root, awkward_dir, tables, least_modularity
):
    data_dir = str(data_root / "sf0.01") if tables == "bank" else awkward_dir
    rows = queries.transfer_communities(spark, data_dir).collect()
    edges = connect_duckdb(data_dir).sql(sql.INTERNAL_LINKS).fetchall()
    community_ids = {row.acct_nbr: row.community_id for row in rows}
    assert sorted((row.acct_nbr, row.links) for row in rows) == sorted(
        Counter(src for src, _ in edges).items()
    )

    intra_community_edges = [
        (src, dst) for src, dst in edges if community_ids[src] == community_ids[dst]
    ]
    volumes = Counter(community_ids[src] for src, _ in edges)
    modularity = len(intra_community_edges) / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )
    assert modularity > least_modularity

    min_labels = {account: account for account in community_ids}
    while any(min_labels[src] < min_labels[dst] for src, dst in intra_community_edges):
        for src, dst in intra_community_edges:
            min_labels[dst] = min(min_labels[src], min_labels[dst])
    assert min_labels == community_ids


def test_directed_triangles_match_brute_force_with_two_hubs(spark, as_if_large):
    rng = random.Random(3)
    edges = {edge for edge in permutations(range(14), 2) if rng.random() < 0.3}
    edges |= {
        (0, 1),
        *[(1, leaf) for leaf in range(14, 40)],
        *[(leaf, 0) for leaf in range(14, 40)],
    }
    expected = [
        (a, b, c, a + b + c)
        for a, b, c in permutations(range(40), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]
    triangles_df = find_directed_triangles(
        materialize(
            make_df(spark, "src int, dst int", edges).withColumn("value", col("src"))
        )
    )
    assert_rows_equal(
        triangles_df.selectExpr("a", "b", "c", "values[0] + values[1] + values[2]"),
        expected,
    )
