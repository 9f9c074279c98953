"""Connected components and community detection by iterative graph contraction.

Both take a materialized table of arcs that contains every edge in both directions, and return each ``node`` with a
``group``: an arbitrary label shared by all nodes in that group. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from riskloom.operators.joins import lookup
from riskloom.operators.skew import HotKeys
from riskloom.sources.workspace import materialize, materialize_unless_small

# Once the graph has at most this many arcs, process it in a single task to avoid shuffles.
ARCS_PER_TASK = 200_000


def connected_components(arcs: DataFrame) -> DataFrame:
    """Label each node with its connected component.

    In each iteration, every node is assigned to the node with the smallest hash within two hops, so a hub and all its
    neighbours merge at once. The hash is reseeded every iteration, so a path shrinks by a constant factor per
    iteration regardless of its node ids.
    """
    mappings: list[DataFrame] = []
    while (arc_count := arcs.count()) or not mappings:
        join_fn = (
            _join_single_partition
            if arc_count <= ARCS_PER_TASK
            else partial(lookup, like=HotKeys.of(arcs, ["src"]))
        )
        arcs = arcs.coalesce(1) if arc_count <= ARCS_PER_TASK else arcs
        hash_exprs = (
            f"named_struct('hash', xxhash64({endpoint}, {len(mappings)}), 'node', {endpoint})"
            for endpoint in ("src", "dst")
        )
        min_labels = arcs.groupBy("src").agg(
            expr(f"min(least({', '.join(hash_exprs)})) AS label")
        )
        mapping = (
            join_fn(arcs, min_labels, ["src"])
            .groupBy("dst")
            .agg(F.min("label")["node"])
            .toDF("node", "group")
        )
        mappings.append(materialize(mapping))
        for endpoint in ("src", "dst"):
            arcs = join_fn(
                arcs, mappings[-1].toDF(endpoint, f"{endpoint}_group"), [endpoint]
            )
        arcs = materialize(
            arcs.selectExpr("src_group AS src", "dst_group AS dst")
            .filter("src <> dst")
            .distinct()
        )
    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "group", components)
    return materialize_unless_small(components) if mappings else components


def _join_single_partition(
    arcs: DataFrame, nodes: DataFrame, on: list[str]
) -> DataFrame:
    return arcs.join(nodes.coalesce(1).hint("shuffle_hash"), on)


def detect_communities(arcs: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find high-modularity communities: groups with more internal edges than their node degrees would predict.

    In each iteration, every group selects the neighbour with the highest modularity gain as its merge partner. Two
    groups that select each other merge, along with every group that selected either of them, so groups stay connected.
    An edge to a hub has little gain, so hubs do not absorb their neighbours' groups. Iteration stops when the total
    gain of the selected merges falls below ``tolerance``.
    """
    arc_count = arcs.count()
    nodes = arcs.selectExpr("src AS node", "src AS group").distinct()
    weighted_arcs = arcs.withColumn("weight", lit(1))
    mappings: list[DataFrame] = []
    while True:
        merge_partners = materialize(_select_merge_partners(weighted_arcs, arc_count))
        total_gain = merge_partners.agg(F.sum("gain")).first()[0] or 0
        if total_gain > 0:
            mappings.append(materialize(_resolve_merges(merge_partners)))
        if total_gain < tolerance:
            return _resolve_final_groups(nodes, mappings)
        weighted_arcs = materialize(
            _relabel_arcs(weighted_arcs, mappings[-1])
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )


def _select_merge_partners(weighted_arcs: DataFrame, arc_count: int) -> DataFrame:
    """Select each node's neighbour with the highest positive modularity gain.

    Tie-breaking is symmetric, so the best edge overall is always selected by both of its endpoints.
    """
    degrees = weighted_arcs.groupBy("src").agg(expr("double(sum(weight)) AS degree"))
    candidates = weighted_arcs.filter("src <> dst")
    for endpoint in ("src", "dst"):
        candidates = lookup(
            candidates,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            [endpoint],
            "inner",
            like=weighted_arcs,
        )
    gain = expr(f"2 * (weight - src_degree * dst_degree / {arc_count}) / {arc_count}")
    tiebreaker = "xxhash64(least(src, dst), greatest(src, dst))"
    best_partners = (
        candidates.withColumn("gain", gain)
        .filter("gain > 0")
        .groupBy("src")
        .agg(expr(f"max(struct(gain, {tiebreaker}, dst)) AS best"))
    )
    return best_partners.selectExpr("src AS node", "best.dst AS partner", "best.gain")


def _resolve_merges(merge_partners: DataFrame) -> DataFrame:
    pairs = merge_partners.selectExpr(
        "least(node, partner) AS group", "greatest(node, partner) AS other"
    )
    mutual_pairs = pairs.groupBy("group", "other").count().filter("count = 2")
    partner_groups = mutual_pairs.selectExpr(
        "explode(array(group, other)) AS partner", "group"
    )
    return lookup(merge_partners, partner_groups, ["partner"], "inner").select(
        "node", "group"
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its group from ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup(df, mapping.toDF(column, "_target"), [column], like=like)
    return joined.withColumn(column, coalesce("_target", column)).select(*df.columns)


def _relabel_arcs(arcs: DataFrame, mapping: DataFrame) -> DataFrame:
    return _relabel_nodes(
        _relabel_nodes(arcs, "src", mapping), "dst", mapping, like=arcs
    )


def _resolve_final_groups(
    assignments: DataFrame, mappings: list[DataFrame]
) -> DataFrame:
    """Apply ``mappings`` in order to the ``group`` column of ``assignments``."""
    for mapping in mappings:
        assignments = materialize_unless_small(
            _relabel_nodes(assignments, "group", mapping)
        )
    return assignments
