"""Message passing on graphs, with one join and one aggregation per hop.

Arcs (directed edges) are rows with ``src`` and ``dst`` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from riskloom.operators.joins import lookup
from riskloom.operators.rows import union_by_name
from riskloom.operators.sizing import is_broadcastable
from riskloom.operators.skew import HotKeys
from riskloom.sources.workspace import checkpoint, materialize

HOPS_PER_CHECKPOINT = 5
FRONTIERS_PER_MERGE = 8


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return one arc in each direction for every link, dropping self-loops and duplicates."""
    both_directions = "inline(array(named_struct('src', src, 'dst', dst), named_struct('src', dst, 'dst', src)))"
    return links.filter("src <> dst").selectExpr(both_directions).distinct()


def propagate_min_label(
    arcs: DataFrame, seeds: DataFrame, message: Column
) -> DataFrame:
    """Return the minimum ``label`` that reaches each ``node`` from ``seeds``, over paths of any length.

    ``message`` is the label sent along an arc, computed from the arc's columns and its source's ``label``; null sends
    nothing. It must be monotonic: a smaller label must never yield a larger message. ``arcs`` should be materialized.

    In each hop only the frontier sends messages: the nodes whose label just decreased. Frontiers and candidate labels
    are materialized so that their sizes are known. Once small enough they are broadcast, which avoids shuffling the
    arcs and the visited nodes.
    """

    def min_label_per_node(labels: DataFrame) -> DataFrame:
        return labels.groupBy("node").agg(F.min("label").alias("label"))

    hot_keys = HotKeys.unless_small(arcs, ["src"])
    frontiers = [materialize(min_label_per_node(seeds))]
    while not (frontier := frontiers[-1]).isEmpty():
        frontier_arcs = lookup(
            arcs, frontier.toDF("src", "label"), ["src"], "inner", like=hot_keys
        )
        candidates = materialize(
            min_label_per_node(
                frontier_arcs.select("dst", message).toDF("node", "label").dropna()
            )
        )
        if len(frontiers) > FRONTIERS_PER_MERGE:
            frontiers = [materialize(min_label_per_node(union_by_name(frontiers)))]
        known_labels = (
            union_by_name(frontiers)
            .join(candidates, "node", "left_semi")
            .toDF("holder", "held")
        )
        frontiers.append(
            materialize(
                candidates.join(
                    known_labels, expr("node = holder AND held <= label"), "left_anti"
                )
            )
        )
    return min_label_per_node(union_by_name(frontiers))


def personalized_pagerank(
    arcs: DataFrame, sources: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run personalized PageRank, returning ``node``, ``base`` (1 for ``sources``), ``neighbours`` and ``rank``.

    ``arcs`` must be materialized and contain every link in both directions. In each iteration a node distributes its
    rank equally among its neighbours, and its new rank is ``damping * received + (1 - damping) * base``.
    """
    degrees = arcs.groupBy(col("src").alias("node")).agg(count("*").alias("neighbours"))
    state = degrees.join(
        sources.selectExpr("node", "1D AS base"), "node", "left"
    ).fillna(0, ["base"])
    state = state.withColumn("rank", col("base"))
    message_aggs = [
        expr("max(base) FILTER (WHERE src = dst) AS base"),
        expr("count(*) - 1 AS neighbours"),
        expr("sum(rank / neighbours) FILTER (WHERE src <> dst) AS received"),
    ]
    rank_expr = f"{1 - damping}D * base + {damping}D * received AS rank"
    with _message_sender(arcs, degrees.select("node")) as send_messages:
        for iteration in range(1, iterations + 1):
            state = (
                send_messages(state)
                .groupBy("dst")
                .agg(*message_aggs)
                .selectExpr("dst AS node", "base", "neighbours", rank_expr)
            )
            if iteration % HOPS_PER_CHECKPOINT == 0 or iteration == iterations:
                state = checkpoint(state)
    return state


@contextmanager
def _message_sender(
    arcs: DataFrame, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a state table, with one row per ``node``, to each node's outgoing arcs.

    Every node gets a self-loop that carries its own state forward. An iteration then references the state only once,
    so several iterations can be chained into one query plan.

    A graph too large to broadcast is salted, partitioned and sorted once and then cached, so a hop shuffles only the
    node state and a hub's arcs are spread across tasks. Lost cache partitions are recomputed from the stored arcs.
    """
    edges = union_by_name(
        [arcs.filter("src <> dst"), nodes.selectExpr("node AS src", "node AS dst")]
    )
    if is_broadcastable(edges):
        hot_keys, edges = HotKeys(["src"]), edges.persist()
        prepared_edges = broadcast(edges)
    else:
        hot_keys = HotKeys.of(arcs, ["src"])
        prepared_edges = edges = (
            hot_keys.scatter(edges)
            .repartition(*hot_keys.salted())
            .sortWithinPartitions(*hot_keys.salted())
            .persist()
        )
    try:
        yield lambda state: hot_keys.replicate(
            state.withColumnRenamed("node", "src")
        ).join(prepared_edges, hot_keys.salted())
    finally:
        edges.unpersist()
