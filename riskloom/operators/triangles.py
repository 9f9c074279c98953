"""Enumeration of directed triangles (cycles of three nodes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from riskloom.operators.joins import lookup
from riskloom.operators.sizing import is_broadcastable
from riskloom.operators.skew import SALT_COLUMN, HotKeys
from riskloom.sources.workspace import materialize, materialize_unless_small


def find_directed_triangles(arcs: DataFrame) -> DataFrame:
    """Return each cycle a -> b -> c -> a once, with ``a`` its smallest node and each arc's ``value`` in ``values``.

    ``arcs`` must be materialized, with one row per ``src`` and ``dst`` and no self-loops. Each cycle is found from its
    lowest-degree node, which pairs only its higher-degree neighbours into wedges. In a graph of m arcs no node has more
    than sqrt(2m) such neighbours, and a hub has almost none, which avoids a quadratic blowup at hubs.
    """
    endpoints = arcs.selectExpr("posexplode(array(src, dst)) AS (inward, node)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.sum("inward").alias("inward")
    )
    candidate_nodes = materialize_unless_small(
        degrees.filter("inward > 0 AND inward < degree").select("node", "degree")
    )
    ranked_arcs = arcs
    for endpoint in ("src", "dst"):
        ranked_arcs = lookup(
            ranked_arcs,
            candidate_nodes.toDF(endpoint, f"{endpoint}_degree"),
            [endpoint],
            "inner",
            like=arcs,
        )
    upward_expr = (
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS upward"
    )
    ranked_arcs = materialize(
        ranked_arcs.selectExpr(
            "src", "dst", "value", upward_expr, "least(src_degree, dst_degree) AS count"
        )
    )

    out_arcs = ranked_arcs.filter("upward").selectExpr(
        "src AS start", "dst AS src", "value AS first"
    )
    in_arcs = ranked_arcs.filter("NOT upward").selectExpr(
        "dst AS start", "src AS dst", "value AS last"
    )
    hot_starts = HotKeys(["start"])
    hot_arcs = HotKeys(["src", "dst"])
    if not is_broadcastable(ranked_arcs):
        # Estimate both sets of hot keys from degrees, so the wedges are computed only once. A node has one wedge per
        # pair of its out_arcs and in_arcs, and an arc closes at most min(src_degree, dst_degree) wedges.
        arcs_by_start = ranked_arcs.groupBy(expr("IF(upward, src, dst) AS start"))
        hot_starts = HotKeys.counted(
            arcs_by_start.agg(expr("count_if(upward) * count_if(NOT upward) AS count")),
            ["start"],
        )
        hot_arcs = HotKeys.counted(ranked_arcs, ["src", "dst"])
    wedges = (
        hot_starts.scatter(out_arcs)
        .join(hot_starts.replicate(in_arcs), hot_starts.salted())
        .drop(SALT_COLUMN)
        .filter("src <> dst")
    )
    cycles = lookup(
        wedges,
        ranked_arcs.select("src", "dst", "value"),
        ["src", "dst"],
        "inner",
        like=hot_arcs,
    )
    rotations = ", ".join(
        f"named_struct('a', {a}, 'b', {b}, 'c', {c})"
        for a, b, c in (
            ("start", "src", "dst"),
            ("src", "dst", "start"),
            ("dst", "start", "src"),
        )
    )
    canonical_cycles = cycles.withColumn("nodes", expr(f"least({rotations})"))
    return canonical_cycles.selectExpr("nodes.*", "array(first, value, last) AS values")
