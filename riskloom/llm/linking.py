"""Steps that similarity searches share: from buckets to pairs, and from links to groups. All are built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import stored
from riskloom.operators.clustering import connected_components
from riskloom.operators.joins import lookup
from riskloom.operators.propagation import symmetrize_links
from riskloom.operators.sizing import is_broadcastable
from riskloom.operators.skew import HotKeys


def with_duplicate_key_counts(entries: DataFrame, key: str) -> DataFrame:
    """The ``entries`` whose ``key`` occurs more than once, with its ``count``. The counts tell what to salt."""
    shared = stored(entries.groupBy(key).count().filter("count > 1"))
    return lookup(
        entries,
        shared,
        [key],
        "inner",
        like=None if is_broadcastable(shared) else HotKeys.counted(shared, [key]),
    )


def with_both_ends(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """``pairs`` with the columns of a stored ``table``, whose first one is its key, as ``src_*`` and ``dst_*``.

    These are plain shuffle joins with nothing grouped on their keys, so adaptive execution splits a hub's partition.
    """
    for end in ("src", "dst"):
        pairs = pairs.join(
            table.toDF(end, *(f"{end}_{name}" for name in table.columns[1:])), end
        )
    return pairs


def label_components(links: DataFrame) -> DataFrame:
    """Each ``node`` of the links between ``src`` and ``dst``, with the ``least`` node that it is connected to."""
    groups = connected_components(stored(symmetrize_links(links)))
    leasts = groups.groupBy("group").agg(F.min("node").alias("least"))
    return stored(lookup(groups, leasts, ["group"], "inner").select("node", "least"))
