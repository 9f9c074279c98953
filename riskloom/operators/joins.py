"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from riskloom.operators.sizing import is_broadcastable
from riskloom.operators.skew import SALT_COLUMN, HotKeys
from riskloom.schemas import SchemaError, quoted, require_columns


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key. Null keys never match.

    A dimension within the session's broadcast threshold is broadcast. Otherwise both sides are shuffled, with the hot
    keys of ``facts`` salted. ``like`` is either a cheaper table to sample for hot keys, useful when ``facts`` is
    streaming or expensive to recompute, or precomputed hot keys, whose column names need not match ``on``.
    """
    _validate_lookup_join_type(how)
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    hot_keys = _resolve_hot_keys(facts if like is None else like, on)
    return (
        hot_keys.scatter(facts)
        .join(hot_keys.replicate(dimension), hot_keys.salted(), how)
        .drop(SALT_COLUMN)
    )


def distinct_lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Deduplicate ``facts`` and null-safe join it to a ``dimension`` that has one row per key.

    Each row is shuffled once. For non-hot keys, deduplication and the join share one shuffle. Rows with hot keys are
    shuffled by all their columns, and the few matching dimension rows are broadcast.
    """

    def pack_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*on)).drop(*on)

    def distinct_broadcast_join(
        fact_df: DataFrame, dimension_df: DataFrame
    ) -> DataFrame:
        if how == "inner":
            return (
                pack_join_key(fact_df)
                .join(broadcast(pack_join_key(dimension_df)), "_key")
                .distinct()
            )
        return pack_join_key(fact_df.distinct()).join(
            broadcast(pack_join_key(dimension_df)), "_key", how
        )

    _validate_lookup_join_type(how)
    if is_broadcastable(dimension):
        joined = distinct_broadcast_join(facts, dimension)
    else:
        hot_keys = HotKeys.unless_small(facts, on)
        (non_hot_facts, hot_facts), (_, hot_dimension) = hot_keys.split(
            facts
        ), hot_keys.split(dimension)
        joined = (
            pack_join_key(non_hot_facts)
            .repartition("_key")
            .distinct()
            .join(pack_join_key(dimension), "_key", how)
        )
        if hot_keys:
            joined = joined.unionByName(
                distinct_broadcast_join(hot_facts, hot_dimension)
            )
    return joined.select("_key.*", "*").drop("_key")


def lookup_salted_by_id(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    row_id: str,
    counts: DataFrame,
) -> DataFrame:
    """Run a left ``distinct_lookup`` in a single scan of ``facts``, using the per-key ``count`` in ``counts``.

    Hot keys are salted by ``row_id``, so duplicate rows still land in the same partition of the join's shuffle.
    """
    if is_broadcastable(dimension):
        return distinct_lookup(facts, dimension, on)
    hot_keys = HotKeys.counted(counts, on)
    facts, dimension = (
        df.withColumn("_key", struct(*hot_keys.salted())).drop(*hot_keys.salted())
        for df in (
            hot_keys.scatter(facts, by=xxhash64(row_id)),
            hot_keys.replicate(dimension, null_safe=True),
        )
    )
    return (
        facts.repartition("_key")
        .distinct()
        .join(dimension, "_key", "left")
        .select("_key.*", "*")
        .drop("_key", SALT_COLUMN)
    )


def _resolve_hot_keys(like: DataFrame | HotKeys, keys: Sequence[str]) -> HotKeys:
    return (
        HotKeys(keys, like.table)
        if isinstance(like, HotKeys)
        else HotKeys.unless_small(like, keys)
    )


def _validate_lookup_join_type(how: str) -> None:
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is 'left' or 'inner', not {how!r}")


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the column names common to both tables, matched case-insensitively, in the order and case of ``left``."""
    right_names = {name.lower() for name in right.columns}
    return [name for name in left.columns if name.lower() in right_names]


def outer_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    *,
    null_safe: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
    unique: Collection[str] = (),
    left_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Full outer join two tables, returning the coalesced join keys, then the other ``left`` and ``right`` columns.

    ``on`` defaults to all shared column names. With ``null_safe``, null keys match each other. Non-key columns present
    on both sides get the ``suffixes``. Duplicate keys multiply rows. ``unique`` lists the sides, 'left' or 'right',
    that have one row per key and can skip hot key detection. ``left_like`` is a cheaper table to sample for the hot
    keys of ``left``, or the precomputed hot keys; it must not contain any key that is absent from ``left``.
    """
    common_columns = shared_columns(left, right)
    keys = common_columns if on is None else list(on)
    if not keys:
        raise SchemaError(
            f"no column to join on: one table has {left.columns}, the other {right.columns}"
        )
    require_columns(left, keys, "the left table")
    require_columns(right, keys, "the right table")

    hot_left = (
        HotKeys(keys)
        if "left" in unique
        else _resolve_hot_keys(left if left_like is None else left_like, keys)
    )
    hot_right = (
        HotKeys(keys) if "right" in unique else HotKeys.unless_small(right, keys)
    )
    salted_left = hot_right.replicate(
        hot_left.scatter(left, "_left_salt"), "_right_salt", null_safe, flag="_copy"
    )
    salted_right = hot_left.replicate(
        hot_right.scatter(right, "_right_salt"), "_left_salt", null_safe, flag="_copy"
    )

    join_columns = map(
        quoted,
        dict.fromkeys(hot_left.salted("_left_salt") + hot_right.salted("_right_salt")),
    )
    condition = " AND ".join(
        f"l.{name} {'<=>' if null_safe else '='} r.{name}" for name in join_columns
    )
    joined = salted_left.alias("l").join(
        salted_right.alias("r"), expr(condition), "full"
    )
    # Drop unmatched replicas: a row is only replicated if its key exists on the other side, so it has a match there.
    if hot_left:
        joined = joined.filter("l._left_salt IS NOT NULL OR NOT r._copy")
    if hot_right:
        joined = joined.filter("r._right_salt IS NOT NULL OR NOT l._copy")

    key_names = {key.lower() for key in keys}
    common_names = {name.lower() for name in common_columns}
    select_exprs = [f"coalesce(l.{key}, r.{key}) AS {key}" for key in map(quoted, keys)]
    for alias, df, suffix in zip("lr", (left, right), suffixes):
        select_exprs += [
            f"{alias}.{quoted(name)} AS {quoted(name + suffix if name.lower() in common_names else name)}"
            for name in df.columns
            if name.lower() not in key_names
        ]
    return joined.selectExpr(*select_exprs)


def attach_features(
    base: DataFrame,
    *features: DataFrame,
    on: Sequence[str],
    like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Full outer join ``base`` with feature tables that have one row per key.

    Raises ``SchemaError`` if a feature name collides with an existing column. ``like`` replaces ``base`` for hot key
    detection, as ``left_like`` does in ``outer_join``.
    """
    key_names = {key.lower() for key in on}
    like = base if like is None else like
    for feature_df in features:
        conflicts = [
            name
            for name in shared_columns(base, feature_df)
            if name.lower() not in key_names
        ]
        if conflicts:
            raise SchemaError(
                f"the input already has column(s) named like a feature: {', '.join(conflicts)}"
            )
        base = outer_join(base, feature_df, on, unique=["right"], left_like=like)
    return base
