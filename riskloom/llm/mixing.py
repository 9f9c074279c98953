"""Mix sources to target weights by allocating a token budget over a tree of domains, languages and sources.

Each node splits its budget among its children by weight. A child is capped at its subtree's capacity and the excess is
redistributed to its siblings, so a shortfall propagates to an ancestor only when all siblings are exhausted. Each leaf
then shuffles its documents with a seeded order per epoch and takes the prefix that fills its budget.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    regexp_count,
    struct,
    try_element_at,
    xxhash64,
)

from riskloom.llm.tables import stored
from riskloom.llm.text import WORD_PATTERN
from riskloom.operators.running import cumulative_counts

LEVELS = ("domain", "lang", "source")
NodePath = tuple[str | None, ...]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` maps a node's path to its weight relative to its siblings: ``("web",)``, ``("web", "en")`` or
    ``("web", "en", "crawl")``. A path with ``"*"`` for every ancestor, such as ``("*", "en")``, is the fallback when
    the full path is not listed. Other nodes default to 1, and a weight of 0 excludes a subtree. ``domains`` maps
    sources to domains. Each document is used at most ``max_epochs`` times. Budgets are computed in memory and
    broadcast, so a tree with more than ``max_leaves`` leaves raises an error.
    """

    weights: Mapping[NodePath, float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    max_epochs: int = 1
    seed: int = 0
    max_leaves: int = 200_000

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "a mixture needs at least one epoch, and weights that are finite and not negative"
            )

    def weight(self, node: NodePath) -> Fraction:
        wildcard_path = ("*",) * (len(node) - 1) + node[-1:]
        return Fraction(str(self.weights.get(node, self.weights.get(wildcard_path, 1))))

    def allot(
        self, leaf_tokens: Mapping[NodePath, int], budget: int
    ) -> dict[NodePath, int]:
        """Each usable leaf's share of ``budget``, given its tokens. They add up to it unless all are exhausted."""
        capacity = {
            leaf: tokens * self.max_epochs
            for leaf, tokens in sorted(leaf_tokens.items(), key=repr)
            if tokens
            and all(self.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
        }
        budgets: dict[NodePath, int] = {(): budget}
        for depth in range(len(LEVELS)):
            children_by_parent: dict[NodePath, dict[NodePath, int]] = defaultdict(
                lambda: defaultdict(int)
            )
            for leaf, tokens in capacity.items():
                children_by_parent[leaf[:depth]][leaf[: depth + 1]] += tokens
            budgets = {
                child: share
                for parent, children in children_by_parent.items()
                for child, share in zip(
                    children,
                    _allocate_budget(
                        budgets[parent],
                        [*map(self.weight, children)],
                        [*children.values()],
                    ),
                )
            }
        return budgets


def _allocate_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Return integer shares proportional to ``weights`` and capped at ``capacities``, rounded by largest remainder."""
    exact_shares = [Fraction(0)] * len(weights)
    budget_left = Fraction(budget)
    weight_left = sum(weights)
    for child in sorted(
        range(len(weights)), key=lambda child: capacities[child] / weights[child]
    ):
        exact_shares[child] = min(
            Fraction(capacities[child]), budget_left * weights[child] / weight_left
        )
        budget_left = budget_left - exact_shares[child]
        weight_left = weight_left - weights[child]
    shares = [math.floor(share) for share in exact_shares]
    by_remainder = sorted(
        range(len(shares)), key=lambda child: shares[child] - exact_shares[child]
    )
    for child in by_remainder[: int(budget - budget_left) - sum(shares)]:
        shares[child] += 1
    return shares


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    budget: int | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample ``budget`` tokens (by default, the total in ``docs``) and return one row per sampled document and epoch.

    Each row has ``doc_id``, its leaf (``domain``, ``lang``, ``source``), the zero-based ``epoch``, ``n_tokens``, its
    ``token_offset`` in the leaf's stream, ``tokens_taken`` and ``leaf_budget``. Only a leaf's last document can be
    truncated, so that every leaf meets its budget exactly. ``tokens`` is the expression for a document's token count
    and defaults to the word count of its full text. The result does not depend on how ``docs`` is partitioned.

    A null ``lang``, ``source`` or ``doc_id`` is treated as an ordinary value. Documents with no tokens, such as those
    with a null text, are never sampled. Rows with the same id are deduplicated within each leaf, keeping the maximum
    token count. Other columns are ignored, including any named ``domain``.
    """
    tokens = (
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    lang, source = (col(name).cast("string") for name in ("lang", "source"))
    domain_map = create_map(
        *(lit(name) for pair in mixture.domains.items() for name in pair)
    )
    domain = coalesce(
        try_element_at(domain_map.cast("map<string, string>"), source),
        lit(mixture.other_domain),
    )
    token_counts = stored(
        docs.select(
            col("doc_id").cast("long"), domain, lang, source, tokens.cast("long")
        )
        .toDF("doc_id", *LEVELS, "n_tokens")
        .groupBy("doc_id", *LEVELS)
        .agg(F.max("n_tokens").alias("n_tokens"))
    ).filter("n_tokens > 0")
    doc_epochs = (
        token_counts.withColumn("path", struct(*LEVELS))
        .join(broadcast(_compute_leaf_budgets(token_counts, mixture, budget)), "path")
        .withColumn(
            "epoch", expr("explode(sequence(0, int((leaf_budget - 1) div supply)))")
        )
        .withColumn("turn", xxhash64(lit(mixture.seed), "epoch", "doc_id"))
        .drop("path")
    )
    return (
        cumulative_counts(doc_epochs, ["leaf", "epoch"], "turn", ["n_tokens"])
        .withColumn("token_offset", expr("epoch * supply + n_tokens_below"))
        .filter("token_offset < leaf_budget")
        .withColumn("tokens_taken", expr("least(n_tokens, leaf_budget - token_offset)"))
        .select(
            "doc_id",
            *LEVELS,
            "epoch",
            "n_tokens",
            "token_offset",
            "tokens_taken",
            "leaf_budget",
        )
    )


def _compute_leaf_budgets(
    token_counts: DataFrame, mixture: Mixture, budget: int | None
) -> DataFrame:
    """Return the ``path``, numeric id, tokens per epoch (``supply``) and budget of each leaf with a positive budget."""
    leaves = (
        token_counts.groupBy(*LEVELS)
        .agg(F.sum("n_tokens"))
        .limit(mixture.max_leaves + 1)
        .collect()
    )
    if len(leaves) > mixture.max_leaves:
        raise ValueError(
            f"the tree has more than {mixture.max_leaves} leaves; group the sources or raise max_leaves"
        )
    leaf_tokens = {tuple(path): tokens for *path, tokens in leaves}
    shares = mixture.allot(
        leaf_tokens, sum(leaf_tokens.values()) if budget is None else budget
    )
    rows = [
        {
            "path": dict(zip(LEVELS, path)),
            "leaf": leaf_id,
            "supply": leaf_tokens[path],
            "leaf_budget": share,
        }
        for leaf_id, (path, share) in enumerate(shares.items())
        if share > 0
    ]
    path_type = pa.struct(dict.fromkeys(LEVELS, pa.string()))
    schema = pa.schema(
        {"path": path_type}
        | dict.fromkeys(("leaf", "supply", "leaf_budget"), pa.int64())
    )
    return token_counts.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
