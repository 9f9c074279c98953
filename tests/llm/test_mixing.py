"""Tests for budget allocation against hand-computed values and per-leaf sampling against a Python reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from riskloom.llm.mixing import Mixture, mix_sources
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows, words
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "c")
D = ("books", "en", "d")


@pytest.mark.parametrize(
    ("supply", "shares"),
    [
        pytest.param((900, 900, 900, 900), (150, 150, 100, 400), id="no shortage"),
        pytest.param(
            (50, 900, 900, 900),
            (50, 250, 100, 400),
            id="a sibling source makes up for it",
        ),
        pytest.param(
            (50, 60, 900, 900),
            (50, 60, 290, 400),
            id="then another language of the domain",
        ),
        pytest.param(
            (50, 60, 70, 900), (50, 60, 70, 620), id="and only then another domain"
        ),
        pytest.param((50, 60, 70, 80), (50, 60, 70, 80), id="all are exhausted"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(supply, shares):
    mixture = Mixture({("*", "en"): 3})
    assert mixture.allot(dict(zip((A, B, C, D), supply)), 800) == dict(
        zip((A, B, C, D), shares)
    )


def test_allocation_handles_epochs_zero_weights_and_remainders():
    supply = {A: 10, B: 100, C: 100, D: 100}
    assert Mixture({("books",): 0, ("web", "de"): 0}, max_epochs=3).allot(
        supply, 200
    ) == {A: 30, B: 170}
    assert (
        Mixture().allot({A: 9, B: 9}, 5)
        == Mixture().allot({B: 9, A: 9}, 5)
        == {A: 3, B: 2}
    )
    with pytest.raises(ValueError, match="weights"):
        Mixture({("web",): -1})


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark, as_if_large):
    generator = TextGenerator()
    leaves = [("en", "crawl")] * 6 + [
        ("de", "crawl"),
        ("en", "novels"),
        (None, "novels"),
        ("en", None),
    ]
    rows = [
        (doc_id, generator.line(5 + doc_id % 40), *leaves[doc_id % 10])
        for doc_id in range(600)
    ]
    rows += [(doc_id, text, None, None) for doc_id, text in make_edge_case_rows()]
    mixture = Mixture(
        {("books",): 3}, {"crawl": "web", "novels": "books"}, max_epochs=3, seed=5
    )
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)

    sort_key_cols = [xxhash64(lit(5), lit(epoch), "doc_id") for epoch in range(3)]
    sort_keys = {
        doc_id: hashes
        for doc_id, *hashes in docs_df.select("doc_id", *sort_key_cols).collect()
    }
    word_counts = {
        ((mixture.domains.get(source, "other"), lang, source), doc_id): len(words(text))
        for doc_id, text, lang, source in rows
        if words(text)
    }
    supply = sum(
        (Counter({leaf: size}) for (leaf, _), size in word_counts.items()), Counter()
    )
    expected = []
    for leaf, budget in mixture.allot(supply, 30_000).items():
        offset, member_ids = 0, [
            doc_id for doc_leaf, doc_id in word_counts if doc_leaf == leaf
        ]
        for epoch, _, doc_id in sorted(
            (epoch, sort_keys[member_id][epoch], member_id)
            for epoch in range(3)
            for member_id in member_ids
        ):
            if offset < budget:
                size = word_counts[leaf, doc_id]
                expected.append(
                    (
                        doc_id,
                        *leaf,
                        epoch,
                        size,
                        offset,
                        min(size, budget - offset),
                        budget,
                    )
                )
                offset += size
    assert sum(row[-2] for row in expected) == 30_000
    assert_rows_equal(mix_sources(docs_df, mixture, 30_000), expected)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], DOCUMENT_SCHEMA), Mixture()).collect() == []


def test_raises_when_max_leaves_is_exceeded(spark):
    with pytest.raises(ValueError, match="leaves"):
        mix_sources(
            documents(
                spark, [(1, "a", "en", "x"), (2, "b", "en", "y")], DOCUMENT_SCHEMA
            ),
            Mixture(max_leaves=1),
        )
