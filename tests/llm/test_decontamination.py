"""Tests for benchmark decontamination, checked against injected leaks, brute-force search and a dense SVD."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.decontamination import Decontaminator, longest_common_lengths
from riskloom.llm.latent import truncated_svd, sorted_passage_terms
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, make_df

ITEM_SCHEMA = "item_id long, text string"


def test_detects_leaks_at_any_position_without_false_positives(spark):
    generator = TextGenerator()
    items = [generator.line(num_words) for num_words in [*range(8, 60), 400]]
    perturbations = (str, str.title, lambda item: "“" + item.replace(" ", "—\n") + "”")
    contaminated_rows = [
        (
            i,
            f"{generator.line(i)} {perturbations[i % 3](item)} {generator.line(i % 5 * 40)}",
        )
        for i, item in enumerate(items)
    ]
    excerpt = " ".join(items[50].split()[10:34])
    clean_rows = [(i, generator.text(10)) for i in range(100, 300)]
    rows = [
        *contaminated_rows,
        (60, f"{generator.text(900)} {excerpt}"),
        (None, items[9]),
        *clean_rows,
        *make_edge_case_rows(),
    ]
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [*enumerate(items), (70, None), (71, ""), (72, generator.vocabulary[0])],
    )
    leaks_df = Decontaminator(block_characters=9000).leaks(
        documents(spark, rows), benchmark_df
    )
    expected = [*((i, i) for i in range(len(items))), (60, 50), (None, 9)]
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), expected)


def test_paraphrase_recall_is_at_least_90_percent_of_brute_force(spark):
    generator = TextGenerator()
    items = [generator.line(30 + i % 25) for i in range(60)]
    texts = [
        f"{generator.line(50)} {generator.edited(item, len(item.split()) // 4)} {generator.line(50)}"
        for item in items
    ]
    tokenized = [
        [text.replace(".", "").split() for text in group] for group in (items, texts)
    ]
    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(tokenized[0])
        for doc_id, text in enumerate(tokenized[1])
        if longest_common_lengths(item, text)[0] >= 0.65 * len(item)
    }
    docs_df = documents(spark, list(enumerate(texts)))
    leaks_df = Decontaminator().leaks(
        docs_df, make_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    )
    actual = {(row.doc_id, row.item_id) for row in leaks_df.collect()}
    assert actual <= expected and len(expected) == 60 and len(actual) >= 54


def test_short_item_recall_is_at_least_90_percent_with_answer_and_half_word_overlap(
    spark,
):
    # The benchmark items and their paraphrases are synthetic.
    generator = TextGenerator()
    items = [generator.words(20 + i % 10) for i in range(300)]
    paraphrases = [
        " ".join([generator.edited(" ".join(item[:-4]), len(item) // 2), *item[-4:]])
        for item in items
    ]
    rows = [
        (i, f"{generator.line(40 + i % 8)} {text} {generator.line(40)}")
        for i, text in enumerate(paraphrases)
    ]
    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks = Decontaminator().leaks(documents(spark, rows), benchmark_df).collect()
    assert all(row.doc_id == row.item_id for row in leaks)
    assert len(leaks) >= 270


def test_detects_minimum_length_excerpt_across_passage_boundaries(spark):
    generator = TextGenerator()
    items = [generator.words(48) for _ in range(36)]
    rows = [
        (
            8 * start + offset,
            " ".join(
                [
                    *generator.words(40 + offset),
                    *item[start : start + 13],
                    *generator.words(40),
                ]
            ),
        )
        for start, item in enumerate(items)
        for offset in range(8)
    ]
    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    leaks_df = Decontaminator().leaks(documents(spark, rows), benchmark_df)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, doc_id // 8) for doc_id, _ in rows],
    )


def test_removes_loose_paraphrase_only_when_answer_matches(spark):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(
        word if position % 10 < 6 else "other" for position, word in enumerate(question)
    )
    rows = [
        (1, f"{paraphrase} It is Forty-Two."),
        (2, f"{paraphrase} It is seven."),
        (2, f"{paraphrase} forty two"),
        (3, None),
    ]
    benchmark_df = make_df(
        spark,
        f"{ITEM_SCHEMA}, answer string",
        [(None, " ".join(question), "forty two")],
    )
    clean_df = Decontaminator().keep(documents(spark, rows), benchmark_df)
    assert_rows_equal(
        clean_df,
        [
            (*row, *["unrelated"] * len(CONFLICTING_COLUMNS))
            for row in (rows[1], rows[3])
        ],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d e f")]), ([(1, "a b c d e f")], [])]
)
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert (
        Decontaminator()
        .leaks(documents(spark, rows), make_df(spark, ITEM_SCHEMA, items))
        .collect()
        == []
    )


def test_randomized_svd_matches_dense_svd(spark):
    texts = [
        TextGenerator(topic, vocabulary=12).text(10 + 8 * topic) for topic in range(4)
    ]
    idf = np.append(0, np.linspace(1, 2, 255)).astype(np.float32)
    passage_terms, _ = sorted_passage_terms(pa.array(texts), len(idf))
    tfidf = np.stack(
        [np.bincount(terms, minlength=len(idf)) * idf for terms in passage_terms]
    )
    _, expected_values, expected_vectors = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )
    texts_df = make_df(spark, "text string", [(text,) for text in texts]).repartition(9)
    actual_vectors, actual_values = truncated_svd(
        texts_df, idf, width=24, passes=2, seed=0
    )
    assert actual_values[:4] == pytest.approx(expected_values[:4], rel=0.01)
    assert np.abs(
        expected_vectors[:4] @ actual_vectors[:, :4]
    ).diagonal() == pytest.approx(1, abs=0.01)


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_longest_common_lengths_match_dynamic_programming_reference(left, right):
    subsequence, substring = np.zeros((2, len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            substring[i, j] = substring[i - 1, j - 1] + 1 if a == b else 0
            subsequence[i, j] = max(
                subsequence[i - 1, j],
                subsequence[i, j - 1],
                subsequence[i - 1, j - 1] + (a == b),
            )
    assert longest_common_lengths(left, right) == (subsequence.max(), substring.max())
