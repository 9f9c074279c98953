"""Tests for prefix-doubling substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from riskloom.llm.suffix_dedup import remove_duplicate_substrings
from riskloom.session import settings
from tests.llm.corpora import TextGenerator, documents, make_edge_case_rows
from tests.support import assert_rows_equal


def brute_force(rows, min_bytes):
    seen, expected = set(), []
    sorted_docs = sorted(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    )
    for doc_id, text in sorted_docs + [
        (None, text or "") for doc_id, text in rows if doc_id is None
    ]:
        data, spans = text.encode(), []
        for start in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            window = data[start : start + min_bytes]
            if window in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_bytes,
                    )
                )
            seen.add(window)
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        expected.append(
            (
                doc_id,
                len(data),
                spans,
                b"".join(data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return expected


def assert_matches_reference(spark, rows, min_bytes=100, seed_bytes=32):
    actual = remove_duplicate_substrings(
        documents(spark, rows), min_bytes, seed_bytes
    ).collect()
    assert all(row.text == bytes(row.kept).decode(errors="replace") for row in actual)
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert_rows_equal(actual, brute_force(rows, min_bytes))
    return {doc_id: spans for doc_id, _, spans, _ in actual}


def test_removes_duplicate_substrings_at_exact_byte_offsets(spark):
    generator = TextGenerator()
    ascii_generator = TextGenerator(1, "abcdefgh")
    base_text = generator.text(8)
    passage = ascii_generator.line(80)
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage[:100]})",
        f"{passage[200:300]}{passage[50:150]}",
        base_text,
        base_text,
        *(generator.edited(base_text, edits) for edits in range(1, 14)),
        "short copy",
        "short copy",
        "ab" * 51,
        "spam " * 90 + "eggs " * 90,
        f"{ascii_generator.line(40)}{passage[:150]}é",
        f"{passage[:150]}è",
    ]
    spans = assert_matches_reference(spark, [*enumerate(texts), *make_edge_case_rows()])
    assert [spans[doc_id] for doc_id in range(5)] == [
        [],
        [],
        [(1, 101)],
        [(0, 200)],
        [],
    ]


def test_handles_overlapping_duplicates_across_small_arrow_batches(spark):
    rng = random.Random(3)
    fragments = ["".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(4)]
    rows = [
        (rng.randrange(10**12), "".join(rng.choices(fragments, k=rng.randint(0, 25))))
        for _ in range(60)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_matches_reference(spark, rows, min_bytes=70, seed_bytes=12)


def test_result_is_exact_when_skewed_substring_is_split(spark, as_if_large):
    generator = TextGenerator()
    rows = [
        (doc_id, f"{generator.line(3)}{'=' * (60 + doc_id % 40)}{generator.line(3)}")
        for doc_id in range(150)
    ]
    assert_matches_reference(spark, rows, min_bytes=64)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, TextGenerator().text(3)), (2, None)]],
    ids=["no rows", "no repeats"],
)
def test_removes_nothing_without_duplicates(spark, rows):
    assert_matches_reference(spark, rows)


def test_raises_when_seed_bytes_exceeds_min_bytes(spark):
    with pytest.raises(ValueError, match="seed_bytes"):
        remove_duplicate_substrings(documents(spark, []), min_bytes=20)
