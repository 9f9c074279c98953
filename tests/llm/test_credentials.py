"""Tests for secret scanning, checked against a Python regex reference implementation. All credentials are fake."""

import random
import re

from riskloom.llm.credentials import STRONG_PATTERNS, WEAK_PATTERNS, find_secrets
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_query_plan

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp/ForThe0Test+NotAKey1"


def brute_force_spans(text, max_distance=256):
    text, candidates = text or "", []
    blank_line_offsets = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    for pattern_index, pattern in enumerate(STRONG_PATTERNS + WEAK_PATTERNS):
        for match in re.finditer(pattern.regex, text, re.ASCII):
            start, end = match.span(pattern.group)
            is_new = pattern.strong or all(
                (start, end) != (candidate[0], candidate[2]) for candidate in candidates
            )
            if end - start >= pattern.least and is_new:
                candidates.append(
                    (
                        start,
                        pattern_index,
                        end,
                        pattern,
                        sum(offset < start for offset in blank_line_offsets),
                    )
                )
    spans = []
    for start, _, end, span_pattern, paragraph in sorted(candidates):
        nearby_roles = {
            other_pattern.role
            for other_start, _, other_end, other_pattern, other_paragraph in candidates
            if max(other_start - end, start - other_end) <= max_distance
            and other_paragraph == paragraph
        }
        is_linked = (
            bool(nearby_roles - {"secret"})
            if span_pattern.role == "secret"
            else "secret" in nearby_roles
        )
        if span_pattern.strong or is_linked:
            spans.append(
                (
                    start,
                    end,
                    span_pattern.kind,
                    span_pattern.role,
                    span_pattern.strong,
                    is_linked,
                )
            )
    return spans


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "😀 API_KEY\" : 'abcdef0123456789'": [
            ("assign", "abcdef0123456789"),
            ("hex", "abcdef0123456789"),
        ],
        "token=elevenchars secret=twelve_chars": [("assign", "twelve_chars")],
        "token=secret: longer_than_twelve": [],
        f"{FAKE_ACCESS_KEY[:17]} {FAKE_ACCESS_KEY[:18]} {'a' * 15}": [
            ("access", FAKE_ACCESS_KEY[:18])
        ],
        FAKE_SECRET: [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY:256}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        FAKE_ACCESS_KEY
        + " " * 256
        + FAKE_SECRET: [("access", FAKE_ACCESS_KEY), ("random", FAKE_SECRET)],
        FAKE_ACCESS_KEY + " " * 257 + FAKE_SECRET: [("access", FAKE_ACCESS_KEY)],
        "user: nobody at https://db.example/x": [],
        "host=db.example:5 user=nobody pwd=madeup": [
            ("host", "db.example:5"),
            ("login", "nobody"),
            ("password", "madeup"),
        ],
    }
    texts = list(cases)
    result_df = find_secrets(documents(spark, list(enumerate(texts))))
    spans_by_text = {texts[doc_id]: spans for doc_id, spans in result_df.collect()}
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans_by_text[text]]
        for text in texts
    } == cases
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_links_matches_on_both_sides_of_long_secret(spark):
    rows = [
        (gap, (" " * gap).join(["user=nobody", FAKE_SECRET * 40, "host=db.example"]))
        for gap in (1, 251, 252, 257)
    ]
    actual = {
        gap: [span.kind for span in spans]
        for gap, spans in find_secrets(documents(spark, rows)).collect()
    }
    all_kinds = ["login", "random", "host"]
    assert actual == {1: all_kinds, 251: all_kinds, 252: ["login", "random"], 257: []}


def test_matches_brute_force_on_dense_and_edge_case_texts(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        "login=nobody",
        "pwd=madeup",
        "ftp://h.example",
        "token=",
        "é😀",
    ]
    fragments += ["\n", "\n\n", " ", " " * 90]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(120)
    ]
    rows += [
        *make_edge_case_rows(),
        (500, "word " * 100_000 + FAKE_ACCESS_KEY),
        (501, "ab12" * 50_000),
        rows[-1],
        (None, FAKE_ACCESS_KEY),
    ]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(documents(spark, rows)).collect()
    ]
    assert_rows_equal(
        actual, [(doc_id, brute_force_spans(text)) for doc_id, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
