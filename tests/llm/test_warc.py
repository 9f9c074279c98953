"""WARC archive tests using round trips and a sequential reference reader. All pages are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from riskloom.llm import warc
from tests.llm.corpora import documents
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIMESTAMP = "2025-01-31T12:00:00Z"
PAGES = [
    (0, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/ü x%20", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://d.example/\r\nWARC-Type: revisit",
        "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\x00日本語",
    ),
    (5, "http://e.example/", "long " * 600_000),
    (-6, "http://f.example/", "twice"),
    (-6, "http://f.example/", "twice"),
]
REVISITS = {0: 7, None: 7, 2: 3}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "crawl (1)"
    return archive_dir, warc.write_archive(
        documents(spark, PAGES, PAGE_SCHEMA),
        str(archive_dir),
        CAPTURE_TIMESTAMP,
        file_bytes=700,
    )


def test_records_round_trip(archive):
    archive_dir, index_df = archive
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if page_id in REVISITS else ("response", payload)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                REVISITS.get(page_id),
                len(payload),
                digest,
                stored_payload,
            )
        )
    assert_rows_equal(warc.read_records(index_df, str(archive_dir)), expected)


def test_read_pages_resolves_revisit_to_response_payload(archive):
    archive_dir, index_df = archive
    assert_rows_equal(
        warc.read_pages(index_df.filter("page_id IN (0, 4)"), str(archive_dir)),
        [PAGES[0], PAGES[5]],
    )


def test_warc_files_are_readable_without_index(archive):
    headers = []
    for path in (archive[0] / "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    referenced_ids = [
        fields["WARC-Refers-To"]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    ]
    assert (len(headers), len(referenced_ids)) == (len(PAGES), len(REVISITS)) and set(
        referenced_ids
    ) <= response_ids


def test_read_records_raises_on_digest_mismatch(archive):
    archive_dir, index_df = archive
    with pytest.raises(PythonException, match="another payload"):
        warc.read_records(
            index_df.withColumn("payload_digest", lit("WRONG")), str(archive_dir)
        ).collect()


def test_deduplicates_payloads_unless_below_size_threshold(
    spark, as_if_large, tmp_path
):
    pages = [
        (page_id, None, "tiny" if page_id < 3 else "the same page")
        for page_id in range(200)
    ]
    index_df = warc.write_archive(
        documents(spark, pages, PAGE_SCHEMA),
        str(tmp_path),
        CAPTURE_TIMESTAMP,
        revisit_from_bytes=5,
    )
    expected = [
        (page_id, "response" if page_id in (0, 1, 2, 199) else "revisit")
        for page_id in range(200)
    ]
    assert_rows_equal(index_df.select("page_id", "record_type"), expected)


def test_empty_input_round_trips(spark, tmp_path):
    index_df = warc.write_archive(
        documents(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURE_TIMESTAMP
    )
    assert warc.read_records(index_df, str(tmp_path)).collect() == []


def test_coalesce_ranges_merges_only_within_max_gap():
    entries = [{"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 41)]
    offset_groups = [
        [entry["offset"] for entry in group]
        for group in warc.coalesce_ranges(entries, max_gap=5)
    ]
    assert offset_groups == [[0, 10, 25], [41, 41]]
