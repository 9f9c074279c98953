"""Indexed WARC archives that support reading selected records without a full scan.

An archive folder contains ``records/*.warc.gz``, with one gzip member per record, and the Parquet table ``index``.
Tasks open the files through ``pyarrow.fs``, so the folder must be on a shared file system that PyArrow supports.
Spark commits the index, so it only references files written by successful tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.tables import stored
from riskloom.llm.text import iter_chunks
from riskloom.operators.joins import lookup
from riskloom.operators.sizing import get_shuffle_partitions
from riskloom.sources.files import escape_glob, qualify_path

INDEX_SCHEMA = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_MEGABYTE = 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when a record does not match its index entry or its own digest."""


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    revisit_from_bytes: int = 0,
    file_bytes: int = 1024 * _MEGABYTE,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return its index.

    The payload is the full ``html`` in UTF-8, with null treated as empty. Payloads of at least ``revisit_from_bytes``
    are deduplicated: the page with the largest id is written as a response record, and the others as revisit records
    that refer to it and store no payload. Null ids sort lowest. Duplicate rows each produce a record of the same type.
    Every ``url``, including null, round-trips unchanged. Other columns are ignored. ``captured_at`` is a UTC timestamp
    such as ``2025-01-31T12:00:00Z``.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    page_digests = stored(
        payloads.select("content", "page_id", "url", length("payload").alias("size"))
    )
    originals = stored(
        page_digests.where(col("size") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where("pages > 1")
        .drop("pages")
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    pages_to_write = lookup(
        payloads, originals, ["content"], like=page_digests
    ).withColumn("original", revisit_target)
    archive_uri = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_record(page, captured_at)
            for chunk in iter_chunks(batches, "payload")
            for page in chunk.to_pylist()
        )
        for first in records:
            yield pa.RecordBatch.from_pylist(
                _write_file(archive_uri, itertools.chain([first], records), file_bytes),
                schema,
            )

    pages_to_write.mapInArrow(write_files, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its page id, URL, type, payload digest, file, offset and length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(escape_glob(f"{folder}/index"))


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = 64 * 1024,
    range_bytes: int = 2 * _MEGABYTE,
) -> DataFrame:
    """Read the records referenced by ``index_rows``, any subset of the index. Revisits have a null ``payload``.

    Each file is split into byte ranges of ``range_bytes``, which Spark distributes across partitions and sorts. Within
    a range, records at most ``max_gap`` bytes apart are coalesced into a single read. A digest mismatch fails the job.
    """
    archive_uri = qualify_path(index_rows.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, records_dir = _resolve_records_folder(archive_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (file_name, _), range_entries in itertools.groupby(
            entries, lambda entry: (entry["file"], entry["stretch"])
        ):
            with fs.open_input_file(f"{records_dir}/{file_name}") as file:
                records = [
                    record
                    for group in coalesce_ranges(range_entries, max_gap)
                    for record in _read_coalesced_range(file, group)
                ]
            yield pa.RecordBatch.from_pylist(records, schema)

    return (
        index_rows.select("file", "offset", "length", "payload_digest")
        .withColumn("stretch", floor(col("offset") / range_bytes))
        # Index rows are far smaller than their records, so AQE must not coalesce partitions by size.
        .repartition(get_shuffle_partitions(index_rows), "file", "stretch")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_ranges, RECORDS_SCHEMA)
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for ``index_rows``, reading each distinct payload only once."""
    requested_pages = index_rows.select("page_id", "url", "payload_digest")
    responses = read_index(index_rows.sparkSession, folder).where(
        "record_type = 'response'"
    )
    digests = requested_pages.select("payload_digest").distinct()
    matched_responses = responses.dropDuplicates(["payload_digest"]).join(
        digests, "payload_digest"
    )
    payloads = stored(
        read_records(matched_responses, folder).selectExpr(
            "payload_digest", "string(payload) AS html"
        )
    )
    return lookup(requested_pages, payloads, ["payload_digest"]).select(
        "page_id", "url", "html"
    )


def coalesce_ranges(entries: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that no gap within a group exceeds ``max_gap`` bytes."""
    group: list[dict] = []
    for entry in entries:
        if (
            group
            and entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _resolve_records_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", folder), safe="/:@") + "/records"
    )


def _write_file(
    folder: str, records: Iterator[tuple[dict, bytes]], file_bytes: int
) -> list[dict]:
    """Write records to one file until it reaches ``file_bytes``, and return their index entries.

    The file is written to a temporary path and renamed to its content hash only once it is complete.
    """
    fs, records_dir = _resolve_records_folder(folder)
    fs.create_dir(records_dir)
    temp_path = f"{records_dir}/.{uuid.uuid4().hex}.open"
    hasher = hashlib.sha256()
    entries = []
    offset = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_MEGABYTE
    ) as file:
        for entry, gzip_member in records:
            file.write(gzip_member)
            hasher.update(gzip_member)
            entries.append(entry | {"offset": offset, "length": len(gzip_member)})
            offset += len(gzip_member)
            if offset >= file_bytes:
                break
    file_name = f"{hasher.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{records_dir}/{file_name}")
    return [entry | {"file": file_name} for entry in entries]


def _read_coalesced_range(file: pa.NativeFile, entries: list[dict]) -> Iterator[dict]:
    start = entries[0]["offset"]
    data = file.read_at(entries[-1]["offset"] + entries[-1]["length"] - start, start)
    for entry in entries:
        record = _decode_record(
            gzip.decompress(
                data[
                    entry["offset"] - start : entry["offset"] - start + entry["length"]
                ]
            )
        )
        if record["payload_digest"] != entry["payload_digest"]:
            raise CorruptArchiveError(
                f"{entry['file']} holds another payload at {entry['offset']} than its index says"
            )
        yield record


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _target(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else _PLACEHOLDER_URL


def _encode_record(page: dict, captured_at: str) -> tuple[dict, bytes]:
    """Return a page's index entry, without file, offset or length, and its WARC record as a gzip member."""
    payload = page["payload"]
    original = page["original"]
    url = page["url"]
    digest = _sha1_base32(payload)
    record_type = "revisit" if original else "response"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if original else payload
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
        "Page-URL": url and quote(url, safe="/:?#&="),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    gzip_member = gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        compresslevel=4,
        mtime=0,
    )
    return {
        "page_id": page["page_id"],
        "url": url,
        "record_type": record_type,
        "payload_digest": digest,
    }, gzip_member


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into its header fields and body, skipping the version or status line."""
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _decode_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    block = body[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{_sha1_base32(block)}":
        raise CorruptArchiveError(
            f"record {fields['WARC-Record-ID']} does not match its digest"
        )
    http_fields, payload = _split_header(block)
    is_response = fields["WARC-Type"] == "response"
    page_id, url, refers_to = map(
        fields.get, ("Page-ID", "Page-URL", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": url and unquote(url),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": (
            _sha1_base32(payload)
            if is_response
            else fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ),
        "payload": payload if is_response else None,
    }
