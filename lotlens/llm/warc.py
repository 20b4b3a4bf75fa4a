"""Convert legacy ARC files to WARC 1.1 with payload deduplication, and read WARC files.

The first pass computes every response's payload digest. Spark groups by digest to find the original capture of each
payload and its duplicates (revisits). The second pass streams each ARC file into a WARC file, applying that file's
revisits. Payloads are never shuffled, and a task holds one record at a time. Neither format is splittable without an
index, so the unit of work is a file, which crawlers roll over at 100 MB to 1 GB.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import sha1, sha256
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, regexp_extract, struct

from lotlens.llm import arc
from lotlens.llm.joins import salted_join
from lotlens.llm.tasks import map_rows
from lotlens.session import materialize
from lotlens.sources import filesystem
from lotlens.sources.files import estimate_num_tasks, write_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CONVERSION_STATS_SCHEMA = "source string, file_name string, bytes bigint, records bigint, revisits bigint, damaged bigint"
RECORDS_SCHEMA = (
    "file_name string, record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, http_headers string, payload_bytes bigint, payload binary"
)

_RESPONSES_SCHEMA = "digest binary, date string, name string, number bigint, url string, http_headers string"
_RECORD_FIELDS = (
    "record-id",
    "type",
    "target-uri",
    "date",
    "payload-digest",
    "refers-to",
)
_COMPRESSION_LEVEL = 4


def convert_arc_files(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    order_header: str | None = None,
) -> DataFrame:
    """Write `<name>.warc.gz` under `target` for each ARC file under `source`, and return one row of stats per file.

    The file description record becomes `warcinfo`, an HTTP response `response` and anything else `resource`. Responses
    with identical payloads of at least `min_revisit_bytes`, including empty ones, are deduplicated: the earliest is
    kept and the others become `revisit` records with only their HTTP headers. Ties are broken by the smallest integer
    in the HTTP header `order_header`, if present, and then by file name and position, so a duplicate record refers to
    its first occurrence.

    Corrupt segments are skipped and counted as `damaged`. Record IDs are deterministic, so a rerun writes identical
    bytes and completes an interrupted run. An empty source folder produces an empty target folder.
    """
    source, target = (
        filesystem.qualify_path(spark, folder) for folder in (source, target)
    )
    filesystem.make_folder(spark, target)
    files = _list_files(spark, source)
    revisits = _find_revisits(
        _read_response_digests(files, source, min_revisit_bytes, order_header)
    )
    files_and_revisits = files.unionByName(revisits, allowMissingColumns=True)

    def convert_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, file_rows in groupby(rows, itemgetter(0)):
            counts = Counter()
            file_revisits = (
                (number, original) for _, number, original in file_rows if original
            )
            with arc.open_archive(f"{source}/{name}") as stream:
                size, _ = write_file(
                    f"{target}/{name}.warc.gz",
                    _convert_records(name, stream, file_revisits, counts),
                )
            yield name, f"{name}.warc.gz", size, counts["records"], counts[
                "revisits"
            ], counts["damaged"]

    # A single row represents a whole file to convert, so Spark must not coalesce these small partitions.
    n_partitions = 1 + 2 * files.rdd.getNumPartitions()
    by_file = files_and_revisits.repartition(n_partitions, "name").sortWithinPartitions(
        "name", "number"
    )
    return materialize(map_rows(by_file, convert_partition, CONVERSION_STATS_SCHEMA))


def read_warc_files(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped WARC files under `folder` into one row per record; missing fields are null.

    A revisit has its original's `payload_digest` and no payload of its own. A truncated file or a SHA-1 block digest
    mismatch fails the job with an error that names the file.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (name,) in rows:
            with arc.open_archive(f"{folder}/{name}") as stream:
                for fields, block in _read_warc_records(name, stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    headers, payload = (
                        arc.split_http(block) if is_http else (b"", block)
                    )
                    metadata = (fields.get(f"warc-{field}") for field in _RECORD_FIELDS)
                    yield name, *metadata, headers.decode("latin-1"), len(payload), (
                        payload if with_payloads else None
                    )

    return map_rows(
        _list_files(spark, folder),
        read_partition,
        RECORDS_SCHEMA,
        batch_rows=64 if with_payloads else 1024,
    )


def resolve_revisits(records: DataFrame, id_header: str) -> DataFrame:
    """Return `capture_id`, `payload_bytes`, `payload_digest`, `record_type` and `original_id` per response or revisit.

    The capture ID is the integer in the HTTP header `id_header`. A revisit gets the payload size and capture ID of the
    response it refers to, or nulls if that response is not in `records`. The digest's algorithm prefix is stripped.
    """
    with_ids = records.where("record_type IN ('response', 'revisit')").withColumn(
        "capture_id", _integer_header(id_header)
    )
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    columns = (
        "capture_id",
        "payload_bytes",
        digest_expr,
        "record_type",
        "record_id",
        "refers_to",
    )
    captures = materialize(with_ids.selectExpr(*columns))
    responses = captures.where("record_type = 'response'")
    revisits = (
        captures.where("record_type = 'revisit'")
        .drop("payload_bytes")
        .fillna({"refers_to": ""})
    )
    originals = responses.selectExpr(
        "record_id AS refers_to", "capture_id AS original_id", "payload_bytes"
    )
    referenced = materialize(
        revisits.groupBy("refers_to").count().join(originals, "refers_to", "left")
    )
    resolved = responses.unionByName(
        salted_join(revisits, referenced, "refers_to", "count"),
        allowMissingColumns=True,
    )
    return resolved.select(
        "capture_id", "payload_bytes", "payload_digest", "record_type", "original_id"
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's `name` relative to `folder`, distributed across partitions by size, without reading content."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    n_partitions = estimate_num_tasks(spark, *filesystem.get_folder_size(spark, folder))
    return listing.selectExpr(f"substring(path, {len(folder) + 2}) AS name").coalesce(
        n_partitions
    )


def _integer_header(name: str) -> Column:
    return regexp_extract(
        "http_headers", rf"(?im)^{re.escape(name)}:\s*(-?\d+)", 1
    ).try_cast("bigint")


def _read_response_digests(
    files: DataFrame, source: str, min_bytes: int, order_header: str | None
) -> DataFrame:
    """Return the `digest` of each payload of at least `min_bytes`, with a `capture` struct that sorts originals first."""

    def hash_payloads(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (name,) in rows:
            with arc.open_archive(f"{source}/{name}") as stream:
                for number, record in enumerate(arc.read_records(stream)):
                    headers, payload = arc.split_http(
                        b""
                        if isinstance(record, arc.CorruptSegment)
                        else record.content
                    )
                    if headers and len(payload) >= min_bytes:
                        yield sha256(
                            payload
                        ).digest(), record.date, name, number, record.url, headers.decode(
                            "latin-1"
                        )

    responses = map_rows(files, hash_payloads, _RESPONSES_SCHEMA)
    tiebreaker = (
        coalesce(_integer_header(order_header), lit(2**63 - 1))
        if order_header
        else lit(0)
    )
    capture = struct("date", tiebreaker.alias("order"), "name", "number", "url")
    return materialize(responses.select("digest", capture.alias("capture")))


def _find_revisits(responses: DataFrame) -> DataFrame:
    groups = responses.groupBy("digest").agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    )
    duplicates = salted_join(
        responses, materialize(groups.where("copies > 1")), "digest", "copies"
    )
    return duplicates.where("capture != original").select(
        "capture.name", "capture.number", "original"
    )


def _convert_records(
    name: str, stream: BinaryIO, revisits: Iterator[tuple[int, dict]], counts: Counter
) -> Iterator[bytes]:
    """Yield one gzip member per record. `revisits` must yield (record number, original) pairs in ascending order."""
    revisit_number, original = next(revisits, (None, None))
    for number, record in enumerate(arc.read_records(stream)):
        if isinstance(record, arc.CorruptSegment):
            counts["damaged"] += 1
            continue
        is_revisit = number == revisit_number
        fields, block = _build_fields_and_block(
            record, original if is_revisit else None
        )
        id_fields = {
            "WARC-Record-ID": _record_id(name, number, record.url, record.date),
            "WARC-Date": record.date,
        }
        fields = (
            id_fields
            | fields
            | {"WARC-Block-Digest": _sha1(block), "Content-Length": len(block)}
        )
        header = (
            "WARC/1.1\r\n"
            + "".join(f"{field}: {value}\r\n" for field, value in fields.items())
            + "\r\n"
        )
        yield gzip.compress(
            header.encode() + block + b"\r\n\r\n", _COMPRESSION_LEVEL, mtime=0
        )
        counts["records"] += 1
        if is_revisit:
            counts["revisits"] += 1
            revisit_number, original = next(revisits, (None, None))


def _build_fields_and_block(
    record: arc.ArcRecord, original: Mapping | None
) -> tuple[dict[str, str], bytes]:
    """Build a record's type-specific WARC header fields and its content block."""
    if record.url.startswith(arc.FILE_DESCRIPTION.decode()):
        return {"WARC-Type": "warcinfo", "Content-Type": "text/plain"}, record.content
    headers, payload = arc.split_http(record.content)
    fields = {
        "WARC-Type": "response",
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": _sha1(payload),
    }
    if record.address not in ("-", "0", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.address
    if not headers:
        content_type = (
            record.content_type
            if "/" in record.content_type
            else "application/octet-stream"
        )
        return fields | {"WARC-Type": "resource", "Content-Type": content_type}, payload
    fields["Content-Type"] = "application/http; msgtype=response"
    if not original:
        return fields, record.content
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            *itemgetter("name", "number", "url", "date")(original)
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, headers


def _record_id(name: str, number: int, url: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {name} {number}').urn}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data, usedforsecurity=False).digest()).decode()


def _read_warc_records(
    name: str, stream: BinaryIO
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    try:
        while line := stream.readline(arc.MAX_LINE_BYTES):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = _read_warc_fields(stream)
            block = arc.read_in_chunks(stream, int(fields["content-length"]))
            expected, actual = fields.get("warc-block-digest", ""), _sha1(block)
            if (
                expected.startswith("sha1:")
                and len(expected) == len(actual)
                and expected.upper() != actual.upper()
            ):
                raise ValueError("a block does not match its digest")
            yield fields, block
    except (*arc.STREAM_ERRORS, KeyError, ValueError) as error:
        raise ValueError(f"{name} is damaged: {error!r}") from error


def _read_warc_fields(stream: BinaryIO) -> dict[str, str]:
    fields, field = {}, ""
    while (
        line := stream.readline(arc.MAX_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t":
            fields[field] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[field := name.lower()] = value.strip()
    return fields
