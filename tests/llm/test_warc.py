"""All archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import io
import re
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from lotlens.llm.arc import ArcRecord, CorruptSegment, read_records
from lotlens.llm.warc import convert_arc_files, read_warc_files, resolve_revisits
from tests.llm.support import with_conflicting_columns
from tests.support import values

DATE = "19970102030405"


def record(version, url, content, date=DATE, content_type="text/html"):
    v2_fields = " 200 abcdef - 77 some.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode(
            "latin-1"
        )
        + content
        + b"\n"
    )


def opening(version):
    return record(
        version,
        "filedesc://some.arc",
        b"%d 0 Made up\nfield names\n" % version,
        content_type="text/plain",
    )


def response(capture_id, payload):
    return b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n" % capture_id + payload


def convert(spark, tmp_path, files, **options):
    (tmp_path / "old files").mkdir(exist_ok=True)
    for name, content in files.items():
        (tmp_path / "old files" / name).write_bytes(content)
    return convert_arc_files(
        spark, f"{tmp_path}/old files", f"{tmp_path}/new", **options
    )


def test_parses_headers_by_arc_version_and_uses_declared_length():
    embedded_record = record(1, "http://inner.example/", b"x")
    archive = opening(2) + record(
        2, "http://a.example/é b", embedded_record, "19990203", "text/html; charset=x"
    )
    archive += opening(1) + record(1, "dns:a.example", b"", content_type="text/dns")
    _, first, _, second = read_records(io.BytesIO(archive))
    assert first == ArcRecord(
        "http://a.example/%E9%20b",
        "192.0.2.1",
        "1999-02-03T00:00:00Z",
        "text/html; charset=x",
        embedded_record,
    )
    assert second == ArcRecord(
        "dns:a.example", "192.0.2.1", "1997-01-02T03:04:05Z", "text/dns", b""
    )


def test_reader_recovers_after_corrupt_segment():
    valid_record = record(1, "http://a.example/", b"fine")
    invalid_date_record = record(1, "http://b.example/", b"x\ny", "19971399000000")
    records = read_records(
        io.BytesIO(
            valid_record
            + invalid_date_record
            + valid_record
            + valid_record.replace(b" 4\n", b" 99999999999\n")
        )
    )
    actual = [
        entry.reason if isinstance(entry, CorruptSegment) else entry.content
        for entry in records
    ]
    assert actual == [b"fine", "unreadable header line", b"fine", "cut off"]


def test_converted_record_matches_expected_warc_bytes(spark, tmp_path):
    content = response(1, b"hello")
    convert(spark, tmp_path, {"a.arc": record(1, "http://a.example/", content)})
    warc_bytes = gzip.decompress((tmp_path / "new" / "a.arc.warc.gz").read_bytes())
    assert re.sub(rb"[0-9a-f-]{36}", b"ID", warc_bytes).split(b"\r\n") == [
        b"WARC/1.1",
        b"WARC-Record-ID: <urn:uuid:ID>",
        b"WARC-Date: 1997-01-02T03:04:05Z",
        b"WARC-Type: response",
        b"WARC-Target-URI: http://a.example/",
        b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        b"WARC-IP-Address: 192.0.2.1",
        b"Content-Type: application/http; msgtype=response",
        b"WARC-Block-Digest: sha1:" + b32encode(sha1(content).digest()),
        b"Content-Length: %d" % len(content),
        *(b"\r\n" + content + b"\r\n\r\n").split(b"\r\n"),
    ]


def test_duplicate_payloads_become_revisits_of_earliest_capture_across_files(
    spark, tmp_path
):
    large_payload = b"WARC/1.1\r\n\r\n\0\xff" * 400_000
    v1_records = [
        opening(1),
        record(1, "http://a/", response(5, b"same")),
        record(1, "ftp://a/", b"same", content_type="-"),
    ]
    v1_records += [
        record(1, "http://b/", response(6, b"")),
        record(1, "http://c/", response(1, b"old"), "20050101000000"),
    ]
    v2_records = [
        opening(2),
        *[record(2, "http://d/", response(4, b"same"))] * 2,
        record(2, "http://e/", response(7, b"")),
    ]
    v2_records += [
        record(2, "http://f/", response(8, b"old")),
        record(2, "http://g/", response(9, large_payload)),
        b"junk\n",
    ]
    files = {
        "a 1.arc": b"".join(v1_records),
        "b.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    for _ in range(2):
        summary_df = convert(spark, tmp_path, files, order_header="X-Id")
        counts = values(summary_df, "source", "records", "revisits", "damaged")
        assert counts == [("a 1.arc", 5, 2, 0), ("b.arc.gz", 6, 2, 1)]
    records_df = read_warc_files(spark, f"{tmp_path}/new")
    assert len(set(values(records_df, "record_id"))) == 11
    stored_payloads = values(
        records_df.where("record_type IN ('resource', 'response')"),
        "record_type",
        "payload",
    )
    assert stored_payloads == [
        ("resource", b"same"),
        *(("response", payload) for payload in (b"", large_payload, b"old", b"same")),
    ]
    resolved_df = resolve_revisits(with_conflicting_columns(records_df), "X-Id")
    assert values(
        resolved_df, "capture_id", "record_type", "payload_bytes", "original_id"
    ) == [
        (1, "revisit", 3, 8),
        (4, "response", 4, None),
        (4, "revisit", 4, 4),
        (5, "revisit", 4, 4),
        (6, "response", 0, None),
        (7, "revisit", 0, 6),
        (8, "response", 3, None),
        (9, "response", len(large_payload), None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    content = b"".join(
        record(1, "http://a/", response(1, payload))
        for payload in (b"abc", b"abc", b"abcd", b"abcd")
    )
    assert values(
        convert(spark, tmp_path, {"a.arc": content}, min_revisit_bytes=4),
        "records",
        "revisits",
    ) == [(4, 1)]


def test_converts_empty_directory_and_rejects_corrupt_warc_record(spark, tmp_path):
    assert convert(spark, tmp_path, {}).isEmpty()
    assert resolve_revisits(read_warc_files(spark, f"{tmp_path}/new"), "X-Id").isEmpty()
    convert(spark, tmp_path, {"a.arc": record(1, "http://a/", response(1, b"hello"))})
    warc_bytes = gzip.decompress((tmp_path / "new" / "a.arc.warc.gz").read_bytes())
    (tmp_path / "new" / "b.warc").write_bytes(warc_bytes.replace(b"hello", b"jello"))
    with pytest.raises(PythonException, match="b.warc is damaged"):
        read_warc_files(spark, f"{tmp_path}/new").collect()
