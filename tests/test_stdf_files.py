"""Test reading and writing STDF. All logs are synthetic, including the corrupted ones."""

import struct

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lotlens.session import create_local_dataframe
from lotlens.sources.files import read_files, as_whole_files
from lotlens.stdf import audit, records, results
from lotlens.stdf.encoding import encode_records
from lotlens.stdf.export import export_dies
from lotlens.stdf.layouts import load_layouts, parse_layouts, standard_layouts
from lotlens.stdf.tables import write_record_tables
from lotlens.stdf.writing import rewrite_little_endian, write_typed_logs
from tests.stdf_by_hand import pack_record, pack_text
from tests.support import as_dicts, make_dies, values

FAR = {"<": bytes.fromhex("0200000A0204"), ">": bytes.fromhex("0002000A0104")}
MRR = pack_record(1, 20, bytes(4))


def make_files_df(spark, *contents):
    return as_whole_files(
        create_local_dataframe(
            spark, enumerate(contents), "file_id bigint, content binary"
        )
    )


def make_log_with_rare_types(byte_order):
    """Build a log with generic data (padding, text, bit field), a uint64 above the int64 range and a long string."""
    generic_data = (
        struct.pack(f"{byte_order}HBBh", 4, 0, 5, -2) + b"\x0a" + pack_text("µA")
    )
    generic_data += struct.pack(f"{byte_order}BH", 12, 9) + b"\xff\x01"
    pattern_sequence = struct.pack(f"{byte_order}BHBBHHQ", 0, 1, 0, 0, 1, 1, 2**64 - 1)
    scan_cell = struct.pack(f"{byte_order}HIH", 1, 2, 300) + b"c" * 300
    record_specs = [
        (50, 10, generic_data),
        (1, 90, pattern_sequence),
        (1, 92, scan_cell),
        (20, 20, b""),
    ]
    return FAR[byte_order] + b"".join(
        pack_record(*spec, byte_order) for spec in record_specs
    )


def test_audit_classifies_each_corruption_type(spark):
    logs = [
        FAR["<"] + MRR,
        FAR[">"],
        FAR["<"] + MRR[:-1],
        b"",
        bytes.fromhex("0200000A0304"),
    ]
    assert values(
        audit.audit_logs(make_files_df(spark, *logs)),
        "file_id",
        "status",
        "big_endian",
        "unread_bytes",
    ) == [
        (0, "ok", False, 0),
        (1, "unfinished", True, 0),
        (2, "truncated", False, 7),
        (3, "unreadable", None, 0),
        (4, "unreadable", None, 6),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [(b"not a log", "unreadable"), (FAR["<"] + b"\x09", "truncated")],
)
def test_strict_scan_raises_on_corrupt_log(spark, content, problem):
    with pytest.raises(PythonException, match=f"is {problem}"):
        records.scan_records(make_files_df(spark, content), strict=True).collect()


def test_both_byte_orders_decode_to_same_values(spark):
    files_df = make_files_df(
        spark, make_log_with_rare_types("<"), make_log_with_rare_types(">")
    )
    rows = as_dicts(
        records.read_typed(
            files_df, {"GDR": None, "PSR": ["PSR_NAM", "PAT_BGN", "PAT_END"]}
        )
    )
    assert [row["PSR"] for row in rows if row["PSR"]] == [
        {"PSR_NAM": "", "PAT_BGN": [2**64 - 1], "PAT_END": None}
    ] * 2
    little_endian, big_endian = (row["GDR"]["GEN_DATA"] for row in rows if row["GDR"])
    assert little_endian == big_endian
    assert (
        little_endian[0]["code"],
        little_endian[1]["number"],
        little_endian[2]["text"],
        little_endian[3]["bits"],
    ) == (0, -2, "µA", 9)


def test_rewrite_converts_to_little_endian_and_drops_unknown_records(spark, tmp_path):
    files_df = make_files_df(
        spark,
        make_log_with_rare_types("<"),
        make_log_with_rare_types(">") + pack_record(201, 7, b"own", ">"),
    )
    assert values(
        rewrite_little_endian(files_df, str(tmp_path)), "file_id", "dropped"
    ) == [(0, 0), (1, 1)]
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [
        make_log_with_rare_types("<")
    ] * 2


def test_rewrite_preserves_padding_nibbles_and_trailing_bytes(spark, tmp_path):
    def make_log(byte_order):
        odd_states = (
            struct.pack(f"{byte_order}IBBBBHH", 9, 1, 1, 0, 0, 3, 1)
            + b"\x21\xf3"
            + struct.pack(f"{byte_order}f", 0.5)
        )
        generic_nibble = struct.pack(f"{byte_order}HBB", 1, 13, 0xA5)
        oversized_body = b"\x01\x02\xaa\xbb"
        truncated_body = b"\x01\xff\x07\x08"
        record_specs = [
            (15, 15, odd_states),
            (50, 10, generic_nibble),
            (5, 10, oversized_body),
            (2, 10, truncated_body),
        ]
        return FAR[byte_order] + b"".join(
            pack_record(*spec, byte_order) for spec in record_specs
        )

    rewrite_little_endian(
        make_files_df(spark, make_log("<"), make_log(">")), str(tmp_path)
    )
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [make_log("<")] * 2


def test_results_are_matched_to_dies_across_batch_boundaries(spark):
    def make_log(num_tests):
        filler = pack_record(201, 7, bytes(60_000))
        measurements = b"".join(
            pack_record(15, 10, struct.pack("<IBB", test_num, 1, 1)) + filler
            for test_num in range(num_tests)
        )
        return (
            FAR["<"]
            + measurements
            + pack_record(5, 20, struct.pack("<BBBHHH", 1, 1, 0, 0, 1, num_tests))
        )

    result_df = results.parametric_results(
        make_files_df(spark, make_log(3), make_log(90), make_log(2)).coalesce(1)
    )
    assert (
        values(result_df, "file_id", "sbin")
        == [(0, 3)] * 3 + [(1, 90)] * 90 + [(2, 2)] * 2
    )


def test_log_round_trips_through_record_tables(spark, tmp_path):
    tables = write_record_tables(
        make_files_df(spark, make_log_with_rare_types(">")), f"{tmp_path}/tables"
    )
    write_typed_logs(tables, f"{tmp_path}/logs")
    assert [path.read_bytes() for path in (tmp_path / "logs").iterdir()] == [
        make_log_with_rare_types("<")
    ]


def test_dies_round_trip_through_exported_logs(spark, tmp_path):
    valid_dies = [
        {"lot": lot, "sbin": 7, "x": -4} for lot in ("L1", "l1", "L1 ", "../µ")
    ]
    dies_df = make_dies(
        spark, *valid_dies, {"site_no": 256}, {"lot": "日本"}, {"y": None}
    )
    assert (
        export_dies(dies_df, str(tmp_path)).count()
        == len(list(tmp_path.iterdir()))
        == 4
    )
    actual = values(
        results.die_table(read_files(spark, str(tmp_path))),
        "lot",
        "insertion",
        "wafer_id",
        "x",
        "sbin",
    )
    assert actual == sorted((die["lot"], "S1", "1", -4, 7) for die in valid_dies)


def test_custom_layout_decodes_vendor_records(spark, tmp_path):
    path = tmp_path / "vendor.toml"
    path.write_text('[OWN]\ncode = [201, 7]\nfields = "n:U1 states:N1[n] note:Cn"')
    files_df = make_files_df(spark, FAR["<"] + pack_record(201, 7, b"\x03\x21\x03"))
    decoded_df = records.read_typed(
        files_df, {"OWN": None}, load_layouts(spark, str(path))
    )
    assert values(decoded_df.select("OWN.*"), "n", "states", "note") == [
        (3, [1, 2, 3], None)
    ]


@pytest.mark.parametrize(
    "fields", ["a:U3", "a:U1 a:U1", "a:U1[b] b:U1", "a:Cn b:U1[a]"]
)
def test_invalid_layouts_are_rejected(fields):
    with pytest.raises(ValueError, match="OWN"):
        parse_layouts(f'[OWN]\ncode = [201, 7]\nfields = "{fields}"')


@pytest.mark.parametrize(
    "record", [{"HEAD_NUM": 256, "SITE_NUM": 1}, {"HEAD_NUM": None, "SITE_NUM": 1}]
)
def test_unencodable_values_raise_instead_of_truncating(record):
    with pytest.raises(ValueError):
        encode_records(standard_layouts()["PIR"], pa.array([record]))


def test_rewrite_limits_arrow_batch_size(spark, tmp_path):
    large_batch_count = spark.sparkContext.accumulator(0)

    def count_large_batches(batches):
        for batch in batches:
            large_batch_count.add(batch.nbytes > 2_000_000)
            yield batch

    files_df = make_files_df(
        spark, *[FAR["<"] + pack_record(200, 1, bytes(60_000)) + MRR] * 80
    ).coalesce(1)
    summary_df = rewrite_little_endian(
        files_df.mapInArrow(count_large_batches, files_df.schema), str(tmp_path)
    )
    assert (
        values(summary_df, "records", "dropped", "bytes")
        == [(2, 1, len(FAR["<"] + MRR))] * 80
    )
    assert large_batch_count.value == 0
