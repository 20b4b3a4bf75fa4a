"""Test each STDF query against a pure-Python reference implementation on the sample logs."""

import hashlib
import math
import struct
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import zip_longest

import pytest

from lotlens.plans.stages import YieldStore, load_export_folder
from lotlens.queries import stdf as queries
from lotlens.queries.streams import stream_stdf_ingest
from lotlens.sources.archive import (
    read_archived_files,
    restore_deliveries,
    with_archive_ids,
)
from lotlens.sources.files import read_files
from lotlens.sources.store import StoredTable
from lotlens.sources.tables import read_table
from lotlens.stdf import audit, results
from lotlens.stdf.framing import split_logs_into_chunks
from lotlens.stdf.layouts import load_packaged_layouts, standard_layouts
from tests.stdf_by_hand import pack_record, pack_text, read_log
from tests.support import assert_same_rows, read_table_rows, values

EPOCH = datetime(1970, 1, 1)
NULL_RECORD = defaultdict(lambda: None)


@pytest.fixture(scope="module")
def contents(medium_dir):
    return {
        row["file_id"]: row["content"]
        for row in read_table_rows(medium_dir, "stdf_files")
    }


@pytest.fixture(scope="module")
def logs(contents):
    return {file_id: read_log(content) for file_id, content in contents.items()}


@pytest.fixture(scope="module")
def distinct_logs(contents, logs):
    return {
        file_id: logs[file_id]
        for file_id in {
            content: file_id for file_id, content in contents.items()
        }.values()
    }


def assert_rows(actual_df, expected):
    """Assert that `actual_df` matches `expected`, a non-empty iterable of tuples in column order."""
    expected = [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    assert expected
    assert_same_rows(actual_df, expected)


def epoch_to_datetime(seconds):
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def filter_records_by_name(logs, *names):
    return [
        (file_id, record)
        for file_id, log in logs.items()
        for record in log
        if record.name in names
    ]


def extract_expected_dies(logs):
    for file_id, log in logs.items():
        mir, wir_by_head = NULL_RECORD, {}
        for record in log:
            if record.name == "MIR":
                mir = record
            elif record.name == "WIR" and record["HEAD_NUM"] is not None:
                wir_by_head[record["HEAD_NUM"]] = record
            elif record.name == "PRR":
                wir = wir_by_head.get(record["HEAD_NUM"], NULL_RECORD)
                lot_fields = (
                    mir["LOT_ID"],
                    mir["PART_TYP"] and mir["PART_TYP"][:11],
                    mir["JOB_NAM"],
                    mir["TEST_COD"],
                )
                die_fields = (
                    record[name]
                    for name in "HEAD_NUM SITE_NUM X_COORD Y_COORD HARD_BIN SOFT_BIN PART_ID".split()
                )
                yield (
                    file_id,
                    record.index,
                    *lot_fields,
                    wir["WAFER_ID"],
                    epoch_to_datetime(wir["START_T"]),
                    *die_fields,
                )


def extract_expected_results(logs):
    first_ptr_by_test = {}
    for file_id, ptr in filter_records_by_name(logs, "PTR"):
        site_key, log = (ptr["HEAD_NUM"], ptr["SITE_NUM"]), logs[file_id]
        following_prrs = (
            log[i]
            for i in range(ptr.index, len(log))
            if log[i].name == "PRR" and None not in site_key
        )
        die = next(
            (
                prr
                for prr in following_prrs
                if (prr["HEAD_NUM"], prr["SITE_NUM"]) == site_key
            ),
            None,
        )
        die_fields = (
            (die.index, die["X_COORD"], die["Y_COORD"], die["SOFT_BIN"])
            if die
            else (None,) * 4
        )
        merged_fields = (
            first_ptr_by_test.setdefault((file_id, ptr["TEST_NUM"]), ptr).fields
            | ptr.fields
        )
        name, units, low, high = map(
            merged_fields.get, ("TEST_TXT", "UNITS", "LO_LIMIT", "HI_LIMIT")
        )
        result = None if (ptr["TEST_FLG"] or 0) & 2 else ptr["RESULT"]
        within_limits = None if None in (result, low, high) else low <= result <= high
        yield (
            file_id,
            ptr.index,
            ptr["TEST_NUM"],
            site_key[1],
            *die_fields,
            result,
            name,
            units,
            low,
            high,
            within_limits,
        )


def compute_expected_audits(contents, logs):
    for file_id, log in logs.items():
        record_counts = Counter(record.name for record in log)
        size = len(contents[file_id])
        unread_bytes = size - sum(4 + len(record.body) for record in log)
        status = (
            "truncated"
            if unread_bytes
            else "ok" if log and log[-1].name == "MRR" else "unfinished"
        )
        status_fields = (status, log[0].big_endian) if log else ("unreadable", None)
        yield (
            file_id,
            *status_fields,
            size,
            len(log),
            record_counts["UNK"],
            record_counts["WIR"],
            record_counts["PRR"],
            unread_bytes,
        )


def test_record_scan(spark, medium_dir, contents, logs, tmp_path):
    expected = []
    for file_id, record in filter_records_by_name(logs, "UNK", *standard_layouts()):
        header = (record.name, *record.code, len(record.body), record.big_endian)
        expected.append((file_id, record.index, *header, record.body.hex().upper()))
    assert_rows(
        queries.stdf_record_scan(spark, medium_dir, out=str(tmp_path)), expected
    )
    corrupt_files = [
        (*row[:2], row[-1])
        for row in compute_expected_audits(contents, logs)
        if row[1] in ("unreadable", "truncated")
    ]
    assert_rows(StoredTable(spark, str(tmp_path)).read(), corrupt_files)


def test_file_audit(spark, medium_dir, contents, logs, tmp_path):
    assert_rows(
        queries.stdf_file_audit(spark, medium_dir, str(tmp_path)),
        compute_expected_audits(contents, logs),
    )
    rejected_files = [
        (*row[:2], contents[row[0]])
        for row in compute_expected_audits(contents, logs)
        if row[1] != "ok"
    ]
    assert_rows(StoredTable(spark, str(tmp_path)).read(), rejected_files)


def test_die_table(spark, medium_dir, logs):
    assert_rows(queries.stdf_die_table(spark, medium_dir), extract_expected_dies(logs))


def test_parametric_results(spark, medium_dir, logs):
    assert_rows(
        queries.stdf_parametric_results(spark, medium_dir),
        extract_expected_results(logs),
    )


def test_chunked_reads_return_same_rows(spark, medium_dir, contents, logs, tiny_pieces):
    files_df = read_files(
        spark, restore_deliveries(read_table(spark, medium_dir, "stdf_files"))
    )
    assert files_df.where("is_oversized").count() > 10
    assert_rows(
        with_archive_ids(results.die_table(files_df)), extract_expected_dies(logs)
    )
    assert_rows(
        with_archive_ids(results.parametric_results(files_df)),
        extract_expected_results(logs),
    )
    assert_rows(
        with_archive_ids(audit.audit_logs(files_df)),
        [row for row in compute_expected_audits(contents, logs) if row[3]],
    )


def test_large_archived_logs_are_split_into_chunks(
    spark, medium_dir, logs, tiny_pieces
):
    chunks_df = split_logs_into_chunks(
        read_archived_files(read_table(spark, medium_dir, "stdf_files"))
    )
    assert max(values(chunks_df.selectExpr("length(content) AS size"), "size")) < 4000
    assert_rows(queries.stdf_die_table(spark, medium_dir), extract_expected_dies(logs))


def test_logs_convert_to_exports_loadable_by_stage_one(
    spark, medium_dir, contents, logs, tmp_path
):
    first_id_by_content = {
        content: file_id for file_id, content in sorted(contents.items(), reverse=True)
    }
    deduplicated_logs = {
        file_id: logs[file_id] for file_id in first_id_by_content.values()
    }
    tests_by_file = defaultdict(set)
    readings = {}
    line_counts = Counter()
    expected = []
    for (
        file_id,
        _,
        test_num,
        _,
        die_index,
        _,
        _,
        _,
        result,
        *_,
    ) in extract_expected_results(deduplicated_logs):
        if die_index is not None:
            tests_by_file[file_id].add(test_num)
            readings[file_id, die_index, test_num] = (
                readings.get((file_id, die_index, test_num))
                if result is None
                else result
            )
    for (
        file_id,
        index,
        lot,
        product,
        program,
        step,
        wafer,
        start,
        head,
        site,
        x,
        y,
        hbin,
        sbin,
        _,
    ) in extract_expected_dies(deduplicated_logs):
        log = logs[file_id]
        mir = next(
            (record for record in reversed(log[:index]) if record.name == "MIR"),
            NULL_RECORD,
        )
        following_wrrs = (
            record
            for record in log[index:]
            if record.name == "WRR" and record["HEAD_NUM"] == head is not None
        )
        text_fields = (
            text or None
            for text in (product, step, None, mir["MODE_COD"], program, mir["JOB_REV"])
        )
        die_fields = (
            int(wafer) if wafer and wafer.isdigit() else None,
            site,
            x,
            y,
            sbin,
            hbin,
        )
        line_counts[file_id] += 1
        end = epoch_to_datetime(next(following_wrrs, NULL_RECORD)["FINISH_T"])
        line = (
            file_id,
            line_counts[file_id],
            lot or None,
            *die_fields,
            *text_fields,
            start,
            end,
        )
        for test_num in tests_by_file[file_id] or [None]:
            value = readings.get((file_id, index, test_num))
            expected.append(
                (
                    *line,
                    test_num and f"t{test_num}",
                    value if value is not None and math.isfinite(value) else None,
                )
            )
    assert_rows(
        queries.stdf_to_exports(spark, medium_dir, f"{tmp_path}/exports"), expected
    )

    store = YieldStore(spark, f"{tmp_path}/store")
    load_export_folder(store, f"{tmp_path}/exports")
    assert (
        sum(values(store.ledger(), "new_dies")) == line_counts.total()
        and store.quarantine.read().isEmpty()
    )


def test_typed_tables_cover_every_field_of_all_32_types(spark, medium_dir, logs):
    expected = []
    for name, layout in standard_layouts().items():
        records = [record for _, record in filter_records_by_name(logs, name)]
        assert records
        for field in layout.fields:
            non_null_values = [
                record[field.name]
                for record in records
                if record[field.name] is not None
            ]
            entries = [
                entry
                for value in non_null_values
                for entry in (value if isinstance(value, list) else [value])
            ]
            numeric_values = [
                float(entry)
                for entry in entries
                if isinstance(entry, int | float) and not math.isnan(entry)
            ]
            min_max = (
                min(numeric_values, default=None),
                max(numeric_values, default=None),
            )
            size = sum(
                len(entry) for entry in entries if isinstance(entry, str | bytes)
            )
            expected.append(
                (
                    name,
                    field.name,
                    len(records),
                    len(non_null_values),
                    len(entries),
                    *min_max,
                    size,
                )
            )
    assert len(standard_layouts()) == 32
    assert_rows(queries.stdf_typed_tables(spark, medium_dir), expected)


def test_pin_results(spark, medium_dir, logs):
    expected = []
    for file_id, record in filter_records_by_name(logs, "MPR", "FTR"):
        pins = zip_longest(
            *(record[name] or [] for name in ("RTN_INDX", "RTN_STAT", "RTN_RSLT"))
        )
        test_fields = (record.name, record["TEST_NUM"], record["SITE_NUM"])
        expected += [
            (file_id, record.index, position, *test_fields, *pin)
            for position, pin in enumerate(pins)
        ]
    assert_rows(queries.stdf_pin_results(spark, medium_dir), expected)


def test_bin_reconciliation(spark, medium_dir, logs):
    die_counts = Counter(
        (file_id, record["SOFT_BIN"])
        for file_id, record in filter_records_by_name(logs, "PRR")
    )
    reported_counts = defaultdict(list)
    for file_id, record in filter_records_by_name(logs, "SBR"):
        if record["HEAD_NUM"] == 255:
            reported_counts[file_id, record["SBIN_NUM"]] += (
                [] if record["SBIN_CNT"] is None else [record["SBIN_CNT"]]
            )
    expected = []
    for key in (key for key in {*die_counts, *reported_counts} if key[1] is not None):
        total = sum(reported_counts[key]) if reported_counts[key] else None
        status = (
            "no_summary"
            if total is None
            else "match" if total == die_counts[key] else "mismatch"
        )
        expected.append((*key, die_counts[key], total, status))
    assert_rows(queries.stdf_bin_reconcile(spark, medium_dir), expected)


def test_custom_record(spark, medium_dir, contents):
    logs = {
        file_id: read_log(content, load_packaged_layouts("chuck_log.toml"))
        for file_id, content in contents.items()
    }
    expected = []
    for file_id, record in filter_records_by_name(logs, "CHK"):
        shifts = (
            None if record["shifts"] is None else ",".join(map(str, record["shifts"]))
        )
        chuck_fields = (
            record["head"],
            epoch_to_datetime(record["logged_at"]),
            record["chuck_temp"],
            record["shift_count"],
        )
        expected.append((file_id, record.index, *chuck_fields, shifts, record["note"]))
    assert_rows(queries.stdf_custom_record(spark, medium_dir), expected)


def test_wafer_excursions(spark, medium_dir, distinct_logs):
    upper_bounds = {}
    bin_counts_by_wafer = defaultdict(Counter)
    expected = []
    for limit in sorted(
        read_table_rows(medium_dir, "stored_limits"),
        key=lambda row: row["product_type"],
    ):
        upper_bound = (
            limit["min_ub"] if limit["custom_ub"] is None else limit["custom_ub"]
        )
        upper_bounds.setdefault(
            (limit["scope"], limit["insertion"], limit["sbin"]), upper_bound
        )
    for _, _, lot, _, _, insertion, wafer, *_, sbin, _ in extract_expected_dies(
        distinct_logs
    ):
        bin_counts_by_wafer[lot, wafer, insertion][sbin] += 1
    for key, bin_counts in bin_counts_by_wafer.items():
        for sbin, qty in bin_counts.items():
            share = qty / bin_counts.total()
            offset = (
                round((upper_bounds.get(("wafer", key[2], sbin), 0.01) - share) * 1e5)
                / 1e5
            )
            if None not in (*key, sbin) and (sbin == 0 or offset < 0):
                expected.append(
                    (
                        *key,
                        sbin,
                        qty,
                        round(share * 1e5) / 1e5,
                        offset,
                        "fail" if offset < 0 else "pass",
                    )
                )
    assert_rows(queries.stdf_wafer_excursions(spark, medium_dir), expected)


def test_stream_ingest_deduplicates_files_by_content(spark, medium_dir, distinct_logs):
    dies_by_bin = defaultdict(list)
    for file_id, _, lot, _, _, insertion, wafer, *_, sbin, _ in extract_expected_dies(
        distinct_logs
    ):
        dies_by_bin[lot, insertion, sbin].append((file_id, wafer))
    expected = [
        (
            *key,
            len(dies),
            len({file_id for file_id, _ in dies}),
            len({wafer for _, wafer in dies} - {None}),
        )
        for key, dies in dies_by_bin.items()
    ]
    assert_rows(stream_stdf_ingest(spark, medium_dir), expected)


def test_rewritten_logs_match_expected_bytes(spark, medium_dir, logs):
    expected = []
    for file_id, log in logs.items():
        known_records = [
            record.little_endian_bytes() for record in log if record.name != "UNK"
        ]
        if content := b"".join(known_records):
            sizes = (len(known_records), len(log) - len(known_records), len(content))
            expected.append(
                (file_id, log[0].big_endian, *sizes, hashlib.md5(content).hexdigest())
            )
    assert_rows(queries.stdf_rewrite_little_endian(spark, medium_dir), expected)


def build_expected_log(lot, insertion, dies):
    def aggregate_epoch_seconds(agg_func, rows, column):
        return int(
            (
                agg_func((row[column] for row in rows if row[column]), default=EPOCH)
                - EPOCH
            ).total_seconds()
        )

    mir_body = (
        struct.pack("<IIB3sHc", 0, 0, 1, b"   ", 65535, b" ")
        + pack_text(lot)
        + bytes(9)
        + pack_text(insertion)
    )
    records = [pack_record(0, 10, b"\x02\x04"), pack_record(1, 10, mir_body)]
    for wafer in sorted({die["wafer"] for die in dies}):
        wafer_dies = sorted(
            (die for die in dies if die["wafer"] == wafer),
            key=lambda die: die["record_id"],
        )
        start = aggregate_epoch_seconds(min, wafer_dies, "begintimestamp")
        finish = aggregate_epoch_seconds(max, wafer_dies, "endtimestamp")
        records.append(
            pack_record(
                2, 10, struct.pack("<BBI", 1, 255, start) + pack_text(str(wafer))
            )
        )
        for die in wafer_dies:
            prr_fields = (
                1,
                die["site_no"],
                8 if die["sbin"] else 0,
                0,
                die["hbin"],
                die["sbin"],
                die["x"],
                die["y"],
            )
            records += [
                pack_record(5, 10, bytes(prr_fields[:2])),
                pack_record(5, 20, struct.pack("<BBBHHHhh", *prr_fields)),
            ]
        records.append(
            pack_record(2, 20, struct.pack("<BBII", 1, 255, finish, len(wafer_dies)))
        )
    return [
        *records,
        pack_record(
            1, 20, struct.pack("<I", aggregate_epoch_seconds(max, dies, "endtimestamp"))
        ),
    ]


def test_exported_logs_match_expected_bytes(spark, medium_dir):
    dies_by_lot_step, expected = defaultdict(list), []
    for die in read_table_rows(medium_dir, "die_results"):
        if None not in (
            die[name]
            for name in (
                "lot",
                "measstep",
                "wafer",
                "site_no",
                "hbin",
                "sbin",
                "x",
                "y",
            )
        ):
            dies_by_lot_step[die["lot"], die["measstep"]].append(die)
    for key, dies in dies_by_lot_step.items():
        records = build_expected_log(*key, dies)
        content = b"".join(records)
        expected.append(
            (
                *key,
                len(dies),
                len(records),
                len(content),
                hashlib.md5(content).hexdigest(),
            )
        )
    assert_rows(queries.stdf_export(spark, medium_dir), expected)
