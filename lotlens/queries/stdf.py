"""Queries on binary STDF tester logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotlens.functions.keys import all_not_null_sql
from lotlens.functions.parsing import time_from_seconds_sql
from lotlens.operators.excursions import IS_REPORTED, screen_wafers
from lotlens.queries.exports import DIE_LINE_COLUMNS
from lotlens.session import materialize, new_scratch_path
from lotlens.sources.archive import (
    read_archived_files,
    restore_deliveries,
    with_archive_ids,
)
from lotlens.sources.exports import read_long_dies
from lotlens.sources.files import (
    list_empty_files,
    quarantine,
    read_files,
    deduplicate_files,
)
from lotlens.sources.store import StoredTable
from lotlens.sources.tables import read_table
from lotlens.stdf import audit, conversion, export, records, results, tables, writing
from lotlens.stdf.layouts import load_layouts, load_packaged_layouts


def _load_stdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archived_files(read_table(spark, data_dir, "stdf_files"))


def stdf_record_scan(
    spark: SparkSession, data_dir: str, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Scan a directory of STDF files and return one row per record.

    Unreadable and truncated files are listed in `out`, or raise an error if `strict` is set.
    """
    landing_dir = restore_deliveries(read_table(spark, data_dir, "stdf_files"))
    files = with_archive_ids(
        read_files(spark, landing_dir).unionByName(list_empty_files(spark, landing_dir))
    )
    records_df, errors_df = records.scan_records_with_errors(files, strict)
    StoredTable(spark, out or new_scratch_path(spark, "damaged")).create(errors_df)
    return records_df.selectExpr("* EXCEPT (body)", "hex(body) AS body_hex")


def stdf_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a directory of STDF files into one stored table per record type and profile every field."""
    files = with_archive_ids(
        read_files(spark, restore_deliveries(read_table(spark, data_dir, "stdf_files")))
    )
    return tables.profile_fields(
        spark, tables.write_record_tables(files, new_scratch_path(spark, "tables"))
    )


def stdf_file_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Audit the STDF files and quarantine unreadable, truncated or incomplete ones in `out`."""
    archive = read_table(spark, data_dir, "stdf_files")
    audit_results = materialize(audit.audit_logs(read_archived_files(archive)))
    rejected_files = archive.join(
        audit_results.where(f"status != '{audit.OK}'"), "file_id"
    )
    quarantine(
        StoredTable(spark, out or new_scratch_path(spark, "quarantine")), rejected_files
    )
    return audit_results


def stdf_die_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tested die in the STDF files, with its lot, wafer, position and bins."""
    return results.die_table(_load_stdf_files(spark, data_dir))


def stdf_parametric_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parametric result with its die, test name, unit and limits."""
    return results.parametric_results(_load_stdf_files(spark, data_dir))


def stdf_pin_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pin from the multi-pin and functional test records."""
    return results.extract_pin_results(_load_stdf_files(spark, data_dir))


def stdf_bin_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each STDF file's soft-bin summary with its actual die counts."""
    return results.reconcile_bins(_load_stdf_files(spark, data_dir))


def stdf_custom_record(
    spark: SparkSession, data_dir: str, layout_path: str | None = None
) -> DataFrame:
    """Decode vendor-specific chuck records using the `CHK` layout in `layout_path`, or the packaged one by default."""
    layouts = (
        load_layouts(spark, layout_path)
        if layout_path
        else load_packaged_layouts("chuck_log.toml")
    )
    return records.read_typed(
        _load_stdf_files(spark, data_dir), {"CHK": None}, layouts
    ).selectExpr(
        "file_id",
        "rec_idx",
        "CHK.head",
        f"{time_from_seconds_sql('CHK.logged_at')} AS logged_at",
        "double(CHK.chuck_temp) AS chuck_temp",
        "CHK.shift_count",
        "array_join(CAST(CHK.shifts AS array<string>), ',') AS shifts",
        "CHK.note",
    )


def stdf_wafer_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the STDF files and screen their wafers against the stored limits."""
    wafer_keys = ("lot", "wafer_id", "insertion")
    dies = results.die_table(
        deduplicate_files(_load_stdf_files(spark, data_dir))
    ).where(all_not_null_sql(*wafer_keys))
    bin_counts = dies.groupBy(*wafer_keys, "sbin").agg(expr("count(*) AS qty"))
    return screen_wafers(
        bin_counts, wafer_keys, read_table(spark, data_dir, "stored_limits")
    ).where(IS_REPORTED)


def stdf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dies as one STDF file per lot and insertion, and return one row per file."""
    written_files = export.export_dies(
        read_table(spark, data_dir, "die_results"), new_scratch_path(spark, "logs")
    )
    return written_files.select("lot", "insertion", "dies", "records", "bytes", "md5")


def stdf_rewrite_little_endian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each readable STDF file in little-endian byte order and return one row per file."""
    written_files = writing.rewrite_little_endian(
        _load_stdf_files(spark, data_dir), new_scratch_path(spark, "logs")
    )
    return written_files.select(
        "file_id", "was_big_endian", "records", "dropped", "bytes", "md5"
    )


def stdf_to_exports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert the STDF files to text exports in `out` and read them back as stage 1 would.

    The result has one row per die and parameter.
    """
    export_dir = out or new_scratch_path(spark, "exports")
    conversion.write_exports(_load_stdf_files(spark, data_dir), export_dir)
    return with_archive_ids(read_long_dies(read_files(spark, export_dir))).selectExpr(
        *DIE_LINE_COLUMNS, "parameter", "value"
    )
