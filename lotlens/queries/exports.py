"""Queries on raw export files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.functions.keys import product_sql
from lotlens.ml import retest_bins
from lotlens.queries.inputs import restore_and_read_exports
from lotlens.schemas import READINGS
from lotlens.session import materialize, new_scratch_path
from lotlens.sources import exports
from lotlens.sources.archive import read_archived_files, with_archive_ids
from lotlens.sources.files import quarantine
from lotlens.sources.store import StoredTable
from lotlens.sources.tables import read_table

DIE_LINE_COLUMNS = (
    "file_id",
    "line_no",
    "lot",
    *exports.INTEGER_COLUMNS,
    f"{product_sql()} AS product_type",
    "measstep",
    "submeasstep",
    "meascategory",
    "testprgname",
    "testprgrev",
    *exports.TIME_COLUMNS,
)

# A feature manifest that includes parameters, metadata, and names that exactly match no export column.
MANIFEST_FEATURES = (
    "vdd.min",
    "temperature",
    "sbin_run1",
    "site_no",
    *READINGS[:14],
    "tester",
    "Vdd.Min",
    "iddq_µa",
)


def export_die_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed die rows from a directory of exports with differing headers."""
    return with_archive_ids(
        exports.read_dies(restore_and_read_exports(spark, data_dir))
    ).selectExpr(*DIE_LINE_COLUMNS)


def export_feature_matrix(
    spark: SparkSession, data_dir: str, manifest: Sequence[str] = MANIFEST_FEATURES
) -> DataFrame:
    """Return numeric values and z-scores for the exports' failed dies. `manifest` may list any normalized column names."""
    return retest_bins.export_feature_matrix(
        read_archived_files(read_table(spark, data_dir, "export_files")), manifest
    )


def export_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export's normalized column names, which empty columns are dropped, and the order of the rest."""
    return exports.column_catalog(
        read_archived_files(read_table(spark, data_dir, "export_files"))
    )


def export_parameter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the readings of all exports into one long-format table, matched by parameter name."""
    return exports.read_parameters(
        read_archived_files(read_table(spark, data_dir, "export_files"))
    )


def export_file_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each export's validation status and failure reason, and quarantine invalid files in `out`."""
    archive = read_table(spark, data_dir, "export_files")
    audit = materialize(exports.audit_files(read_archived_files(archive)))
    invalid_files = audit.where(
        col("status").isin(exports.NAME_COLLISION, exports.MISSING_COLUMN)
    )
    quarantine(
        StoredTable(spark, out or new_scratch_path(spark, "quarantine")),
        archive.join(invalid_files, "file_id"),
    )
    return audit
