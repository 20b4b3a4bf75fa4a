"""Queries on out-of-control wafers, their root causes, and retest recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotlens.operators import excursions, recovery
from lotlens.operators.limits import limits_from_dies
from lotlens.operators.ordering import add_row_numbers, add_group_row_numbers
from lotlens.schemas import WAFER_BIN_KEYS, WAFER_KEYS
from lotlens.session import materialize, new_scratch_path
from lotlens.sources.csv_files import write_csv
from lotlens.sources.tables import read_table


def _load_offsets_and_limits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    limits = read_table(spark, data_dir, "stored_limits")
    return (
        excursions.wafer_offsets(read_table(spark, data_dir, "die_results"), limits),
        limits,
    )


def wafer_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-control wafer bins and the tester sites responsible."""
    return excursions.excursion_report(*_load_offsets_and_limits(spark, data_dir))


def latest_batch_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery's excursions, using limits computed from all earlier deliveries."""
    dies = read_table(spark, data_dir, "die_results")
    is_latest_batch = col("batch_no") == dies.agg(F.max("batch_no")).first()[0]
    limits = materialize(limits_from_dies(dies.where(~is_latest_batch)))
    return excursions.excursion_report(
        excursions.wafer_offsets(dies.where(is_latest_batch), limits), limits
    )


def failing_site_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-control tester site with its share of the wafer's dies in that bin."""
    dies = read_table(spark, data_dir, "die_results")
    limits = read_table(spark, data_dir, "stored_limits")
    return excursions.failing_sites(
        excursions.wafer_offsets(dies, limits, scopes=["site"])
    )


def lot_excursion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize excursions per lot for the disposition review."""
    return excursions.lot_summary(
        excursions.wafer_bins(*_load_offsets_and_limits(spark, data_dir))
    )


def ordered_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sort and number the excursion report for display, and export it to `out` as CSV in that order."""
    numbered = add_row_numbers(
        wafer_root_cause(spark, data_dir), excursions.READING_ORDER
    )
    report = add_group_row_numbers(numbered, ["lot"], "position", "lot_position")
    report = report.select(
        "position", "lot_position", *excursions.REPORT_COLUMNS
    ).orderBy("position")
    write_csv(report, out or new_scratch_path(spark, "report"))
    return report


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dies that passed on retest, per wafer and fail bin."""
    dies = read_table(spark, data_dir, "die_results")
    retest_results = read_table(spark, data_dir, "retest_results")
    return recovery.recovery_by_bin(dies, retest_results)


def projected_good_dies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each failing wafer's good dies plus those recovered by retesting its failing bins."""
    dies = recovery.bins_with_failed_ids(read_table(spark, data_dir, "die_results"))
    bin_counts = dies.groupBy(*WAFER_BIN_KEYS).agg(F.sum("count").alias("qty"))
    screened_bins = excursions.screen_wafers(
        bin_counts, WAFER_KEYS, read_table(spark, data_dir, "stored_limits")
    )
    return recovery.projected_good(
        screened_bins,
        recovery.recovery_by_bin(dies, read_table(spark, data_dir, "retest_results")),
    )
