"""Queries on test runs, bin yields and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotlens.functions.keys import SCOPE_KEY, insertion_sql
from lotlens.operators import readings, runs
from lotlens.operators.limits import apply_limits
from lotlens.operators.yields import YIELD_KEYS, compute_bin_pareto, compute_bin_yields
from lotlens.schemas import PROGRAM_KEYS, READINGS
from lotlens.sources.tables import read_table

ZSCORE_NAMES = tuple(f"z{name[1:]}" for name in READINGS)


def new_records_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dies that are not covered by any previously loaded test run."""
    new_dies = runs.drop_loaded(
        read_table(spark, data_dir, "die_results"),
        read_table(spark, data_dir, "loaded_runs"),
    )
    return runs.with_run_keys(new_dies).select(
        "record_id",
        "product_type",
        "lot",
        "wafer",
        "test_mode",
        "test_program",
        "begintimestamp",
        "endtimestamp",
    )


def lot_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each test run with its time range and its die, wafer and delivery counts."""
    count_exprs = (
        "count(*) AS dies",
        "count(DISTINCT wafer) AS wafers",
        "count(DISTINCT batch_no) AS deliveries",
    )
    return runs.summarize_runs(
        read_table(spark, data_dir, "die_results"),
        f"{insertion_sql()} AS insertion",
        *count_exprs,
    )


def yield_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute die counts and unrounded bin yields at lot, wafer and site scope."""
    return compute_bin_yields(read_table(spark, data_dir, "die_results")).withColumn(
        "scope_key", expr(SCOPE_KEY)
    )


def yield_offset_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bin yield with its product's limit and report the source of each bound."""
    yields = compute_bin_yields(read_table(spark, data_dir, "die_results"))
    offsets = apply_limits(
        yields, read_table(spark, data_dir, "stored_limits"), match_product=True
    )
    return offsets.select(
        *YIELD_KEYS, "qty", "yield", "bound", "bound_source", "offset", "pf"
    )


def fail_bin_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 fail bins per lot, with the remainder aggregated as `others`."""
    return compute_bin_pareto(read_table(spark, data_dir, "die_results"))


def parameter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution and invalid readings of each test parameter per product."""
    return readings.compute_parameter_stats(read_table(spark, data_dir, "die_results"))


def batch_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the failed dies' readings within each product and program version."""
    failed_dies = readings.select_failed_dies(
        read_table(spark, data_dir, "die_results")
    )
    readings_df = failed_dies.select(
        "record_id",
        *PROGRAM_KEYS,
        readings.to_numeric_array(failed_dies, READINGS).alias("values"),
    )
    return readings.with_batch_zscores(readings_df).select(
        "record_id", *PROGRAM_KEYS, *readings.array_to_columns("zscores", ZSCORE_NAMES)
    )
