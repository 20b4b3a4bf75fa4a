"""Queries that derive and maintain control limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from lotlens.operators.limits import (
    LimitPolicy,
    apply_edits,
    baseline_rows,
    limits_from_dies,
    merge_limits,
    unit_yields,
)
from lotlens.operators.runs import summarize_runs
from lotlens.operators.yields import compute_bin_yields
from lotlens.plans.stages import save_revised_limits
from lotlens.queries.inputs import seeded_store
from lotlens.schemas import LIMIT_KEYS
from lotlens.sources.tables import read_table

STRICT_POLICY = LimitPolicy(sigma=3, site_sigma=3, strict=True)


def baseline_unit_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average yield per lot, wafer number and site in each limit's baseline, to show which ones widen it."""
    dies = read_table(spark, data_dir, "die_results")
    return unit_yields(baseline_rows(compute_bin_yields(dies), summarize_runs(dies)))


def control_limits_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma limits from a baseline that also excludes fail bins with high fallout."""
    limits = limits_from_dies(read_table(spark, data_dir, "die_results"), STRICT_POLICY)
    return limits.select(*LIMIT_KEYS, "units", "mean", "std", "default_ub", "min_ub")


def control_limits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new limits into the stored ones, preserving custom bounds and the limits of products with no new data."""
    store = seeded_store(spark, data_dir, ledger=False)
    new_limits = limits_from_dies(read_table(spark, data_dir, "die_results"))
    merged = save_revised_limits(store, merge_limits(store.limits(), new_limits))
    return merged.select(
        *LIMIT_KEYS, "mean", "std", "min_ub", "custom_ub", "previous_min_ub", "action"
    )


def limit_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored limits after applying the engineers' latest edits to the custom bounds."""
    store = seeded_store(spark, data_dir, ledger=False)
    merged = save_revised_limits(
        store, apply_edits(store.limits(), read_table(spark, data_dir, "limit_edits"))
    )
    effective_bound = coalesce("custom_ub", "min_ub").alias("bound")
    return merged.select(
        *LIMIT_KEYS, "min_ub", "custom_ub", effective_bound, "edit_id", "action"
    )
