"""Inputs for the queries' jobs: a store seeded with the state of earlier loads, and the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.plans.stages import YieldStore
from lotlens.session import new_scratch_path
from lotlens.sources.archive import restore_deliveries
from lotlens.sources.files import read_files
from lotlens.sources.tables import read_table


def seeded_store(
    spark: SparkSession, data_dir: str, ledger: bool = True, limits: bool = True
) -> YieldStore:
    """Create a store seeded from the `loaded_runs` and `stored_limits` tables."""
    return YieldStore(spark, new_scratch_path(spark, "store")).seed(
        read_table(spark, data_dir, "loaded_runs") if ledger else None,
        read_table(spark, data_dir, "stored_limits") if limits else None,
    )


def restore_and_read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports to a landing directory and read them from there."""
    return read_files(
        spark, restore_deliveries(read_table(spark, data_dir, "export_files"))
    )
