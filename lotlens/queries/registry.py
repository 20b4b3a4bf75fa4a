"""Queries on the model registry and on the retest models that it assigns to dies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from lotlens.functions.keys import GOOD_BIN, TP_VERSION, product_sql
from lotlens.operators import registry
from lotlens.schemas import PROGRAM_KEYS
from lotlens.session import run_concurrently, materialize, new_scratch_path
from lotlens.sources.tables import read_table


def feature_manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered feature list of each stored manifest."""
    return registry.explode_manifest_features(
        read_table(spark, data_dir, "model_registry")
    )


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload of each retest model and manifest, with its name parsed into columns."""
    return registry.with_name_parts(
        registry.get_latest_uploads(read_table(spark, data_dir, "model_registry"))
    )


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models for each product and program version, ranked newest first."""
    return registry.get_upload_history(read_table(spark, data_dir, "model_registry"))


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the retest model and manifest for each product and program version in the die results."""
    programs = (
        read_table(spark, data_dir, "die_results")
        .groupBy(
            expr(product_sql()).alias("product_type"),
            expr(TP_VERSION).alias("tp_version"),
        )
        .agg(count("*").alias("dies"))
    )
    models = materialize(
        registry.get_usable_models(read_table(spark, data_dir, "model_registry"))
    )
    return registry.assign_models(programs, models).select(
        *PROGRAM_KEYS,
        "dies",
        "is_fallback",
        "model_typ",
        "model_entry_id",
        "manifest_entry_id",
    )
