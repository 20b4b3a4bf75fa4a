"""Query the registry of uploaded models and feature manifests, and resolve which model serves each product.

An entry's name, `typ`, has the form `<product>_<version>_<file>`. This module never deserializes model payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from lotlens.functions.keys import all_not_null_sql
from lotlens.schemas import PROGRAM_KEYS

# A usable retest model requires both of these files.
MODEL_SUFFIX = "_VC_model.sav"
MANIFEST_SUFFIX = "_training_header.csv"

RETEST_KIND, PATTERN_KIND = "retest", "pattern"

# The name under which the pattern model is registered.
PATTERN_MODEL_NAME = "PR_VE_model_9cat.sav"

# `<product>_<version>`, or null if either part is null.
MODEL_PREFIX = "concat(product_type, '_', tp_version)"

_IS_MODEL = f"endswith(typ, '{MODEL_SUFFIX}')"
_IS_MANIFEST = f"endswith(typ, '{MANIFEST_SUFFIX}')"


def get_latest_uploads(registry_df: DataFrame, kind: str = RETEST_KIND) -> DataFrame:
    """Return the latest entry and upload count per name for the given `kind`, breaking ties by highest entry id."""
    return (
        registry_df.where(col("kind") == kind)
        .groupBy("typ")
        .agg(
            expr("max(struct(trained_at, entry_id, accuracy)) AS newest"),
            expr("count(*) AS uploads"),
        )
        .selectExpr(
            "typ", "newest.entry_id", "newest.trained_at", "newest.accuracy", "uploads"
        )
    )


def with_name_parts(entries_df: DataFrame) -> DataFrame:
    """Split `typ` into `product_type`, `tp_version` and `file_name`."""
    parts = enumerate((*PROGRAM_KEYS, "file_name"))
    return entries_df.withColumns(
        {name: expr(f"get(split(typ, '_', 3), {index})") for index, name in parts}
    )


def get_upload_history(registry_df: DataFrame) -> DataFrame:
    """Return all models, ranked newest first within each product and version."""
    recency = f"row_number() OVER (PARTITION BY {', '.join(PROGRAM_KEYS)} ORDER BY trained_at DESC, entry_id DESC)"
    return registry_df.where(all_not_null_sql(*PROGRAM_KEYS, "model_type")).selectExpr(
        "entry_id",
        *PROGRAM_KEYS,
        f"{recency} AS recency",
        "model_type",
        "accuracy",
        "trained_at",
    )


def _with_manifest_features(entries_df: DataFrame) -> DataFrame:
    """Parse each manifest (`;`-delimited Latin-1 text with a header) into `listed`, its ordered features and units."""

    def field_sql(name: str) -> str:
        return f"nullif(get(split(line, ';'), int(array_position(header, '{name}')) - 1), '')"

    feature_struct = (
        f"struct({field_sql('column')} AS feature, {field_sql('unit')} AS unit)"
    )
    return entries_df.selectExpr(
        "*",
        rf"if({_IS_MANIFEST}, split(decode(payload, 'ISO-8859-1'), '\r?\n'), NULL) AS lines",
        "split(lines[0], ';') AS header",
        f"transform(array_remove(slice(lines, 2, array_size(lines)), ''), line -> {feature_struct}) AS listed",
    )


def explode_manifest_features(registry_df: DataFrame) -> DataFrame:
    """Return one row per manifest and feature, with the feature's `position`."""
    return (
        _with_manifest_features(filter_manifests(registry_df))
        .selectExpr("entry_id", "typ", "posexplode(listed) AS (position, entry)")
        .selectExpr("entry_id", "position", "typ", "entry.*")
    )


def get_usable_models(registry_df: DataFrame) -> DataFrame:
    """Return the latest model and manifest, with the manifest's `features`, for each `prefix` that has both."""
    suffix_length = f"if({_IS_MODEL}, {len(MODEL_SUFFIX)}, {len(MANIFEST_SUFFIX)})"
    latest_exprs = (
        f"max(struct(trained_at, entry_id, typ)) FILTER (WHERE {_IS_MODEL}) AS model",
        f"max(struct(trained_at, entry_id, listed.feature AS features)) FILTER (WHERE {_IS_MANIFEST}) AS manifest",
    )
    return (
        _with_manifest_features(
            registry_df.where(
                f"kind = '{RETEST_KIND}' AND ({_IS_MODEL} OR {_IS_MANIFEST})"
            )
        )
        .groupBy(expr(f"left(typ, length(typ) - {suffix_length}) AS prefix"))
        .agg(*map(expr, latest_exprs))
        .where(all_not_null_sql("model", "manifest"))
        .selectExpr(
            "prefix",
            "model.typ AS model_typ",
            "model.entry_id AS model_entry_id",
            "manifest.entry_id AS manifest_entry_id",
            "model.trained_at",
            "manifest.features",
        )
    )


def filter_manifests(registry_df: DataFrame) -> DataFrame:
    return registry_df.where(_IS_MANIFEST)


def with_placeholder_models(registry_df: DataFrame) -> DataFrame:
    """Return each manifest plus a placeholder entry for the model that will be trained on its features."""
    model_typ = expr(
        f"concat(left(typ, length(typ) - {len(MANIFEST_SUFFIX)}), '{MODEL_SUFFIX}')"
    )
    return filter_manifests(registry_df).union(
        filter_manifests(registry_df).withColumn("typ", model_typ)
    )


def assign_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Join each row to the model for its product and version, falling back to the most recently trained model.

    `models_df` has at least the columns of `get_usable_models`. If it is empty, its columns are null in the output.
    """
    latest_model = (
        models_df.orderBy(desc("trained_at"), "model_typ").select("prefix").first()
    )
    resolved_prefix = coalesce(
        "_own", lit(latest_model.prefix if latest_model else None)
    )
    return (
        df.join(
            models_df.selectExpr("prefix AS _own"),
            expr(f"_own = {MODEL_PREFIX}"),
            "left",
        )
        .withColumns({"is_fallback": expr("_own IS NULL"), "prefix": resolved_prefix})
        .join(models_df, "prefix", "left")
        .drop("_own", "prefix")
    )
