"""Test model selection and alignment of die features with the model's manifest. All uploads are synthetic."""

from datetime import datetime
from lotlens.operators.registry import (
    MANIFEST_SUFFIX,
    MODEL_SUFFIX,
    assign_models,
    explode_manifest_features,
    get_usable_models,
)
from lotlens.schemas import INPUT_TABLES, MODEL_REGISTRY_SCHEMA
from lotlens.session import create_local_dataframe
from tests.support import PRODUCT, make_df, make_dies, values

MANIFEST = "unit;column\r\nµA;t02\r\n\r\n;T02\r\n;sbin_run1\r\n".encode("latin-1")


def make_registry(spark, *artifact_names):
    """Build a registry DataFrame with one upload per artifact, dated on consecutive days."""
    defaults = {"kind": "retest", "payload": MANIFEST}
    uploads = (
        {"entry_id": day, "typ": name, "trained_at": datetime(2024, 1, day)}
        for day, name in enumerate(artifact_names, 1)
    )
    return make_df(
        spark, MODEL_REGISTRY_SCHEMA, (defaults | upload for upload in uploads)
    )


def get_model_and_manifest_names(prefix):
    return prefix + MODEL_SUFFIX, prefix + MANIFEST_SUFFIX


def test_programs_without_usable_model_fall_back_to_latest_usable_model(spark):
    models_df = get_usable_models(
        make_registry(
            spark,
            *get_model_and_manifest_names("PROBE_R1"),
            *get_model_and_manifest_names("B_R1"),
            f"C_R1{MODEL_SUFFIX}",
        )
    )
    programs = [("PROBE", "R1"), ("C", "R1"), (None, "R1")]
    programs_df = create_local_dataframe(
        spark, programs, "product_type string, tp_version string"
    )
    assert values(
        assign_models(programs_df, models_df),
        "product_type",
        "is_fallback",
        "model_entry_id",
    ) == [
        (None, True, 3),
        ("C", True, 3),
        ("PROBE", False, 1),
    ]
