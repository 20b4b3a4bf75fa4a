"""Test stage 4 with registry models and manifests that reference arbitrary export columns."""

from datetime import datetime

from lotlens.cli import main
from lotlens.plans.stages import YieldStore
from lotlens.schemas import INPUT_TABLES
from tests.support import (
    PRODUCT,
    make_export_text,
    make_df,
    make_dies,
    values,
)


def test_exports_are_scored_on_any_parameter_listed_in_manifest(
    spark, small_dir, tmp_path
):
    # Synthetic dies that pass a retest if and only if their minimum operating voltage is low.
    dies_df = make_dies(spark, {"sbin": 5, "n": 200}).selectExpr(
        "*", "string(1 + record_id % 2) AS `vdd.min`"
    )
    retests_df = dies_df.selectExpr(
        "record_id",
        "begintimestamp AS retested_at",
        "int(5 * (record_id % 2)) AS sbin_run2",
    )
    manifest = {
        "entry_id": 1,
        "typ": f"{PRODUCT}_R20_training_header.csv",
        "kind": "retest",
    }
    manifest |= {
        "trained_at": datetime(2024, 1, 1),
        "payload": b"column\nvdd.min\nabsent\n",
    }
    tables = {"die_results": dies_df, "retest_results": retests_df}
    tables["model_registry"] = make_df(
        spark, INPUT_TABLES["model_registry"], [manifest]
    )
    tables["wafer_maps"] = spark.read.parquet(f"{small_dir}/wafer_maps.parquet").where(
        "label = 'none'"
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/data/{name}.parquet")
    (tmp_path / "exports").mkdir()
    export_rows = (
        {"sbin": 5, "Vdd.Min;V": volts, "n": count}
        for volts, count in ((0.8, 3), (1.9, 4))
    )
    (tmp_path / "exports/lot.txt").write_text(make_export_text(*export_rows))

    registry_args = ["--registry", f"{tmp_path}/registry"]
    main(
        [
            "publish-report-models",
            *registry_args,
            "--data",
            f"{tmp_path}/data",
            "--any-features",
        ]
    )
    main(
        [
            "disposition",
            *registry_args,
            "--exports",
            f"{tmp_path}/exports",
            "--store",
            f"{tmp_path}/store",
        ]
    )
    assert values(
        YieldStore(spark, f"{tmp_path}/store").report(), "sbin", "qty", "retest"
    ) == [(5, 7, 3)]
