"""Schemas for the input tables and the tables persisted by the four pipeline stages."""

READINGS = tuple(f"t{number:02d}" for number in range(1, 29))

WAFER_KEYS = ("lot", "wafer", "insertion")
WAFER_BIN_KEYS = (*WAFER_KEYS, "sbin")
RUN_KEYS = ("product_type", "lot", "test_mode", "test_program")
LIMIT_KEYS = ("product_type", "scope", "insertion", "sbin")
PROGRAM_KEYS = ("product_type", "tp_version")

DIES_SCHEMA = (
    "record_id bigint, batch_no int, lot string, wafer int, x int, y int, site_no int, sbin int, hbin int, "
    "lbin_p string, lbin_p_name string, producttype string, measstep string, submeasstep string, "
    "meascategory string, testprgname string, testprgrev string, tester string, "
    "begintimestamp timestamp_ntz, endtimestamp timestamp_ntz, remark string, "
    + ", ".join(f"{name} string" for name in READINGS)
)

RUNS_SCHEMA = (
    "task_id bigint, product_type string, lot string, package string, test_mode string, test_program string, "
    "begin_timestamp timestamp_ntz, end_timestamp timestamp_ntz"
)

LOT_INFO_SCHEMA = f"{RUNS_SCHEMA}, new_dies bigint"

LOT_DATA_SCHEMA = (
    "task_id bigint, scope string, lot string, wafer int, site int, insertion string, sbin int, hbin int, "
    "product_type string, qty bigint, yield double, offset double"
)

LOT_STATS_SCHEMA = (
    "family string, product_type string, scope string, insertion string, sbin int, mean double, std double, "
    "default_ub_formula string, default_ub double, min_ub double, custom_ub double"
)

LOT_ANALYSIS_SCHEMA = (
    "task_id bigint, lot string, wafer int, insertion string, sbin int, qty bigint, yield double, "
    "offset double, pf string, root_cause string, retest bigint, wafer_signature string"
)

MODEL_REGISTRY_SCHEMA = (
    "entry_id bigint, typ string, kind string, product_type string, tp_version string, model_type string, "
    "accuracy double, trained_at timestamp_ntz, payload binary"
)

_DELIVERED_FILE_SCHEMA = (
    "file_id bigint, file_name string, batch_no int, arrived_at timestamp_ntz"
)

INPUT_TABLES = {
    "die_results": DIES_SCHEMA,
    "retest_results": "record_id bigint, retested_at timestamp_ntz, sbin_run2 int",
    "export_files": f"{_DELIVERED_FILE_SCHEMA}, content string",
    "stdf_files": f"{_DELIVERED_FILE_SCHEMA}, content binary",
    "loaded_runs": RUNS_SCHEMA,
    "stored_limits": LOT_STATS_SCHEMA,
    "limit_edits": (
        "edit_id bigint, edited_at timestamp_ntz, product_type string, scope string, insertion string, "
        "sbin int, custom_ub double, note string"
    ),
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "wafer_maps": "map_id bigint, label string, side int, cells array<tinyint>",
    "retest_samples": "sample_id bigint, passed int, "
    + ", ".join(f"{name} double" for name in READINGS),
    "scoring_log": (
        "score_id bigint, scored_at timestamp_ntz, codebook string, gb_probs array<double>, "
        "mlp_probs array<double>, knn_pass double, rf_pass double, mlp_pass double, reviewed_label string, "
        "retest_passed int"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names, in order, of a DDL schema defined in this module."""
    return [field.split()[0] for field in schema.split(", ")]
