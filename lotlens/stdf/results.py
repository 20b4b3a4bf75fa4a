"""Extract test results from logs, enriched with the lot, wafer, die and limits from other records in the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotlens.functions.keys import all_not_null_sql, product_sql
from lotlens.functions.parsing import time_from_seconds_sql
from lotlens.stdf.context import (
    FIRST,
    LATEST,
    NEXT,
    RecordRelation,
    read_related_records,
)
from lotlens.stdf.records import read_typed

# The TEST_FLG bit that marks RESULT as invalid, and the HEAD_NUM of a summary over all sites.
INVALID_RESULT_FLAG = 2
ALL_SITES = 255


def die_table(files: DataFrame, with_ends: bool = False) -> DataFrame:
    """Return one row per tested die (PRR), with the lot from the latest MIR and the wafer from its head's latest WIR.

    `with_ends` adds that MIR's `revision` and `mode`, and `wafer_end` from the head's next WRR.
    """
    relations = {
        "run": RecordRelation(
            LATEST,
            "MIR",
            ["LOT_ID", "PART_TYP", "JOB_NAM", "TEST_COD", "JOB_REV", "MODE_COD"],
        ),
        "wafer": RecordRelation(
            LATEST, "WIR", ["START_T", "WAFER_ID"], same=["HEAD_NUM"]
        ),
    }
    extra_columns = []
    if with_ends:
        relations["closing"] = RecordRelation(
            NEXT, "WRR", ["FINISH_T"], same=["HEAD_NUM"]
        )
        wafer_end = time_from_seconds_sql("closing.FINISH_T")
        extra_columns = [
            "run.JOB_REV AS revision",
            "run.MODE_COD AS mode",
            f"{wafer_end} AS wafer_end",
        ]
    fields = [
        "HEAD_NUM",
        "SITE_NUM",
        "HARD_BIN",
        "SOFT_BIN",
        "X_COORD",
        "Y_COORD",
        "PART_ID",
    ]
    return read_related_records(files, "PRR", fields, **relations).selectExpr(
        "file_id",
        "rec_idx",
        "run.LOT_ID AS lot",
        f"{product_sql('run.PART_TYP')} AS product_type",
        "run.JOB_NAM AS test_program",
        "run.TEST_COD AS insertion",
        "wafer.WAFER_ID AS wafer_id",
        f"{time_from_seconds_sql('wafer.START_T')} AS wafer_start",
        "PRR.HEAD_NUM AS head",
        "PRR.SITE_NUM AS site_no",
        "PRR.X_COORD AS x",
        "PRR.Y_COORD AS y",
        "PRR.HARD_BIN AS hbin",
        "PRR.SOFT_BIN AS sbin",
        "PRR.PART_ID AS part_id",
        *extra_columns,
    )


def parametric_results(files: DataFrame) -> DataFrame:
    """Return one row per parametric result (PTR), matched to its die: the next PRR with the same head and site.

    Testers write a test's name, unit and limits only once, so missing values are filled from the first record
    of that test in the file.
    """
    metadata_fields = ["TEST_TXT", "UNITS", "LO_LIMIT", "HI_LIMIT"]
    records = read_related_records(
        files,
        "PTR",
        ["TEST_NUM", "HEAD_NUM", "SITE_NUM", "TEST_FLG", "RESULT", *metadata_fields],
        die=RecordRelation(
            NEXT,
            "PRR",
            ["SOFT_BIN", "X_COORD", "Y_COORD"],
            same=["HEAD_NUM", "SITE_NUM"],
        ),
        defaults=RecordRelation(FIRST, "PTR", metadata_fields, same=["TEST_NUM"]),
    )
    test_name, units, lo_limit, hi_limit = (
        f"coalesce(PTR.{field}, defaults.{field})" for field in metadata_fields
    )
    # Spark orders NaN above every number, but a NaN result or limit must fail the range check.
    is_in_limits = "result BETWEEN lo_limit AND hi_limit AND NOT isnan(hi_limit)"
    measurements = records.selectExpr(
        "file_id",
        "rec_idx",
        "PTR.TEST_NUM AS test_num",
        "PTR.SITE_NUM AS site_no",
        "die.rec_idx AS die_rec_idx",
        "die.X_COORD AS x",
        "die.Y_COORD AS y",
        "die.SOFT_BIN AS sbin",
        f"if(PTR.TEST_FLG & {INVALID_RESULT_FLAG} = 0, double(PTR.RESULT), NULL) AS result",
        f"{test_name} AS test_name",
        f"{units} AS units",
        f"double({lo_limit}) AS lo_limit",
        f"double({hi_limit}) AS hi_limit",
    )
    has_result_and_limits = all_not_null_sql("result", "lo_limit", "hi_limit")
    return measurements.selectExpr(
        "*", f"if({has_result_and_limits}, {is_in_limits}, NULL) AS in_limits"
    )


def extract_pin_results(files: DataFrame) -> DataFrame:
    """Explode the pin arrays of multi-pin (MPR) and functional (FTR) test records into one row per entry."""
    common_fields = ["TEST_NUM", "SITE_NUM", "RTN_INDX", "RTN_STAT"]
    return (
        read_typed(files, {"MPR": [*common_fields, "RTN_RSLT"], "FTR": common_fields})
        .selectExpr(
            "file_id",
            "rec_idx",
            "rec_name",
            "coalesce(MPR.TEST_NUM, FTR.TEST_NUM) AS test_num",
            "coalesce(MPR.SITE_NUM, FTR.SITE_NUM) AS site_no",
            "coalesce(MPR.RTN_INDX, FTR.RTN_INDX, array()) AS pin",
            "coalesce(MPR.RTN_STAT, FTR.RTN_STAT, array()) AS state",
            "coalesce(CAST(MPR.RTN_RSLT AS array<double>), array()) AS result",
        )
        .selectExpr(
            "*", "posexplode(arrays_zip(pin, state, result)) AS (position, entry)"
        )
        .selectExpr(
            "file_id",
            "rec_idx",
            "position",
            "rec_name",
            "test_num",
            "site_no",
            "entry.*",
        )
    )


def reconcile_bins(files: DataFrame) -> DataFrame:
    """Reconcile die counts per file and soft bin against the counts reported in the all-sites summaries (SBR)."""
    status = "CASE WHEN reported IS NULL THEN 'no_summary' WHEN reported = counted THEN 'match' ELSE 'mismatch' END"
    return (
        read_typed(
            files, {"PRR": ["SOFT_BIN"], "SBR": ["HEAD_NUM", "SBIN_NUM", "SBIN_CNT"]}
        )
        .selectExpr(
            "*", f"if(SBR.HEAD_NUM = {ALL_SITES}, SBR.SBIN_NUM, PRR.SOFT_BIN) AS sbin"
        )
        .where("sbin IS NOT NULL")
        .groupBy("file_id", "sbin")
        .agg(expr("count(PRR) AS counted"), expr("sum(SBR.SBIN_CNT) AS reported"))
        .selectExpr("*", f"{status} AS status")
    )
