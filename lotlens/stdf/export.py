"""Export die results as STDF logs, one per lot and insertion, for tools that read only tester logs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotlens.functions.keys import IS_FAILED
from lotlens.functions.parsing import seconds_from_time_sql
from lotlens.operators.yields import filter_known_wafers
from lotlens.session import materialize
from lotlens.stdf.framing import LITTLE_ENDIAN_CPU
from lotlens.stdf.writing import encode, build_log_file_name, write_logs

STDF_VERSION = 4

# STDF sentinel values for an unknown burn-in time and site group, and the PART_FLG of a failed die.
NO_BURN_IN = 65535
NO_SITE_GROUP = 255
FAILED_PART = 8
TEST_HEAD_NUM = 1

_LOG_KEYS = ("lot", "insertion")
_U1 = (0, 2**8 - 1)
_U2 = (0, 2**16 - 1)
_U4 = (0, 2**32 - 1)
_I2 = (-(2**15), 2**15 - 1)
_FIELD_RANGES = {"site_no": _U1, "hbin": _U2, "sbin": _U2, "x": _I2, "y": _I2}
_SHORT_LATIN1_TEXT = r"^[\x00-\xFF]{0,255}\z"

# Sort order of the opening, body and closing records, both for a log and for each wafer in its body.
_OPENING, _BODY, _CLOSING = range(3)
_SORT_KEYS = ("section", "wafer", "step")


def _record(name: str, **fields: str | int) -> str:
    """Build the SQL for a struct column to pass to `encode`, given a SQL expression for each field."""
    return f"struct({', '.join(f'{value} AS {field}' for field, value in fields.items())}) AS {name}"


_FAR = _record("FAR", CPU_TYPE=LITTLE_ENDIAN_CPU, STDF_VER=STDF_VERSION)
_MIR = _record(
    "MIR",
    SETUP_T=0,
    START_T=0,
    STAT_NUM=1,
    BURN_TIM=NO_BURN_IN,
    LOT_ID="lot",
    TEST_COD="insertion",
    **dict.fromkeys("MODE_COD RTST_COD PROT_COD CMOD_COD".split(), "' '"),
    **dict.fromkeys(
        "PART_TYP NODE_NAM TSTR_TYP JOB_NAM JOB_REV SBLOT_ID OPER_NAM EXEC_TYP EXEC_VER".split(),
        "''",
    ),
)
_WIR = _record(
    "WIR",
    HEAD_NUM=TEST_HEAD_NUM,
    SITE_GRP=NO_SITE_GROUP,
    START_T="start",
    WAFER_ID="string(wafer)",
)
_PIR = _record("PIR", HEAD_NUM=TEST_HEAD_NUM, SITE_NUM="site_no")
_PRR = _record(
    "PRR",
    HEAD_NUM=TEST_HEAD_NUM,
    SITE_NUM="site_no",
    PART_FLG=f"if({IS_FAILED}, {FAILED_PART}, 0)",
    NUM_TEST=0,
    HARD_BIN="hbin",
    SOFT_BIN="sbin",
    X_COORD="x",
    Y_COORD="y",
)
_WRR = _record(
    "WRR",
    HEAD_NUM=TEST_HEAD_NUM,
    SITE_GRP=NO_SITE_GROUP,
    FINISH_T="finish",
    PART_CNT="dies",
)
_MRR = _record("MRR", FINISH_T="finish")


def _in_range_sql(value: str, bounds: tuple[int, int]) -> str:
    return f"{value} BETWEEN {bounds[0]} AND {bounds[1]}"


def filter_exportable_dies(dies: DataFrame) -> DataFrame:
    """Return the dies whose keys, bins and coordinates are known and fit their STDF fields."""
    conditions = [_in_range_sql(name, bounds) for name, bounds in _FIELD_RANGES.items()]
    conditions += [f"{name} RLIKE r'{_SHORT_LATIN1_TEXT}'" for name in _LOG_KEYS]
    return filter_known_wafers(dies).where(" AND ".join(conditions))


def _epoch_seconds_sql(timestamp: str) -> str:
    """Return SQL for `timestamp` in epoch seconds, or 0 if it is null or outside the STDF range."""
    seconds = seconds_from_time_sql(timestamp)
    return f"if({_in_range_sql(seconds, _U4)}, {seconds}, 0)"


def export_dies(dies: DataFrame, output_dir: str) -> DataFrame:
    """Write one log per lot and insertion, sorted by wafer and `record_id`, and return a manifest of the files."""
    dies = filter_exportable_dies(dies)
    time_aggs = (
        f"{_epoch_seconds_sql('min(begintimestamp)')} AS start",
        f"{_epoch_seconds_sql('max(endtimestamp)')} AS finish",
    )
    wafers = materialize(
        dies.groupBy(*_LOG_KEYS, "wafer").agg(
            *map(expr, ("count(*) AS dies", *time_aggs))
        )
    )
    log_aggs = (
        "sum(dies) AS dies",
        "2 * sum(dies) + 2 * count(*) + 3 AS records",
        "max(finish) AS finish",
    )
    logs = wafers.groupBy(*_LOG_KEYS).agg(*map(expr, log_aggs))

    boundary_records = [
        logs.selectExpr(*_LOG_KEYS, f"{_OPENING} AS section", _FAR, _MIR),
        wafers.selectExpr(
            *_LOG_KEYS, f"{_BODY} AS section", "wafer", f"{_OPENING} AS step", _WIR
        ),
        wafers.selectExpr(
            *_LOG_KEYS, f"{_BODY} AS section", "wafer", f"{_CLOSING} AS step", _WRR
        ),
        logs.selectExpr(*_LOG_KEYS, f"{_CLOSING} AS section", _MRR),
    ]
    die_records = dies.selectExpr(
        *_LOG_KEYS,
        f"{_BODY} AS section",
        "wafer",
        f"{_BODY} AS step",
        "record_id",
        _PIR,
        _PRR,
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    key_cols = [*_LOG_KEYS, *_SORT_KEYS]
    encoded = union(
        encode(reduce(union, boundary_records), key_cols),
        encode(die_records, [*key_cols, "record_id"]),
    )
    manifest = write_logs(encoded, output_dir, _LOG_KEYS, _SORT_KEYS, "record_id")
    return (
        logs.drop("finish")
        .withColumn("file_name", build_log_file_name(*_LOG_KEYS))
        .join(manifest, "file_name")
    )
