"""Shared test helpers: sample tables, DuckDB queries over them, and order-insensitive result comparison."""

from __future__ import annotations

import math
import os
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from lotlens.schemas import DIES_SCHEMA, LOT_STATS_SCHEMA, RUNS_SCHEMA, column_names
from lotlens.session import create_local_dataframe

Rows = DataFrame | pa.Table | Iterable[Mapping]

# Limits are rounded to five decimal places, and summation order determines which way an exact tie rounds.
ROUNDING_TOLERANCE = 1.0001e-5

PRODUCT = "PRODUCT000A"
DEFAULT_DIE = {
    "batch_no": 1,
    "lot": "L1",
    "wafer": 1,
    "x": 0,
    "y": 0,
    "site_no": 1,
    "sbin": 0,
    "hbin": 1,
    "producttype": f"{PRODUCT}-X1",
    "measstep": "S1",
    "submeasstep": "1",
    "meascategory": "PRODUCTIVE",
    "testprgname": "PRG",
    "testprgrev": "R2.0",
    "begintimestamp": datetime(2024, 3, 10, 10),
    "endtimestamp": datetime(2024, 3, 10, 11),
}
DEFAULT_RUN = {
    "task_id": 1,
    "product_type": PRODUCT,
    "lot": "L1",
    "package": "wafer",
    "test_mode": "S11P",
    "test_program": "PRG",
    "begin_timestamp": DEFAULT_DIE["begintimestamp"],
    "end_timestamp": DEFAULT_DIE["endtimestamp"],
}
DEFAULT_LIMIT = {
    "family": "FAM1",
    "product_type": PRODUCT,
    "scope": "wafer",
    "insertion": "S1",
}


def get_sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    return duckdb_over(data_dir).sql(statement).to_arrow_table().to_pylist()


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in column_names(schema)] for row in rows],
        schema,
    )


def make_dies(spark: SparkSession, *groups: Mapping) -> DataFrame:
    """Create a DataFrame with `n` dies per group of `DEFAULT_DIE` overrides, with ascending record IDs."""
    rows = (
        DEFAULT_DIE | dict(group) for group in groups for _ in range(group.get("n", 1))
    )
    return make_df(
        spark,
        DIES_SCHEMA,
        ({"record_id": record_id} | row for record_id, row in enumerate(rows)),
    )


def make_export_text(*groups: Mapping) -> str:
    """Build a synthetic CSV export of the dies `make_dies` would create. Extra keys become extra columns."""
    rows = [
        DEFAULT_DIE | dict(group) for group in groups for _ in range(group.get("n", 1))
    ]
    names = [name for name in (rows[0] if rows else DEFAULT_DIE) if name != "n"]
    lines = [
        ",".join(names).upper(),
        *(",".join(str(row[name]) for name in names) for row in rows),
    ]
    return "\n".join(lines) + "\n"


def backdate(path: Path, days: int = 30) -> None:
    """Recursively backdate timestamps to simulate files written long before they were moved into place."""
    timestamp = time.time() - days * 86_400
    for entry in (path, *path.rglob("*")):
        os.utime(entry, (timestamp, timestamp))


def make_ledger(spark: SparkSession, *runs: Mapping) -> DataFrame:
    return make_df(spark, RUNS_SCHEMA, (DEFAULT_RUN | dict(run) for run in runs))


def make_limits(spark: SparkSession, *limits: Mapping) -> DataFrame:
    return make_df(
        spark, LOT_STATS_SCHEMA, (DEFAULT_LIMIT | dict(limit) for limit in limits)
    )


def as_dicts(rows: Rows) -> list[dict]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def values(rows: Rows, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns. Nulls sort first."""
    tuples = [tuple(row[name] for name in columns) for row in as_dicts(rows)]
    tuples.sort(key=lambda entry: [(value is not None, value) for value in entry])
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot misalign compared rows."""
    exact, floats = [], []
    for name, value in sorted(row.items()):
        if isinstance(value, float):
            floats.append((name, f"{value:.6f}"))
        elif value is not None:
            exact.append(
                (name, str(int(value) if isinstance(value, Decimal) else value))
            )
    return exact, floats


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal in any order, matching columns by name and comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(as_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert (
            left.keys() == right.keys()
        ), f"columns {sorted(left)} instead of {sorted(right)}"
        assert all(
            _values_match(left[name], right[name], tolerance) for name in left
        ), f"{left} instead of {right}"


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in sorted({stage for job in jobs for stage in job.stageIds}):
        # In a long-running session, Spark evicts skipped stages from the status store immediately.
        with suppress(Py4JJavaError):
            if (
                stage := jvm_sc.statusStore().lastStageAttempt(stage_id)
            ).numCompleteTasks():
                stages.append(stage)
    assert stages
