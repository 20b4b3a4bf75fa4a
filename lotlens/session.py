"""Spark session setup, shared scratch storage and job execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlens.sources import filesystem

K = TypeVar("K")
T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each delivery generates several hundred classes; cache them for reuse by the next one.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Unix domain sockets start Python tasks faster than TCP. Local only: cluster container paths may be too long for them.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}

_SMALL_BATCH_BYTES = 1 << 20

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("lotlens").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting_unless_given(
    spark: SparkSession, name: str, value: object
) -> Iterator[None]:
    """Temporarily apply a SQL setting, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default Arrow batches to about 1 MB, so Spark does not send thousands of whole files per batch."""
    return setting_unless_given(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _SMALL_BATCH_BYTES
    )


def with_session_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Return `rows` in an isolated session that uses `defaults` for unset SQL settings. Other threads are unaffected."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, str(value))
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase', 'global_temp')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    Clusters must set `spark.checkpoint.dir`. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lotlens-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or under the checkpoint directory if there is none."""
    return f"{_scope_folder.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths in a new folder that is deleted on exit.

    Intended for steps that commit their results elsewhere. DataFrames built inside the block must not be used after it.
    """
    folder = new_scratch_path(spark, "step")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` as Parquet to a new folder and return a DataFrame that reads it back."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame that reads the result.

    This truncates the lineage and gives the planner accurate size statistics, so joins broadcast the result
    if it fits under `spark.sql.autoBroadcastJoinThreshold` and shuffle it otherwise.
    """
    return write_parquet(
        rows, new_scratch_path(rows.sparkSession, "rows"), *partition_by
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it has enough partitions already."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[K], action: Callable[[K], T]
) -> dict[K, T]:
    """Apply `action` to each item using `run_concurrently` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, [partial(action, item) for item in items]),
            strict=True,
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
