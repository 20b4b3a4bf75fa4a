"""Read the input tables, each stored as a `<name>.parquet` file or folder in one data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import DataStreamReader

from lotlens.functions.keys import quoted
from lotlens.schemas import INPUT_TABLES
from lotlens.session import create_local_dataframe
from lotlens.sources import filesystem

PROFILE_SCHEMA = "table_name string, column_name string, present boolean, row_count bigint, max_value bigint"

BATCH_SETTING = "spark.lotlens.microBatchBytes"
DEFAULT_BATCH_BYTES = str(1 << 38)

_MAX_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Known tables use their declared schema to avoid schema inference."""
    reader = (
        spark.read.schema(INPUT_TABLES[name]) if name in INPUT_TABLES else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_existing_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the known tables that exist in `data_dir`, keyed by name."""
    names = (
        name
        for name in INPUT_TABLES
        if filesystem.exists(spark, table_path(data_dir, name))
    )
    return {name: read_table(spark, data_dir, name) for name in names}


def build_file_stream_reader(
    spark: SparkSession, rate_limited: bool = True
) -> DataStreamReader:
    """Build a stream reader for new files of any age. If `rate_limited`, a backlog is split into micro-batches.

    A file moved into a folder keeps its modification time, and by default Spark ignores files over a week old.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option(
            "maxBytesPerTrigger", spark.conf.get(BATCH_SETTING, DEFAULT_BATCH_BYTES)
        )
        if rate_limited
        else reader
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of the files that are added to it."""
    # A file stream requires a folder or a glob; the glob also matches a single-file table.
    return (
        build_file_stream_reader(spark)
        .schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views under their names and run a SQL statement.

    Each `:name` marker is bound to a value from `parameters`, which prevents SQL injection. Naive datetimes
    are bound as TIMESTAMP_NTZ to match the timestamps in the tables.
    """

    def to_sql_parameter(value: Any) -> Any:
        is_naive_datetime = isinstance(value, datetime) and value.tzinfo is None
        return (
            expr(f"TIMESTAMP_NTZ '{value.isoformat()}'") if is_naive_datetime else value
        )

    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(
        statement,
        args={
            name: to_sql_parameter(value) for name, value in (parameters or {}).items()
        },
    )


def profile_tables(
    spark: SparkSession, data_dir: str, table_columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return table existence, row count and column maximum for each (table, integer column) pair."""

    def profile_table(table: str, column: str) -> DataFrame:
        if not filesystem.exists(spark, table_path(data_dir, table)):
            return create_local_dataframe(
                spark, [(table, column, False, 0, None)], PROFILE_SCHEMA
            )
        return read_table(spark, data_dir, table).select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(True).alias("present"),
            count("*").alias("row_count"),
            F.max(quoted(column)).cast("bigint").alias("max_value"),
        )

    return reduce(
        DataFrame.unionByName,
        [profile_table(table, column) for table, column in table_columns],
    )
