"""Build one table per record type from STDF logs, and profile their fields."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.functions.keys import quoted
from lotlens.session import (
    map_concurrently,
    create_local_dataframe,
    materialize,
    small_arrow_batches,
    write_parquet,
)
from lotlens.stdf.layouts import (
    NUMBER_TYPES,
    UNKNOWN_RECORD,
    Field,
    Layouts,
    standard_layouts,
)
from lotlens.stdf.records import decode_table, scan_records

FIELD_PROFILE_SCHEMA = (
    "rec_name string, field string, records bigint, filled bigint, n_values bigint, min_value double, "
    "max_value double, text_bytes bigint"
)

# Most record types occur once or twice per log. Coalesce to about this many rows to avoid tiny tasks and small files.
_MIN_RECORDS_PER_TASK = 25_000


def build_record_tables(
    files: DataFrame, layouts: Layouts | None = None
) -> dict[str, DataFrame]:
    """Return a typed table per record type present, keyed by name. `UNK` holds unknown records with their raw bodies.

    The logs are scanned once, and the records are materialized partitioned by type.
    """
    layouts = layouts or standard_layouts()
    with small_arrow_batches(files.sparkSession):
        raw_df = materialize(scan_records(files, layouts), "rec_name")
    counts = dict(raw_df.groupBy("rec_name").count().collect())

    def build_table(name: str) -> DataFrame:
        records = raw_df.where(col("rec_name") == name).coalesce(
            math.ceil(counts[name] / _MIN_RECORDS_PER_TASK)
        )
        return (
            records.drop("rec_name")
            if name == UNKNOWN_RECORD
            else decode_table(records, layouts[name])
        )

    return map_concurrently(
        files.sparkSession, sorted(counts, key=counts.get, reverse=True), build_table
    )


def write_record_tables(
    files: DataFrame, output_dir: str, layouts: Layouts | None = None
) -> dict[str, DataFrame]:
    """Write each record table to `<output_dir>/<record name>` as Parquet and return the written tables by name."""
    tables = build_record_tables(files, layouts)
    return map_concurrently(
        files.sparkSession,
        tables,
        lambda name: write_parquet(tables[name], f"{output_dir}/{name}"),
    )


def _build_value_and_length_sql(kind: str, value: str) -> tuple[str | None, str | None]:
    """Return SQL for the numeric value and byte length of `value`, with None where not applicable to `kind`."""
    if kind in NUMBER_TYPES:
        return f"nanvl(double({value}), NULL)", None
    if kind == "Vn":
        return (
            f"nanvl({value}.number, NULL)",
            f"coalesce(length({value}.text), length({value}.data), 0)",
        )
    return None, f"length({value}.data)" if kind == "Dn" else f"length({value})"


def _build_profile_sql(field: Field) -> str:
    """Return SQL for a struct of the aggregates `filled`, `n_values`, `min_value`, `max_value` and `text_bytes`."""
    column = quoted(field.name)
    if field.count or field.kind == "Vn":
        entries = (
            f"filter({column}, v -> v.code != 0)" if field.kind == "Vn" else column
        )
        number, size = _build_value_and_length_sql(field.kind, "v")
        n_values = f"coalesce(sum(array_size({entries})), 0)"
        row_min, row_max = (
            number and f"{fn}(transform({entries}, v -> {number}))"
            for fn in ("array_min", "array_max")
        )
        size = size and f"aggregate({entries}, 0, (total, v) -> total + {size})"
    else:
        row_min, size = _build_value_and_length_sql(field.kind, column)
        n_values, row_max = f"count({column})", row_min
    min_max = f"min({row_min}), max({row_max})" if row_min else "NULL, NULL"
    text_bytes = f"coalesce(sum({size}), 0)" if size else "0"
    return f"struct(count({column}), {n_values}, {min_max}, {text_bytes}) AS {column}"


def profile_fields(
    spark: SparkSession, tables: Mapping[str, DataFrame], layouts: Layouts | None = None
) -> DataFrame:
    """Compute the non-null count, value count, min, max and total bytes for each record type and field."""
    layouts = layouts or standard_layouts()

    def profile_table(name: str) -> list[tuple]:
        fields = layouts[name].fields
        row_count, *field_stats = (
            tables[name]
            .selectExpr("count(*)", *map(_build_profile_sql, fields))
            .collect()[0]
        )
        return [
            (name, field.name, row_count, *stats)
            for field, stats in zip(fields, field_stats, strict=True)
        ]

    profiles = map_concurrently(
        spark, (name for name in tables if name in layouts), profile_table
    )
    return create_local_dataframe(
        spark, (row for rows in profiles.values() for row in rows), FIELD_PROFILE_SCHEMA
    )
