"""Write typed records as little-endian STDF logs.

Records are encoded and concatenated into size-bounded chunks in parallel across the cluster. Only the final step,
which writes a file's chunks to storage in order, runs as one task per file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string
from pyspark.sql.types import StructType

from lotlens.functions.keys import quoted
from lotlens.session import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    small_arrow_batches,
)
from lotlens.sources.files import LISTING_SCHEMA, sanitize_file_name, write_files
from lotlens.stdf.audit import audit_logs
from lotlens.stdf.decoding import scatter
from lotlens.stdf.encoding import concatenate, encode_records
from lotlens.stdf.framing import LITTLE_ENDIAN_CPU
from lotlens.stdf.layouts import Layouts, standard_layouts
from lotlens.stdf.tables import build_record_tables

# Rows whose positions differ only in this many low-order bits belong to the same chunk.
PIECE_BITS = 14


def encode(
    df: DataFrame, keep_cols: Sequence[str], layouts: Layouts | None = None
) -> DataFrame:
    """Serialize each row's records into a binary `content` column, and return it with `keep_cols`.

    Records are struct columns named after their type. Multiple non-null records in a row are concatenated
    in column order.
    """
    layouts = layouts or standard_layouts()
    used_layouts = [layouts[name] for name in df.columns if name in layouts]
    schema = StructType([df.schema[name] for name in keep_cols]).add(
        "content", "binary"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [pa.nulls(len(batch), pa.large_binary())]
            for layout in used_layouts:
                if len(rows := np.flatnonzero(batch[layout.name].is_valid())):
                    arrays.append(
                        scatter(
                            encode_records(layout, batch[layout.name].take(rows)),
                            rows,
                            len(batch),
                        )
                    )
            yield batch.select(list(keep_cols)).append_column(
                "content", concatenate(*arrays).cast(pa.binary())
            )

    return df.selectExpr(
        *keep_cols, *(quoted(layout.name) for layout in used_layouts)
    ).mapInArrow(encode_batches, schema)


def write_logs(
    encoded: DataFrame,
    output_dir: str,
    log_keys: Sequence[str],
    sections: Sequence[str] = (),
    position: str = "rec_idx",
) -> DataFrame:
    """Write one log per `log_keys` group, ordered by `sections` and then by the unique integer column `position`.

    Returns each log's `file_name`, `bytes` and `md5`.
    """
    chunks = encoded.groupBy(
        *log_keys, *sections, expr(f"{position} >> {PIECE_BITS} AS piece")
    ).agg(expr(f"listagg(content) WITHIN GROUP (ORDER BY {position}) AS content"))
    return write_files(
        chunks.withColumn("file_name", build_log_file_name(*log_keys)),
        output_dir,
        [*sections, "piece"],
    )


def build_log_file_name(*columns: str) -> Column:
    """Build a readable file name. A hash suffix distinguishes keys that differ only in case or special characters."""
    keys = ", ".join(columns)
    prefix = sanitize_file_name(expr(f"concat_ws('_', 'log', {keys})"))
    return format_string(
        "%s_%s.stdf", prefix, expr(f"left(sha2(to_json(struct({keys})), 256), 24)")
    )


def write_typed_logs(
    tables: Mapping[str, DataFrame], output_dir: str, layouts: Layouts | None = None
) -> DataFrame:
    """Write typed tables, keyed by record name, as one log per `file_id`, and return each log's name, size and MD5."""

    def encode_table(name: str, table: DataFrame) -> DataFrame:
        if name == "FAR":
            table = table.withColumn(
                "CPU_TYPE", expr(f"nvl2(CPU_TYPE, {LITTLE_ENDIAN_CPU}, NULL)")
            )
        records = table.selectExpr(
            "file_id", "rec_idx", f"struct(* EXCEPT (file_id)) AS {quoted(name)}"
        )
        return encode(records, ["file_id", "rec_idx"], layouts)

    return write_logs(
        reduce(DataFrame.union, map(encode_table, tables, tables.values())),
        output_dir,
        ["file_id"],
    )


def rewrite_little_endian(
    files: DataFrame, output_dir: str, layouts: Layouts | None = None
) -> DataFrame:
    """Re-encode every readable log as little-endian. Records of unknown types cannot be converted and are dropped."""
    spark, layouts = files.sparkSession, layouts or standard_layouts()

    def rewrite() -> DataFrame:
        tables = {
            name: table
            for name, table in build_record_tables(files, layouts).items()
            if name in layouts
        }
        return (
            write_typed_logs(tables, output_dir, layouts)
            if tables
            else create_local_dataframe(spark, [], LISTING_SCHEMA)
        )

    count_exprs = ("records - unknown_records AS records", "unknown_records AS dropped")
    with small_arrow_batches(spark):
        audit_df = audit_logs(files, layouts).selectExpr(
            "file_id", "big_endian AS was_big_endian", *count_exprs
        )
        audit_df, written_files = run_concurrently(
            spark, [partial(materialize, audit_df), rewrite]
        )
    return audit_df.withColumn("file_name", build_log_file_name("file_id")).join(
        written_files, "file_name"
    )
