"""Validate incoming STDF logs before they are used."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from lotlens.stdf.framing import (
    TRUNCATED,
    UNREADABLE,
    schema_with_file_id,
    split_logs_into_chunks,
    iter_pieces,
    iter_record_offset_batches,
    get_type_codes,
)
from lotlens.stdf.layouts import (
    UNKNOWN_RECORD,
    Layouts,
    build_name_lookup,
    standard_layouts,
)

UNFINISHED, OK = "unfinished", "ok"

_COUNTED_RECORDS = {"unknown_records": UNKNOWN_RECORD, "wafers": "WIR", "dies": "PRR"}
_COUNT_COLUMNS = ("bytes", "records", *_COUNTED_RECORDS, "unread_bytes")


def _summarize_log(
    log: memoryview, big_endian: bool | None, names: list[str], name_lookup: np.ndarray
) -> dict:
    counts, end_offset, last_record = np.zeros(len(names), np.int64), 0, None
    for offsets in iter_record_offset_batches(log, big_endian):
        name_indices = name_lookup[get_type_codes(log, offsets[:-1])]
        counts += np.bincount(name_indices, minlength=len(names))
        end_offset = offsets[-1]
        last_record = names[name_indices[-1]]
    type_counts = {
        column: counts[names.index(name)] for column, name in _COUNTED_RECORDS.items()
    }
    sizes = {
        "bytes": len(log),
        "records": counts.sum(),
        "unread_bytes": len(log) - end_offset,
    }
    return {
        "big_endian": big_endian,
        "last_record": last_record,
        **sizes,
        **type_counts,
    }


def audit_logs(files: DataFrame, layouts: Layouts | None = None) -> DataFrame:
    """Return each file's counts and `status`: unreadable, truncated, unfinished (no closing MRR) or ok."""
    layouts = layouts or standard_layouts()
    count_ddl = (f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = schema_with_file_id(
        files, "piece bigint, big_endian boolean, last_record string", *count_ddl
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, name_lookup = build_name_lookup(layouts)
        for batch in batches:
            chunks = zip(
                batch.select(["file_id", "piece"]).to_pylist(),
                iter_pieces(batch),
                strict=True,
            )
            rows = [
                key | _summarize_log(log, big_endian, names, name_lookup)
                for key, (big_endian, log) in chunks
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    last_record_sql = "max_by(last_record, piece) FILTER (WHERE last_record IS NOT NULL) AS last_record"
    status_sql = f"""CASE WHEN big_endian IS NULL THEN '{UNREADABLE}' WHEN unread_bytes > 0 THEN '{TRUNCATED}'
                      WHEN last_record != 'MRR' THEN '{UNFINISHED}' ELSE '{OK}' END"""
    return (
        split_logs_into_chunks(files)
        .mapInArrow(summarize_chunks, schema)
        .groupBy("file_id", "big_endian")
        .agg(
            expr(last_record_sql),
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
        )
        .selectExpr("file_id", f"{status_sql} AS status", "big_endian", *_COUNT_COLUMNS)
    )
