"""Parse a DataFrame of log files into raw records and decode them to typed records, in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from lotlens.functions.keys import quoted
from lotlens.session import materialize
from lotlens.stdf.decoding import (
    binary_array,
    decode_bodies,
    gather,
    offsets_of,
    scatter,
)
from lotlens.stdf.framing import (
    HEADER_BYTES,
    RECORD_BATCH_BYTES,
    TRUNCATED,
    UNREADABLE,
    schema_with_file_id,
    split_logs_into_chunks,
    iter_pieces,
    iter_record_offset_batches,
    get_type_codes,
)
from lotlens.stdf.layouts import (
    Field,
    Layout,
    Layouts,
    build_name_lookup,
    standard_layouts,
)

RAW_RECORD_SCHEMA = "rec_idx bigint, rec_name string, rec_typ int, rec_sub int, rec_len int, big_endian boolean, body binary"


def _iter_raw_batches(
    batches: Iterator[pa.RecordBatch],
    layouts: Layouts,
    only: Collection[str] | None = None,
    on_damage: Callable[[object, str, int], None] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield raw records, with their `piece`, from `split_logs_into_chunks` batches. Small logs share a batch.

    `on_damage` is called with the file ID, status and unread byte count of each chunk that cannot be fully read.
    """
    names, name_lookup = build_name_lookup(layouts)
    type_mask = np.array([only is None or name in only for name in names])[name_lookup]

    def build_batch(
        chunks: pa.RecordBatch, buffered: list[tuple[np.ndarray, ...]]
    ) -> pa.RecordBatch:
        rows, record_indices, codes, sizes, big_endian, bodies = map(
            np.concatenate, zip(*buffered)
        )
        return pa.record_batch(
            {
                "file_id": chunks["file_id"].take(rows),
                "piece": chunks["piece"].take(rows),
                "rec_idx": record_indices,
                "rec_name": pa.array(names).take(name_lookup[codes]),
                "rec_typ": codes >> 8,
                "rec_sub": codes & 0xFF,
                "rec_len": sizes,
                "big_endian": big_endian,
                "body": binary_array(bodies, offsets_of(sizes)),
            }
        )

    for batch in batches:
        buffered, scanned_bytes = [], 0
        for row, (big_endian, chunk) in enumerate(iter_pieces(batch)):
            next_idx, end = batch["first_idx"][row].as_py(), 0
            for offsets in iter_record_offset_batches(chunk, big_endian):
                codes = get_type_codes(chunk, offsets[:-1])
                selected = np.flatnonzero(type_mask[codes])
                sizes = np.diff(offsets)[selected] - HEADER_BYTES
                bodies = gather(
                    np.frombuffer(chunk, np.uint8),
                    offsets[selected] + HEADER_BYTES,
                    sizes,
                )
                flags = np.full(len(selected), big_endian)
                buffered.append(
                    (
                        np.full(len(selected), row),
                        next_idx + selected,
                        codes[selected],
                        sizes,
                        flags,
                        bodies,
                    )
                )
                next_idx = next_idx + len(codes)
                scanned_bytes = scanned_bytes + offsets[-1] - end
                end = offsets[-1]
                if scanned_bytes >= RECORD_BATCH_BYTES:
                    yield build_batch(batch, buffered)
                    buffered, scanned_bytes = [], 0
            if on_damage and (big_endian is None or end < len(chunk)):
                status = UNREADABLE if big_endian is None else TRUNCATED
                on_damage(batch["file_id"][row].as_py(), status, len(chunk) - end)
        if buffered:
            yield build_batch(batch, buffered)


def to_column_ddl(fields: Sequence[Field]) -> list[str]:
    return [f"{quoted(field.name)} {field.spark_type}" for field in fields]


def scan_records(
    files: DataFrame, layouts: Layouts | None = None, strict: bool = False
) -> DataFrame:
    """Return one row per complete record, with its `file_id`, index in the file, name, header and raw `body`.

    Unreadable files produce no rows, and truncated files produce the records before the truncation. With `strict`,
    either case fails the job.
    """
    return _scan(files, layouts or standard_layouts(), strict).where(
        "rec_idx IS NOT NULL"
    )


def scan_records_with_errors(
    files: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Scan once and return the records, plus the `status` and `unread_bytes` of unreadable and truncated files."""
    scanned = materialize(_scan(files, standard_layouts(), strict))
    errors = scanned.where("rec_idx IS NULL").groupBy(
        "file_id", expr("rec_name AS status")
    )
    return scanned.where("rec_idx IS NOT NULL"), errors.agg(
        expr("sum(rec_len) AS unread_bytes")
    )


def _scan(files: DataFrame, layouts: Layouts, strict: bool) -> DataFrame:
    """Return raw records plus an error row per unread byte range, with null `rec_idx` and the status in `rec_name`."""
    schema = schema_with_file_id(files, RAW_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = []

        def handle_error(file_id: object, status: str, unread_bytes: int) -> None:
            if strict:
                raise ValueError(f"STDF file {file_id} is {status}")
            errors.append(
                {"file_id": file_id, "rec_name": status, "rec_len": unread_bytes}
            )

        for records in _iter_raw_batches(batches, layouts, on_damage=handle_error):
            yield records.select(arrow_schema.names).cast(arrow_schema)
        yield pa.RecordBatch.from_pylist(errors, arrow_schema)

    return split_logs_into_chunks(files).mapInArrow(scan_batches, schema)


def iter_typed_batches(
    batches: Iterator[pa.RecordBatch],
    layouts: Layouts,
    fields_by_type: Mapping[str, Sequence[Field]],
) -> Iterator[pa.RecordBatch]:
    """Decode `split_logs_into_chunks` batches into `read_typed` rows, preserving input order."""

    def decode(records: pa.RecordBatch, name: str) -> pa.Array:
        rows = np.flatnonzero(pc.equal(records["rec_name"], name))
        big_endian = np.asarray(records["big_endian"])[rows]
        columns = decode_bodies(
            layouts[name], fields_by_type[name], records["body"].take(rows), big_endian
        )
        return scatter(
            pa.StructArray.from_arrays(list(columns.values()), list(columns)),
            rows,
            len(records),
        )

    for records in _iter_raw_batches(batches, layouts, only=fields_by_type):
        keys = {
            name: records[name] for name in ("file_id", "piece", "rec_idx", "rec_name")
        }
        yield pa.record_batch(
            keys | {name: decode(records, name) for name in fields_by_type}
        )


def read_typed(
    files: DataFrame,
    fields: Mapping[str, Sequence[str] | None],
    layouts: Layouts | None = None,
) -> DataFrame:
    """Read the selected record types as `file_id`, `piece`, `rec_idx`, `rec_name` and one struct column per type.

    `fields` maps each record type to the fields to decode, or to None for all. Structs of other types, and fields
    missing from a record body, are null. Unselected records and fields are pruned in the task that reads the log.
    """
    layouts = layouts or standard_layouts()
    fields_by_type = {
        name: layouts[name].select(field_names) for name, field_names in fields.items()
    }
    structs = (
        f"{quoted(name)} struct<{', '.join(to_column_ddl(selected))}>"
        for name, selected in fields_by_type.items()
    )
    schema = schema_with_file_id(
        files, "piece bigint, rec_idx bigint, rec_name string", *structs
    )
    arrow_schema = to_arrow_schema(schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            records.cast(arrow_schema)
            for records in iter_typed_batches(batches, layouts, fields_by_type)
        )

    return split_logs_into_chunks(files).mapInArrow(read_batches, schema)


def decode_table(records: DataFrame, layout: Layout) -> DataFrame:
    """Decode `scan_records` rows of a single record type into a flat table keyed by file and record index.

    The layout's `leftovers` columns follow its fields, so decoding is lossless.
    """
    fields = (*layout.fields, *layout.leftovers())
    schema = schema_with_file_id(records, "rec_idx bigint", *to_column_ddl(fields))
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = decode_bodies(
                layout, fields, batch["body"], np.asarray(batch["big_endian"])
            )
            columns = [batch["file_id"], batch["rec_idx"], *decoded.values()]
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return records.selectExpr("file_id", "rec_idx", "big_endian", "body").mapInArrow(
        decode_batches, schema
    )
