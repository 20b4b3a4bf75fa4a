"""Find record boundaries in a log, and split oversized logs into chunks of complete records.

A log has no sync markers, so a single task must scan a file's record headers sequentially. For an oversized log
that task does only this scan, in constant memory; the chunks are then decoded in parallel across the cluster.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotlens.sources.files import open_file, get_chunk_bytes, split_by_size

HEADER_BYTES = 4

# Statuses for a file that is not a readable log or that ends mid-record.
UNREADABLE, TRUNCATED = "unreadable", "truncated"

# A log starts with a FAR record, whose first body byte is 1 in a big-endian log and 2 in a little-endian one.
BIG_ENDIAN_CPU, LITTLE_ENDIAN_CPU = 1, 2
_BYTE_ORDER_SIGNATURES = {
    bytes([0, 10, BIG_ENDIAN_CPU]): True,
    bytes([0, 10, LITTLE_ENDIAN_CPU]): False,
}
_MIN_LOG_BYTES = 6

# Emit a batch of records after scanning this many bytes.
RECORD_BATCH_BYTES = 1 << 21

_CHUNK_SCHEMA = "piece bigint, first_idx bigint, opening binary, content binary"


def is_big_endian(file_header: bytes) -> bool | None:
    """Detect a log's byte order from its first bytes. Return None if the file is not a readable log."""
    return (
        _BYTE_ORDER_SIGNATURES.get(file_header[2:5])
        if len(file_header) >= _MIN_LOG_BYTES
        else None
    )


def iter_record_offset_batches(
    log: bytes | memoryview, big_endian: bool | None
) -> Iterator[np.ndarray]:
    """Yield one array per batch of complete records: their start offsets, then the end offset of the last record."""
    unpack_length = struct.Struct(">H" if big_endian else "<H").unpack_from
    position, size = 0, len(log)
    while big_endian is not None:
        offsets = [position]
        stop = min(position + RECORD_BATCH_BYTES, size - HEADER_BYTES)
        while position <= stop:
            position += HEADER_BYTES + unpack_length(log, position)[0]
            offsets.append(position)
        if position > size:
            offsets.pop()
        if len(offsets) < 2:
            return
        yield np.array(offsets)


def schema_with_file_id(df: DataFrame, *columns: str) -> StructType:
    """Build a schema from the `file_id` field of `df` (a path or a number) followed by the DDL `columns`."""
    return StructType([df.schema["file_id"], *StructType.fromDDL(", ".join(columns))])


def split_logs_into_chunks(files: DataFrame) -> DataFrame:
    """Return one row per chunk: `file_id`, `piece` number, first record index, file header (`opening`) and `content`.

    A normal-sized log is a single chunk. Bytes after the last complete record stay in the last chunk.
    """
    regular_files, oversized_files = split_by_size(files)
    return (
        whole_logs_as_chunks(regular_files)
        if oversized_files is None
        else whole_logs_as_chunks(regular_files).unionByName(
            split_logs(oversized_files)
        )
    )


def whole_logs_as_chunks(files: DataFrame) -> DataFrame:
    """Return each normal-sized file as a single chunk, with the schema of `split_logs_into_chunks`."""
    file_header_sql = f"substring(content, 1, {_MIN_LOG_BYTES}) AS opening"
    return files.selectExpr(
        "file_id", "0L AS piece", "0L AS first_idx", file_header_sql, "content"
    )


def split_logs(oversized_files: DataFrame) -> DataFrame:
    """Split oversized files into chunks, with the schema of `split_logs_into_chunks`."""
    spark = oversized_files.sparkSession
    chunk_bytes = get_chunk_bytes(spark)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            for chunk_idx, chunk in enumerate(_split_log(file["path"], chunk_bytes)):
                yield pa.RecordBatch.from_pylist(
                    [{"file_id": file["file_id"], "piece": chunk_idx, **chunk}]
                )

    paths = oversized_files.select("file_id", "path").repartition(
        spark.sparkContext.defaultParallelism
    )
    return paths.mapInArrow(
        split_files, schema_with_file_id(oversized_files, _CHUNK_SCHEMA)
    ).repartition("file_id", "piece")


def _split_log(path: str, chunk_bytes: int) -> Iterator[dict]:
    with open_file(path) as stream:
        file_header = remainder = stream.read(_MIN_LOG_BYTES)
        big_endian, record_count = is_big_endian(file_header), 0
        while block := stream.read(chunk_bytes):
            content = remainder + block
            offset_batches = list(iter_record_offset_batches(content, big_endian))
            end = (
                len(content)
                if big_endian is None
                else offset_batches[-1][-1] if offset_batches else 0
            )
            yield {
                "first_idx": record_count,
                "opening": file_header,
                "content": content[:end],
            }
            record_count, remainder = (
                record_count + sum(len(offsets) - 1 for offsets in offset_batches),
                content[end:],
            )
        yield {"first_idx": record_count, "opening": file_header, "content": remainder}


def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple[bool | None, memoryview]]:
    """Yield the byte order and content of each chunk in a batch from `split_logs_into_chunks`."""
    for file_header, content in zip(
        batch["opening"].to_pylist(), batch["content"], strict=True
    ):
        yield is_big_endian(file_header), memoryview(content.as_buffer() or b"")


def get_type_codes(log: memoryview, offsets: np.ndarray) -> np.ndarray:
    """Return `256 * type + subtype` for the records starting at `offsets`."""
    data = np.frombuffer(log, np.uint8)
    return data[offsets + 2].astype(np.int32) * 256 + data[offsets + 3]
