"""Read delivered files, write files from executors and quarantine rejected files.

A *files DataFrame* has the columns `file_id`, `is_oversized`, `length`, `digest`, `content` and `path`. When read from
a folder, `file_id` is the file's path. Oversized files are never loaded fully into memory: they have a `path` instead
of `content`, and format-specific readers split them into chunks that are parsed in parallel across the cluster.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    substring,
    when,
)

from lotlens.session import create_local_dataframe, materialize, small_arrow_batches
from lotlens.sources import filesystem
from lotlens.sources.store import StoredTable
from lotlens.sources.tables import build_file_stream_reader

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = "file_name string, bytes bigint, md5 string"

CHUNK_BYTES_SETTING = "spark.lotlens.pieceBytes"
DEFAULT_CHUNK_BYTES = 1 << 25

# About four Spark input splits. Spark sorts files by size, so coalescing further would skew the largest onto one task.
_MAX_FILES_PER_TASK = 128
_MIN_BYTES_PER_TASK = 1 << 19

HIDDEN_NAME = "hidden_name"

# Marker files written by Spark, Hadoop and this library: success markers, checksums and in-progress writes.
_MARKER_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.(crc|draft))(/|$)"
)
_HIDDEN_PATH_PATTERN = re.compile("/[._]")

_MAX_NAME_LENGTH = 80
_READ_BUFFER_BYTES = 1 << 22


def get_chunk_bytes(spark: SparkSession) -> int:
    """Return the chunk size in bytes, which is also the threshold above which a file is oversized."""
    return int(spark.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES)))


def as_whole_files(df: DataFrame) -> DataFrame:
    """Build a files DataFrame from rows with a `file_id` and string or binary `content`."""
    metadata_exprs = (
        "false AS is_oversized",
        "bigint(octet_length(content)) AS length",
        "sha2(content, 256) AS digest",
    )
    return df.selectExpr("file_id", *metadata_exprs, "content", "string(NULL) AS path")


def as_oversized_files(df: DataFrame) -> DataFrame:
    """Build a files DataFrame from rows with a `file_id`, a `length` and a `path` that executors can read."""

    @arrow_udf("string")
    def compute_digests(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_file_digest(path, "sha256") for path in paths.to_pylist()],
            pa.string(),
        )

    metadata_df = df.select(
        "file_id", lit(True).alias("is_oversized"), "length", "path"
    )
    return metadata_df.withColumns(
        {"digest": compute_digests("path"), "content": lit(None)}
    )


def estimate_num_tasks(spark: SparkSession, num_files: int, num_bytes: int) -> int:
    """Estimate the number of tasks needed for the given file count and total size."""
    return max(
        spark.sparkContext.defaultParallelism,
        num_bytes // get_chunk_bytes(spark),
        num_files // _MAX_FILES_PER_TASK,
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` except those in `list_skipped_files`, coalescing small files into fewer tasks."""
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    # Spark pushes `_metadata` filters down to the file listing, so only one of the two scans opens each file.
    is_oversized = col("_metadata.file_size") > get_chunk_bytes(spark)
    whole_df, oversized_df = (
        scan.where(predicate).selectExpr("path AS file_id", "*")
        for predicate in (~is_oversized, is_oversized)
    )
    files_df = as_whole_files(whole_df).unionByName(as_oversized_files(oversized_df))
    return files_df.coalesce(
        estimate_num_tasks(spark, *filesystem.get_folder_size(spark, folder))
    )


def stream_file_listing(
    spark: SparkSession, folder: str, paced: bool = True
) -> DataFrame:
    """Stream the `file_id` and `length` of new files without reading them. Producers must move in completed files."""
    reader = (
        build_file_stream_reader(spark, paced)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
    )
    return (
        reader.option("recursiveFileLookup", True)
        .load(folder)
        .selectExpr("path AS file_id", "length")
    )


def read_listed_files(listing_df: DataFrame) -> DataFrame:
    """Read the files in a materialized listing of `file_id` and `length` into a files DataFrame."""
    spark = listing_df.sparkSession
    chunk_bytes = get_chunk_bytes(listing_df.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                cumulative_bytes // chunk_bytes
                for cumulative_bytes in accumulate(batch["length"].to_pylist())
            )
            for _, group in groupby(
                zip(chunk_ids, batch["file_id"].to_pylist()), itemgetter(0)
            ):
                paths = [path for _, path in group]
                yield pa.record_batch(
                    {
                        "file_id": paths,
                        "content": [_read_file_bytes(path) for path in paths],
                    }
                )

    num_files, num_bytes = listing_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    num_tasks = min(
        estimate_num_tasks(spark, num_files, num_bytes),
        1 + num_bytes // _MIN_BYTES_PER_TASK + num_files // _MAX_FILES_PER_TASK,
    )
    small_df = (
        listing_df.where(col("length") <= chunk_bytes)
        .select("file_id", "length")
        .repartition(num_tasks, "file_id")
    )
    whole_df = as_whole_files(
        small_df.mapInArrow(read_partition, "file_id string, content binary")
    )
    oversized_df = listing_df.where(col("length") > chunk_bytes).withColumn(
        "path", col("file_id")
    )
    return whole_df.unionByName(as_oversized_files(oversized_df))


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_id` and `is_hidden` for each file under `folder` that Spark's readers skip.

    Spark skips zero-byte files and any file or subfolder whose name starts with `_` or `.`. Marker files from Spark's
    own writes are excluded from the result. The listing runs on the executors, one subfolder at a time.
    """
    location = filesystem.qualify_path(spark, folder)
    entry_schema = "name string, is_folder boolean, is_hidden boolean"

    def list_entries(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(location)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for subfolder in batch["name"].filter(batch["is_folder"]).to_pylist():
                entries = []
                for entry in fs.get_file_info(
                    arrow_fs.FileSelector(root + subfolder, recursive=recursive)
                ):
                    name = entry.path[len(root) :]
                    is_hidden = bool(_HIDDEN_PATH_PATTERN.search(name))
                    if (
                        is_hidden or not entry.size if entry.is_file else not recursive
                    ) and not _MARKER_FILE_PATTERN.search(name):
                        entries.append(
                            {
                                "name": name,
                                "is_folder": not entry.is_file,
                                "is_hidden": is_hidden,
                            }
                        )
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    root_df = create_local_dataframe(
        spark,
        [("", True, False)] if filesystem.is_folder(spark, folder) else [],
        entry_schema,
    )
    top_level_df = root_df.mapInArrow(partial(list_entries, False), entry_schema)
    skipped_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(partial(list_entries, True), entry_schema)
    return skipped_df.select(
        concat(lit(location), "name").alias("file_id"), "is_hidden"
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-hidden, zero-byte files under `folder` as a files DataFrame."""
    return as_whole_files(
        list_skipped_files(spark, folder)
        .where("NOT is_hidden")
        .withColumn("content", lit(b""))
    )


def split_by_size(files_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split files into (whole, oversized). The second element is None in the common case of no oversized files."""
    oversized_df = files_df.where("is_oversized")
    return (
        (files_df, None)
        if oversized_df.isEmpty()
        else (files_df.where("NOT is_oversized"), oversized_df)
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by content digest, keeping the lowest `file_id`. Only digests and IDs are shuffled to pick it."""
    unique_ids_df = (
        files_df.groupBy("digest")
        .agg(expr("min(file_id) AS file_id"))
        .select("file_id")
    )
    return files_df.join(materialize(unique_ids_df), "file_id", "left_semi")


def quarantine(table: StoredTable, rejected: DataFrame) -> None:
    """Append rejected files to the quarantine table, skipping any already recorded with the same `status`.

    Oversized files are recorded without their content. Source files are not modified.
    """
    df = rejected.select("file_id", "status", "content")
    is_new_table = not table.exists()
    staged_part = table.stage(
        df
        if is_new_table
        else df.join(table.read(), ["file_id", "status"], "left_anti")
    )
    if is_new_table or not staged_part.rows.isEmpty():
        table.commit(staged_part)


def quarantine_skipped(table: StoredTable, folder: str, status_if_empty: str) -> None:
    """Quarantine the files from `list_skipped_files`. Hidden files may be incomplete uploads, so they are not read."""
    status = when(col("is_hidden"), HIDDEN_NAME).otherwise(status_if_empty)
    content = when(~col("is_hidden"), lit(b""))
    quarantine(
        table,
        list_skipped_files(table.spark, folder).withColumns(
            {"status": status, "content": content}
        ),
    )


def sanitize_file_name(name: Column) -> Column:
    """Replace non-portable characters in a file name and truncate it. Different inputs may collide."""
    return substring(regexp_replace(name, r"[^A-Za-z0-9._-]", "-"), 1, _MAX_NAME_LENGTH)


def _resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path, since Python tasks cannot access the JVM."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading inside a task."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _read_file_bytes(location: str) -> bytes:
    with open_file(location) as stream:
        return stream.read()


def _compute_file_digest(location: str, algorithm: str) -> str:
    digest = hashlib.new(algorithm, usedforsecurity=False)
    with open_file(location) as stream:
        while block := stream.read(_READ_BUFFER_BYTES):
            digest.update(block)
    return digest.hexdigest()


def write_file(location: str, chunks: Iterable[pa.Buffer | bytes]) -> tuple[int, str]:
    """Write to a hidden temporary file, then rename it. Retries are idempotent: an identical existing file is accepted."""
    fs, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
            size += len(chunk)
    if fs.get_file_info(path).type == arrow_fs.FileType.NotFound:
        fs.move(temp_path, path)
    else:
        fs.delete_file(temp_path)
        if _compute_file_digest(location, "md5") != digest.hexdigest():
            raise FileExistsError(f"{path} already holds other content")
    return size, digest.hexdigest()


def write_files(
    chunks_df: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Write the `content` of each `file_name` and return a listing with `bytes` and `md5`.

    Without `order_by`, each row is a whole file. With it, a file's rows are sorted and streamed through the
    writing task, so files can be much larger than memory. Each file is written atomically.
    """
    location = filesystem.qualify_path(chunks_df.sparkSession, folder)
    if order_by:
        chunks_df = chunks_df.repartition("file_name").sortWithinPartitions(
            "file_name", *order_by
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (name.as_py(), content.as_buffer())
            for batch in batches
            for name, content in zip(*batch.columns)
        )
        written_files = [
            (name, *write_file(f"{location}/{name}", map(itemgetter(1), file_rows)))
            for name, file_rows in groupby(rows, itemgetter(0))
        ]
        if written_files:
            yield pa.record_batch(
                list(map(list, zip(*written_files))),
                names=["file_name", "bytes", "md5"],
            )

    contents_df = chunks_df.selectExpr("file_name", "binary(content) AS content")
    with small_arrow_batches(chunks_df.sparkSession):
        return materialize(contents_df.mapInArrow(write_partition, LISTING_SCHEMA))
