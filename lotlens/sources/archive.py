"""Archived deliveries: tables with one row per delivered file, which can be replayed into a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, format_string, lit, octet_length

from lotlens.session import new_scratch_path, spread
from lotlens.sources import filesystem
from lotlens.sources.files import (
    as_oversized_files,
    get_chunk_bytes,
    sanitize_file_name,
    as_whole_files,
    write_files,
)


def read_archived_files(archive: DataFrame) -> DataFrame:
    """Convert an archive to a files DataFrame, extracting oversized files so each can be split across tasks."""
    spark = archive.sparkSession
    contents_df = archive.select("file_id", "content")
    is_oversized = octet_length("content") > get_chunk_bytes(spark)
    if contents_df.where(is_oversized).isEmpty():
        return as_whole_files(spread(contents_df))
    folder = filesystem.qualify_path(spark, new_scratch_path(spark, "oversized"))
    extracted_df = write_files(
        contents_df.where(is_oversized).selectExpr(
            "string(file_id) AS file_name", "content"
        ),
        folder,
    )
    listing_df = extracted_df.selectExpr(
        "bigint(file_name) AS file_id", "bytes AS length", "file_name"
    )
    oversized_df = as_oversized_files(
        listing_df.withColumn("path", concat(lit(f"{folder}/"), "file_name"))
    )
    return as_whole_files(spread(contents_df.where(~is_oversized))).unionByName(
        oversized_df
    )


def restore_deliveries(archive: DataFrame, folder: str | None = None) -> str:
    """Extract an archive to `<folder>/<batch_no>/<file_id>_<file_name>` and return the folder."""
    spark = archive.sparkSession
    folder = folder or new_scratch_path(spark, "landing")
    filesystem.make_folder(spark, folder)
    relative_path = format_string(
        "%d/%d_%s", "batch_no", "file_id", sanitize_file_name(col("file_name"))
    )
    write_files(archive.select(relative_path.alias("file_name"), "content"), folder)
    return folder


def with_archive_ids(df: DataFrame) -> DataFrame:
    """Replace the restored file path in `file_id` with the original archive ID parsed from the file name."""
    return df.withColumn(
        "file_id",
        expr("bigint(substring_index(substring_index(file_id, '/', -1), '_', 1))"),
    )
