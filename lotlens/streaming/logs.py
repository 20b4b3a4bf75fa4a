"""Ingest STDF logs as testers write them to a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from lotlens.session import run_concurrently, materialize
from lotlens.sources.files import (
    quarantine,
    quarantine_skipped,
    read_listed_files,
    stream_file_listing,
)
from lotlens.sources.store import StoredTable
from lotlens.stdf.audit import audit_logs
from lotlens.stdf.framing import UNREADABLE
from lotlens.stdf.results import die_table
from lotlens.streaming.runner import watch_folder

_BIN_KEYS = ("lot", "insertion", "sbin")
_LOADED_FILES_SCHEMA = "digest string, file_id string"
_WAFER_COUNTS_SCHEMA = "lot string, insertion string, sbin int, file_id string, wafer_id string, dies bigint"


class LogStore:
    """Output tables for log ingestion. `loaded_files` is written last and serves as the batch's commit marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.dies = StoredTable(spark, f"{path}/dies")
        self.wafer_counts = StoredTable(spark, f"{path}/wafer_counts")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        self.loaded_files = StoredTable(spark, f"{path}/loaded_files")

    def load(self, listing: DataFrame, batch_id: int) -> None:
        """Decode the listed files, deduplicating by content hash within and across batches. Logs are not copied."""
        if self.loaded_files.has(batch_id=batch_id):
            return
        digests = materialize(
            read_listed_files(materialize(listing)).select(
                "file_id", "length", "digest"
            )
        )
        new_digests = materialize(
            digests.groupBy("digest", "length")
            .agg(F.min("file_id").alias("file_id"))
            .join(
                self.loaded_files.read_or_empty(_LOADED_FILES_SCHEMA),
                "digest",
                "left_anti",
            )
        )
        new_files = read_listed_files(new_digests)

        def load_dies() -> None:
            self.dies.append(die_table(new_files), batch_id=batch_id)
            counts = (
                self.dies.read(batch_id=batch_id)
                .groupBy(*_BIN_KEYS, "file_id", "wafer_id")
                .count()
            )
            self.wafer_counts.append(
                counts.withColumnRenamed("count", "dies"), batch_id=batch_id
            )

        def quarantine_unreadable() -> None:
            unreadable = new_digests.join(
                audit_logs(new_files).where(f"status = '{UNREADABLE}'"),
                "file_id",
                "left_semi",
            )
            with_duplicates = materialize(
                digests.join(unreadable, "digest", "left_semi")
            )
            quarantine(
                self.quarantine,
                read_listed_files(with_duplicates).withColumn(
                    "status", lit(UNREADABLE)
                ),
            )

        run_concurrently(self.spark, [load_dies, quarantine_unreadable])
        self.loaded_files.append(new_digests.drop("length"), batch_id=batch_id)

    def bin_counts(self) -> DataFrame:
        """Count dies, distinct files and distinct wafers per lot, insertion and soft bin."""
        return (
            self.wafer_counts.read_or_empty(_WAFER_COUNTS_SCHEMA)
            .groupBy(*_BIN_KEYS)
            .agg(
                F.sum("dies").alias("dies"),
                count_distinct("file_id").alias("files"),
                count_distinct("wafer_id").alias("wafers"),
            )
        )


def watch_logs(store: LogStore, landing_dir: str, interval: str | None = None) -> None:
    """Load the logs that have arrived in `landing_dir` since the last run. Empty and hidden files are quarantined."""
    handle_skipped = partial(
        quarantine_skipped, store.quarantine, landing_dir, UNREADABLE
    )
    watch_folder(
        stream_file_listing(store.spark, landing_dir),
        f"{store.path}/checkpoint",
        store.load,
        handle_skipped,
        interval,
    )
