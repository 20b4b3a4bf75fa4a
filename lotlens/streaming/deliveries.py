"""Incrementally update the disposition report as deliveries of raw exports arrive.

A delivery is a numbered subdirectory of the landing directory, which the sender moves into place once it is complete.
It may contain nested directories.
"""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from lotlens.plans.disposition import Disposition
from lotlens.plans.stages import MAX_CONCURRENT_DELIVERIES
from lotlens.session import map_concurrently, materialize
from lotlens.sources import filesystem
from lotlens.sources.exports import MISSING_COLUMN
from lotlens.sources.files import (
    quarantine_skipped,
    read_listed_files,
    stream_file_listing,
)
from lotlens.streaming.runner import watch_folder


def delivery_number(name: str) -> int:
    """Parse the delivery number from a `<number>@<micro-batch>` name recorded by `watch_exports`."""
    return int(name.partition("@")[0])


def watch_exports(
    job: Disposition, landing_dir: str, interval: str | None = None
) -> None:
    """Run all four stages for each delivery that has arrived since the last run, in ascending delivery order.

    Files added to an already processed delivery are handled as a separate task. Files outside a numbered
    directory are assigned to delivery 0. Empty and hidden files are quarantined.
    """
    spark = job.store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listing = materialize(batch_df)

        def read_delivery_files(name: str) -> DataFrame:
            return read_listed_files(
                listing.where(f"delivery = {delivery_number(name)}")
            )

        delivery_numbers = sorted(
            row.delivery for row in listing.select("delivery").distinct().collect()
        )
        for group in batched(delivery_numbers, MAX_CONCURRENT_DELIVERIES):
            job.process_exports(
                map_concurrently(
                    spark,
                    (f"{number}@{batch_id}" for number in group),
                    read_delivery_files,
                )
            )

    # A micro-batch only lists files. Spark's rate limiting could split a delivery, so `process_batch` throttles instead.
    relative_path = (
        f"substring(file_id, {len(filesystem.qualify_path(spark, landing_dir)) + 2})"
    )
    delivery_expr = rf"coalesce(try_cast(regexp_extract({relative_path}, r'^(-?\d+)/') AS bigint), 0) AS delivery"
    file_stream = stream_file_listing(spark, landing_dir, paced=False).selectExpr(
        "*", delivery_expr
    )
    handle_skipped = partial(
        quarantine_skipped, job.store.quarantine, landing_dir, MISSING_COLUMN
    )
    watch_folder(
        file_stream,
        f"{job.store.path}/checkpoint",
        process_batch,
        handle_skipped,
        interval,
    )
