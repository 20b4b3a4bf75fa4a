"""Helpers for running streaming queries with a `foreachBatch` handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lotlens.session import scratch_scope, setting_unless_given

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> None:
    """Process all available input and return, or run until stopped if given an `interval` such as "5 minutes".

    Intermediate tables are cleaned up at the end of each micro-batch.
    """

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    # Cap listing parallelism, or a file stream would start one task per new file just to look up its size.
    with setting_unless_given(
        stream.sparkSession,
        _LISTING_PARALLELISM_KEY,
        stream.sparkSession.sparkContext.defaultParallelism,
    ):
        writer.foreachBatch(handle_batch_with_cleanup).trigger(
            **trigger
        ).start().awaitTermination()


def watch_folder(
    file_stream: DataFrame,
    checkpoint_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    handle_skipped: Callable[[], None],
    interval: str | None = None,
) -> None:
    """Run a file stream with `run_stream`, calling `handle_skipped` for files that the streaming source ignores.

    `handle_skipped` runs once when the query ends, and also after every micro-batch if `interval` is set.
    """

    def handle_batch_and_skipped(batch_df: DataFrame, batch_id: int) -> None:
        handle_batch(batch_df, batch_id)
        handle_skipped()

    run_stream(
        file_stream,
        checkpoint_dir,
        handle_batch_and_skipped if interval else handle_batch,
        interval=interval,
    )
    handle_skipped()
