"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.operators.excursions import REPORT_COLUMNS
from lotlens.plans import training
from lotlens.plans.disposition import Disposition
from lotlens.queries.inputs import seeded_store
from lotlens.session import run_concurrently, new_scratch_path
from lotlens.sources.archive import restore_deliveries
from lotlens.sources.tables import read_table, stream_table
from lotlens.streaming.deliveries import delivery_number, watch_exports
from lotlens.streaming.logs import LogStore, watch_logs
from lotlens.streaming.predictions import score_arriving_maps, track_pattern_summary
from lotlens.streaming.yields import track_wafer_yields

STREAM_ENSEMBLE = replace(
    training.PATTERN_ENSEMBLE, learners=(training.COMPACT_NETWORK,)
)


def stream_bin_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each wafer's bin yields and pass/fail results from the stream of dies."""
    dies = stream_table(spark, data_dir, "die_results")
    limits = read_table(spark, data_dir, "stored_limits")
    return track_wafer_yields(dies, limits, new_scratch_path(spark, "yields"))


def stream_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the disposition report as each delivery of raw exports arrives in the landing directory."""
    archive = read_table(spark, data_dir, "export_files")
    store, landing_dir = run_concurrently(
        spark,
        [partial(seeded_store, spark, data_dir), partial(restore_deliveries, archive)],
    )
    watch_exports(Disposition(store), landing_dir)
    reports = store.with_batch_numbers(store.report(), delivery_number)
    return reports.select("task_id", "batch_no", *REPORT_COLUMNS)


def stream_stdf_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate STDF files from the landing directory, and return die counts per lot and bin."""
    store = LogStore(spark, new_scratch_path(spark, "logs"))
    watch_logs(store, restore_deliveries(read_table(spark, data_dir, "stdf_files")))
    return store.bin_counts()


def stream_pattern_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to predict the pattern of each streamed wafer map."""
    scratch_dir = new_scratch_path(spark, "patterns")
    examples = training.split_examples(
        training.build_pattern_examples(read_table(spark, data_dir, "wafer_maps"))
    )
    STREAM_ENSEMBLE.fit(training.filter_training_rows(examples)).save(
        spark, f"{scratch_dir}/model"
    )
    predictions = score_arriving_maps(
        stream_table(spark, data_dir, "wafer_maps"), f"{scratch_dir}/model", scratch_dir
    )
    splits = examples.select(col("id").alias("map_id"), "split")
    return predictions.join(splits, "map_id").select(
        "map_id", "label", "split", "predicted", "confidence"
    )


def stream_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily counts and accuracy per predicted pattern from the scoring log stream."""
    return track_pattern_summary(
        stream_table(spark, data_dir, "scoring_log"), new_scratch_path(spark, "summary")
    )
