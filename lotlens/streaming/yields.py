"""Incrementally update wafer yields and pass/fail results from a stream of dies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lotlens.operators.excursions import screen_wafers
from lotlens.operators.limits import DEFAULT_POLICY, LimitPolicy
from lotlens.operators.yields import filter_known_wafers
from lotlens.schemas import WAFER_BIN_KEYS, WAFER_KEYS
from lotlens.session import materialize
from lotlens.sources import filesystem
from lotlens.sources.store import KeyedTable
from lotlens.streaming.runner import run_stream

WAFER_YIELDS_SCHEMA = "lot string, wafer int, insertion string, sbin int, qty bigint, yield double, offset double, pf string"


def track_wafer_yields(
    dies: DataFrame,
    limits: DataFrame,
    output_dir: str,
    policy: LimitPolicy = DEFAULT_POLICY,
    interval: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Incrementally update `<output_dir>/wafer_yields` from a stream of dies, and return it.

    Streaming state is one counter per wafer and bin. There is no watermark, because late dies must always be counted.
    A new die changes every yield of its wafer, so each batch rewrites the affected wafers and reads only their buckets.
    `num_buckets` is fixed on the first run and defaults to one per core.
    """
    spark = dies.sparkSession
    layout_path = f"{output_dir}/layout.json"
    if not filesystem.exists(spark, layout_path):
        filesystem.write_json(
            spark,
            layout_path,
            {"buckets": num_buckets or spark.sparkContext.defaultParallelism},
        )
    bucket_expr = f"pmod(xxhash64({', '.join(WAFER_KEYS)}), {filesystem.read_json(spark, layout_path)['buckets']:d})"
    table = KeyedTable(
        spark,
        f"{output_dir}/wafer_yields",
        WAFER_BIN_KEYS,
        WAFER_YIELDS_SCHEMA,
        bucket_expr,
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        counts = materialize(batch_df)
        if table.exists():
            stored_counts = table.matching(counts.select(*WAFER_KEYS)).select(
                *counts.columns
            )
            # Totals never decrease, so the larger of the stored and streamed counts is the current one.
            counts = (
                counts.unionByName(stored_counts)
                .groupBy(*WAFER_BIN_KEYS)
                .agg(F.max("qty").alias("qty"))
            )
        table.upsert(screen_wafers(counts, WAFER_KEYS, limits, policy))

    totals = (
        filter_known_wafers(dies).groupBy(*WAFER_BIN_KEYS).agg(count("*").alias("qty"))
    )
    run_stream(totals, f"{output_dir}/checkpoint", upsert_batch, "update", interval)
    return table.read().where(col("sbin").isNotNull())
