"""Bin yields: the fraction of dies in each soft bin per lot, wafer or tester site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotlens.functions.keys import IS_FAILED, all_not_null_sql, product_sql
from lotlens.schemas import WAFER_KEYS

SCOPES = ("lot", "wafer", "site")
GROUP_KEYS = ("scope", "lot", "wafer", "site", "insertion")
YIELD_KEYS = (*GROUP_KEYS, "sbin", "hbin", "product_type")

PARETO_BINS = 30


def filter_known_wafers(dies_df: DataFrame) -> DataFrame:
    """Keep dies with a non-null lot, wafer and test step, and copy the test step to `insertion`."""
    return dies_df.where(all_not_null_sql("lot", "wafer", "measstep")).withColumn(
        "insertion", expr("measstep")
    )


def compute_bin_yields(
    dies_df: DataFrame, scopes: Sequence[str] = SCOPES, count: str = "count(*)"
) -> DataFrame:
    """Compute `qty` and unrounded `yield` per scope, group, soft bin, hard bin and product.

    Keys that a scope does not use are null. `yield` ignores hard bin and product, so a soft bin that is split
    across two hard bins shows its full yield on both rows. The dies are scanned once and counted before the
    first shuffle, so later steps process only counts. For pre-aggregated input, pass a sum expression as `count`.
    """
    if not set(scopes) <= set(SCOPES):
        raise ValueError(f"Scopes must be among {SCOPES}")
    key_exprs = (
        "site_no AS site",
        "measstep AS insertion",
        f"{product_sql()} AS product_type",
    )
    counts_df = dies_df.groupBy(
        "lot", "wafer", "sbin", "hbin", *map(expr, key_exprs)
    ).agg(expr(f"{count} AS count"))
    scoped_keys = {"site": expr("if(scope = 'site', site, NULL)")}
    if "lot" in scopes:
        scoped_keys["wafer"] = expr("if(scope = 'lot', NULL, wafer)")
    else:
        # No group spans multiple wafers, so the excursion operators can reuse this partitioning without a shuffle.
        counts_df = counts_df.repartition(*WAFER_KEYS)
    # Both windows share one shuffle and one sort. The RANGE frame covers the rows with the same soft bin.
    window_spec = f"PARTITION BY {', '.join(GROUP_KEYS)} ORDER BY sbin"
    bin_total = (
        f"sum(qty) OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    group_total = f"sum(qty) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return (
        counts_df.selectExpr(
            "*", f"explode(array({', '.join(map(repr, scopes))})) AS scope"
        )
        .withColumns(scoped_keys)
        .groupBy(*YIELD_KEYS)
        .agg(expr("sum(count) AS qty"))
        .selectExpr("*", f"{bin_total} / {group_total} AS yield")
    )


def compute_bin_pareto(dies_df: DataFrame, top: int = PARETO_BINS) -> DataFrame:
    """Return the `top` largest fail bins per lot and insertion, aggregating the rest into one `others` row."""
    lot_window = "PARTITION BY lot, insertion"
    agg_exprs = (
        f"if(rank <= {top:d}, string(min(sbin)), 'others') AS bin",
        "count(*) AS n_bins",
        "sum(count) AS qty",
        "sum(count) / max(dies) AS yield",
    )
    return (
        dies_df.where(all_not_null_sql("lot", "measstep"))
        .groupBy("lot", expr("measstep AS insertion"), "sbin")
        .count()
        .selectExpr("*", f"sum(count) OVER ({lot_window}) AS dies")
        .where(IS_FAILED)
        .selectExpr(
            "*",
            f"least(row_number() OVER ({lot_window} ORDER BY count DESC, sbin), {top + 1:d}) AS rank",
        )
        .groupBy("lot", "insertion", "rank")
        .agg(*map(expr, agg_exprs))
    )
