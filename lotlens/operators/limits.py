"""Compute, merge and apply control limits, which are upper bounds on a bin's yield.

Every bin gets an upper bound, including the good bin. `offset` is the bound minus the yield, so a negative offset
means the bin is out of control.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nvl2

from lotlens.functions.keys import (
    INSERTION_LENGTH,
    IS_FAILED,
    IS_GOOD,
    TEST_MODE,
    all_not_null_sql,
    insertion_sql,
    product_sql,
)
from lotlens.functions.numbers import double, rounded
from lotlens.operators.yields import compute_bin_yields
from lotlens.schemas import LIMIT_KEYS, LOT_STATS_SCHEMA, column_names
from lotlens.session import materialize

LIMIT_COLUMNS = column_names(LOT_STATS_SCHEMA)

VERDICT = "if(offset < 0, 'fail', 'pass')"


@dataclass(frozen=True)
class LimitPolicy:
    """Settings for the upper bound `mean + (mean * margin + std * sigma)` and its floor.

    The baseline excludes good-bin yields between `max_fail_yield` and `min_good_yield`. With `strict` set, it
    includes only good-bin yields of at least `min_good_yield` and fail-bin yields of at most `max_fail_yield`.
    The floors are also the default bounds for bins that have no limit.
    """

    family: str = "FAM1"
    sigma: float = 6.0
    site_sigma: float = 7.0
    margin: float = 0.01
    floor: float = 0.01
    site_floor: float = 0.15
    min_good_yield: float = 0.6
    max_fail_yield: float = 0.2
    strict: bool = False
    insertion_length: int = INSERTION_LENGTH

    def floor_sql(self) -> str:
        return f"if(scope = 'site', {double(self.site_floor)}, {double(self.floor)})"

    def bound_sql(self) -> str:
        sigma = f"if(scope = 'site', {double(self.site_sigma)}, {double(self.sigma)})"
        return f"mean + (mean * {double(self.margin)} + std * {sigma})"

    def formula_sql(self) -> str:
        format_formula = "'mean + (mean * {:g} + std * {:g})'".format
        return f"if(scope = 'site', {format_formula(self.margin, self.site_sigma)}, {format_formula(self.margin, self.sigma)})"

    def in_baseline_sql(self) -> str:
        is_high = f"yield >= {double(self.min_good_yield)}"
        is_low = f"yield <= {double(self.max_fail_yield)}"
        return f"({IS_GOOD} AND {is_high}) OR ({IS_FAILED} {'AND' if self.strict else 'OR'} {is_low})"


DEFAULT_POLICY = LimitPolicy()


def baseline_rows(
    yields_df: DataFrame, runs_df: DataFrame, policy: LimitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select the baseline yield rows and join each to every product run for its lot and insertion.

    `unit` is the lot, wafer number or site number, depending on scope. Wafer and site numbers are pooled across lots.
    """
    unit_sql = """CASE WHEN scope = 'lot' THEN lot WHEN scope = 'wafer' THEN string(wafer)
                   WHEN wafer IS NOT NULL THEN string(site) END"""
    products_df = (
        runs_df.where(all_not_null_sql("lot", "product_type"))
        .selectExpr(
            "lot",
            f"{insertion_sql(length=policy.insertion_length)} AS insertion",
            "product_type",
        )
        .distinct()
    )
    return (
        yields_df.selectExpr(
            "scope", "lot", "insertion", "sbin", "yield", f"{unit_sql} AS unit"
        )
        .where(f"{all_not_null_sql('sbin', 'unit')} AND ({policy.in_baseline_sql()})")
        .join(products_df, ["lot", "insertion"])
    )


def unit_yields(baseline_df: DataFrame) -> DataFrame:
    """Compute the baseline row count (`rows`) and average yield (`unit_yield`) per limit key and unit."""
    return baseline_df.groupBy(*LIMIT_KEYS, "unit").agg(
        expr("count(*) AS rows"), expr("avg(yield) AS unit_yield")
    )


def baseline_statistics(baseline_df: DataFrame) -> DataFrame:
    """Compute the unit count and the mean and sample std of the units' average yields per limit key."""
    agg_exprs = (
        "count(*) AS units",
        "avg(unit_yield) AS mean",
        "coalesce(stddev_samp(unit_yield), 0D) AS std",
    )
    return unit_yields(baseline_df).groupBy(*LIMIT_KEYS).agg(*map(expr, agg_exprs))


def control_limits(
    yields_df: DataFrame, runs_df: DataFrame, policy: LimitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute limits from unrounded yields and their runs, returning the `lot_stats` columns followed by `units`."""
    return (
        baseline_statistics(baseline_rows(yields_df, runs_df, policy))
        .withColumns({"family": lit(policy.family), "bound": expr(policy.bound_sql())})
        .selectExpr(
            "family",
            *LIMIT_KEYS,
            f"{rounded('mean')} AS mean",
            f"{rounded('std')} AS std",
            f"{policy.formula_sql()} AS default_ub_formula",
            f"{rounded('bound')} AS default_ub",
            f"{rounded(f'greatest(bound, {policy.floor_sql()})')} AS min_ub",
            "double(NULL) AS custom_ub",
            "units",
        )
    )


def limits_from_dies(
    dies_df: DataFrame, policy: LimitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute `control_limits` directly from dies, deriving both yields and runs from a single scan."""
    run_keys = ("lot", "producttype", "measstep", "submeasstep", "meascategory")
    counts_df = materialize(
        dies_df.groupBy(*run_keys, "wafer", "site_no", "sbin", "hbin").agg(
            expr("count(*) AS dies")
        )
    )
    runs_df = counts_df.selectExpr(
        "lot", f"{product_sql()} AS product_type", f"{TEST_MODE} AS test_mode"
    )
    return control_limits(
        compute_bin_yields(counts_df, count="sum(dies)"), runs_df, policy
    )


def apply_limits(
    yields_df: DataFrame,
    limits_df: DataFrame,
    policy: LimitPolicy = DEFAULT_POLICY,
    match_product: bool = False,
) -> DataFrame:
    """Add `bound`, `bound_source`, `offset` and `pf` to unrounded yields, and round `yield`.

    An engineer's custom bound overrides the computed one, and a missing limit defaults to the policy's floor.
    Unless `match_product` is set, all products share the limit of the product that sorts first. Pass or fail
    is determined from the rounded offset.
    """
    join_keys = [key for key in LIMIT_KEYS if match_product or key != "product_type"]
    bounds_df = limits_df.groupBy(*join_keys).agg(
        expr("min_by(struct(custom_ub, min_ub), product_type) AS _limit")
    )
    bound_sql = f"coalesce(_limit.custom_ub, _limit.min_ub, {policy.floor_sql()})"
    return (
        yields_df.join(bounds_df, join_keys, "left")
        .selectExpr(
            *(
                f"{rounded(name)} AS yield" if name == "yield" else name
                for name in yields_df.columns
            ),
            f"{bound_sql} AS bound",
            "nvl2(_limit.custom_ub, 'custom', nvl2(_limit.min_ub, 'computed', 'default')) AS bound_source",
            f"{rounded(f'{bound_sql} - yield')} AS offset",
        )
        .selectExpr("*", f"{VERDICT} AS pf")
    )


def merge_limits(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert new limits into the stored limits, preserving custom bounds and limits absent from `updates_df`.

    Adds `previous_min_ub` and `action` (updated, inserted or kept).
    """
    value_cols = [name for name in LIMIT_COLUMNS if name not in LIMIT_KEYS]
    old_df = stored_df.selectExpr(
        *LIMIT_KEYS, f"struct({', '.join(value_cols)}) AS old"
    )
    new_df = updates_df.selectExpr(
        *LIMIT_KEYS, f"struct({', '.join(value_cols)}) AS new"
    )
    merge_exprs = {name: f"coalesce(new, old).{name}" for name in value_cols} | {
        "custom_ub": "old.custom_ub"
    }
    return old_df.join(new_df, list(LIMIT_KEYS), "full").selectExpr(
        *(f"{merge_exprs.get(name, name)} AS {name}" for name in LIMIT_COLUMNS),
        "old.min_ub AS previous_min_ub",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END AS action",
    )


def apply_edits(
    stored_df: DataFrame, edits_df: DataFrame, policy: LimitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Set or clear custom bounds using the latest edit per key. New keys get the policy's floor as `min_ub`.

    Adds the applied `edit_id` and `action` (kept, set, cleared or inserted).
    """
    latest_edits_df = edits_df.groupBy(*LIMIT_KEYS).agg(
        expr("max(struct(edited_at, edit_id, custom_ub)) AS edit")
    )
    action_sql = """CASE WHEN edit IS NULL THEN 'kept' WHEN is_stored IS NULL THEN 'inserted'
                     WHEN edit.custom_ub IS NULL THEN 'cleared' ELSE 'set' END"""
    return (
        stored_df.selectExpr("*", "true AS is_stored")
        .join(latest_edits_df, list(LIMIT_KEYS), "full")
        .where("is_stored OR edit.custom_ub IS NOT NULL")
        .withColumns(
            {
                "family": nvl2("is_stored", "family", lit(policy.family)),
                "min_ub": expr(f"nvl2(is_stored, min_ub, {policy.floor_sql()})"),
                "custom_ub": expr("nvl2(edit, edit.custom_ub, custom_ub)"),
            }
        )
        .selectExpr(
            *LIMIT_COLUMNS, "edit.edit_id AS edit_id", f"{action_sql} AS action"
        )
    )
