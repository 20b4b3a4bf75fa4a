"""Tests for yields and the limits derived from them, using cases small enough to verify by hand."""

from datetime import datetime

import pytest

from lotlens.operators.limits import (
    LimitPolicy,
    apply_edits,
    apply_limits,
    limits_from_dies,
    merge_limits,
)
from lotlens.operators.yields import compute_bin_pareto, compute_bin_yields
from tests.support import PRODUCT, make_dies, make_limits, values


def make_lots_of_100(spark, *fail_counts):
    """Create one 100-die lot per fail count, with that many dies in bin 5 and the rest in bin 0."""
    bins = [
        (lot, sbin, n)
        for lot, count in enumerate(fail_counts)
        for sbin, n in ((5, count), (0, 100 - count))
    ]
    return make_dies(
        spark, *({"lot": f"L_{lot}", "sbin": sbin, "n": n} for lot, sbin, n in bins)
    )


def test_full_soft_bin_yield_is_reported_for_each_hard_bin(spark):
    dies = make_dies(
        spark,
        {"n": 6},
        {"sbin": None},
        {"n": 2, "sbin": 5, "hbin": 2},
        {"sbin": 5, "hbin": 3},
    )
    actual = values(compute_bin_yields(dies, ["wafer"]), "sbin", "qty", "yield")
    assert actual == [(None, 1, 0.1), (0, 6, 0.6), (5, 1, 0.3), (5, 2, 0.3)]


def test_unknown_scope_raises_value_error(spark):
    with pytest.raises(ValueError, match="Scopes"):
        compute_bin_yields(make_dies(spark), ["reticle"])


def test_pareto_aggregates_small_bins_as_others(spark):
    dies = make_dies(
        spark,
        {"n": 10},
        *({"sbin": sbin, "n": n} for sbin, n in {9: 4, 3: 2, 2: 2, 7: 2}.items()),
    )
    actual = values(
        compute_bin_pareto(dies, top=2), "rank", "bin", "n_bins", "qty", "yield"
    )
    assert actual == [
        (1, "9", 1, 4, 0.2),
        (2, "2", 1, 2, 0.1),
        (3, "others", 2, 4, 0.2),
    ]


def test_bounds_apply_margin_sigma_and_floors(spark):
    limits = limits_from_dies(make_lots_of_100(spark, 1, 2, 3)).where("sbin = 5")
    assert values(limits, "scope", "units", "mean", "std", "default_ub", "min_ub") == [
        ("lot", 3, 0.02, 0.01, 0.0802, 0.0802),
        ("site", 1, 0.02, 0.0, 0.0202, 0.15),
        ("wafer", 1, 0.02, 0.0, 0.0202, 0.0202),
    ]


def test_policy_sets_family_formula_and_floor(spark):
    policy = LimitPolicy(family="POWER", sigma=3, margin=0.5, floor=0.07)
    limit = limits_from_dies(make_lots_of_100(spark, 1, 2, 3), policy).where(
        "sbin = 5 AND scope = 'lot'"
    )
    actual = values(limit, "family", "default_ub_formula", "default_ub", "min_ub")
    assert actual == [("POWER", "mean + (mean * 0.5 + std * 3)", 0.06, 0.07)]


@pytest.mark.parametrize(
    ("strict", "units"), [(False, [(0, 3), (5, 4)]), (True, [(0, 2), (5, 1)])]
)
def test_baseline_excludes_outlier_lots(spark, strict, units):
    limits = limits_from_dies(
        make_lots_of_100(spark, 80, 60, 40, 20), LimitPolicy(strict=strict)
    )
    assert values(limits.where("scope = 'lot'"), "sbin", "units") == units


def test_lots_are_weighted_equally_regardless_of_run_count(spark):
    repeated_runs = [
        {"lot": "A", "sbin": 5, "testprgname": name} for name in ("P1", "P2")
    ]
    dies = make_dies(
        spark, *repeated_runs, {"lot": "B", "sbin": 5}, {"lot": "B", "n": 4}
    )
    assert values(
        limits_from_dies(dies).where("sbin = 5 AND scope = 'wafer'"), "mean"
    ) == [0.6]


def test_bound_precedence_is_custom_then_computed_then_default(spark):
    dies = make_dies(spark, {"n": 85}, *({"sbin": sbin, "n": 5} for sbin in (1, 2, 3)))
    limits = make_limits(
        spark,
        {"sbin": 2, "min_ub": 0.08},
        {"sbin": 3, "min_ub": 0.08, "custom_ub": 0.03},
    )
    assert values(
        apply_limits(compute_bin_yields(dies, ["wafer"]), limits),
        "sbin",
        "bound_source",
        "offset",
        "pf",
    ) == [
        (0, "default", -0.84, "fail"),
        (1, "default", -0.04, "fail"),
        (2, "computed", 0.03, "pass"),
        (3, "custom", -0.02, "fail"),
    ]


@pytest.mark.parametrize(("match_product", "bound"), [(False, 0.5), (True, 0.7)])
def test_products_share_first_limit_unless_match_product_is_set(
    spark, match_product, bound
):
    limits = make_limits(
        spark,
        {"sbin": 0, "min_ub": 0.7},
        {"sbin": 0, "min_ub": 0.5, "product_type": "AAA"},
    )
    offsets = apply_limits(
        compute_bin_yields(make_dies(spark, {}), ["wafer"]),
        limits,
        match_product=match_product,
    )
    assert values(offsets, "product_type", "bound") == [(PRODUCT, bound)]


def test_offset_that_rounds_to_zero_passes(spark):
    limits = make_limits(spark, {"sbin": 0, "min_ub": 0.999996})
    assert values(
        apply_limits(compute_bin_yields(make_dies(spark, {}), ["wafer"]), limits),
        "offset",
        "pf",
    ) == [(0.0, "pass")]


def test_merge_preserves_custom_bounds_and_unmatched_rows(spark):
    existing = make_limits(
        spark, {"sbin": 1, "min_ub": 0.1, "custom_ub": 0.3}, {"sbin": 2, "min_ub": 0.2}
    )
    updates = make_limits(spark, {"sbin": 1, "min_ub": 0.5}, {"sbin": 3, "min_ub": 0.6})
    assert values(
        merge_limits(existing, updates),
        "sbin",
        "min_ub",
        "custom_ub",
        "previous_min_ub",
        "action",
    ) == [
        (1, 0.5, 0.3, 0.1, "updated"),
        (2, 0.2, None, 0.2, "kept"),
        (3, 0.6, None, None, "inserted"),
    ]


def test_apply_edits_uses_latest_edit_and_is_idempotent(spark):
    existing = make_limits(
        spark, *({"sbin": sbin, "min_ub": 0.1, "custom_ub": 0.9} for sbin in (1, 2, 3))
    )
    changes = [
        (9, 1, 1, 0.2),
        (2, 2, 1, 0.3),
        (3, 2, 1, 0.4),
        (4, 1, 2, None),
        (5, 1, 4, 0.5),
        (6, 1, 5, None),
    ]
    edits = spark.createDataFrame(
        [
            (edit_id, datetime(2024, 1, day), PRODUCT, "wafer", "S1", sbin, bound)
            for edit_id, day, sbin, bound in changes
        ],
        [
            "edit_id",
            "edited_at",
            "product_type",
            "scope",
            "insertion",
            "sbin",
            "custom_ub",
        ],
    )
    edited = apply_edits(existing, edits)
    assert values(edited, "sbin", "min_ub", "custom_ub", "action") == [
        (1, 0.1, 0.4, "set"),
        (2, 0.1, None, "cleared"),
        (3, 0.1, 0.9, "kept"),
        (4, 0.01, 0.5, "inserted"),
    ]
    reapplied = apply_edits(edited.drop("edit_id", "action"), edits)
    assert values(reapplied, "sbin", "min_ub", "custom_ub") == values(
        edited, "sbin", "min_ub", "custom_ub"
    )
