import re
from collections import defaultdict

import numpy as np

from lotlens.operators import readings
from lotlens.operators.quantiles import describe_counts
from lotlens.queries.yields import parameter_quantiles
from lotlens.schemas import READINGS
from lotlens.session import create_local_dataframe
from tests.support import as_dicts, make_dies, read_table_rows, values


def test_non_numeric_readings_default_to_zero_and_constant_columns_have_zero_zscore(
    spark,
):
    batch = [{"sbin": 5, "t01": text, "t02": "0.1"} for text in ("1", "junk", "2")]
    failed_df = readings.select_failed_dies(
        make_dies(
            spark, *batch, {"sbin": 5, "t01": "9", "testprgrev": None}, {"t01": "7"}
        )
    )
    numeric_readings = readings.to_numeric_array(failed_df, ["t01", "t02", "gone"])
    zscores_df = readings.with_batch_zscores(
        failed_df.withColumn("values", numeric_readings)
    )
    assert values(zscores_df, "record_id", "zscores") == [
        (0, [0, 0, 0]),
        (1, [-1, 0, 0]),
        (2, [1, 0, 0]),
        (3, [0, 0, 0]),
    ]


def test_all_null_columns_are_dropped_unless_in_keep_list(spark):
    df = create_local_dataframe(
        spark, [(None, None, "x"), (None, None, None)], "a int, b int, `vdd.min` string"
    )
    assert readings.drop_empty_columns(df, keep=["b"]).columns == ["b", "vdd.min"]


def test_approximate_summary_has_exact_counts_and_extremes_and_bounded_rank_error(
    spark,
):
    rng = np.random.default_rng(6)
    sample_values = rng.normal(size=5000).round(3)
    counts = rng.integers(1, 30, 5000)
    counts[0] = counts.sum() // 2
    rows = [("a", *entry) for entry in zip(sample_values.tolist(), counts.tolist())] + [
        ("a", None, 4),
        ("b", None, 1),
    ]
    counts_df = create_local_dataframe(
        spark, rows, "key string, value double, count bigint"
    )
    levels = {f"p{percent}": percent / 100 for percent in range(0, 101, 5)}
    [summary] = as_dicts(
        describe_counts(counts_df, ["key"], levels, accuracy=50, shards=4)
    )
    observations = np.repeat(sample_values, counts)
    assert (summary["n_values"], summary["n_nulls"]) == (len(observations), 4)
    assert (summary["min_value"], summary["max_value"]) == (
        observations.min(),
        observations.max(),
    )
    for name, level in levels.items():
        assert (
            (observations < summary[name]).mean() - 1 / 50
            <= level
            <= (observations <= summary[name]).mean()
        )


def test_quantiles_are_within_rank_error_bound(spark, small_dir):
    numeric_readings = defaultdict(list)
    invalid_counts = defaultdict(int)
    for die in read_table_rows(small_dir, "die_results"):
        for name in READINGS:
            key = (die["producttype"] and die["producttype"][:11], name)
            text = die[name]
            if text is not None and re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" ")
            ):
                numeric_readings[key].append(float(text))
            elif text is not None:
                invalid_counts[key] += 1

    summaries = {
        (row["product_type"], row["parameter"]): row
        for row in as_dicts(parameter_quantiles(spark, small_dir))
    }
    assert summaries.keys() == numeric_readings.keys()
    for key, row in summaries.items():
        observations = np.array(numeric_readings[key])
        assert (row["n_values"], row["n_junk"]) == (
            len(observations),
            invalid_counts[key],
        )
        assert (row["min_value"], row["max_value"]) == (
            observations.min(),
            observations.max(),
        )
        for name, level in readings.QUANTILES.items():
            assert row[name] in observations
            assert (
                (observations < row[name]).mean() - 0.002
                <= level
                <= (observations <= row[name]).mean() + 0.002
            )
