from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lotlens.functions import keys, numbers, parsing, patterns
from lotlens.session import create_local_dataframe
from tests.support import make_dies


def evaluate_sql(spark, build_expr, inputs, data_type="string"):
    df = create_local_dataframe(spark, [(value,) for value in inputs], f"v {data_type}")
    return [row[0] for row in df.selectExpr(build_expr("v")).collect()]


def test_number_parsing_accepts_only_decimal_literals(spark):
    valid = {"-0.31": -0.31, " +1.20E-01 ": 0.12, "5.": 5.0, ".5": 0.5}
    invalid = [
        "nan",
        "Infinity",
        "1d",
        "1f",
        "1,5",
        "",
        "n/a",
        "0x10",
        "1\n",
        "\t1",
        None,
    ]
    assert evaluate_sql(spark, parsing.number_sql, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_integer_parsing_rejects_malformed_and_overflowing_values(spark):
    actual = evaluate_sql(
        spark, parsing.integer_sql, ["05", "-3", "+7", "1.0", " 4", "2147483648", ""]
    )
    assert actual == [5, -3, 7, None, None, None, None]


def test_timestamp_parsing_rejects_invalid_and_incomplete_values(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-03-10",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00Z",
    ]
    actual = evaluate_sql(
        spark,
        parsing.time_sql,
        ["2024-03-10 02:30:00", "2024-03-10T02:30:00", *invalid],
    )
    assert actual == [datetime(2024, 3, 10, 2, 30)] * 2 + [None] * len(invalid)


def test_epoch_seconds_conversion_is_timezone_independent(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    seconds = 1710037800
    assert evaluate_sql(spark, parsing.time_from_seconds_sql, [seconds], "bigint") == [
        timestamp
    ]
    fractional_timestamp = timestamp.replace(microsecond=999999)
    assert evaluate_sql(
        spark, parsing.seconds_from_time_sql, [fractional_timestamp], "timestamp_ntz"
    ) == [seconds]


def test_fields_split_on_commas_outside_quotes(spark):
    lines = {
        "a,,c": ["a", "", "c"],
        '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""],
        '"","cut, off': ["", "cut, off"],
    }
    assert evaluate_sql(spark, parsing.fields_sql, lines) == list(lines.values())


def test_rounding_matches_numpy_on_ties(spark):
    ratios = [
        count / total for total in (64, 320, 1600, 3200) for count in range(total)
    ]
    assert (
        evaluate_sql(spark, numbers.rounded, ratios, "double")
        == np.round(ratios, 5).tolist()
    )


def test_rounding_normalizes_negative_zero(spark):
    assert str(evaluate_sql(spark, numbers.rounded, [-0.000004], "double")) == "[0.0]"


def test_test_mode_abbreviates_known_categories_and_skips_nulls(spark):
    null_fields = dict.fromkeys(("measstep", "submeasstep", "meascategory"))
    dies = make_dies(
        spark,
        {"meascategory": "ANALYSIS"},
        {"meascategory": "OTHER"},
        {"submeasstep": None},
        null_fields,
    )
    assert [row[0] for row in dies.selectExpr(keys.TEST_MODE).collect()] == [
        "S11X",
        "S11OTHER",
        "S1P",
        "",
    ]


def test_string_array_sql_preserves_special_characters(spark):
    names = ["it's", "back\\slash", "${spark.app.name}", "a`b.c"]
    assert spark.range(1).selectExpr(keys.string_array_sql(names)).first()[0] == names


@pytest.mark.parametrize(
    ("codebook", "first"), [("none_first", "none"), ("none_last", "Center")]
)
def test_pattern_codes_round_trip_through_codebook(spark, codebook, first):
    name_col = patterns.pattern_name(col("id").cast("int"), lit(codebook))
    rows = (
        spark.range(10)
        .select(name_col, patterns.pattern_code(name_col, codebook))
        .collect()
    )
    assert rows[0][0] == first
    assert [code for _, code in rows] == [*range(9), None]
