"""Tests for root cause analysis, retest recovery and report ordering."""

from pyspark.sql import functions as F
from lotlens.operators.ordering import add_row_numbers, add_group_row_numbers
from tests.support import values

GOOD_BIN_LIMIT = {"sbin": 0, "min_ub": 1.0}


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(1000)
        .selectExpr("id", "if(id < 700, 0, id DIV 100) AS lot")
        .orderBy(F.hash("id"))
    )
    numbered = add_group_row_numbers(
        add_row_numbers(df, ["lot", "id"]), ["lot"], "position", "in_lot"
    )
    expected = [(i, i + 1, (i if i < 700 else i % 100) + 1) for i in range(1000)]
    assert values(numbered, "id", "position", "in_lot") == expected
