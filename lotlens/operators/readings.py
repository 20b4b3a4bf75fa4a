"""Parse and profile parametric readings, and standardise them within each batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType

from lotlens.functions.keys import (
    IS_FAILED,
    TP_VERSION,
    product_sql,
    quoted,
    string_array_sql,
)
from lotlens.functions.parsing import number_sql
from lotlens.operators.joins import join_null_safe
from lotlens.operators.quantiles import describe_counts
from lotlens.schemas import PROGRAM_KEYS, READINGS
from lotlens.session import materialize, spread

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def to_numeric_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Combine `columns` into an array of doubles. Nulls, NaN, unparseable strings and missing columns become 0."""
    column_types = {field.name: field.dataType for field in df.schema}

    def to_double_sql(name: str) -> str:
        if name not in column_types:
            return "0D"
        if isinstance(column_types[name], StringType):
            return f"coalesce({number_sql(quoted(name))}, 0D)"
        return f"coalesce(nanvl(CAST({quoted(name)} AS double), 0D), 0D)"

    return expr(f"array({', '.join(map(to_double_sql, columns))})")


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Split an array column into one named column per element."""
    return [
        expr(f"{array_col}[{index}] AS {quoted(name)}")
        for index, name in enumerate(names)
    ]


def select_failed_dies(dies_df: DataFrame) -> DataFrame:
    """Select the failed dies (retest candidates) and add their product, program version and first-run bin."""
    return dies_df.where(IS_FAILED).withColumns(
        {
            "product_type": expr(product_sql()),
            "tp_version": expr(TP_VERSION),
            "sbin_run1": col("sbin"),
        }
    )


def compute_column_stats(
    df: DataFrame, array_col: str, group_cols: Sequence[str] = (), sample: bool = True
) -> DataFrame:
    """Compute the element-wise `mean` and `std` of `array_col` per group. Constant elements have a std of exactly 0."""
    metrics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics("count", *metrics).summary(array_to_vector(array_col))
    variance = "variance[i]" if sample else "variance[i] * (count - 1) / count"
    return (
        # Grouping by a constant returns no rows for empty input, on which Summarizer would otherwise fail.
        df.groupBy(*group_cols or [lit(True)])
        .agg(summary.alias("summary"))
        .select(
            *group_cols,
            "summary.count",
            *(vector_to_array(f"summary.{name}").alias(name) for name in metrics),
        )
        .selectExpr(
            *group_cols,
            "transform(min, (low, i) -> if(low < max[i], mean[i], low)) AS mean",
            f"transform(min, (low, i) -> if(low < max[i], nanvl(sqrt({variance}), 0D), 0D)) AS std",
        )
    )


def with_batch_zscores(
    df: DataFrame, array_col: str = "values", group_cols: Sequence[str] = PROGRAM_KEYS
) -> DataFrame:
    """Add element-wise `zscores` of `array_col` using each group's mean and sample std. Constant elements score 0.

    The statistics are aggregated and joined back, which tolerates skew across products. Both passes read a
    materialized copy of `df` to avoid scanning and parsing the source dies twice.
    """
    materialized_df = materialize(df)
    stats_df = materialize(
        compute_column_stats(materialized_df, array_col, group_cols).withColumnsRenamed(
            {"mean": "_mean", "std": "_std"}
        )
    )
    zscores = f"transform({array_col}, (value, i) -> if(_std[i] > 0, (value - _mean[i]) / _std[i], 0D))"
    return join_null_safe(materialized_df, stats_df, group_cols).selectExpr(
        "* EXCEPT (_mean, _std)", f"{zscores} AS zscores"
    )


def compute_parameter_stats(
    dies_df: DataFrame, parameters: Sequence[str] = READINGS
) -> DataFrame:
    """Compute exact counts, min and max, and the `QUANTILES` of the readings per product and parameter.

    Readings are quantised, so most values repeat. They are counted first so that each is parsed only once.
    """
    explode_sql = (
        f"posexplode(array({', '.join(map(quoted, parameters))})) AS (position, text)"
    )
    counts_df = (
        dies_df.selectExpr(f"{product_sql()} AS product_type", *map(quoted, parameters))
        .transform(spread)
        .selectExpr("product_type", explode_sql)
        .where("text IS NOT NULL")
        .groupBy("product_type", "position", "text")
        .count()
        .selectExpr(
            "*",
            f"{string_array_sql(parameters)}[position] AS parameter",
            f"{number_sql('text')} AS value",
        )
    )
    return describe_counts(
        counts_df, ["product_type", "parameter"], QUANTILES
    ).withColumnRenamed("n_nulls", "n_junk")


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop all-null columns, except those listed in `keep`."""
    non_null_counts = df.selectExpr(
        f"array({', '.join(f'count({quoted(name)})' for name in df.columns)})"
    ).first()[0]
    return df.select(
        *(
            quoted(name)
            for name, count in zip(df.columns, non_null_counts)
            if count or name in keep
        )
    )
