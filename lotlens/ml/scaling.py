"""Feature standardisation using the mean and population standard deviation of the training rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotlens.operators.readings import compute_column_stats
from lotlens.sources import filesystem


@dataclass(frozen=True)
class Scaler:
    """A standard scaler. Unlike MLlib's, it uses the population std and a scale of 1 for constant features."""

    mean: list[float]
    scale: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        stats = compute_column_stats(df, "features", sample=False).collect()
        if not stats:
            raise ValueError("There are no training rows")
        return cls(stats[0].mean, [std or 1.0 for std in stats[0].std])

    def scaled(self, features_col: str = "features") -> Column:
        mean_sql, scale_sql = (
            ", ".join(f"{value!r}D" for value in values)
            for values in (self.mean, self.scale)
        )
        return expr(
            f"transform({features_col}, (value, i) -> (value - array({mean_sql})[i]) / array({scale_sql})[i])"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", self.scaled())

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        return cls(**filesystem.read_json(spark, path))
