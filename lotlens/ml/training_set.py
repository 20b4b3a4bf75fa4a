"""Training data preparation: labelled rows are scaled, shuffled and checkpointed."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from lotlens.ml.scaling import Scaler
from lotlens.session import run_concurrently, get_checkpoint_dir

Label = int | str

MAX_CLASSES = 100

_MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data. `rows` has an `id`, scaled `features` and a `target`, the label's index in `labels`."""

    rows: DataFrame
    partitions: int
    scaler: Scaler
    labels: list[Label]
    class_sizes: list[int]

    @classmethod
    def from_examples(cls, examples_df: DataFrame) -> TrainingSet:
        """Build a training set from the labelled examples.

        Training can scan the rows hundreds of times. Checkpointing truncates the lineage sent with each task, and
        lets partitions from a lost executor be reloaded in the same row order.
        """
        spark = examples_df.sparkSession
        labelled_df = examples_df.where("label IS NOT NULL")
        count_labels = partial(
            labelled_df.groupBy("label").count().take, MAX_CLASSES + 1
        )
        label_counts, scaler = run_concurrently(
            spark, [count_labels, partial(Scaler.fit, labelled_df)]
        )
        if len(label_counts) > MAX_CLASSES:
            raise ValueError(f"The examples have over {MAX_CLASSES} labels")
        labels, class_sizes = map(list, zip(*sorted(label_counts)))

        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(sum(class_sizes) / _MAX_ROWS_PER_TASK),
        )
        target = array_position(lit(labels), col("label")).cast("int") - 1
        prepared_df = labelled_df.select(
            "id", scaler.scaled().alias("features"), target.alias("target")
        )
        get_checkpoint_dir(spark)
        checkpointed_df = (
            prepared_df.repartition(n_partitions, "id")
            .sortWithinPartitions("id")
            .checkpoint()
        )
        return cls(checkpointed_df, n_partitions, scaler, labels, class_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    @property
    def n_features(self) -> int:
        return len(self.scaler.mean)

    def in_tasks_of(self, min_values_per_task: int) -> DataFrame:
        """Coalesce the rows to reduce overhead when tasks would get fewer than `min_values_per_task` feature values."""
        n_partitions = self.partitions
        while (
            n_partitions > 2
            and self.n_rows * self.n_features < n_partitions * min_values_per_task
        ):
            n_partitions = math.ceil(n_partitions / 2)
        return self.rows.coalesce(n_partitions)
