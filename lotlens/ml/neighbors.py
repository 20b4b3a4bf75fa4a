"""Nearest neighbour search for training sets of any size, without broadcasting them or materialising all row pairs.

Training rows are partitioned into cells around k-means pivots. A query first searches its own cell, which
bounds the distance to its k-th neighbour, and then only the cells that the triangle inequality cannot prune
(Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce", VLDB 2012). Large cells are split
into blocks and their queries into buckets (the `lane` column), so that each comparison involves one block and one
query bucket, both of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import mul
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile, xxhash64

from lotlens.ml.distances import (
    cells_by_distance,
    cells_within_radius,
    find_nearest_rows,
    distance_to_pivot,
)
from lotlens.ml.splits import SEED
from lotlens.ml.training_set import TrainingSet
from lotlens.session import materialize
from lotlens.sources import filesystem
from lotlens.vectors import to_matrix

_INDEX_SCHEMA = "id bigint, target int, features array<double>, cell int"
_CANDIDATES_SCHEMA = (
    "id bigint, neighbor_id bigint, target int, distance double, cell int"
)

_SAMPLE_ROWS_PER_CELL = 256
_PIVOT_ITERATIONS = 6
_MIN_BLOCK_ROWS = 2048
_MAX_TASKS_PER_CORE = 8


def _cell_lookup_sql(values: Sequence[int]) -> str:
    return f"array({', '.join(map(str, values))})[cell]"


def _cell_sizes(df: DataFrame, n_cells: int) -> list[int]:
    sizes = dict(df.groupBy("cell").count().collect())
    return [sizes.get(cell, 0) for cell in range(n_cells)]


def _fit_pivots(training_set: TrainingSet, n_cells: int) -> np.ndarray:
    """Fit k-means centroids on a deduplicated sample. A single cell uses the origin, as the rows are standardised."""
    if n_cells == 1:
        return np.zeros((1, training_set.n_features))
    is_sampled = (
        f"pmod(xxhash64(id), {training_set.n_rows}) < {n_cells * _SAMPLE_ROWS_PER_CELL}"
    )
    sample_df = (
        training_set.rows.where(is_sampled)
        .select("features")
        .distinct()
        .sortWithinPartitions("features")
    )
    kmeans = KMeans(k=n_cells, maxIter=_PIVOT_ITERATIONS, initMode="random", seed=SEED)
    return np.unique(
        kmeans.fit(
            sample_df.select(array_to_vector("features").alias("features"))
        ).clusterCenters(),
        axis=0,
    )


@dataclass(frozen=True)
class KNearestNeighbors:
    """A k-nearest neighbours classifier with inverse-distance weighting.

    The size settings only affect how the work is partitioned. A task holds at most about `block_rows` training rows
    and as many queries. The number of cells is the square root of the row count, which balances routing cost against
    search cost, subject to a minimum of about `cell_rows` rows per cell.
    """

    k: int = 5
    cell_rows: int = 196_608
    block_rows: int = 262_144
    name: ClassVar[str] = "knn"

    def fit(self, training_set: TrainingSet) -> NeighborIndex:
        pivots = _fit_pivots(
            training_set,
            math.ceil(
                training_set.n_rows
                / max(self.cell_rows, math.sqrt(training_set.n_rows))
            ),
        )
        # Among rows with identical features, only the k smallest ids can ever be neighbours.
        duplicate_rank = (
            "row_number() OVER (PARTITION BY hash(features), features ORDER BY id)"
        )
        index_df = materialize(
            training_set.rows.selectExpr("*", f"{duplicate_rank} AS copy")
            .where(f"copy <= {self.k:d}")
            .select(
                "id",
                "target",
                "features",
                cells_by_distance(pivots, 1)[0].alias("cell"),
            )
        )
        sizes = [0] * len(pivots)
        radii = [0.0] * len(pivots)
        for cell, size, radius in (
            index_df.groupBy("cell")
            .agg(count("*"), F.max(distance_to_pivot(pivots)))
            .collect()
        ):
            sizes[cell], radii[cell] = size, radius
        return NeighborIndex(
            index_df,
            pivots,
            sizes,
            radii,
            len(training_set.labels),
            self.k,
            self.block_rows,
        )


@dataclass(frozen=True)
class NeighborIndex:
    rows: DataFrame
    pivots: np.ndarray
    cell_sizes: list[int]
    radii: list[float]
    n_classes: int
    k: int
    block_rows: int

    def nearest(self, queries_df: DataFrame) -> DataFrame:
        """Return each query's exact neighbours: `id`, 1-based `rank`, `neighbor_id`, its `target` and `distance`."""
        return self._exact(self._route(queries_df.select("id", "features"), probes=1))

    def near(
        self, queries_df: DataFrame, recall: float = 0.9, sample_size: int = 400
    ) -> DataFrame:
        """Approximate `nearest` by probing only the cells closest to each query.

        The number of probes needed for the target `recall` is calibrated by an exact search on at most `sample_size`
        queries. The default sample size estimates recall to within about two percentage points.
        """
        queries_df = queries_df.select("id", "features")
        sample_df = self._route(
            queries_df.orderBy(xxhash64("id")).limit(sample_size), len(self.pivots)
        )
        exact_df = self._best(self._search(sample_df)).join(sample_df, "id")
        recall_probes = exact_df.agg(
            percentile(expr("array_position(_cells, cell)"), recall)
        ).first()[0]
        min_probes = (
            int(np.searchsorted(np.cumsum(sorted(self.cell_sizes)), self.k)) + 1
        )
        return self._best(
            self._search(
                self._route(queries_df, max(math.ceil(recall_probes or 1), min_probes))
            )
        )

    def vote(self, neighbors_df: DataFrame) -> DataFrame:
        """Return each query's class `probabilities` and nearest neighbour. Neighbours at distance 0 get all the weight."""

        def weight_sql(condition: str) -> str:
            return f"if(min(distance) = 0, count_if({condition} AND distance = 0), sum(if({condition}, try_divide(1, distance), 0)))"

        prob_exprs = (
            f"{weight_sql(f'target = {target}')} / {weight_sql('true')}"
            for target in range(self.n_classes)
        )
        return neighbors_df.groupBy("id").agg(
            expr(f"array({', '.join(prob_exprs)}) AS probabilities"),
            expr("min_by(neighbor_id, rank) AS nearest_id"),
            expr("min(distance) AS nearest_distance"),
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        routed_df = self._route(df, probes=1)
        votes_df = self.vote(self._exact(routed_df)).selectExpr(
            "id", f"probabilities AS {output_col}"
        )
        return routed_df.drop("_cells").join(votes_df, "id")

    def save(self, spark: SparkSession, path: str) -> None:
        self.rows.write.parquet(f"{path}/rows")
        metadata = {
            name: getattr(self, name)
            for name in ("cell_sizes", "radii", "n_classes", "k", "block_rows")
        }
        filesystem.write_json(
            spark, f"{path}/index.json", {"pivots": self.pivots.tolist(), **metadata}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborIndex:
        metadata = filesystem.read_json(spark, f"{path}/index.json")
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/rows")
        return cls(index_df, np.array(metadata.pop("pivots")), **metadata)

    def _route(self, queries_df: DataFrame, probes: int) -> DataFrame:
        return materialize(
            queries_df.withColumn("_cells", cells_by_distance(self.pivots, probes))
        )

    def _exact(self, routed_df: DataFrame) -> DataFrame:
        if len(self.pivots) == 1:
            return self._best(self._search(routed_df))
        home_neighbors_df = materialize(
            self._best(self._search(routed_df)).drop("rank")
        )
        radius = expr(f"if(count(*) = {self.k:d}, max(distance), NULL) AS reach")
        rerouted_df = (
            routed_df.join(home_neighbors_df.groupBy("id").agg(radius), "id", "left")
            .selectExpr(
                "id",
                "features",
                "_cells[0] AS home",
                "coalesce(reach, double('inf')) AS reach",
            )
            .select(
                "id",
                "features",
                "reach",
                cells_within_radius(self.pivots, np.array(self.radii)).alias("_cells"),
            )
        )
        return self._best(
            self._search(materialize(rerouted_df), "reach").unionByName(
                home_neighbors_df
            )
        )

    def _search(
        self, routed_df: DataFrame, radius_sql: str = "double('inf')"
    ) -> DataFrame:
        """Return the top k candidates within `radius_sql` from each block of the cells that a query is routed to."""
        k, n_features = self.k, self.pivots.shape[1]
        probes_df = routed_df.selectExpr(
            "id", "features", f"{radius_sql} AS reach", "explode(_cells) AS cell"
        )
        query_counts = _cell_sizes(probes_df, len(self.pivots))

        # Prefer large blocks to reduce row replication, while keeping a (block, query bucket) pair for every core.
        n_cores = routed_df.sparkSession.sparkContext.defaultParallelism
        n_comparisons = sum(
            n_rows * n_queries
            for n_rows, n_queries in zip(self.cell_sizes, query_counts, strict=True)
        )
        block_size = min(
            max(math.isqrt(n_comparisons // n_cores), _MIN_BLOCK_ROWS), self.block_rows
        )
        block_counts, bucket_counts = (
            [math.ceil(size / block_size) for size in sizes]
            for sizes in (self.cell_sizes, query_counts)
        )
        # Assign the pairs to partitions round-robin. Hash partitioning would give some tasks several and others none.
        *pair_offsets, n_pairs = accumulate(
            map(mul, block_counts, bucket_counts), initial=0
        )
        pair_id = expr(
            f"int({_cell_lookup_sql(pair_offsets)} + block * {_cell_lookup_sql(bucket_counts)} + lane)"
        )
        n_partitions = min(max(n_pairs, 1), _MAX_TASKS_PER_CORE * n_cores)

        def group_by_pair(
            df: DataFrame,
            salt_by: tuple[str, list[int]],
            replicate_by: tuple[str, list[int]],
        ) -> GroupedData:
            (salt_col, salt_counts), (replica_col, replica_counts) = (
                salt_by,
                replicate_by,
            )
            salted_df = df.where(f"{_cell_lookup_sql(replica_counts)} > 0").selectExpr(
                "*",
                f"pmod(hash(id), {_cell_lookup_sql(salt_counts)}) AS {salt_col}",
                f"explode(sequence(0, {_cell_lookup_sql(replica_counts)} - 1)) AS {replica_col}",
            )
            return (
                salted_df.withColumn("pair", pair_id)
                .drop("block", "lane")
                .repartitionById(n_partitions, "pair")
                .groupBy("pair")
            )

        def search_block(bucket: pa.Table, block: pa.Table) -> pa.Table:
            queries = to_matrix(bucket["features"], n_features)
            points = to_matrix(block["features"], n_features)
            query, row, distance = find_nearest_rows(
                queries, points, block["id"].to_numpy(), k, bucket["reach"].to_numpy()
            )
            neighbors = (
                block.select(["id", "target", "cell"])
                .take(row)
                .rename_columns({"id": "neighbor_id"})
            )
            return neighbors.add_column(
                0, "id", bucket["id"].take(query)
            ).append_column("distance", pa.array(distance))

        by_bucket = ("lane", bucket_counts)
        by_block = ("block", block_counts)
        cogrouped = group_by_pair(probes_df, by_bucket, by_block).cogroup(
            group_by_pair(self.rows, by_block, by_bucket)
        )
        return cogrouped.applyInArrow(search_block, _CANDIDATES_SCHEMA)

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        rank = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id)"
        return candidates_df.selectExpr("*", f"{rank} AS rank").where(
            f"rank <= {self.k:d}"
        )
