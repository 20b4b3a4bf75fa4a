"""Incremental exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is reduced to its distinct
digests, and a sort-merge anti-join against the index finds the new ones to append. Only the batch's digests are
shuffled, not the texts or the index.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotlens.llm.joins import salted_join, deduplicate_matching, get_shuffle_partitions
from lotlens.llm.tasks import TEXT_BYTES
from lotlens.session import materialize
from lotlens.sources import filesystem

_DIGEST = f"unhex(sha2({TEXT_BYTES}, 256))"


class DigestIndex:
    """An index that maps each known text's `digest` to its `keep_id` and persists across Spark sessions.

    `buckets` only applies when the index is created, and defaults to the session's shuffle partition count. Choose it
    for the expected index size, at about 40 bytes per text. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        layout_path = f"{self.path}/layout.json"
        if not filesystem.exists(spark, layout_path):
            filesystem.make_folder(spark, f"{self.path}/digests")
            filesystem.write_json(
                spark,
                layout_path,
                {"buckets": buckets or get_shuffle_partitions(spark)},
            )
        self.buckets = filesystem.read_json(spark, layout_path)["buckets"]
        # Spark reads bucketing metadata only from its catalog, so each session registers the directory as a table.
        self.table = f"digest_index_{sha256(self.path.encode()).hexdigest()[:24]}_{self.buckets:d}"
        escaped_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets:d} BUCKETS LOCATION '{escaped_path}/digests'"
        )
        spark.catalog.refreshTable(self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def unknown(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.join(self.read(), "digest", "left_anti")

    def add(self, entries_df: DataFrame) -> None:
        """Append entries not yet in the index, as one sorted file per bucket. Digests in `entries_df` must be unique.

        This is idempotent: retrying with the same entries completes an interrupted append and is otherwise a no-op.
        """
        new_entries_df = self.unknown(
            entries_df.select("digest", "keep_id").repartition(self.buckets, "digest")
        )
        new_entries_df.write.insertInto(self.table)


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to `index` and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts seen in an earlier batch retain their existing `keep_id`. For new texts, the largest id is kept.
    `group_size` is the number of rows in this batch with the same text. Reprocessing a batch is idempotent.

    Texts are compared without normalization, and null text is treated as empty. Duplicate rows are each counted and
    returned. Rows with a null id are dropped. Extra columns are ignored.
    """
    hashed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_DIGEST} AS digest"
    ).where("doc_id IS NOT NULL")
    digests_df = materialize(hashed_df)
    groups_df = digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups_df = materialize(groups_df)
    index.add(groups_df)
    canonical_df = materialize(groups_df.drop("keep_id").join(index.read(), "digest"))
    return salted_join(digests_df, canonical_df, "digest", "group_size").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows marked `kept` by `find_exact_duplicates`, with all columns. Duplicate rows are returned once."""
    canonical_keys_df = (
        find_exact_duplicates(docs, index)
        .where("kept")
        .selectExpr("doc_id", "unhex(text_sha256) AS digest")
    )
    return deduplicate_matching(
        docs,
        canonical_keys_df,
        {"doc_id": expr("bigint(doc_id)"), "digest": expr(_DIGEST)},
    )
