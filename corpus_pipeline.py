"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Intermediate results are
materialized as Parquet in the shared checkpoint directory, so losing an executor only reruns tasks of the current stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py --data tables/ --out pieces/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotlens.llm import exact_dedup, language_id, packing, quality, simhash
from lotlens.llm.queries import PACKING_TOKENIZER, SEPARATOR_ID
from lotlens.session import build_session, materialize, new_scratch_path, spread
from lotlens.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the `lang` column.

    Rows with a null `lang` are excluded from training but still scored. If `lang` is null in every row, nothing is
    dropped. Duplicate rows, null ids and extra columns are preserved.
    """
    return language_id.filter_by_language_score(spread(docs), language_id.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or rated low quality by a classifier trained on `labels`.

    Without usable labels, only null or blank texts are dropped. Duplicate rows, null ids and extra columns are preserved.
    """
    return quality.filter_by_quality(
        spread(docs), quality.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as empty; rows with a null id are dropped."""
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts without words form one cluster.

    Rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per document segment. Null text yields only the separator."""
    return packing.with_checksums(
        packing.pack_documents(spread(docs), PACKING_TOKENIZER, SEPARATOR_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed segments. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
