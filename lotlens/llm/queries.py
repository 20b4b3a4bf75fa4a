"""Predefined queries, each applying one operator to a full table in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotlens.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    quality,
    sentence_pieces,
    simhash,
    vector_search,
)
from lotlens.session import new_scratch_path, spread
from lotlens.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1

# Holdout predicates: matching documents are excluded from training so they can be used to evaluate each classifier.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the cleaned text."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the documents into a new digest index and identify the one to keep for each distinct text."""
    index = exact_dedup.DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return exact_dedup.find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), index
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each `vec_id` divisible by 50."""
    return vector_search.nearest_neighbors(
        read_table(spark, sf_dir, "embeddings"), expr("vec_id % 50 = 0")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on an 80% training split."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit(
        docs, read_table(spark, sf_dir, "labels").where(f"NOT {QUALITY_HELD_OUT}")
    )
    scored = quality.predict(spread(docs), model)
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", "predicted"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on a 75% training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language_id.predict(
        spread(docs), language_id.fit(docs.where(f"NOT {LANGUAGE_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and near-duplicate group."""
    near_duplicates = simhash.find_near_duplicates(
        spread(read_table(spark, sf_dir, "documents"))
    )
    return near_duplicates.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = sentence_pieces.encode(
        spread(read_table(spark, sf_dir, "documents")), PIECE_MODEL, verify=True
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trips"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its ids."""
    pieces = packing.pack_documents(
        spread(read_table(spark, sf_dir, "documents")), PACKING_TOKENIZER, SEPARATOR_ID
    )
    return packing.with_checksums(pieces).drop("ids")
