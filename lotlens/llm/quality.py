"""Text quality scoring with a k-nearest-neighbour classifier.

The features (terms) are words, word shapes (capitals, digits, symbols), word and bigram repetition counts, and line
lengths. Latent semantic analysis, a truncated SVD of the labelled texts' weighted terms, reduces them to
low-dimensional vectors. The labelled vectors are broadcast, and exact cosine similarities to all of them are computed
in batches. A text's score is the similarity-weighted vote of its nearest neighbours. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, expr, xxhash64

from lotlens.llm.tasks import TEXT_BYTES, select_id_and_bytes, map_rows
from lotlens.vectors import to_matrix

THRESHOLD = 0.3

_WORD_TERMS = 1024
_SHAPE_TERMS = 512
_SIZE_TERMS = 12
TERMS = _WORD_TERMS + _SHAPE_TERMS + 3 * _SIZE_TERMS

# Word shapes map capitals to `A` and digits to `0`, keep symbols, and drop all other letters.
_SHAPE_TABLE = bytes.maketrans(
    b"BCDEFGHIJKLMNOPQRSTUVWXYZ123456789\t\n\v\f\r", b"A" * 25 + b"0" * 9 + b" " * 5
)
_SHAPE_IGNORED_BYTES = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))

# Down-weight line length features because they vary widely among high-quality texts.
_LINE_WEIGHT = 0.3
_MANY_REPEATS, _LONG_LINE = 8, 1024

# Any two texts share many terms, so similarities cluster just below 1. This exponent favours the closest neighbours.
_SHARPNESS = 16

_TEXT_BATCH_SIZE = 128
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnQualityModel:
    """A k-NN model. `projection` maps terms to the latent space, where `examples` are unit vectors with `labels`."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbors: int

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        terms = np.array([term_weights(text) for text in texts])
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if k := min(self.neighbors, len(self.labels)):
            similarities = _l2_normalize(terms @ self.projection) @ self.examples.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            text_indices, example_indices = np.nonzero(
                similarities
                >= np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)
            )
            weights = similarities[text_indices, example_indices] ** _SHARPNESS
            total_weight, positive_weight = (
                np.bincount(text_indices, values, len(texts))
                for values in (weights, weights * self.labels[example_indices])
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return np.round(scores, 9) * terms.any(axis=1)

    def score(self, spark: SparkSession) -> Column:
        """Return a column of quality scores, computed from the `text` column."""
        model_broadcast = spark.sparkContext.broadcast(astuple(self))

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            model = KnnQualityModel(*model_broadcast.value)
            scores = np.empty(len(texts))
            for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                batch = slice(start, start + _TEXT_BATCH_SIZE)
                scores[batch] = model.scores(texts[batch].to_pylist())
            return pa.array(scores)

        return score_texts(expr(TEXT_BYTES))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    dimensions: int = 48,
    neighbors: int = 9,
) -> KnnQualityModel:
    """Fit the model on up to `max_examples` documents, sampled by hash, with a `quality` of 0 or 1 in `labels`.

    `max_examples` caps the broadcast size. Labels with a null id, no matching document or any other value are ignored.
    Multiple labels for a document are averaged. If an id has multiple texts, the one that sorts first is used.
    """
    texts = select_id_and_bytes(docs)
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text"))
    )

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, label, term_weights(text)) for doc_id, label, text in rows)

    features = map_rows(
        sample, extract_features, "doc_id bigint, label double, terms array<float>"
    ).toArrow()
    features = features.sort_by("doc_id")
    terms = to_matrix(features["terms"], TERMS)
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    projection = idf[:, None] * _top_singular_vectors(
        terms * idf.astype(np.float32), dimensions
    )
    return KnnQualityModel(
        projection,
        _l2_normalize(terms @ projection),
        features["label"].to_numpy(),
        neighbors,
    )


def predict(
    docs: DataFrame, model: KnnQualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and `predicted` (1 if `score >= threshold`, else 0) for each row.

    Scores depend only on the text, and all examples tied with the k-th neighbour are included. A null, empty or blank
    text scores 0. A text with no similar example gets the mean training label, or 0.5 if the model has no examples.
    Null ids and duplicate rows are preserved.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: KnnQualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose quality score is at least `threshold`, preserving all columns."""
    return docs.where(model.score(docs.sparkSession) >= threshold)


def term_weights(text: bytes) -> np.ndarray:
    """Return square roots of term frequencies, normalised per feature group to remove the effect of text length."""
    words = _hash_tokens(text.lower().split())
    if not len(words):
        return np.zeros(TERMS, np.float32)
    shapes = _hash_tokens(
        text.translate(_SHAPE_TABLE, _SHAPE_IGNORED_BYTES).split(b" ")
    )
    _, bigram_counts = np.unique(
        np.append(words[:-1] << 31 ^ words[1:], words[-1]), return_counts=True
    )
    run_lengths = np.diff(np.flatnonzero(np.diff(words, prepend=-1, append=-1)))
    line_lengths = np.fromiter(map(len, text.split(b"\n")), np.int64)
    feature_groups = (
        np.bincount(words % _WORD_TERMS, minlength=_WORD_TERMS) / len(words),
        np.bincount(shapes % _SHAPE_TERMS, minlength=_SHAPE_TERMS) / len(shapes),
        _log2_histogram(bigram_counts, _MANY_REPEATS),
        _log2_histogram(run_lengths, _MANY_REPEATS),
        _log2_histogram(line_lengths, _LONG_LINE) * _LINE_WEIGHT**2,
    )
    return np.sqrt(np.concatenate(feature_groups, dtype=np.float32))


def _hash_tokens(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.int64, len(tokens))


def _log2_histogram(sizes: np.ndarray, max_size: int) -> np.ndarray:
    """Return each log2 bin's (1, 2-3, 4-7, ...) fraction of the total size. Sizes from `max_size` up share one bin."""
    return (
        np.bincount(np.frexp(np.minimum(sizes, max_size))[1], sizes, _SIZE_TERMS)
        / sizes.sum()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using subspace iteration (Halko, Martinsson and Tropp)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )
