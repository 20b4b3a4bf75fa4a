"""Language identification by matching a text's distinct character n-grams against per-language Bloom filters.

The filters are bit-sliced: each slot stores one bit per language, so ANDing an n-gram's slots gives a bitmask of all
languages that contain it. For each text, the per-language hit rate is corrected for that filter's false positive
rate, and the language with the highest corrected rate is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from lotlens.llm.tasks import TEXT_BYTES, slice_by_bytes
from lotlens.session import create_local_dataframe, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Odd 32-bit multipliers: one for the rolling n-gram hash, and one for each Bloom filter probe.
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
_PROBE_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_CHAR_BATCH_SIZE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. `masks` has one row of slots per eight `languages`, regardless of corpus size."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    gram_length: int

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hit rates per text and language, corrected for false positives, and each text's n-gram count."""
        row_indices, grams = _distinct_ngrams(texts, self.gram_length)
        slots = _hash_to_slots(grams, self.masks.shape[1])
        gram_counts = np.bincount(row_indices, minlength=len(texts))
        row_mask_keys = (
            row_indices * 256 + np.bitwise_and.reduce(masks.take(slots))
            for masks in self.masks
        )
        mask_counts = (
            np.bincount(keys, minlength=len(texts) * 256).reshape(-1, 256)
            for keys in row_mask_keys
        )
        hits = np.hstack([counts @ _BITS_OF_BYTE for counts in mask_counts])[
            :, : len(self.languages)
        ]
        hits /= np.maximum(gram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return (
            np.clip((hits - fp_rates) / np.maximum(1 - fp_rates, 1e-12), 0, 1),
            gram_counts,
        )

    def prediction(self) -> Column:
        """Return a struct column of `lang_pred` and `score`, computed from the `text` column."""
        labels = np.array([UNDETERMINED, *self.languages], object)

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            label_indices = np.zeros(len(texts), int)
            scores = np.zeros(len(texts))
            for rows in (
                slice_by_bytes(texts, _CHAR_BATCH_SIZE) if self.languages else ()
            ):
                hit_rates, gram_counts = self.shares(texts[rows])
                label_indices[rows], scores[rows] = (hit_rates.argmax(axis=1) + 1) * (
                    gram_counts > 0
                ), hit_rates.max(axis=1)
            columns = [pa.array(labels[label_indices], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return identify_language(expr(TEXT_BYTES))


def fit(
    docs: DataFrame,
    sample_per_language: int = 1000,
    gram_length: int = 4,
    min_ratio: float = 0.2,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Fit the filters on rows that have both `text` and `lang`, sampling about `sample_per_language` per language.

    Rows are sampled by text hash and deduplicated. An n-gram is added to a language's filter if its relative document
    frequency there is at least `min_ratio` times the maximum across languages, which excludes quoted foreign words.
    """
    spark = docs.sparkSession
    labelled = docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT_BYTES} AS text"
    )
    lang_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    lang_lookup = create_local_dataframe(
        spark,
        [(*row, code) for code, row in enumerate(lang_counts)],
        "lang string, size long, code int",
    )
    is_sampled = (
        f"pmod(xxhash64(text), size) < {sample_per_language:d} AND length(text) > 0"
    )
    sample = materialize(
        labelled.join(broadcast(lang_lookup), "lang")
        .where(is_sampled)
        .select("code", "text")
        .distinct()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                row_indices, gram_hashes = _distinct_ngrams(
                    batch["text"][rows], gram_length
                )
                lang_codes = (
                    batch["code"][rows].to_numpy().astype(np.int64)[row_indices]
                )
                pairs, doc_counts = np.unique(
                    lang_codes << 32 | gram_hashes, return_counts=True
                )
                yield pa.record_batch(
                    [*np.divmod(pairs, 1 << 32), doc_counts], ["code", "gram", "texts"]
                )

    gram_counts = sample.mapInArrow(
        count_ngrams, "code bigint, gram bigint, texts bigint"
    )
    gram_counts = gram_counts.groupBy("code", "gram").agg(F.sum("texts").alias("texts"))
    doc_freqs = gram_counts.join(
        broadcast(sample.groupBy("code").count()), "code"
    ).withColumn("share", expr("texts / count"))
    ratios = doc_freqs.withColumn(
        "ratio", col("share") / F.max("share").over(Window.partitionBy("gram"))
    )
    selected_grams = (
        ratios.where(col("ratio") >= min_ratio).select("code", "gram").toArrow()
    )
    codes = selected_grams["code"].to_numpy()
    grams = selected_grams["gram"].to_numpy().astype(np.uint32)
    return _build_bit_sliced_filters(
        {lang_counts[code].lang: grams[codes == code] for code in np.unique(codes)},
        gram_length,
        slot_bits,
    )


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the predicted language's n-gram hit rate) for each row.

    Predictions depend only on the text. Null texts and texts with no letters get `und` with score 0, as do all texts
    if no languages were fitted. Ties go to the language that sorts first. Null ids and duplicate rows are preserved.
    """
    return docs.select("doc_id", filters.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep rows whose text scores at least `min_score` in any fitted language, preserving all columns.

    If no languages were fitted, texts cannot be scored and `docs` is returned unchanged.
    """
    return (
        docs.where(filters.prediction()["score"] >= min_score)
        if filters.languages
        else docs
    )


def _build_bit_sliced_filters(
    grams_by_lang: dict[str, np.ndarray], gram_length: int, slot_bits: int
) -> LanguageFilters:
    masks = np.zeros((max(1, -(-len(grams_by_lang) // 8)), 1 << slot_bits), np.uint8)
    fp_rates = []
    for lang_index, grams in enumerate(grams_by_lang.values()):
        slots = np.unique(_hash_to_slots(grams, masks.shape[1]))
        masks[lang_index // 8, slots] |= 1 << lang_index % 8
        fp_rates.append((len(slots) / masks.shape[1]) ** len(_PROBE_MULTIPLIERS))
    return LanguageFilters(tuple(grams_by_lang), masks, np.array(fp_rates), gram_length)


def _hash_to_slots(grams: np.ndarray, n_slots: int) -> np.ndarray:
    """Map n-gram hashes to Bloom filter slots, returning one row per probe."""
    return ((grams ^ (grams >> 15)) * _PROBE_MULTIPLIERS[:, None]) >> (
        33 - n_slots.bit_length()
    )


def _distinct_ngrams(
    texts: pa.Array, gram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and n-gram hashes, deduplicated per text so repeated phrases cannot dominate the score."""
    keys = np.empty(0, np.int64)
    for row_indices, grams in _iter_ngram_hashes(texts, gram_length):
        keys = np.sort(np.append(keys, row_indices << 32 | grams))
        keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> 32, keys.astype(np.uint32)


def _iter_ngram_hashes(
    texts: pa.Array, gram_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and n-gram hashes, ignoring case and treating non-letters as word separators.

    An n-gram ends at every letter and just after every word. It never extends back past the start of its word.
    """
    lowered = [
        text.decode(errors="replace").lower() + " " for text in texts.to_pylist()
    ]
    end_offsets = np.cumsum([len(text) for text in lowered])
    joined = " " * (gram_length - 1) + "".join(lowered)
    for start in range(0, end_offsets[-1], 2 * _CHAR_BATCH_SIZE):
        stop = min(start + 2 * _CHAR_BATCH_SIZE, end_offsets[-1])
        code_points = np.frombuffer(
            joined[start : stop + gram_length - 1].encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        grams = letters = code_points * is_letter
        for offset in range(1, gram_length):
            grams = (
                letters[offset:]
                + grams[:-1] * is_letter[offset - 1 : -1] * _ROLLING_HASH_PRIME
            )
        row_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.clip(end_offsets, start, stop), prepend=start),
        )
        nonzero = np.flatnonzero(grams)
        yield row_indices[nonzero], grams[nonzero]
