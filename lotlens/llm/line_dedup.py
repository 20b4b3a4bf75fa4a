"""Line-level deduplication across documents, for boilerplate such as menus, cookie notices and licence lines.

Most lines are unique and do not need to be shuffled. Two Bloom filters, for keys seen once and keys seen twice,
identify duplicate *candidates*. Only candidates are shuffled, as SHA-256 digests, to get exact counts and to choose
the document that keeps each line. A false positive costs an extra shuffled row but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, chain, compress
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct

from lotlens.llm.joins import salted_join
from lotlens.llm.tasks import select_id_and_bytes, map_rows
from lotlens.session import materialize

BITS_PER_LINE = 12
MAX_FILTER_BYTES = 1 << 26
MAX_BROADCAST_KEYS = 300_000

_BITS_PER_KEY = 4
_SHARD_WORDS = 1 << 12
_KEY_BATCH_SIZE = 1 << 15


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    first: Literal["smallest", "largest"] = "largest",
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Remove repeated lines, returning `doc_id`, the cleaned `text`, the original `n_lines` and `n_dropped` per row.

    A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A key of at least `min_chars` code
    points that appears in `min_documents` or more documents is kept only in the one with the smallest or largest id,
    as set by `first`. All occurrences in that document are kept.

    The Bloom filters grow with the corpus up to `max_filter_bytes`, which caps the broadcast size. The default suits
    45 million lines; beyond that, an increasing fraction of the digests is shuffled. Up to `max_broadcast_keys`
    repeated keys are broadcast; above that limit, each document is joined with the digests to drop from it.

    A null or empty text counts as one empty line. Rows with the same id count as one document and are all returned.
    Rows with a null id are not counted and are returned unchanged. Other columns are ignored.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents hold it.")
    texts = select_id_and_bytes(docs)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    candidates = materialize(
        find_duplicate_candidates(texts_with_id, min_chars, max_filter_bytes)
    )
    keep_id = {"smallest": F.min, "largest": F.max}[first]("doc_id")
    digest_counts = candidates.groupBy("digest").agg(
        count_distinct("doc_id").alias("documents"), keep_id.alias("keeper")
    )
    repeated = materialize(digest_counts.where(col("documents") >= min_documents))
    if repeated.count() <= max_broadcast_keys:
        keep_ids = dict(repeated.select("digest", "keeper").collect())
        marked = texts.selectExpr("*", "NULL AS lost")
    else:
        lines_to_drop = salted_join(candidates, repeated, "digest", "documents").where(
            "doc_id != keeper"
        )
        drops_by_doc = lines_to_drop.groupBy("doc_id").agg(
            collect_set("digest").alias("lost")
        )
        # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
        keep_ids = {}
        marked = texts.join(drops_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return _drop_marked_lines(marked, keep_ids, min_chars)


def _drop_marked_lines(
    marked: DataFrame, keep_ids: dict[bytes, int], min_chars: int
) -> DataFrame:
    """Drop each line whose digest is in the row's `lost` column or maps to another document in `keep_ids`."""
    keep_ids_broadcast = marked.sparkSession.sparkContext.broadcast(keep_ids)

    def drop_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_keep_id = keep_ids_broadcast.value.get
        for doc_id, text, to_drop in rows:
            kept_lines = lines = text.split(b"\n")
            if doc_id is not None:
                to_drop, digests = set(to_drop or ()), (
                    _line_digest(line, min_chars) for line in lines
                )
                kept_lines = list(
                    compress(
                        lines,
                        (
                            key not in to_drop and get_keep_id(key, doc_id) == doc_id
                            for key in digests
                        ),
                    )
                )
            yield doc_id, b"\n".join(kept_lines), len(lines), len(lines) - len(
                kept_lines
            )

    cleaned = map_rows(
        marked,
        drop_lines,
        "doc_id bigint, text binary, n_lines bigint, n_dropped bigint",
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def find_duplicate_candidates(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return `doc_id` and `digest` for every line key found in two or more rows, plus some false positives."""
    newline_count_sql = (
        "octet_length(text) - octet_length(replace(string(text), '\\n'))"
    )
    n_lines = texts.selectExpr(f"sum({newline_count_sql} + 1)").first()[0] or 0
    n_words = max(1, min(n_lines * BITS_PER_LINE // 8, max_filter_bytes) // 8)
    seen_twice = texts.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(texts, min_chars, n_words)
    )

    def probe_filter(rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_digests = (
            (doc_id, digest)
            for doc_id, text in rows
            for digest in _distinct_line_digests(text, min_chars)
        )
        for batch in batched(doc_digests, _KEY_BATCH_SIZE):
            word_indices, masks = _bloom_positions(
                _digests_to_hashes([digest for _, digest in batch]), n_words
            )
            yield from compress(
                batch, (seen_twice.value[word_indices] & masks == masks).tolist()
            )

    return map_rows(texts, probe_filter, "doc_id bigint, digest binary")


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, n_words: int
) -> np.ndarray:
    """Build the Bloom filter of keys seen at least twice by merging one filter pair per core, shard by shard."""

    def build_partial_filters(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen_once, seen_twice = np.zeros((2, n_words), np.uint64)
        for digests in batched(
            chain.from_iterable(
                _distinct_line_digests(text, min_chars) for (text,) in rows
            ),
            _KEY_BATCH_SIZE,
        ):
            hashes, counts = np.unique(_digests_to_hashes(digests), return_counts=True)
            word_indices, masks = _bloom_positions(hashes, n_words)
            is_repeated = (counts > 1) | (seen_once[word_indices] & masks == masks)
            np.bitwise_or.at(seen_twice, word_indices[is_repeated], masks[is_repeated])
            np.bitwise_or.at(seen_once, word_indices, masks)
        for start in range(0, n_words, _SHARD_WORDS):
            yield start, seen_once[start : start + _SHARD_WORDS].tobytes(), seen_twice[
                start : start + _SHARD_WORDS
            ].tobytes()

    def merge_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        shards = {}
        for start, *buffers in rows:
            seen_once, seen_twice = (
                np.frombuffer(buffer, np.uint64) for buffer in buffers
            )
            prev_once, prev_twice = shards.get(start, (0, 0))
            shards[start] = seen_once | prev_once, seen_twice | prev_twice | (
                seen_once & prev_once
            )
        return (
            (start, seen_twice.tobytes()) for start, (_, seen_twice) in shards.items()
        )

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    partial_filters = map_rows(
        texts.select("text").coalesce(parallelism),
        build_partial_filters,
        "start int, once binary, twice binary",
    )
    merged = map_rows(
        partial_filters.repartition("start"), merge_shards, "start int, twice binary"
    )
    return np.frombuffer(
        b"".join(merged.toArrow().sort_by("start")["twice"].to_pylist()), np.uint64
    )


def _line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Return the SHA-256 digest of a line's key, or None if the key is shorter than `min_chars`."""
    key = line.strip().lower()
    is_long_enough = (
        len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
    )
    return sha256(key).digest() if is_long_enough else None


def _distinct_line_digests(text: bytes, min_chars: int) -> set[bytes]:
    return {_line_digest(line, min_chars) for line in text.split(b"\n")} - {None}


def _digests_to_hashes(digests: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8")[::4]


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask. All its bits are in one word, so a probe needs one memory read."""
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return ((hashes >> 6 * _BITS_PER_KEY) % n_words).astype(np.int64), masks
