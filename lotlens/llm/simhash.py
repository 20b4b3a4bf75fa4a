"""Near-duplicate clustering by Hamming distance between 64-bit SimHash fingerprints.

Two fingerprints are within a given distance if and only if their Hamming balls of half that radius intersect. Each
distinct fingerprint emits all variants in its ball (2,081 for distance 4), and those sharing a variant are linked.

Variants are sharded by a *linear* hash, the XOR of their bit slices. A given bit flip therefore changes the shard of
any fingerprint by the same XOR offset, and the few dozen distinct offsets can be precomputed. A single row represents
all of a fingerprint's variants in one shard and is expanded after the shuffle. This shuffles under 3% of the rows
needed for one row per variant, while still co-locating equal variants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh64_digest

from lotlens.llm.components import connected_components, local_components
from lotlens.llm.joins import salted_join, deduplicate_matching
from lotlens.llm.tasks import select_id_and_bytes, map_rows
from lotlens.session import materialize

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 6

_SHINGLE_BATCH_SIZE = 1 << 15
_VARIANTS_PER_SHARD = 1 << 20
_MIN_SHARD_BITS = 10
_ROWS_PER_TASK = 1 << 24


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Identical fingerprints are
    searched once. Null, empty and blank texts get fingerprint 0, which is matched like any other. Duplicate ids are
    collapsed to their smallest signed fingerprint. Rows with a null id are dropped, and extra columns are ignored.
    """
    fingerprints = compute_fingerprints(docs, shingle_words).where("doc_id IS NOT NULL")
    fingerprints = materialize(
        fingerprints.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    n_groups, n_documents = groups.selectExpr(
        "count(*)", "coalesce(sum(copies), 0)"
    ).first()
    components = connected_components(
        find_near_duplicate_edges(groups, n_groups, max_distance)
    )
    labelled_groups = materialize(groups.join(components, "node", "left"))
    labelled_docs = salted_join(
        fingerprints, labelled_groups, "fingerprint", "copies", n_documents
    )
    return labelled_docs.selectExpr(
        "doc_id", "fingerprint", "coalesce(component, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each component from `find_near_duplicates`."""
    representatives = find_near_duplicates(docs, shingle_words, max_distance).where(
        "doc_id = component_id"
    )
    return deduplicate_matching(
        docs, representatives, {"doc_id": expr("bigint(doc_id)")}
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and its SimHash `fingerprint` as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes, counting duplicates. A text with fewer than `shingle_words` words forms a single shingle.
    """

    def fingerprint_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, _compute_simhash(text, shingle_words)) for doc_id, text in rows
        )

    return map_rows(
        select_id_and_bytes(docs),
        fingerprint_partition,
        "doc_id bigint, fingerprint bigint",
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


class HammingBall:
    """All masks that flip up to `radius` bits, grouped by their XOR offset across `2 ** shard_bits` shards."""

    def __init__(self, radius: int, shard_bits: int):
        self.shard_bits = shard_bits
        bit_combinations = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(BITS), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self.flips = masks[np.argsort(self.shard_of(masks), kind="stable")]
        self.steps, self.sizes = np.unique(self.shard_of(masks), return_counts=True)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def shard_of(self, values: np.ndarray) -> np.ndarray:
        slices = [values >> shift for shift in range(0, BITS, self.shard_bits)]
        return (np.bitwise_xor.reduce(slices) & ((1 << self.shard_bits) - 1)).astype(
            np.int64
        )

    def shards_reached(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each row for every `shard` that contains variants of its `fingerprint`."""
        xor_expr = " ^ ".join(
            f"shiftrightunsigned(fingerprint, {shift})"
            for shift in range(0, BITS, self.shard_bits)
        )
        with_base_shard = fingerprints.selectExpr(
            "*", f"({xor_expr}) & {(1 << self.shard_bits) - 1} AS home"
        )
        exploded = with_base_shard.selectExpr(
            "*", f"explode(array({', '.join(map(str, self.steps))})) AS step"
        )
        return exploded.selectExpr(*fingerprints.columns, "home ^ step AS shard")

    def variants_in(
        self, shard: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the variants of `fingerprints` in `shard` and the index of each variant's source fingerprint."""
        offset_idx = np.searchsorted(self.steps, self.shard_of(fingerprints) ^ shard)
        sizes = self.sizes[offset_idx]
        source_idx = np.repeat(np.arange(len(fingerprints)), sizes)
        mask_idx = np.arange(len(source_idx)) + np.repeat(
            self.starts[offset_idx] - (np.cumsum(sizes) - sizes), sizes
        )
        return fingerprints[source_idx] ^ self.flips[mask_idx], source_idx


def find_near_duplicate_edges(
    groups: DataFrame, n_groups: int, max_distance: int
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must lie between 0 and {MAX_DISTANCE}; larger balls are too many variants."
        )
    radius = (max_distance + 1) // 2
    n_variants = n_groups * sum(math.comb(BITS, count) for count in range(radius + 1))
    ball = HammingBall(
        radius, max(_MIN_SHARD_BITS, (n_variants // _VARIANTS_PER_SHARD).bit_length())
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = _find_collisions(
            fingerprints, *ball.variants_in(shard["shard"][0].as_py(), fingerprints)
        )
        is_within_distance = (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        )
        roots = nodes[
            local_components(len(nodes), a[is_within_distance], b[is_within_distance])
        ]
        return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})

    # Repartition before exploding: stored fingerprints are so small that each scan task would emit too many rows.
    n_partitions = max(
        groups.sparkSession.sparkContext.defaultParallelism,
        n_groups * len(ball.steps) // _ROWS_PER_TASK,
    )
    sharded = ball.shards_reached(
        groups.select("node", "fingerprint").repartition(n_partitions, "fingerprint")
    )
    return sharded.groupBy("shard").applyInArrow(find_shard_edges, "a bigint, b bigint")


def _find_collisions(
    fingerprints: np.ndarray, variants: np.ndarray, source_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking each source of a shared variant to the source nearest that variant.

    One pair per source is sufficient. Two fingerprints within distance d share a variant at most floor(d / 2) from one
    of them, so that variant's nearest source fingerprint is within d of both.
    """
    order = np.argsort(variants)
    duplicate_idx = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_idx = order[np.union1d(duplicate_idx, duplicate_idx + 1)]
    variants = variants[collision_idx]
    source_idx = source_idx[collision_idx]
    order = np.lexsort(
        (source_idx, np.bitwise_count(variants ^ fingerprints[source_idx]), variants)
    )
    variants = variants[order]
    source_idx = source_idx[order]
    nearest_idx = source_idx[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(source_idx * len(fingerprints) + nearest_idx), len(fingerprints)
    )
