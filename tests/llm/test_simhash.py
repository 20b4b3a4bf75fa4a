import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lotlens.llm import queries
from lotlens.llm.components import connected_components
from lotlens.llm.simhash import (
    HammingBall,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from lotlens.session import create_local_dataframe
from tests.llm.support import documents, generate_text
from tests.support import read_table_rows, values


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force_reference(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    expected = sorted(
        (node, f"{fingerprints[node]:016x}", component_id)
        for node, component_id in reference_connected_components(
            fingerprints, 4
        ).items()
    )
    assert (
        values(
            queries.near_copies(spark, small_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_components_of_chains_and_dense_clusters_match_all_pairs_reference(
    spark, distance
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    generated = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        generated.append(
            flip_random_bits(rng.choice(generated), rng.randint(1, distance + 1))
        )
    generated += [flip_random_bits(generated[2], rng.randint(1, 4)) for _ in range(400)]
    fingerprints = dict(
        zip(rng.sample(range(-500, 500), len(generated)), set(generated))
    )
    fingerprints_df = create_local_dataframe(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node long, fingerprint long",
    )
    actual = values(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, len(fingerprints), distance)
        ),
        "node",
        "component",
    )
    assert actual == sorted(
        pair
        for pair in reference_connected_components(fingerprints, distance).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize("shard_bits", [10, 17, 26])
def test_shards_cover_each_variant_exactly_once(shard_bits):
    ball = HammingBall(2, shard_bits)
    fingerprints = np.array([0xFEDCBA9876543210], np.uint64)
    variants_by_shard = {
        shard: ball.variants_in(shard, fingerprints)[0]
        for shard in ball.steps ^ ball.shard_of(fingerprints)
    }
    variants = np.concatenate(list(variants_by_shard.values()))
    assert (
        len(variants) == len(set(variants)) == 2081
        and np.bitwise_count(variants ^ fingerprints).max() == 2
    )
    assert all(
        (ball.shard_of(shard_variants) == shard).all()
        for shard, shard_variants in variants_by_shard.items()
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\tWORDS"),
        (5, "two words"),
        (5, "two words"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(8, long_text), (9, long_text + " more"), (10, "a b c d e")]
    docs_df = documents(spark, [*rows, (None, "no id")])
    component_ids = [1, 1, 1, 4, 4, 6, 7, 8, 8, 10]
    fingerprints = {
        node: to_signed_int64(reference_fingerprint(text)) for node, text in rows
    }
    expected = list(
        zip(fingerprints, fingerprints.values(), component_ids, strict=True)
    )
    assert (
        values(find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and values(
        deduplicated_df, "doc_id"
    ) == sorted(set(component_ids))
    assert find_near_duplicates(documents(spark, [])).isEmpty()
