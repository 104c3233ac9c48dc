"""Tests for SimHash fingerprints, tiled pair search and clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from credit_signals.llm import queries
from credit_signals.llm.components import connected_components
from credit_signals.llm.simhash import (
    find_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.conftest import generate_text, read_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

TEXT_SCHEMA = "doc_id long, text string"


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def signed(number):
    return (number + 2**63) % 2**64 - 2**63


def reference_simhash_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = {fingerprint: {fingerprint} for _, fingerprint in doc_fingerprints}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= 2:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in clusters[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = reference_simhash_clusters(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir),
        [(doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected],
    )


def test_edge_cases_and_large_cluster_match_brute_force(table, odd_texts):
    rows = odd_texts + [
        (n, f"{generate_text(1, 600)} {generate_text(n, n % 4)}")
        for n in range(10, 130)
    ]
    clusters_df = find_near_duplicates(
        with_conflicting_columns(table(TEXT_SCHEMA, rows)), region_rows=16, tile_rows=4
    )
    assert_same_rows(
        clusters_df,
        [
            (doc_id, signed(fp), min_id)
            for doc_id, fp, min_id in reference_simhash_clusters(rows)
        ],
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tiled_search_finds_each_pair_within_hamming_radius_once(
    table, nothing_fits, radius
):
    rng = random.Random(8)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(500)
    }
    pairs_df = find_fingerprint_pairs(
        table("fingerprint long", [(signed(fp),) for fp in fingerprints]), radius, 50, 8
    )
    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(map(sorted, collect_rows(pairs_df))) == sorted(expected)


def test_connected_components_on_chain_and_star_graphs(table):
    chain = random.Random(9).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
        (700, 700),
        (None, 800),
    ]
    expected = [(node, -30) for node in range(-29, 30)] + [
        (node, 100) for node in [*range(101, 140), 500]
    ]
    assert_same_rows(connected_components(table("a long, b long", edges * 2)), expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(table, odd_texts):
    docs_df = with_conflicting_columns(table(TEXT_SCHEMA, odd_texts + [(5, "One two")]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (5,), (-8,), (2**62,)]
    )
