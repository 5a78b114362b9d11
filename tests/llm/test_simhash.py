"""Compare SimHash fingerprints, near-duplicate groups and connected components with brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from matweave.llm import components, simhash
from matweave.llm.components import connected_components
from matweave.llm.simhash import (
    build_covering_masks,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from matweave.session import ScratchTables, create_local_df
from tests.llm.corpus import ascii_lower, find_connected_components, sample, words
from tests.support import collect_rows

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_duplicate_groups(fingerprints: dict) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= 4
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_every_difference_within_hamming_radius_is_disjoint_from_some_mask(radius):
    for fixed_mask in (0, build_covering_masks(4)[9]):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        masks = build_covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        assert np.any(
            [differences & np.uint64(mask & ALL_BITS) == 0 for mask in masks], axis=0
        ).all()


def test_sample_near_duplicate_groups_match_brute_force(spark):
    docs = sample(spark, scale="sf0.001")
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text, *_ in collect_rows(docs)
    }
    groups = expected_duplicate_groups(fingerprints)
    actual = sorted(row[:3] for row in collect_rows(find_near_duplicate_groups(docs)))
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("max_bucket", [4096, 16], ids=["roomy", "covered again"])
def test_hamming_edges_preserve_connectivity_in_dense_cluster(
    spark, monkeypatch, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(1)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 7)))
        for _ in range(300)
    }
    nodes = create_local_df(spark, [[node] for node in fingerprints], "node bigint")
    with ScratchTables(spark) as scratch:
        roots = dict(
            collect_rows(connected_components(find_hamming_edges(nodes, 4, scratch)))
        )
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == expected_duplicate_groups({node: node for node in fingerprints})


def test_connected_components_of_path_star_and_clique_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    edges = [(n, n + 1) for n in range(400)] + [(999, -n) for n in range(1, 400)]
    edges += list(combinations(range(500, 525), 2))
    graph = create_local_df(
        spark, [*edges, (None, 1), (7000, 7000)], "a bigint, b bigint"
    )
    assert dict(collect_rows(connected_components(graph))) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
