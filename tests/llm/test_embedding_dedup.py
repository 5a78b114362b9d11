"""Check list decoding against exhaustive search, and near-duplicate detection against all-pairs comparison."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from matweave.llm import embedding_dedup
from matweave.llm.cap_filters import ProductCode, sample_pairs_at_cosine, normalize_rows
from matweave.llm.embedding_dedup import find_near_duplicate_vectors
from matweave.session import create_local_df
from tests.llm.corpus import find_connected_components
from tests.support import collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def run_embedding_dedup(spark, vectors: np.ndarray) -> list[tuple]:
    return sorted(
        collect_rows(
            find_near_duplicate_vectors(
                create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
            )
        )
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (vec_id, is_similar[vec_id].sum() - 1, root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


def test_list_decoding_returns_exactly_the_directions_in_spherical_cap():
    rng = np.random.default_rng(1)
    code = replace(ProductCode.random(7, 150, rng), margin=0.3)
    vectors = normalize_rows(rng.normal(size=(40, 7)))
    directions = np.array(
        [
            sum(codewords)
            for codewords in product(*(code.rotation @ code.words).transpose(0, 2, 1))
        ]
    )
    dot_products = vectors @ directions.T
    np.testing.assert_array_equal(
        code.decode(vectors),
        np.nonzero(dot_products >= dot_products.max(axis=1)[:, None] - 0.3),
    )


@pytest.mark.parametrize("band_size", [512, 7], ids=["whole filters", "tiles"])
def test_neighbor_counts_are_exact_for_clusters_and_duplicates(
    spark, monkeypatch, band_size
):
    monkeypatch.setattr(embedding_dedup, "BAND_SIZE", band_size)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(100, 64))
    clusters = centroids[[0] * 60 + [1] * 9 + [2]] + 0.08 * rng.normal(size=(70, 64))
    vectors = np.vstack([clusters, centroids, centroids[[0] * 30], 3 * centroids[:5]])
    assert run_embedding_dedup(spark, vectors) == brute_force_dedup(vectors)


def test_tight_cluster_is_deduplicated_without_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_counts = []

    def spy_tiles(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    rng = np.random.default_rng(6)
    cluster = rng.normal(size=64) + 0.03 * rng.normal(size=(3000, 64))
    assert run_embedding_dedup(spark, cluster) == [
        (vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)
    ]
    assert tile_counts == [0]


def test_matches_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(3)
    rows = run_embedding_dedup(
        spark,
        np.vstack(
            [
                *sample_pairs_at_cosine(0.9500001, 1000, 64, rng),
                *sample_pairs_at_cosine(0.9499999, 500, 64, rng),
            ]
        ),
    )
    assert np.mean([row[1] == 1 for row in rows[:2000]]) > 0.985
    assert not any(row[1] for row in rows[2000:])


def test_recall_holds_in_three_dimensions(spark):
    vectors = normalize_rows(np.random.default_rng(4).normal(size=(400, 3)))
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    actual = np.array(run_embedding_dedup(spark, vectors))[:, 1]
    assert (actual <= expected).all() and actual.sum() > 0.99 * expected.sum()
