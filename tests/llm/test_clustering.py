"""Tests for pivot-pruned k-means, checked against a brute-force Lloyd's algorithm."""

import math
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_df
from tests.test_resilience import inject_task_failures
from wellbook.llm import queries
from wellbook.llm.clustering import (
    KMeansConfig,
    PivotSearch,
    cluster_embeddings,
    pivot_distances,
)
from wellbook.llm.corpus import read_table

KMEANS_2D = KMeansConfig(clusters=4, rounds=3, dimensions=2, scale=4, pivots=3)


def make_embeddings(rows):
    padded_rows = [(*row, "x", "x") for row in rows]
    return make_df(
        padded_rows,
        "vec_id long, embedding array<double>, cluster string, vector string",
    )


def reference_k_means(rows, config):
    """Return the (id, cluster, squared distance) of each valid row, and the centroids."""
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == config.dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row):
        return (
            row[0] is None,
            sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    vectors = np.array([vector for _, vector in valid_rows])
    centroids = np.array(
        [
            vector
            for _, vector in sorted(valid_rows, key=sampling_key)[: config.clusters]
        ]
    )
    for iteration in range(config.rounds + 1):
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < config.rounds else ():
            members = vectors[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    members = zip(
        [vec_id for vec_id, _ in valid_rows],
        nearest.tolist(),
        distances.min(axis=1).tolist(),
    )
    return sorted(members, key=str), centroids.tolist()


def collect_clustering(result):
    members = sorted((row[:3] for row in result.members.collect()), key=str)
    return members, [row.centroid for row in result.clusters.sort("cluster").collect()]


POINTS = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=9
)


@given(POINTS, POINTS, POINTS, st.sampled_from([1, 1001, 10**8 + 7]))
def test_pivot_search_returns_first_nearest_centroid(vectors, centroids, pivots, scale):
    vectors, centroids, pivots = (
        scale * np.array(points) for points in (vectors, centroids, pivots)
    )
    result = PivotSearch(centroids, pivots).nearest(
        vectors, pivot_distances(vectors, pivots)
    )
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert result["cluster"].tolist() == distances.argmin(axis=1).tolist()
    assert result["distance"].tolist() == distances.min(axis=1).tolist()


def test_handles_invalid_rows_ties_and_duplicate_vectors_with_task_retries():
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-3, 3, (40, 2)).astype(float).tolist()
        )
    )
    rows += (
        [(vec_id, [0.1, -0.1]) for vec_id in range(100, 160)]
        + rows[:3]
        + [(None, [9.0, 9.0])]
    )
    rows += enumerate([None, [], [1.0], [1.0] * 3, [None, 1.0], [math.nan, 0.0]], 200)
    rows += [(300, [math.inf, 0.0]), (301, [0.0, -math.inf])]
    result = cluster_embeddings(inject_task_failures(make_embeddings(rows)), KMEANS_2D)
    assert collect_clustering(result) == reference_k_means(rows, KMEANS_2D)
    assert sum(row.size for row in result.clusters.collect()) == 104


def test_pivot_pruning_skips_most_distance_computations_without_changing_results():
    rng = np.random.default_rng(1)
    points = rng.normal(0, 30, (20, 2))[rng.integers(0, 20, 600)] + rng.normal(
        size=(600, 2)
    )
    rows = list(enumerate(points.tolist()))
    config = replace(KMEANS_2D, clusters=20, rounds=2)
    for pivots, (lower_bound, upper_bound) in {0: (20, 20), 6: (1, 2)}.items():
        result = cluster_embeddings(
            make_embeddings(rows), replace(config, pivots=pivots)
        )
        assert collect_clustering(result) == reference_k_means(rows, config)
        assert (
            lower_bound
            <= np.mean([row.measured for row in result.members.collect()])
            <= upper_bound
        )


def test_handles_fewer_vectors_than_clusters_and_empty_input():
    result = cluster_embeddings(make_embeddings([(1, [1.0, 2.0])] * 2), KMEANS_2D)
    assert sorted(result.clusters.collect()) == [(0, [4, 8], 2, 0), (1, [4, 8], 0, 0)]
    assert collect_clustering(cluster_embeddings(make_embeddings([]), KMEANS_2D)) == (
        [],
        [],
    )


def test_rejects_component_that_would_overflow_distances():
    with pytest.raises(Exception, match="a component is beyond"):
        cluster_embeddings(make_embeddings([(1, [1e30, 0.0])]), KMEANS_2D)


def test_sample_embeddings_match_reference_k_means(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    members, centroids = reference_k_means(rows, KMeansConfig())
    inertias = [
        sum(row[2] for row in members if row[1] == cluster) for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert sorted(queries.embedding_clusters(spark, sample_dir).collect()) == sorted(
        expected
    )
