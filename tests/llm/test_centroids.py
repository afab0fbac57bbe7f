"""Test bisector-based k-means against a reference implementation that computes every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from fleetblend.llm import centroids, queries
from fleetblend.llm.centroids import CentroidBisectors, cluster, quantize
from tests.compare import assert_same_rows, get_physical_plan, to_records
from tests.llm.corpus import run_corpus_sql
from tests.odd_fleet import frame


def squared_distance(point, centroid) -> int:
    return sum((a - b) ** 2 for a, b in zip(point, centroid))


def nearest(point, means) -> int:
    return min(
        range(len(means)),
        key=lambda cluster_id: squared_distance(point, means[cluster_id]),
    )


def reference_k_means(rows: list[tuple], k: int, rounds: int) -> list[dict]:
    def get_sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def null_on_overflow(value):
        return value if value < 2**63 else None

    means = [point for _, point in sorted(rows, key=get_sampling_key)[:k]]
    for _ in range(rounds):
        clusters = [
            [point for _, point in rows if nearest(point, means) == cluster_id]
            for cluster_id in range(len(means))
        ]
        means = [
            [sum(coords) // len(members) for coords in zip(*members)] or old_mean
            for members, old_mean in zip(clusters, means)
        ]
    assignments = [
        (
            vec_id,
            nearest_id := nearest(point, means),
            squared_distance(point, means[nearest_id]),
        )
        for vec_id, point in rows
    ]
    return [
        {
            "vec_id": vec_id,
            "cluster": cluster_id,
            "centroid": means[cluster_id],
            "distance": null_on_overflow(distance),
            "cluster_inertia": null_on_overflow(
                sum(
                    assignment[2]
                    for assignment in assignments
                    if assignment[1] == cluster_id
                )
            ),
            "inertia": null_on_overflow(
                sum(assignment[2] for assignment in assignments)
            ),
        }
        for vec_id, cluster_id, distance in assignments
    ]


def make_points_df(spark, rows):
    return frame(spark, "vec_id long, point array<long>", rows)


@pytest.mark.parametrize("kept_components", [0, 1 << 24])
@pytest.mark.parametrize("seed", range(5))
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(
    monkeypatch, seed, kept_components
):
    monkeypatch.setattr(centroids, "_KEPT_COMPONENTS", kept_components)
    means, points = np.split(
        np.random.default_rng(seed).integers(-2, 3, (420, 3)), [20]
    )
    bisectors = CentroidBisectors(means)
    expected = [nearest(point, means.tolist()) for point in points.tolist()]
    assert (
        bisectors.nearest(points).tolist()
        == bisectors.nearest(points).tolist()
        == expected
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.centroid_clustering(spark, sample_dir)
    assert result.dtypes[:2] == [("vec_id", "bigint"), ("cluster", "int")]
    assert_same_rows(
        result, run_corpus_sql(sample_dir, queries.CENTROID_CLUSTERING_SQL)
    )
    assert "hashpartitioning" not in get_physical_plan(result)


def test_quantize_drops_invalid_vectors_and_rounds_down(spark):
    vectors = [[0.26, -0.01], [1e38, -1e38], None, [], [1.0], [1.0, 2.0, 3.0]]
    vectors += [[None, 1.0], [math.nan, 0], [0, -math.inf]]
    df = frame(spark, "vec_id long, embedding array<float>", list(enumerate(vectors)))
    result = quantize(
        df.selectExpr("*", "'own' AS point", "1 AS cluster"), dimensions=2, scale=4
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, [1, -1]),
        (1, [2**63 - 1, -(2**63)]),
    ]


@pytest.mark.parametrize(
    ("reach", "k"), [(3, 6), (50, 1), (50, 200), (2**30, 4), (2**62, 4)]
)
def test_clusters_match_reference_with_duplicates_edge_case_ids_and_large_components(
    spark, reach, k
):
    rng = random.Random(reach)
    rows = [
        (vec_id, [rng.randint(-reach, reach) for _ in range(3)])
        for vec_id in [*range(-5, 40), None, None, 7]
    ]
    rows += [rows[0]] * 5 + [(vec_id, [1, -1, 0]) for vec_id in range(100, 130)]
    df = (
        make_points_df(spark, rows)
        .repartition(5)
        .selectExpr("*", "'own' AS distance", "'own' AS cluster")
    )
    assert_same_rows(cluster(df, k, rounds=2), reference_k_means(rows, k, rounds=2))


def test_empty_cluster_keeps_its_centroid_and_means_round_down(spark):
    assert centroids.fit_centroids(
        make_points_df(spark, [(1, [4]), (2, [4])]), 2, 3, 1
    ) == [[4], [4]]
    assert centroids.fit_centroids(
        make_points_df(spark, [(1, [-1, 1]), (2, [-2, 2])]), 1, 1, 1
    ) == [[-2, 1]]


def test_empty_input_returns_no_rows(spark):
    assert to_records(cluster(make_points_df(spark, []))) == []
