"""Cluster critical datasets with similar governance gaps so that they can be remediated together.

A profile is a dataset's five built-in metric scores. Each metric has two or three possible scores, so Spark
aggregates any number of datasets into at most 72 weighted profiles. Weighted k-means on these gives the same
clusters as k-means on all datasets, and is cheap enough to restart many times.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, get

from trustgauge.functions.columns import typed_lit
from trustgauge.plans.marts import DATASET_KEY, with_score
from trustgauge.plans.metrics import BUILT_IN_METRICS
from trustgauge.runtime import checkpoint, collect_bounded

CLUSTER_COUNT = 6

_MAX_DISTINCT_PROFILES = 2 * 3 * 2 * 3 * 2
_NUM_RESTARTS = 40
_MAX_ITERATIONS = 100


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    membership = np.eye(labels.max() + 1)[labels].T * weights
    return membership @ points / membership.sum(axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return labels from Lloyd's algorithm with k-means++ initialization, stopping before any cluster becomes empty."""
    initial_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        initial_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[initial_indices]
        ).min(axis=1)
    labels = _squared_distances(points, points[initial_indices]).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        new_labels = _squared_distances(
            points, _compute_centroids(points, weights, labels)
        ).argmin(axis=1)
        if np.array_equal(new_labels, labels) or len(set(new_labels)) < num_clusters:
            break
        labels = new_labels
    return labels


def _assign_clusters(
    histogram: list, num_clusters: int, seed: int
) -> tuple[list[int], list[float]]:
    """Return each profile's cluster ID and distance to its centroid. IDs are ordered by ascending mean score."""
    points, scores, weights = (
        np.array(column, dtype=float) for column in zip(*histogram)
    )

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            points - _compute_centroids(points, weights, labels)[labels], axis=1
        )

    rng = np.random.default_rng(seed)
    candidate_labels = (
        _run_kmeans(points, weights, min(num_clusters, len(points)), rng)
        for _ in range(_NUM_RESTARTS)
    )
    best_labels = min(
        candidate_labels, key=lambda labels: weights @ compute_distances(labels) ** 2
    )
    mean_scores = _compute_centroids(scores[:, None], weights, best_labels)[:, 0]
    return (
        mean_scores.argsort(kind="stable").argsort()[best_labels].tolist(),
        compute_distances(best_labels).tolist(),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = CLUSTER_COUNT, seed: int = 0
) -> DataFrame:
    """Cluster the quality_360 datasets and return each with its score, `profile`, `cluster_id` and `centre_distance`."""
    profile = array(*[metric.score() for metric in BUILT_IN_METRICS]).alias("profile")
    datasets = checkpoint(
        with_score(profiles).select(*DATASET_KEY, "dataset_score", profile).distinct()
    )
    profile_counts = datasets.groupBy("profile", "dataset_score").count()
    histogram = sorted(
        collect_bounded(profile_counts, _MAX_DISTINCT_PROFILES, "distinct profiles")
    )
    cluster_ids, distances = (
        _assign_clusters(histogram, num_clusters, seed) if histogram else ([], [])
    )

    known_profiles = typed_lit(
        [row.profile for row in histogram], "ARRAY<ARRAY<DOUBLE>>"
    )
    profile_index = array_position(known_profiles, col("profile")).cast("int") - 1
    return datasets.withColumns(
        {
            "cluster_id": get(typed_lit(cluster_ids, "ARRAY<INT>"), profile_index),
            "centre_distance": get(
                typed_lit(distances, "ARRAY<DOUBLE>"), profile_index
            ),
        }
    )


def describe_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, mean dataset score and mean score per metric."""
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("dataset_count"),
        avg("dataset_score").alias("mean_score"),
        *[
            avg(col("profile")[index]).alias(metric.metric_name)
            for index, metric in enumerate(BUILT_IN_METRICS)
        ],
    )
