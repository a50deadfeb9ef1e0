"""Cluster municipalities by activity mix using weighted k-means.

Spark aggregates the establishments into one profile per municipality. Each later step scans the
profiles once for several trials and collects only centroids and totals to the driver.
Spark ML's KMeans is unsuitable here: it ignores weights during initialization, so it would pick
municipalities with very few establishments as initial centroids.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.activities import division_code, primary_code
from firmroll.functions.evaluation import array_literal
from firmroll.sources.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_SEGMENTS = 6

# Every trial runs _TRIAL_PASSES Lloyd iterations; only the lowest-cost trial then continues.
_TRIALS, _TRIAL_PASSES = 48, 4

# Maximum centroid shift at convergence. No profile is then closer to another centroid than to
# its own by more than twice this value.
_CONVERGENCE_TOLERANCE = 0.005

# Squared distances below this are rounding error and are treated as zero.
_DISTANCE_EPSILON = 1e-13

# Sentinel coordinate for empty clusters, far enough away that no profile is assigned to them.
_EMPTY_CENTROID_VALUE = 10.0


def segment(df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each municipality's ``segment`` and its ``distance`` from that segment's centroid.

    A profile is the share of each division among the rows with a well-formed primary code. A
    centroid is the mean of its members' profiles, weighted by ``establishments``.
    """
    profiles = _build_profiles(df)
    first_row = profiles.first()
    centroids = means = np.zeros((1, 0))
    if first_row:
        centroids, means = _fit_best_centroids(
            profiles, num_segments, len(first_row.profile)
        )
    assigned_centroid = _centroids_literal(means)[F.col("segment")]
    return profiles.withColumn("segment", _nearest_centroid(centroids)).select(
        "municipio",
        "establishments",
        "segment",
        F.sqrt(_squared_distance(assigned_centroid)).alias("distance"),
    )


def _build_profiles(df: DataFrame) -> DataFrame:
    """Build each municipality's vector of shares over the observed divisions (at most 100)."""
    municipalities = (
        df.groupBy("municipio", division_code(primary_code()).alias("division"))
        .count()
        .dropna()
        .groupBy("municipio")
        .agg(
            F.sum("count").alias("establishments"),
            F.map_from_entries(F.collect_list(F.struct("division", "count"))).alias(
                "counts"
            ),
        )
    )
    municipalities = materialize(municipalities, "places")
    divisions = (
        municipalities.select(F.explode(F.map_keys("counts"))).distinct().collect()
    )
    shares = F.transform(
        F.lit(sorted(division for (division,) in divisions)).cast("array<string>"),
        lambda division: F.coalesce(F.col("counts")[division], F.lit(0))
        / F.col("establishments"),
    )
    profiles = municipalities.select(
        "municipio", "establishments", shares.alias("profile")
    )
    return materialize(profiles, "profiles")


def _fit_best_centroids(
    profiles: DataFrame, num_segments: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the converged centroids of the lowest-cost trial and their cluster means."""
    trials = _fill_empty_centroids(
        profiles,
        np.full((_TRIALS, num_segments, num_features), _EMPTY_CENTROID_VALUE),
        seed=0,
    )
    for iteration in count(1):
        means, costs = _compute_cluster_means(profiles, trials)
        if iteration >= _TRIAL_PASSES:
            trials, means = (array[[costs.argmin()]] for array in (trials, means))
            if np.linalg.norm(means - trials, axis=2).max() <= _CONVERGENCE_TOLERANCE:
                return trials[0], means[0]
        trials = _fill_empty_centroids(profiles, means, seed=iteration)


def _fill_empty_centroids(
    profiles: DataFrame, trials: np.ndarray, seed: int
) -> np.ndarray:
    """Initialize centroids of empty clusters with k-means++ (Arthur and Vassilvitskii, 2007).

    A cluster stays empty only if every profile is already a centroid.
    """
    trials = trials.copy()
    for cluster in np.flatnonzero(
        (trials[:, :, 0] == _EMPTY_CENTROID_VALUE).any(axis=0)
    ).tolist():
        for trial, profile in _sample_centroid_candidates(
            profiles, trials, f"{seed} {cluster}"
        ):
            if trials[trial, cluster, 0] == _EMPTY_CENTROID_VALUE:
                trials[trial, cluster] = profile
    return trials


def _sample_centroid_candidates(
    profiles: DataFrame, trials: np.ndarray, seed: str
) -> list[tuple[int, list[float]]]:
    """Sample one profile per trial, with probability proportional to its cost in that trial."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _to_matrix(batch["profile"])
            random_draws = _to_matrix(batch["lots"])
            for trial, centroids in enumerate(trials):
                sq_distances = _pairwise_squared_distances(points, centroids).min(
                    axis=1
                )
                costs = (
                    batch["establishments"].to_numpy()
                    * sq_distances
                    * (sq_distances > _DISTANCE_EPSILON)
                )
                priorities = costs / random_draws[:, trial]
                if priorities[best_index := priorities.argmax()] > 0:
                    yield pa.record_batch(
                        {
                            "trial": [trial],
                            "speed": [priorities[best_index]],
                            "profile": [points[best_index]],
                        }
                    )

    def draw_exponential(trial: Column) -> Column:
        return -F.log(
            (F.hash("municipio", trial, F.lit(seed)) + 2.0**31 + 0.5) / 2.0**32
        )

    random_draws = F.transform(
        F.sequence(F.lit(1), F.lit(len(trials))), draw_exponential
    )
    candidates = profiles.withColumn("lots", random_draws).mapInArrow(
        sample_partition, "trial bigint, speed double, profile array<double>"
    )
    return candidates.groupBy("trial").agg(F.max_by("profile", "speed")).collect()


def _compute_cluster_means(
    profiles: DataFrame, trials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign profiles to their nearest centroid and return each trial's weighted means and cost."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = _to_matrix(batch["profile"])
            weights = batch["establishments"].to_numpy()
            sums = []
            for centroids in trials:
                sq_distances = _pairwise_squared_distances(points, centroids)
                member_weights = (
                    np.eye(len(centroids))[sq_distances.argmin(axis=1)].T * weights
                )
                sums.append(
                    member_weights
                    @ np.c_[points, np.ones(len(points)), sq_distances.min(axis=1)]
                )
            yield pa.record_batch(
                {"cell": np.arange(np.size(sums)), "part": np.ravel(sums)}
            )

    partial_sums = profiles.mapInArrow(compute_partial_sums, "cell bigint, part double")
    totals = [
        total for _, total in sorted(partial_sums.groupBy("cell").sum("part").collect())
    ]
    sums, weights, costs = np.split(
        np.reshape(totals, (*trials.shape[:2], -1)), [-2, -1], axis=2
    )
    means = np.divide(
        sums,
        weights,
        out=np.full_like(trials, _EMPTY_CENTROID_VALUE),
        where=weights > 0,
    )
    return means, costs.sum(axis=(1, 2))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("distance"), index.alias("number")
        )

    return F.array_min(F.transform(_centroids_literal(centroids), build_candidate))[
        "number"
    ]


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centroids_literal(centroids: np.ndarray) -> Column:
    return array_literal(centroids.tolist(), "array<array<double>>")


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
