"""Market segmentation: cluster regions by price level and price spread."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    atan,
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    least,
    lit,
    struct,
)

from farmgate.functions.dates import month_start
from farmgate.operators.filters import filter_comparable, filter_with_region
from farmgate.operators.models import PRODUCT_MONTH_KEY, monthly_medians
from farmgate.scaling.joins import broadcast_if_small
from farmgate.scaling.quantiles import ValueCounts
from farmgate.scaling.scratch import store

Point = tuple[float, ...]

FEATURES = ("price_level", "price_spread")

# Clustering has converged when at most this fraction of points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005

# The seeding grid has 200 steps per feature, 0.016 wide near a ratio of 1 and wider above. This
# caps the grid at 40,000 cells, regardless of the number of regions.
_GRID_STEPS = 200
_SEEDING_ATTEMPTS = 20
_SEEDING_STEPS = 30


def market_profiles(quotes: DataFrame, min_quotes: int = 20) -> DataFrame:
    """Compute the median and interquartile range of each region's relative prices.

    A quote's relative price is its ratio to the median of its product and month.
    """
    valid_quotes = filter_with_region(filter_comparable(quotes))
    ratios = (
        valid_quotes.withColumn("month", month_start("ref_date"))
        .join(broadcast_if_small(monthly_medians(valid_quotes)), PRODUCT_MONTH_KEY)
        .select("region", (col("price") / col("median")).alias("ratio"))
    )
    return (
        ValueCounts.of(ratios, ["region"], "ratio")
        .quartiles()
        .where(col("n") >= min_quotes)
        .select(
            "region",
            col("median").alias("price_level"),
            (col("q3") - col("q1")).alias("price_spread"),
        )
    )


def cluster_markets(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on level and spread and add ``cluster_no`` (1-based, by ascending price level).

    Produces ``k`` clusters unless there are fewer distinct points. MLlib's k-means initializes
    once, from a sample that depends on the partitioning. For reproducible results, this function
    tries many initializations on a bounded grid of counts and refines the best over all points.
    """
    points = store(profiles)
    if not points.n_rows:
        return points.frame.withColumn("cluster_no", lit(1))
    centroids, means = _refine_centroids(
        points.frame, _init_centroids(points.frame, k), k
    )
    labels = [sorted(means).index(mean) + 1 for mean in means]
    return points.frame.withColumn(
        "cluster_no", lit(labels)[_nearest_centroid(centroids)["index"]]
    )


def _centroid() -> Column:
    """Aggregate points to their centroid, using decimal sums to be independent of row order."""

    def feature_mean(name: str) -> Column:
        total = F.sum(col(name).cast("decimal(28,14)")).cast("double")
        return greatest(F.min(name), least(F.max(name), total / count("*")))

    return array(*map(feature_mean, FEATURES))


def _nearest_centroid(centroids: list[Point]) -> Column:
    def build_candidate(index: int, centroid: Point) -> Column:
        distance = hypot(
            *(col(name) - coord for name, coord in zip(FEATURES, centroid))
        )
        return struct(distance.alias("distance"), lit(index).alias("index"))

    return array_min(
        array(*(build_candidate(*entry) for entry in enumerate(centroids)))
    )


def _init_centroids(points: DataFrame, k: int) -> list[Point]:
    cell_key = [floor(atan(name) / (math.pi / 2) * _GRID_STEPS) for name in FEATURES]
    grid = points.groupBy(*cell_key).agg(
        _centroid().alias("centroid"), count("*").alias("n")
    )
    cells, weights = map(np.array, zip(*sorted(grid.select("centroid", "n").collect())))
    rng = np.random.default_rng(0)
    attempts = [
        _fit_weighted_kmeans(cells, weights, k, rng) for _ in range(_SEEDING_ATTEMPTS)
    ]
    return min(attempts)[1]


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Point]]:
    """Fit weighted k-means from one k-means++ initialization and return the cost and centroids."""

    def squared_distances() -> np.ndarray:
        return ((cells[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(rng.choice(cells, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * squared_distances().min(axis=1)
    for _ in range(_SEEDING_STEPS):
        labels = squared_distances().argmin(axis=1)
        centroids = [
            np.average(cells, 0, weights * (labels == i)) for i in np.unique(labels)
        ]
    return weights @ squared_distances().min(axis=1), [
        tuple(point.tolist()) for point in centroids
    ]


def _refine_centroids(
    points: DataFrame, centroids: list[Point], k: int
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm over all points and return the converged centroids and cluster means.

    If there are fewer than ``k`` clusters, one with distinct points is split, using its two
    extreme points as the new centroids.
    """
    point = array(*FEATURES)
    while True:
        assigned = points.withColumn("cluster", _nearest_centroid(centroids)["index"])
        clusters = sorted(
            assigned.groupBy("cluster")
            .agg(
                _centroid().alias("mean"),
                F.min(point).alias("low"),
                F.max(point).alias("high"),
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        widest = max(clusters, key=lambda cluster: math.dist(cluster.low, cluster.high))
        if len(means) < k and widest.low != widest.high:
            means.remove(tuple(widest.mean))
            means += [tuple(widest.low), tuple(widest.high)]
        elif len(means) == len(centroids):
            is_reassigned = col("cluster") != _nearest_centroid(means)["index"]
            if (
                assigned.agg(avg(is_reassigned.cast("int"))).first()[0]
                <= _CONVERGENCE_TOLERANCE
            ):
                return centroids, means
        centroids = means
