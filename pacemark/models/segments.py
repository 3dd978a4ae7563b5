"""Segment customers by their weekday and weekend activity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, struct

from pacemark.functions.times import is_weekend
from pacemark.models.learning import IS_PLAUSIBLE_STEPS
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize

MIN_WEEKDAYS = 5
MIN_WEEKEND_DAYS = 2

Point = tuple[float, float]

_FEATURE_COLUMNS = ("weekday_mean", "weekend_mean")
_MAX_ITERATIONS = 200


def activity_segments(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on their mean weekday and weekend steps.

    Segments are numbered in ascending order of weekday activity.
    """
    features_df = materialize(
        Programme.load(spark, source, settings)
        .daily_steps.filter(IS_PLAUSIBLE_STEPS)
        .withColumn("weekend", is_weekend("activity_date"))
        .groupBy("person_key")
        .agg(
            expr("avg(steps) FILTER (WHERE NOT weekend) AS weekday_mean"),
            expr("avg(steps) FILTER (WHERE weekend) AS weekend_mean"),
            expr(
                f"count_if(NOT weekend) >= {MIN_WEEKDAYS} AND count_if(weekend) >= {MIN_WEEKEND_DAYS} AS regular"
            ),
        )
        .filter("regular")
        .drop("regular")
    )
    return _assign_nearest_centroid(
        features_df, _fit_centroids(features_df, segments)
    ).drop("distance")


def _assign_nearest_centroid(
    features_df: DataFrame, centroids: list[Point]
) -> DataFrame:
    """Add each customer's nearest ``segment``, its centroid, and the squared ``distance`` to that centroid."""
    candidates_sql = ", ".join(
        f"struct(pow(weekday_mean - {x}D, 2) + pow(weekend_mean - {y}D, 2) AS distance,"
        f" {segment} AS segment, {x}D AS centre_weekday, {y}D AS centre_weekend)"
        for segment, (x, y) in enumerate(centroids)
    )
    return features_df.selectExpr(
        "*", f"array_min(array({candidates_sql})) AS nearest"
    ).select(*features_df.columns, "nearest.*")


def _fit_centroids(features_df: DataFrame, segments: int) -> list[Point]:
    min_mean = features_df.selectExpr("min(least(weekday_mean, weekend_mean))").first()[
        0
    ]
    if min_mean is None:
        return [(0.0, 0.0)]
    # Converge once no centroid moves by more than 1% of the smallest mean.
    tolerance = min_mean / 100
    train_df = features_df.select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=segments, seed=0, maxIter=_MAX_ITERATIONS, tol=tolerance).fit(
        train_df
    )
    centroids = _refine_centroids(
        features_df,
        [(float(x), float(y)) for x, y in model.clusterCenters()],
        tolerance,
    )
    # Sampling-based initialization can miss rare points and clusters can become empty, so reseed from the farthest point.
    while len(centroids) < segments:
        squared_distance, *farthest_point = (
            _assign_nearest_centroid(features_df, centroids)
            .agg(F.max(struct("distance", *_FEATURE_COLUMNS)))
            .first()[0]
        )
        # Rescale the tolerance, since the points left to separate may be closer together than the original one.
        new_centroids = (
            _refine_centroids(
                features_df,
                [*centroids, tuple(farthest_point)],
                math.sqrt(squared_distance) / 1000,
            )
            if squared_distance
            else centroids
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def _refine_centroids(
    features_df: DataFrame, centroids: list[Point], tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm until the centroids converge within ``tolerance``, dropping empty clusters."""
    for _ in range(_MAX_ITERATIONS):
        cluster_means = (
            _assign_nearest_centroid(features_df, centroids)
            .groupBy("segment")
            .avg(*_FEATURE_COLUMNS)
            .collect()
        )
        if all(
            math.dist(centroids[segment], mean) <= tolerance
            for segment, *mean in cluster_means
        ):
            return sorted(centroids[segment] for segment, *_ in cluster_means)
        centroids = sorted(tuple(mean) for _, *mean in cluster_means)
    return centroids
