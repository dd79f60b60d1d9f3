"""K-means clustering of stores by weekly sales seasonality."""

from __future__ import annotations

from functools import partial
from math import inf

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    sqrt,
    weekday,
    when,
)

from shelfcover.concurrency import run_concurrently
from shelfcover.sources.storage import materialize

WEEKDAY_SHARE_COLUMNS = tuple(
    f"{day}_share" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)

# A store needs this many rows with sales on every weekday to have a profile.
MIN_ROWS_PER_WEEKDAY = 4

# K-means can converge to a poor local optimum, so run it with this many seeds and keep the best.
_KMEANS_NUM_RUNS = 3


def weekly_profiles(bronze: DataFrame) -> DataFrame:
    """Compute each store's mean sales per weekday as a share of the weekly total.

    Shares are returned in `WEEKDAY_SHARE_COLUMNS`. Stores whose total overflows are excluded.
    """
    sales = col("sales_qty")
    by_weekday = {
        name: when(weekday("business_date") == day, sales)
        for day, name in enumerate(WEEKDAY_SHARE_COLUMNS)
    }
    min_row_count = least(*map(count, by_weekday.values()))
    weekly_total = sum(map(col, WEEKDAY_SHARE_COLUMNS))
    return (
        bronze.filter(col("store_name").isNotNull() & (sales > 0))
        .groupBy("store_name")
        .agg(
            min_row_count.alias("rows"),
            *[avg(x).alias(name) for name, x in by_weekday.items()],
        )
        .filter((col("rows") >= MIN_ROWS_PER_WEEKDAY) & (weekly_total < inf))
        .select(
            "store_name",
            *[(col(name) / weekly_total).alias(name) for name in WEEKDAY_SHARE_COLUMNS],
        )
    )


def segment_profiles(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each profile's zero-based `segment` and its `distance` from the segment centroid."""
    points = materialize(profiles).withColumn(
        "features", array_to_vector(array(*WEEKDAY_SHARE_COLUMNS))
    )
    if points.isEmpty():
        clustered = points.withColumn("segment", lit(0))
    else:
        clustered = _fit_best_kmeans(points, num_segments).transform(points)

    centroids = clustered.groupBy("segment").agg(
        array(*map(avg, WEEKDAY_SHARE_COLUMNS)).alias("mean")
    )
    squared_diffs = [
        (col(name) - col("mean")[day]) ** 2
        for day, name in enumerate(WEEKDAY_SHARE_COLUMNS)
    ]
    # Broadcast the centroids, which have only one row per segment.
    return clustered.join(broadcast(centroids), "segment").select(
        "store_name",
        *WEEKDAY_SHARE_COLUMNS,
        "segment",
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        params = {
            "k": num_segments,
            "initSteps": num_segments,
            "maxIter": 100,
            "tol": 1e-6,
        }
        return KMeans(predictionCol="segment", seed=seed, **params).fit(points)

    models = run_concurrently(
        points.sparkSession, *[partial(fit, seed) for seed in range(_KMEANS_NUM_RUNS)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
