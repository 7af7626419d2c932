"""Market segmentation by size, growth and maturity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
)

from beanmart.functions.measures import percentile_rank
from beanmart.operators.ordering import with_ranks
from beanmart.plans import scoring
from beanmart.runtime import CountedFrame, checkpoint

DEFAULT_NUM_SEGMENTS = 4

# K-means stops once at most this fraction of markets changes cluster in an iteration.
CONVERGENCE_TOLERANCE = 0.02

Centroids = Sequence[Sequence[float]]


def market_segments(
    markets: CountedFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Cluster markets with k-means on three percentile features, which share a scale and are robust to outliers.

    Fitting uses the integer ranks underlying the percentiles and involves no randomness. The sums are
    therefore exact, and the clusters are independent of row order and partitioning.
    """
    features = {**scoring.scoring_criteria(), "maturity": col("per_capita_kg")}
    rank_cols = [f"{feature}_below" for feature in features]
    points = checkpoint(
        with_ranks(markets, features).select("country_id", *rank_cols, "ranked_rows")
    )
    scores = [
        percentile_rank(f"{feature}_below", "ranked_rows").alias(f"{feature}_score")
        for feature in features
    ]
    segment = _nearest_centroid(
        rank_cols, _fit_centroids(points, rank_cols, num_segments)
    )
    return points.frame.select("country_id", *scores, segment.alias("segment"))


def _fit_centroids(
    points: CountedFrame, features: Sequence[str], num_segments: int
) -> Centroids:
    """Run Lloyd's algorithm from one centroid, adding the farthest point as a new centroid while more are needed."""
    previous_centroids = centroids = [[0.0] * len(features)]
    seeding_complete = False
    while points.rows:
        clusters = (
            points.frame.groupBy(
                _nearest_centroid(features, centroids).alias("segment")
            )
            .agg(
                count("*").alias("members"),
                array(
                    *(F.sum(col(feature).cast("decimal(18,0)")) for feature in features)
                ).alias("sums"),
                count_if(
                    _nearest_centroid(features, centroids)
                    != _nearest_centroid(features, previous_centroids)
                ).alias("moved"),
                F.max(
                    array(array_min(_squared_distances(features, centroids)), *features)
                ).alias("farthest"),
            )
            .collect()
        )
        if (
            seeding_complete
            and sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_TOLERANCE * points.rows
        ):
            break
        means = [
            [int(total) / cluster.members for total in cluster.sums]
            for cluster in sorted(clusters)
        ]
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        seeding_complete = len(means) == num_segments or max_distance == 0
        previous_centroids = centroids
        centroids = means if seeding_complete else [*means, farthest_point]
    return previous_centroids


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    """Return an array of squared Euclidean distances from a point to each centroid."""

    def build_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"power({feature} - {value!r}D, 2)"
            for feature, value in zip(features, centroid, strict=True)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of a point's nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
