"""K-means clustering of symbols by return and volatility.

Clusters are initialised from equal-frequency volatility bins, and each iteration can only improve on them. This
makes the result deterministic. Spark ML's KMeans does not support such a custom initialisation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, col, element_at, expr, hypot, lit

from driftline.operators.calibration import NEGLIGIBLE_STDDEV
from driftline.operators.skew import rank_within
from driftline.sources.workspace import materialize

CONVERGENCE_TOLERANCE = 0.02
"""Maximum centroid shift at convergence. No point is then closer to another centroid by more than twice this value."""

Centroid = tuple[float, float]


def cluster_by_risk(
    calibration: DataFrame, n_clusters: int = 5, min_returns: int = 30
) -> DataFrame:
    """Cluster symbols on the standardised features `x` (mean return / stddev) and `y` (log stddev).

    `cluster_no` increases with centroid volatility, and `distance` is the distance from a symbol to its centroid.
    Each iteration runs a single aggregation that returns one row per cluster.
    """
    eligible = calibration.filter(
        f"n_returns >= {min_returns} AND stddev > {NEGLIGIBLE_STDDEV}"
    )
    points = _standardise_features(
        materialize(
            eligible.selectExpr("symbol", "mean / stddev AS x", "ln(stddev) AS y")
        )
    )

    assigned = _assign_volatility_bands(points, n_clusters)
    summary = _summarise_clusters(assigned)
    while summary:
        centroids = _update_centroids(summary, n_clusters)
        assigned = points.withColumn("cluster", _nearest_centroid(centroids))
        summary = _summarise_clusters(assigned)
        converged = all(
            math.dist(centroids[row.cluster], row.centre) <= CONVERGENCE_TOLERANCE
            for row in summary
        )
        if converged and len(_update_centroids(summary, n_clusters)) == len(summary):
            break

    by_volatility = sorted(summary, key=lambda row: (row.centre[1], row.centre[0]))
    cluster_no = array_position(
        lit([row.cluster for row in by_volatility]).cast("array<int>"), col("cluster")
    )
    centroid = element_at(
        _centroids_literal([row.centre for row in by_volatility]), col("cluster_no")
    )
    distance = hypot(col("sx") - centroid[0], col("sy") - centroid[1]).alias("distance")
    return assigned.withColumn("cluster_no", cluster_no.cast("int")).select(
        "symbol", "x", "y", "cluster_no", distance
    )


def _standardise_features(points: DataFrame) -> DataFrame:
    """Add `sx` and `sy`, scaled to zero mean and unit variance. A constant feature becomes 0."""
    moments = points.selectExpr(
        *(
            f"struct(avg({axis}), stddev_pop({axis}), min({axis}) < max({axis})) AS {axis}"
            for axis in "xy"
        )
    ).first()
    scaled = {
        f"s{axis}": (col(axis) - mean) / stddev if has_variance else lit(0.0)
        for axis, (mean, stddev, has_variance) in moments.asDict().items()
    }
    return points.withColumns(scaled)


def _assign_volatility_bands(points: DataFrame, n_clusters: int) -> DataFrame:
    """Assign points to equal-frequency bins ordered by `y`. As with `ntile`, earlier bins take the remainder."""
    bin_size = f"(group_size div {n_clusters})"
    remainder = f"(group_size % {n_clusters})"
    bin_expr = f"greatest((rank - 1) div ({bin_size} + 1), (rank - 1 - {remainder}) div nullif({bin_size}, 0))"
    return rank_within(points, [], ["y", "symbol"]).withColumn(
        "cluster", expr(f"int({bin_expr})")
    )


def _summarise_clusters(assigned: DataFrame) -> list[Row]:
    """Collect each non-empty cluster's centroid (`centre`) and lexicographic min and max points (`low`, `high`)."""
    summary = assigned.groupBy("cluster").agg(
        expr("array(avg(sx), avg(sy)) AS centre"),
        expr("min(struct(sx, sy)) AS low"),
        expr("max(struct(sx, sy)) AS high"),
    )
    return sorted(summary.collect())


def _update_centroids(summary: Sequence[Row], n_clusters: int) -> list[Centroid]:
    """Return the centroids, reseeding each empty cluster with a point from one of the widest clusters."""
    splittable = [row for row in summary if row.low != row.high]
    widest_first = sorted(splittable, key=lambda row: -math.dist(row.low, row.high))
    return [
        *(tuple(row.centre) for row in summary),
        *(tuple(row.high) for row in widest_first),
    ][:n_clusters]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = ", ".join(f"hypot(sx - {x!r}D, sy - {y!r}D)" for x, y in centroids)
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return lit([list(centroid) for centroid in centroids]).cast("array<array<double>>")
