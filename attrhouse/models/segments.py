"""Client segmentation using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import quoted
from attrhouse.models.features import to_feature_vector
from attrhouse.operators.scd1 import latest_snapshots
from attrhouse.session import materialize
from attrhouse.sources.registry import Feed

Point = Sequence[float]

SEED = 7
MAX_ITERATIONS = 100
# Convergence tolerance in standard deviations. Smaller centroid shifts reassign very few clients.
TOLERANCE = 0.005


def segment_clients(feed: Feed, columns: Sequence[str], num_segments: int) -> DataFrame:
    """Cluster the clients of a monthly feed on the given columns of their latest snapshot.

    Features are ``ln(1 + x)``, with null and negative values treated as 0, scaled to unit variance.

    Returns:
        ``id``, its zero-based ``segment``, and its ``distance`` to that segment's centroid. There
        are fewer than ``num_segments`` segments only if there are fewer distinct points.
    """
    feature_cols = [f"x{i}" for i in range(len(columns))]
    log_exprs = [
        f"log1p(greatest({quoted(name)}, 0)) AS {alias}"
        for name, alias in zip(columns, feature_cols)
    ]
    features_df = _standardize(
        materialize(latest_snapshots(feed).selectExpr("id", *log_exprs)), feature_cols
    )
    if features_df.isEmpty():
        return features_df.selectExpr("id", "0 AS segment", "0D AS distance")

    # The block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    model = kmeans.fit(features_df.select(to_feature_vector(feature_cols)))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned_df, means = _assign_segments(features_df, feature_cols, centroids)
        if len(means) == num_segments:
            break
        # With few distinct points a cluster can be empty: reinitialize it at the farthest point.
        max_distance, *farthest_point = assigned_df.agg(
            F.max(F.struct("distance", *feature_cols))
        ).first()[0]
        if max_distance < 1e-9:
            break
        centroids = [*means, farthest_point]
    return assigned_df.select("id", "segment", "distance")


def _standardize(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Scale each feature to zero mean and unit population variance. Constant features become 0."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in feature_cols
    ]
    scaled_cols = {
        name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            feature_cols, df.agg(*stats).first()
        )
    }
    return df.withColumns(scaled_cols)


def _assign_segments(
    df: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Point]
) -> tuple[DataFrame, list[Point]]:
    """Assign each point to its nearest centroid and return the assignments and segment means."""
    distances = _centroid_distances(feature_cols, centroids)
    nearest_df = df.withColumn(
        "centre", F.array_position(distances, F.array_min(distances))
    )
    clusters = sorted(nearest_df.groupBy("centre").avg(*feature_cols).collect())
    means = [row[1:] for row in clusters]
    segment = (
        F.array_position(F.lit([row.centre for row in clusters]), F.col("centre")).cast(
            "int"
        )
        - 1
    )
    assigned_df = nearest_df.withColumn("segment", segment)
    return (
        assigned_df.withColumn(
            "distance", F.get(_centroid_distances(feature_cols, means), "segment")
        ),
        means,
    )


def _centroid_distances(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    def euclidean_distance(centroid: Point) -> Column:
        squared_diffs = [
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroid)
        ]
        return F.expr(f"sqrt({' + '.join(squared_diffs)})")

    return F.array(*map(euclidean_distance, centroids))
