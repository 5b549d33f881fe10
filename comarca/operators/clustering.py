"""k-means initialised from an existing cluster assignment.

MLlib's KMeans uses its own random initialisation. Starting from a known assignment makes the result reproducible and
guarantees that the within-cluster sum of squares is no worse, since no iteration of Lloyd's algorithm increases it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, list[float]]


def refine_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    cluster_col: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Reassign `cluster_col` until the fraction of points with a closer centroid is at most `tolerance`.

    The loop terminates because each iteration reduces the within-cluster sum of squares. `df` is scanned once per
    iteration, so it should be checkpointed. Each iteration collects one row per cluster to the driver.
    """
    assignment = F.col(cluster_col)
    centroids, _ = _update_centroids(df, feature_cols, assignment, assignment)
    while centroids:
        nearest = _nearest_centroid(feature_cols, centroids)
        centroids, reassigned_fraction = _update_centroids(
            df, feature_cols, nearest, assignment
        )
        if reassigned_fraction <= tolerance:
            break
        assignment = nearest
    return df.withColumn(cluster_col, assignment)


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(`{name}` - double('{value!r}'), 2)"
            for name, value in zip(feature_cols, centroid)
        )

    candidates = ", ".join(
        f"struct({squared_distance(centroid)} AS distance, {cluster_id} AS number)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).number")


def _update_centroids(
    df: DataFrame, feature_cols: Sequence[str], assignment: Column, previous: Column
) -> tuple[Centroids, float]:
    """Return the centroids of `assignment` and the fraction of points reassigned since `previous`."""
    assigned_df = df.select(
        *feature_cols, assignment.alias("_now"), previous.alias("_before")
    )
    cluster_stats = (
        assigned_df.groupBy("_now")
        .agg(
            F.count("*"),
            F.expr("count_if(_now != _before)"),
            F.array(*map(F.avg, feature_cols)),
        )
        .collect()
    )
    if not cluster_stats:
        return {}, 0.0
    cluster_ids, sizes, reassigned_counts, centroids = zip(*sorted(cluster_stats))
    return dict(zip(cluster_ids, centroids)), sum(reassigned_counts) / sum(sizes)
