"""Weighted k-means that is deterministic regardless of row order and partitioning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size

from saleclock.errors import NotConvergedError
from saleclock.operators.reshape import repartition_for_training
from saleclock.scratch import materialize

MAX_ITERATIONS = 300
MAX_STARTS = 20
# A fit has converged if at most this fraction of rows is closer to another cluster's mean.
MAX_UNSETTLED = 0.01

# The first attempt is tuned for speed. Oversampling can miss nearly identical points, and stopping
# early can leave rows misassigned, so restarts use random initialization and run to convergence.
_INITIAL_FIT_PARAMS = {"initMode": "k-means||", "tol": 1e-3}
_RESTART_PARAMS = {"initMode": "random", "tol": 1e-9}


def cluster_points(rows: DataFrame, point_col: str, k: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based `cluster_number` and its `distance` from the cluster mean.

    `point_col` holds arrays of doubles. Points are deduplicated and weighted by count for fitting.
    `rows` is scanned twice, so it should be materialized or cached.
    """
    points = materialize(
        rows.groupBy(point_col).agg(count("*").cast("double").alias("weight"))
    )
    num_points, dimensions = points.agg(count("*"), F.max(size(point_col))).first()
    if num_points < 2:
        return rows.withColumns({"cluster_number": lit(0), "distance": lit(0.0)})

    vector = array_to_vector(point_col)
    features = repartition_for_training(points, num_points, point_col).withColumn(
        "features", vector
    )
    kmeans = KMeans(
        k=min(k, num_points),
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
        predictionCol="cluster_number",
    )
    for attempt in range(MAX_STARTS):
        kmeans.setParams(
            seed=seed + attempt, **(_RESTART_PARAMS if attempt else _INITIAL_FIT_PARAMS)
        )
        model = kmeans.fit(features)
        assignments = model.transform(features)
        means = _cluster_means(assignments, point_col, dimensions)
        if (
            len(means) == kmeans.getK()
            and _misassigned_fraction(assignments, point_col, means) <= MAX_UNSETTLED
        ):
            break
    else:
        raise NotConvergedError(f"None of {MAX_STARTS} starts gave settled clusters")

    clustered = model.transform(rows.withColumn("features", vector))
    distance = _distances_to_means(point_col, means)[col("cluster_number")].alias(
        "distance"
    )
    return clustered.select(*rows.columns, "cluster_number", distance)


def _cluster_means(
    assignments: DataFrame, point_col: str, dimensions: int
) -> dict[int, list[float]]:
    """Compute cluster means from the final assignments; the model's centroids lag one iteration."""
    mean_exprs = ", ".join(
        f"sum(weight * {point_col}[{axis}]) / sum(weight)" for axis in range(dimensions)
    )
    return dict(
        assignments.groupBy("cluster_number")
        .agg(expr(f"array({mean_exprs})"))
        .collect()
    )


def _misassigned_fraction(
    assignments: DataFrame, point_col: str, means: dict[int, list[float]]
) -> float:
    is_misassigned = "distances[cluster_number] > array_min(map_values(distances))"
    with_distances = assignments.withColumn(
        "distances", _distances_to_means(point_col, means)
    )
    return with_distances.selectExpr(
        f"sum(if({is_misassigned}, weight, 0)) / sum(weight)"
    ).first()[0]


def _distances_to_means(point_col: str, means: dict[int, list[float]]) -> Column:
    """Build a map from cluster number to the point's Euclidean distance from that cluster's mean."""

    def distance_expr(mean: list[float]) -> str:
        squared_diffs = [
            f"pow({point_col}[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(mean)
        ]
        return f"sqrt({' + '.join(squared_diffs)})"

    entries = ", ".join(
        f"{cluster_number}, {distance_expr(mean)}"
        for cluster_number, mean in means.items()
    )
    return expr(f"map({entries})")
