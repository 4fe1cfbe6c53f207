"""k-means clustering of flower measurements with ``pyspark.ml``.

Spark's KMeans runs Lloyd's algorithm as distributed aggregates; with a zero
tolerance it stops only when no centre moves (or at the iteration cap).  The
reported centres and sizes are recomputed from the final assignment in one
aggregate, and assignment is a column expression (nearest centre by squared
Euclidean distance, ties to the lower index), so centres, sizes and
assignments agree with each other exactly.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.loading import first_reason, with_status
from tessera.operators.logistic import to_vector

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def check_flowers(raw: DataFrame) -> DataFrame:
    """Flower rows tagged for loading: complete rows become (sample_id, features, class)."""
    reason = first_reason([(F.col(c).isNotNull(), f"missing {c}") for c in MEASUREMENTS + ["species"]])
    return with_status(raw, reason).select(
        "sample_id", F.array(*[F.col(c) for c in MEASUREMENTS]).alias("features"),
        F.col("species").alias("class"), "reason", "status")


def fit(points: DataFrame, k: int = 3, max_iter: int = 100, seed: int = 1) -> KMeansModel:
    """Fit k-means on the ``features`` lists (tolerance 0: stop when no centre moves)."""
    data = points.select(to_vector("features").alias("features"))
    return KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0).fit(data)


def centers(model: KMeansModel) -> list[list[float]]:
    """The fitted centres as lists of floats."""
    return [[float(x) for x in c] for c in model.clusterCenters()]


def _squared_distance(features: Column, center: list[float]) -> Column:
    return F.aggregate(F.zip_with(features, F.array(*[F.lit(x) for x in center]), lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda s, v: s + v)


def nearest_distance(features: Column, cents: list[list[float]]) -> Column:
    """Squared distance to the nearest centre."""
    return F.array_min(F.array(*[_squared_distance(features, c) for c in cents]))


def nearest(features: Column, cents: list[list[float]]) -> Column:
    """Index of the nearest centre; the lower index wins ties."""
    best, best_d = F.lit(0), _squared_distance(features, cents[0])
    for i, c in enumerate(cents[1:], start=1):
        d = _squared_distance(features, c)
        closer = d < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, d).otherwise(best_d)
    return best.cast("int")


def assign(points: DataFrame, cents: list[list[float]]) -> DataFrame:
    """sample_id, cluster and class of every point."""
    return points.select("sample_id", nearest(F.col("features"), cents).alias("cluster"), "class")


def center_table(points: DataFrame, cents: list[list[float]]) -> DataFrame:
    """cluster, center (mean of its rows) and size, from the assignment to ``cents``."""
    dims = len(cents[0])
    assigned = points.select(nearest(F.col("features"), cents).alias("cluster"), "features")
    return (assigned.groupBy("cluster")
            .agg(F.array(*[F.avg(F.col("features")[j]) for j in range(dims)]).alias("center"),
                 F.count(F.lit(1)).alias("size")))


def lloyd_fixed_point(points: DataFrame, cents: list[list[float]], max_rounds: int = 100,
                      tolerance: float = 1e-9) -> list[list[float]]:
    """Continue Lloyd steps from ``cents`` until no coordinate moves by more than ``tolerance``.

    Each step is one distributed aggregate returning k rows.  Spark's KMeans
    normally hands over a fixed point already, so this confirms it in one step.
    A cluster that has lost all its rows is moved to the row farthest from its centre, while
    there is one away from all centres.  Centres that still move after ``max_rounds``
    steps raise an error.
    """
    for _ in range(max_rounds):
        rows = {r.cluster: [float(x) for x in r.center] for r in center_table(points, cents).collect()}
        updated = [rows.get(i, c) for i, c in enumerate(cents)]
        lost = next((i for i in range(len(cents)) if i not in rows), None)
        if lost is not None and rows:
            row = points.agg(F.max(F.struct(nearest_distance(F.col("features"), cents).alias("distance"), "features")).alias("far")).first()
            if row.far.distance > 0:
                updated = [*cents[:lost], [float(x) for x in row.far.features], *cents[lost + 1:]]
        moved = max(abs(a - b) for old, new in zip(cents, updated, strict=True) for a, b in zip(old, new, strict=True))
        if moved <= tolerance:
            return cents
        cents = updated
    raise RuntimeError(f"cluster centres still move after {max_rounds} more steps")
