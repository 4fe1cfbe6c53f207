"""Binary logistic regression without intercept, fitted with ``pyspark.ml``.

The objective is the mean logistic loss plus ``reg / 2 * ||w||^2`` on the
unscaled weights (``standardization=False``), minimised by L-BFGS to a tight
tolerance.  Training is Spark's distributed tree-aggregated gradient; only
the weights (one per feature) come back.  Prediction is 1 when w . x > 0,
computed as a column expression on the feature list.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_vector(features) -> Column:
    """``array<double>`` to an ML vector; null stays null (filters may be reordered around it)."""
    arr = F.col(features) if isinstance(features, str) else features
    return F.when(arr.isNotNull(), array_to_vector(arr))


def fit(points: DataFrame, reg: float = 0.0, max_iter: int = 1000, tol: float = 1e-12,
        features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """Fit on rows of (``label`` 0/1, ``features`` array<double>)."""
    data = points.select(F.col(label).alias("label"), to_vector(features).alias("features"))
    estimator = LogisticRegression(
        regParam=reg, elasticNetParam=0.0, fitIntercept=False, standardization=False,
        maxIter=max_iter, tol=tol, family="binomial")
    return estimator.fit(data)


def weights(model: LogisticRegressionModel) -> list[float]:
    """The fitted weights, one per feature."""
    return [float(w) for w in model.coefficients.toArray()]


def margin(features: Column, w: list[float]) -> Column:
    """w . x for a feature-list column."""
    coefficients = F.array(*[F.lit(x) for x in w])
    return F.aggregate(F.zip_with(features, coefficients, lambda x, c: x * c), F.lit(0.0),
                       lambda a, b: a + b)


def predict(features: Column, w: list[float]) -> Column:
    """1.0 when w . x > 0, else 0.0."""
    return F.when(margin(features, w) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
