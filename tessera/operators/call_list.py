"""Whom to call first: the probability that a call ends in yes, from what is known before it.

Boosted trees order the calls, and a logistic regression on their margin turns it into a
probability.  That regression could always answer with the overall share of yes, so on
the calls that it was fitted to it does no worse.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.campaign import FEATURES

KNOWN_BEFORE = [i for i, name in enumerate(FEATURES) if name != "duration"]


class CallModel(NamedTuple):
    trees: GBTClassificationModel
    margin: LogisticRegressionModel

    def save(self, root: str) -> None:
        self.trees.write().save(f"{root}/trees")
        self.margin.write().save(f"{root}/margin")


def _inputs(points: DataFrame) -> DataFrame:
    known = F.array(*[F.get("features", F.lit(i)) for i in KNOWN_BEFORE])
    return points.withColumn("features", array_to_vector(known))


def _margins(trees: GBTClassificationModel, points: DataFrame) -> DataFrame:
    scored = trees.transform(_inputs(points))
    return scored.withColumn("margin", array_to_vector(F.array(vector_to_array("rawPrediction")[1]))).drop("features", "rawPrediction", "prediction", "probability")


def fit_calls(points: DataFrame, rounds: int = 20, depth: int = 3, seed: int = 5) -> CallModel:
    """Learn from calls with ``features`` (the campaign's twenty, of which the duration is not used) and ``label`` (1 for yes)."""
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.1, minInstancesPerNode=20, seed=seed).fit(_inputs(points))
    return CallModel(trees, LogisticRegression(featuresCol="margin", tol=1e-9).fit(_margins(trees, points)))


def with_probability(points: DataFrame, model: CallModel) -> DataFrame:
    """``points`` without their features, with the probability of yes."""
    scored = model.margin.transform(_margins(model.trees, points))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop("margin", "rawPrediction", "prediction")


def log_loss(probability: Column, label: Column) -> Column:
    """Mean negative log likelihood of the labels."""
    bounded = F.greatest(F.least(probability, F.lit(1 - 1e-15)), F.lit(1e-15))
    return F.avg(-F.when(label == 1, F.log(bounded)).otherwise(F.log(1 - bounded)))
