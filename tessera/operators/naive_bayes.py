"""Multinomial Naive Bayes, trained and applied with DataFrame aggregates.

With smoothing 1 the model is the closed form

    log_prior_c      = ln((n_c + 1) / (N + C))
    log_likelihood_cj = ln((s_cj + 1) / (s_c + D))

for C classes, D features, n_c training points of class c (N in all), s_cj
the sum of feature j over class c and s_c its sum over j.  Training is a
grouped sum, so it scales like any aggregate; only the per-class totals (C
rows) reach the driver.  Scoring is score_c = log_prior_c + sum_j x_j *
log_likelihood_cj and the highest score wins, the lower class on a tie.
Unlike ``pyspark.ml``'s NaiveBayes it also scores negative feature values,
which shifted test data can hold.

Two layouts are supported: sparse rows (point, idx, count) for text, and a
fixed-length ``array<double>`` column for tabular data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BINARY = (0.0, 1.0)


def _argmax(scores: Sequence[tuple[float, Column]]) -> Column:
    """Class of the highest score; the earlier (lower) class wins ties."""
    best_class, best_score = F.lit(scores[0][0]), scores[0][1]
    for label, score in scores[1:]:
        better = score > best_score
        best_class = F.when(better, F.lit(label)).otherwise(best_class)
        best_score = F.when(better, score).otherwise(best_score)
    return best_class.cast("double")


def _log_priors(class_counts: dict[float, int], classes: Sequence[float], smoothing: float) -> dict:
    total = sum(class_counts.get(c, 0) for c in classes)
    return {c: math.log((class_counts.get(c, 0) + smoothing) / (total + len(classes) * smoothing))
            for c in classes}


def train_sparse(points: DataFrame, bow: DataFrame, vocabulary: DataFrame,
                 classes: Sequence[float] = BINARY, smoothing: float = 1.0,
                 key: str = "name") -> DataFrame:
    """Model rows (label, idx, log_prior, log_likelihood) for every class and vocabulary index.

    ``points`` has one row per training point (``key``, label); ``bow`` holds
    its sparse counts (``key``, idx, count); ``vocabulary`` lists every idx.
    """
    sums = (bow.join(points.select(key, "label"), key)
            .groupBy("label", "idx").agg(F.sum("count").alias("s")))
    # Point counts and count sums per class, and the vocabulary size, in one job.
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("double")
    totals = (points.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.lit(0.0).alias("s"),
                                          zero.alias("d"))
              .unionByName(sums.groupBy("label").agg(zero.alias("n"), F.sum("s").alias("s"), zero.alias("d")))
              .unionByName(vocabulary.agg(none.alias("label"), zero.alias("n"), F.lit(0.0).alias("s"),
                                          F.count(F.lit(1)).alias("d")))).collect()
    class_counts, class_sums, dims = {}, {}, 0
    for r in totals:
        if r.label is None:
            dims += r.d
        else:
            class_counts[r.label] = class_counts.get(r.label, 0) + r.n
            class_sums[r.label] = class_sums.get(r.label, 0.0) + r.s
    priors = _log_priors(class_counts, classes, smoothing)
    grid = vocabulary.select("idx", F.explode(F.array(*[F.lit(float(c)) for c in classes])).alias("label"))
    prior_col = _lookup(F.col("label"), priors)
    denominator = _lookup(F.col("label"), {c: (class_sums.get(c) or 0.0) + dims * smoothing
                                           for c in classes})
    return (grid.join(sums, ["label", "idx"], "left")
            .select(F.col("label").cast("double"), F.col("idx").cast("int"), prior_col.alias("log_prior"),
                    F.log((F.coalesce(F.col("s"), F.lit(0.0)) + smoothing) / denominator)
                    .alias("log_likelihood")))


def _lookup(key: Column, values: dict) -> Column:
    out = F.lit(None).cast("double")
    for k, v in values.items():
        out = F.when(key == F.lit(k), F.lit(float(v))).otherwise(out)
    return out


def predict_sparse(bow: DataFrame, model: DataFrame, classes: Sequence[float] = BINARY,
                   key: str = "name") -> DataFrame:
    """(``key``, prediction) for every point that has at least one vocabulary count; none if the model has no terms."""
    priors = {r.label: r.log_prior for r in model.groupBy("label").agg(F.first("log_prior").alias("log_prior")).collect()}
    wide = model.groupBy("idx").agg(*[
        F.max(F.when(F.col("label") == F.lit(c), F.col("log_likelihood"))).alias(f"_ll{i}")
        for i, c in enumerate(classes)])
    sums = (bow.join(wide, "idx").groupBy(key)
            .agg(*[F.sum(F.col("count") * F.col(f"_ll{i}")).alias(f"_s{i}") for i in range(len(classes))]))
    scores = [(c, F.lit(priors.get(c, 0.0)) + F.col(f"_s{i}")) for i, c in enumerate(classes)]
    return sums.select(key, _argmax(scores).alias("prediction"))


class DenseModel:
    """A trained dense model: per-class log prior and log-likelihood lists."""

    def __init__(self, classes: Sequence[float], log_priors: dict, log_likelihoods: dict):
        self.classes = list(classes)
        self.log_priors = log_priors
        self.log_likelihoods = log_likelihoods

    def score(self, features: Column, label: float) -> Column:
        weights = F.array(*[F.lit(w) for w in self.log_likelihoods[label]])
        dot = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        return F.lit(self.log_priors[label]) + dot

    def predict(self, features: Column) -> Column:
        return _argmax([(c, self.score(features, c)) for c in self.classes])

    def to_rows(self) -> list[tuple]:
        return [(float(c), j, self.log_priors[c], ll)
                for c in self.classes for j, ll in enumerate(self.log_likelihoods[c])]


def train_dense(points: DataFrame, dims: int, classes: Sequence[float] = BINARY,
                smoothing: float = 1.0, features: str = "features") -> DenseModel:
    """Fit on (label, ``features``) rows whose lists have ``dims`` values.

    One grouped aggregate gives, per class, the point count and the sum of
    every feature; that is C rows of D numbers.
    """
    per_class = points.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(features)[j]).alias(f"s{j}") for j in range(dims)]).collect()
    counts = {r.label: r.n for r in per_class}
    sums = {r.label: [r[f"s{j}"] or 0.0 for j in range(dims)] for r in per_class}
    priors = _log_priors(counts, classes, smoothing)
    likelihoods = {}
    for c in classes:
        s = sums.get(c, [0.0] * dims)
        total = sum(s) + dims * smoothing
        likelihoods[c] = [math.log((v + smoothing) / total) for v in s]
    return DenseModel(classes, priors, likelihoods)
