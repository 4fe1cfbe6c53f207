"""Labelled points: parsing, sampling and per-feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_PATTERN
from tessera.functions.sampling import sample_rows
from tessera.operators.loading import first_reason, with_status


def check_points(raw: DataFrame) -> DataFrame:
    """Point lines tagged for loading: point_id, label, features, reason, status.

    A line is trimmed and split at runs of white space.  It is valid when it
    has at least three fields, every field is a decimal number, and the first
    (the label) is 0 or 1.
    """
    fields = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    label = fields.getItem(0).try_cast("double")
    reason = first_reason([
        (F.regexp_replace("line", r"\s", "") != "", "empty line"),
        (F.size(fields) >= 3, "fewer than three fields"),
        (F.forall(fields, lambda f: f.rlike(DECIMAL_PATTERN)), "field is not a number"),
        (label.isin(0.0, 1.0), "label not 0 or 1"),
    ])
    typed = raw.select("point_id", "line", fields.alias("_fields"))
    tagged = with_status(typed, reason)
    ok = F.col("reason").isNull()
    return tagged.select(
        "point_id", "line",
        F.when(ok, F.col("_fields")[0].cast("double")).alias("label"),
        F.when(ok, F.transform(F.slice("_fields", 2, F.size("_fields") - 1), lambda f: f.cast("double")))
        .alias("features"),
        "reason", "status")


def sample_points(points: DataFrame, fraction: float = 0.2, seed: int = 42,
                  key: str = "point_id") -> DataFrame:
    """A reproducible key-hash sample of the points."""
    return sample_rows(points, fraction, seed, key=key)


def class_feature_sample(sample: DataFrame, classes=(0.0, 1.0)) -> DataFrame:
    """The first two coordinates of sampled points of the given classes."""
    return (sample.where(F.col("label").isin(*classes))
            .select("point_id", "label", F.col("features")[0].alias("x0"),
                    F.col("features")[1].alias("x1")))


def column_stats(points: DataFrame) -> DataFrame:
    """position, mean, sample variance (null for n < 2) and non-zero count per feature."""
    return (points.select(F.posexplode("features").alias("position", "x"))
            .groupBy("position")
            .agg(F.avg("x").alias("mean"), F.var_samp("x").alias("variance"),
                 F.count_if(F.col("x") != 0).alias("num_nonzeros"))
            .select(F.col("position").cast("int"), "mean", "variance", "num_nonzeros"))
