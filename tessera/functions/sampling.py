"""Reproducible key-hash sampling.

A row is kept when the first 8 hexadecimal digits of MD5('<seed>:<key>'),
read as an unsigned 32-bit number, are below ``fraction * 2**32``.  The
decision depends only on the key, so it is the same in every run, on every
cluster size, and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_keep(key, fraction: float, seed: int) -> Column:
    """True for keys in the sample."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(fraction * 2 ** 32)


def sample_rows(df, fraction: float, seed: int, key: str | None = None):
    """A ``fraction`` of the rows: by key hash when ``key`` is given (reproducible
    anywhere), else Spark's Bernoulli sample with ``seed`` (reproducible for the
    same input partitioning)."""
    if key is not None:
        return df.where(hash_keep(key, fraction, seed))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
