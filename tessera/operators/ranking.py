"""Ordering primitives: bounded top-k and a distributed global ranking.

``top_k`` keeps at most k rows per partition and merges them
(TakeOrderedAndProject), so it never sorts the whole input.  The 1-based
rank is numbered over the k survivors only, which is a bounded set.

``global_position`` numbers every row of a totally ordered input without
funnelling it through one task: a range-partitioned sort, a per-partition
row offset from a table with one row per partition, and a broadcast of that
small table back to the sorted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order (end it with a key) so ties cannot make
    the cut arbitrary.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_position(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` (no gaps).

    ``order`` must be total.  The sorted, id-tagged rows are written once to
    the shared folder so the ids are fixed even if an executor is lost while
    the offsets are being computed.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(F.col("_mono"), _POSITION_BITS)
    local = F.col("_mono").bitwiseAND((1 << _POSITION_BITS) - 1)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(rank_col, F.col("_offset") + local + F.lit(1))
            .drop("_mono", "_part", "_offset"))


def head_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order`` when given (a preview, not a sample)."""
    return (df.orderBy(*order) if order else df).limit(n)
