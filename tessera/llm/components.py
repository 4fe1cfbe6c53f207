"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import materialize


HELD = 500_000  # links that a task joins at a time, about


def _join(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The links' nodes, each beside the least node that these links alone reach from it."""
    links = pa.Table.from_batches(batches)
    nodes, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        low, high = np.minimum(least[a], least[b])[apart], np.maximum(least[a], least[b])[apart]
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    lower = least < np.arange(len(nodes))
    return pa.record_batch({"a": nodes[lower], "b": nodes[least[lower]]})


def _join_within_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= HELD:
            yield _join(held)
            held, n = [], 0
    if n:
        yield _join(held)


def _to_least(links: DataFrame) -> DataFrame:
    """Each link's larger end ``a`` beside the least node known for it."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns a, b of type bigint): node, component.

    A component is named by its least node.  Tasks first replace the links they
    hold by links to the least nodes these reach.  Fewer than ``HELD`` links are then
    joined at once, by one more task.  More are redirected in turns to the least neighbour of their larger ends and of all their ends, until all
    nodes hang on their component's least node; that takes a few turns for
    most graphs.  Nodes are grouped by partial minimums and joined back, so a
    node with very many links is no single task's work.
    """
    edges = materialize(links.select("a", "b").mapInArrow(_join_within_tasks, "a bigint, b bigint").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        few = state[0] < HELD
        if few:
            edges = materialize(edges.repartition(1).mapInArrow(_join_within_tasks, "a bigint, b bigint"), "links")
        if few or state == seen:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _to_least(large)
        small = (large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        edges = materialize(small.mapInArrow(_join_within_tasks, "a bigint, b bigint").distinct(), "links")
