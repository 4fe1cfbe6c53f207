"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets are one node.  Every node's signature is
sorted in several orders, each starting at another position; nodes next to each
other that share at least the first few values, and about as many of all values
as similar documents do, are candidates.  Where many
signatures start alike, the sort separates them by longer and longer prefixes,
so dense regions are cut deeper and every node still meets its closest ones:
the next but one is a candidate only if twice as many values agree, and so on.

Candidates are confirmed on full shingle sets: first each node's most similar
one, then every other pair that could still join two groups.  An edited copy
may resemble only the original, yet lie among other edited copies, so a node is
also compared with the hubs of every group it lies next to: the node with most
exact copies and the one with most links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import shingle_hashes
from tessera.llm.text_arrays import mix, slices
from tessera.sources.tables import materialize, read_table

SIMILARITY = 75  # per cent of the union
ORDERS = 21
DEPTH = 3  # values that neighbours share at least
VALUES = ORDERS * DEPTH
LABEL = 12  # values an order sorts by
NEIGHBOURS = 3
DOUBT = 0.25  # estimates below the similarity by more than this, over four deviations, are dropped


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set fingerprint and MinHash signature of every text."""
    factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for rows in slices(batch, "text"):
            hashes, edges = shingle_hashes(rows.column("text"))
            sets = [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            sizes = np.array([len(x) for x in sets])
            found = np.flatnonzero(sizes)
            signatures = np.zeros((len(sets), VALUES), np.uint16)
            prints = np.zeros((len(sets), 2), np.uint64)
            if len(found):
                flat, first = np.concatenate(sets), np.cumsum(sizes[found]) - sizes[found]
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(flat * factor, first)
                    signatures[found, k] = (mix(least) >> np.uint64(48)).astype(np.uint16)
                for k in range(2):
                    prints[found, k] = np.add.reduceat(mix(flat + np.uint64(k)), first)
            yield pa.record_batch({
                "id": rows.column("id"), "copy": rows.column("copy"), "n_shingles": pa.array(sizes, pa.int64()),
                "print": pa.array([x.tobytes() for x in prints], pa.binary()),
                "signature": pa.array([x.tobytes() for x in signatures], pa.binary())})


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node once per order, with the start of its signature in that order and the low byte of every value."""
    turns = (np.arange(ORDERS)[:, None] * DEPTH + np.arange(LABEL)) % VALUES
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        # Big-endian, so that bytes sort as values do.
        labels = signatures[:, turns].reshape(-1, LABEL).astype(">u2").tobytes()
        n = len(signatures) * ORDERS
        offsets = pa.py_buffer(np.arange(0, (n + 1) * LABEL * 2, LABEL * 2, dtype=np.int32))
        yield pa.record_batch({"turn": np.tile(np.arange(ORDERS, dtype=np.int32), len(signatures)),
                               "label": pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(labels)]),
                               "sketch": pa.array([x.tobytes() for x in signatures.astype(np.uint8)], pa.binary()).take(
                                   pa.array(np.repeat(np.arange(len(signatures)), ORDERS))),
                               "node": np.repeat(batch.column("node").to_numpy(), ORDERS)})


def _neighbours(least: float):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Near rows with a common prefix and an agreement of at least ``least``; and the partition's outer rows, without a partner."""

        def outer(rows: pa.RecordBatch) -> pa.RecordBatch:
            none = pa.nulls(rows.num_rows, pa.int64()), pa.nulls(rows.num_rows, pa.float64())
            return pa.record_batch([*rows.select(["turn", "label", "sketch", "node"]).columns, *none], names=names)

        names, tail = ["turn", "label", "sketch", "node", "partner", "estimate"], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if tail is None:
                yield outer(batch.slice(0, NEIGHBOURS))
            else:
                batch = pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
            old = 0 if tail is None else tail.num_rows
            turn, node = batch.column("turn").to_numpy(), batch.column("node").to_numpy()
            label = np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint16).reshape(-1, LABEL)
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, VALUES)
            for step in range(1, NEIGHBOURS + 1):
                depth = DEPTH * step
                near = np.flatnonzero((turn[step:] == turn[:-step]) & (label[step:, :depth] == label[:-step, :depth]).all(axis=1))
                near = near[near + step >= old]
                estimate = (sketch[near] == sketch[near + step]).mean(axis=1)
                near, estimate = near[estimate >= least], estimate[estimate >= least]
                none = pa.nulls(len(near), pa.binary())
                yield pa.record_batch([pa.array(turn[near]), none, none, pa.array(node[near]), pa.array(node[near + step]), pa.array(estimate)],
                                      names=names)
            tail = batch.slice(max(0, batch.num_rows - NEIGHBOURS))
        if tail is not None:
            yield outer(tail)
    return meet


def _candidates(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs a < b of nodes that are neighbours in some order, with the estimate of their similarity."""
    columns = "turn int, label binary, sketch binary, node bigint"
    meet = lambda rows: (rows.sortWithinPartitions("turn", "label", "node")
                         .mapInArrow(_neighbours(least), f"{columns}, partner bigint, estimate double"))
    rows = nodes.select("node", "signature").mapInArrow(_label, columns)
    found = materialize(meet(rows.repartitionByRange("turn", "label")), "neighbours")
    # A few outer rows per partition: neighbours that its borders keep apart.
    outer = meet(found.where("partner is null").select("turn", "label", "sketch", "node").repartition(1))
    pairs = found.select("node", "partner", "estimate").unionByName(outer.select("node", "partner", "estimate")).where("partner != node")
    return pairs.select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"), "estimate").distinct()


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            hashes, edges = shingle_hashes(rows.column("text"))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.record_batch({"node": rows.column("node"), "shingles": pa.array(sets, pa.binary())})


def _similar(per_cent: int):
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= per_cent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())
    return similar


def _confirm(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    one = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}"))
    return pairs.select("a", "b").join(one("a"), "a").join(one("b"), "b").where(_similar(per_cent)("set_a", "set_b")).select("a", "b")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose nodes are in different groups: a, b, group_a, group_b (null for a node without links)."""
    group_of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    return (pairs.select("a", "b").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
            .where(~F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))))


def _with_hubs(apart: DataFrame, links: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs that lie apart, and each of their nodes with the hubs of the other's group."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
    hubs = (groups.join(degrees, "node").join(nodes.select("node", "copies"), "node").groupBy("component")
            .agg(F.array_distinct(F.array(F.max_by("node", F.struct("copies", "n", "node")),
                                          F.max_by("node", F.struct("n", "node")))).alias("hubs"))
            .select("component", F.explode("hubs").alias("hub")))
    beside = (apart.select(F.col("a").alias("node"), F.col("group_b").alias("component"))
              .unionByName(apart.select(F.col("b").alias("node"), F.col("group_a").alias("component"))).distinct())
    to_hub = beside.join(hubs, "component").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    return apart.select("a", "b").unionByName(to_hub).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_cent: int = SIMILARITY) -> DataFrame:
    """Every row's near-duplicate group: id, copy, n_shingles, component_id, first.

    Documents are linked if the intersection of their shingle sets holds
    ``per_cent`` of the union; a group is what links reach, named by its least
    id.  A text without words, or null, is linked with nothing.  Rows may repeat
    ids; ``copy`` is a hash of the text, and a row without id never names a
    group that has ids.  ``first`` marks one id and text of every group.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = materialize(texts.mapInArrow(
        _describe, f"id {id_type}, copy bigint, n_shingles bigint, print binary, signature binary"), "signatures")
    nodes = materialize(rows.where("n_shingles > 0").groupBy("print", "n_shingles")
                        .agg(F.min(F.struct("id", "copy")).alias("sample"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
                        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    pairs = materialize(_candidates(nodes, per_cent / 100 - DOUBT), "candidates")
    met = pairs.select(F.col("a").alias("node")).distinct().unionByName(pairs.select(F.col("b").alias("node")).distinct()).distinct()
    samples = nodes.join(met, "node").select("node", F.col("sample.id").alias("_id"), F.col("sample.copy").alias("_copy"))
    sets = materialize(texts.join(samples, (F.col("copy") == F.col("_copy")) & F.col("id").eqNullSafe(F.col("_id")))
                       .select("node", "text").mapInArrow(_shingle_sets, "node bigint, shingles binary")
                       .dropDuplicates(["node"]), "shingles")

    ends = pairs.select("a", "b", "estimate").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "estimate"))
    best = ends.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_confirm(best, sets, per_cent), "near-links")
    tried, groups = best, connected_components(links)
    while True:
        pairs = materialize(_apart(pairs, groups), "pairs-apart")  # nodes of one group never part again
        rest = materialize(_with_hubs(pairs, links, groups, nodes).join(tried, ["a", "b"], "left_anti"), "pairs-to-confirm")
        more = materialize(_confirm(rest, sets, per_cent), "near-links")
        if more.isEmpty():
            break
        tried, links = tried.unionByName(rest), links.unionByName(more)
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    member = nodes.join(groups, "node", "left").select("print", "n_shingles", F.coalesce("component", "node").alias("group"))
    placed = materialize(rows.select("id", "copy", "n_shingles", "print").join(member, ["print", "n_shingles"], "left"), "members")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "copy")).alias("first")
    names = placed.where("group is not null").groupBy("group").agg(first)
    same = F.col("id").eqNullSafe(F.col("first.id")) & F.col("copy").eqNullSafe(F.col("first.copy"))
    return (placed.join(names, "group", "left").select(
        "id", "copy", "n_shingles", F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("group").isNull() | same).alias("first")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
