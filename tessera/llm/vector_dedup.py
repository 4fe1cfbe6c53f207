"""Near-duplicate vectors through a robustly pruned neighbour graph.

Vectors of one label are dealt to regions of bounded size, several each, so that
regions overlap.  A region is one task's work:

* Its vectors are dealt to overlapping shards.  In each shard every vector keeps
  its nearest neighbour, drops all vectors that lie nearer to that one than to
  itself, and goes on with the rest.  A vector's lists of all shards are united.
* Every vector is searched from the medoid of its nearest shard, always on to the
  neighbour most like it, and from itself.  The search then spreads through all
  vectors within twice the distance that links two vectors.  The pruning leaves
  between any two vectors of a shard a path that comes nearer with every step; for
  linked vectors it stays within that distance, so none of a shard's links is lost.

Links are confirmed in double precision and count for both ends, in the first region
that holds both.  Recall is audited for every label; where it is too low, the label's
vectors are dealt once more, around other centres, and to more shards.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.sources.tables import materialize, read_table

COSINE = 0.93
SHARD = 512  # vectors that a graph is built on, about
REGION = 4  # shards' worth of vectors in a region, about; one of over twice as many is dealt again
OVERLAP = 3  # regions per vector, and shards per vector of a region; a vector of several regions is in a shard less of each
CENTRES = 4_096  # centres that vectors are compared with at a time, at most
DEALT = 32_768  # vectors that a task deals at a time, about
AUDITED, LEAST_RECALL = 1_024, 0.99  # vectors with links that an audit looks at per label, and the share of their links to find
DRAWN, DRAWS = 16_384, 4  # vectors an audit draws at a time, and how often at most


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of doubles; null where a vector has no direction."""
    for batch in batches:
        found = []
        for values in batch.column("vector"):
            x = None if values.values is None else values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            size = np.abs(x).max(initial=0) if x is not None else 0
            if 0 < size < np.inf:  # false for nan as well
                x = x / size
                found.append((x / np.linalg.norm(x)).tobytes())
            else:
                found.append(None)
        yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "unit": pa.array(found, pa.binary())})


def _matrix(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)


def _nearest(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` centres most like each vector, the best one first."""
    blocks = [np.argsort(-x[k:k + 1_024] @ centres.T, axis=1, kind="stable")[:, :n] for k in range(0, len(x), 1_024)]
    return np.concatenate(blocks)


def _deal(table: pa.Table) -> pa.Table:
    """Each vector of a part beside its nearest centres."""
    is_centre = table["is_centre"].to_numpy()
    centres, members = table.filter(pa.array(is_centre)).sort_by("node"), table.filter(pa.array(~is_centre))
    if not len(centres) or not len(members):  # an unlucky draw: the part stays whole and is dealt again
        near = np.full((len(members), 1), -1)
    else:
        near = centres["node"].to_numpy()[_nearest(_matrix(members["unit"]), _matrix(centres["unit"]), OVERLAP)]
    again = members.select(["space", "part", "node", "unit"]).take(pa.array(np.repeat(np.arange(len(members)), near.shape[1])))
    return again.append_column("centre", pa.array(near.ravel(), pa.int64()))


def _drawn(parts: DataFrame, count: Column) -> DataFrame:
    """The ``count`` nodes of each part whose turns come first.

    Exactly as many, since too few centres give parts that have to be dealt again,
    with several times the copies of every vector.  Only about twice as many are sorted.
    """
    early = parts.where(F.col("turn") * F.col("n") < 2 * count + 16)
    order = Window.partitionBy("space", "part").orderBy("turn", "node")
    return early.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("turn", "place")


def _regions(nodes: DataFrame, clustering: int, region: int) -> DataFrame:
    """Regions of every node: node, part.  Parts are dealt to their own centres until all are small enough."""
    parts, small, depth = nodes.select("space", F.lit(clustering).cast("bigint").alias("part"), "node", "unit"), [], 0
    while True:
        sized = parts.join(parts.groupBy("space", "part").agg(F.count("*").alias("n")), ["space", "part"])
        small.append(sized.where(F.col("n") <= 2 * region).select("node", "part"))
        large = sized.where(F.col("n") > 2 * region)
        if large.isEmpty():
            return functools.reduce(DataFrame.unionByName, small)
        tasks = F.ceil(F.col("n") / DEALT)
        turn = F.pmod(F.xxhash64("node", F.lit(clustering), F.lit(depth)), F.lit(1 << 40)) / (1 << 40)
        centres = _drawn(large.withColumn("turn", turn), F.least(F.lit(CENTRES), F.ceil(OVERLAP * F.col("n") / region)))
        rows = (large.withColumn("task", F.pmod(F.xxhash64("node"), tasks)).withColumn("is_centre", F.lit(False))
                .unionByName(centres.withColumn("task", F.explode(F.sequence(F.lit(0).cast("bigint"), tasks - 1))).withColumn("is_centre", F.lit(True))))
        dealt = rows.groupBy("space", "part", "task").applyInArrow(_deal, "space string, part bigint, node bigint, unit binary, centre bigint")
        parts, depth = materialize(dealt.withColumn("part", F.xxhash64("part", "centre")).drop("centre"), "vector-parts"), depth + 1


def _pruned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbour lists of a shard: vectors, and neighbours that they keep, each vector also itself."""
    like = x @ x.T
    left, rows = like.copy(), np.arange(len(x))  # a row per vector whose list is open; -inf marks what is kept or dropped
    np.fill_diagonal(left, -np.inf)
    ends, kept = [rows], [rows]
    while len(rows):
        best = left.argmax(axis=1)
        going = left[np.arange(len(rows)), best] > -np.inf
        if not going.all():
            left, rows, best = left[going], rows[going], best[going]
        ends.append(rows)
        kept.append(best)
        np.copyto(left, -np.inf, where=like[best] > left)
        left[np.arange(len(rows)), best] = -np.inf
    return np.concatenate(ends), np.concatenate(kept)


class Graph:
    """The united neighbour lists of a region's shards, and a starting point for every vector."""

    def __init__(self, x: np.ndarray, shard: int, overlap: int):
        n = len(x)
        count = -(-overlap * n // shard) if n > shard else 1
        centres = x[np.random.default_rng(n).choice(n, min(count, n), replace=False)]
        near = _nearest(x, centres, overlap)
        self.x, self.start, edges = x, np.arange(n), []
        for k in range(len(centres)):
            members = np.flatnonzero((near == k).any(axis=1))
            if len(members):
                medoid = members[np.argmax(x[members] @ x[members].sum(axis=0))]
                self.start[near[:, 0] == k] = medoid
                ends, kept = _pruned(x[members])
                edges.append(members[ends] * n + members[kept])
        ends, self.lists = np.divmod(np.unique(np.concatenate(edges)), n)
        self.first = np.searchsorted(ends, np.arange(n + 1))

    def around(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All neighbours of ``nodes``, and the position in ``nodes`` that each belongs to."""
        sizes = self.first[nodes + 1] - self.first[nodes]
        owner = np.repeat(np.arange(len(nodes)), sizes)
        return self.lists[np.arange(len(owner)) + np.repeat(self.first[nodes] - np.cumsum(sizes) + sizes, sizes)], owner

    def cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        step, out = max(1, (1 << 21) // self.x.shape[1]), np.empty(len(a))
        for k in range(0, len(a), step):
            out[k:k + step] = np.einsum("ij,ij->i", self.x[a[k:k + step]], self.x[b[k:k + step]])
        return out

    def walk(self, queries: np.ndarray) -> np.ndarray:
        """Where a greedy search for each query ends: at a vector whose neighbours are all less like it."""
        here = self.start[queries]
        best, moving = self.cosines(queries, here), np.arange(len(queries))
        while len(moving):
            nodes, owner = self.around(here[moving])
            like = self.cosines(queries[moving][owner], nodes)
            order = np.lexsort((like, owner))
            top = order[np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)]  # the last of each owner
            better = like[top] > best[moving]
            moving, top = moving[better], top[better]
            here[moving], best[moving] = nodes[top], like[top]
        return here

    def links(self, cosine: float) -> np.ndarray:
        """Which vectors are linked, found by searches that spread through all vectors in reach."""
        n = len(self.x)
        linked, seen, reach = np.zeros((n, n), bool), np.zeros((n, n), bool), 4 * cosine - 3 - 1e-9
        for k in range(0, n, 256):
            queries = np.arange(k, min(n, k + 256))
            waiting = [np.unique(np.concatenate([queries * n + self.walk(queries), queries * n + queries]))]
            seen.ravel()[waiting[0]] = True
            linked.ravel()[waiting[0]] = self.cosines(*np.divmod(waiting[0], n)) >= cosine
            while waiting:
                pairs = waiting.pop()
                if len(pairs) > 8_192:
                    waiting.append(pairs[8_192:])
                query, node = np.divmod(pairs[:8_192], n)
                nodes, owner = self.around(node)
                met = query[owner] * n + nodes
                met = np.unique(met[~seen.ravel()[met]])
                seen.ravel()[met] = True
                like = self.cosines(*np.divmod(met, n))
                linked.ravel()[met[like >= cosine]] = True
                if (like >= reach).any():
                    waiting.append(met[like >= reach])
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return linked


def _search(cosine: float, shard: int, overlap: int):
    def search(table: pa.Table) -> pa.Table:
        """How many vectors each one is linked with, counted in the first region of both, and links that join the same groups."""
        table = table.sort_by("node")
        nodes, copies, region = table["node"].to_numpy(), table["copies"].to_numpy(), table["region"][0].as_py()
        regions = table["regions"].to_pylist()
        most = max(map(len, regions))
        linked = Graph(_matrix(table["unit"]), shard, overlap if most == 1 else overlap - 1).links(cosine)
        places = np.full((len(nodes), most), np.iinfo(np.int64).max)
        for row, names in zip(places, regions, strict=True):
            row[:len(names)] = names
        near, links = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        for k in range(0, len(nodes), 256):
            one, other = np.nonzero(linked[k:k + 256])
            shared = np.full(len(one), np.iinfo(np.int64).max)
            for column in places.T:
                held = (places[one + k] == column[other, None]).any(axis=1)
                np.minimum(shared, column[other], out=shared, where=held)
            one, other = one[shared == region] + k, other[shared == region]
            near += np.bincount(one, minlength=len(nodes))
            links += np.bincount(one, copies[other], len(nodes)).astype(np.int64)
        group, ends = np.arange(len(nodes)), []
        for me in np.flatnonzero(linked.any(axis=1)):
            partners = np.flatnonzero(linked[me])
            names, seen = np.unique(group[partners], return_index=True)
            for name, k in zip(names, seen, strict=True):
                if name != group[me]:
                    ends.append((nodes[me], nodes[partners[k]]))
                    group[group == name] = group[me]
        a, b = np.array(ends, np.int64).reshape(-1, 2).T
        none = [None] * len(a)
        return pa.table({"space": pa.array([table["space"][0].as_py()] * (len(nodes) + len(a)), pa.string()),
                         "node": np.concatenate([nodes, a]), "n_near": pa.array(near.tolist() + none, pa.int64()),
                         "n_links": pa.array(links.tolist() + none, pa.int64()), "partner": pa.array([None] * len(nodes) + b.tolist(), pa.int64())})
    return search


def _links(nodes: DataFrame, clusterings: int, shard: int, overlap: int, cosine: float) -> DataFrame:
    """A row with its numbers of links per node and region, and rows of links between a node and a partner."""
    placed = functools.reduce(DataFrame.unionByName, [_regions(nodes, k, REGION * shard) for k in range(clusterings)])
    placed = placed.groupBy("node").agg(F.collect_set("part").alias("regions"))
    members = nodes.select("node", "space", "copies", "unit").join(placed, "node").withColumn("region", F.explode("regions"))
    return materialize(members.groupBy("space", "region").applyInArrow(
        _search(cosine, shard, overlap), "space string, node bigint, n_near bigint, n_links bigint, partner bigint"), "vector-links")


def _lossy(nodes: DataFrame, found: DataFrame, spaces: set[str], cosine: float) -> set[str]:
    """Those of the spaces where drawn vectors miss too many of their links to different vectors.

    Each vector with links counts alike, and exact copies count once, so that
    neither large groups nor copies outweigh lost links.
    """
    order, last = F.xxhash64("node", F.lit("audit")), None
    linked, recall = dict.fromkeys(spaces, 0), dict.fromkeys(spaces, 0.0)
    for _ in range(DRAWS):
        left = nodes.where(F.col("space").isin([s for s in spaces if linked[s] < AUDITED])).select("space", "node", "unit", order.alias("turn"))
        sample = (left if last is None else left.where(F.col("turn") > last)).orderBy("turn").limit(DRAWN).toArrow()
        if sample.num_rows:
            last = pa.compute.max(sample["turn"]).as_py()
            for r in _audit(nodes, found, sample, cosine).collect():
                linked[r.space] += r.linked
                recall[r.space] += r.recall
        if sample.num_rows < DRAWN:
            break
    return {s for s in spaces if recall[s] < LEAST_RECALL * linked[s]}


def _audit(nodes: DataFrame, found: DataFrame, sample: pa.Table, cosine: float) -> DataFrame:
    """Per space, how many of the sample's vectors have links, and the sum of their shares of links found."""
    queries = {s: sample.filter(pa.compute.equal(sample["space"], s)) for s in sample["space"].unique().to_pylist()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for space in batch.column("space").unique().to_pylist():
                if space in queries:
                    x = _matrix(batch.filter(pa.compute.equal(batch.column("space"), space)).column("unit")).T
                    own = _matrix(queries[space]["unit"])
                    near = [np.count_nonzero(own[k:k + 256] @ x >= cosine, axis=1) for k in range(0, len(own), 256)]
                    totals[space] = totals.get(space, 0) + np.concatenate(near)
        for space, n in totals.items():
            yield pa.record_batch({"node": queries[space]["node"].combine_chunks(), "n": pa.array(n, pa.int64())})

    truth = (nodes.select("space", "unit").mapInArrow(count, "node bigint, n bigint")
             .groupBy("node").agg((F.sum("n") - 1).alias("n")).where("n > 0"))  # less the vector itself
    known = found.where("n_near is not null").groupBy("space", "node").agg(F.sum("n_near").alias("n_near"))
    return (known.join(truth, "node").groupBy("space")
            .agg(F.count("*").alias("linked"), F.sum(F.least(F.col("n_near") / F.col("n"), F.lit(1.0))).alias("recall")))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE, shard: int = SHARD) -> DataFrame:
    """Links and group of every vector: id, n_links, component_id.

    Vectors of the same label and length are linked at ``cosine`` or more.  A
    vector without label or direction (null, empty, zero, or with a null or
    non-finite number) has no links.  Equal vectors are searched once and count
    as links of each other.  A group is named by its least id.  Rows may repeat
    ids, each with its own vector and links; a null id names a group only if
    the group has no other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    # Nulls inside a vector would turn into nan, and end as no direction.
    rows = rows.mapInArrow(_units, f"id {id_type}, label string, unit binary")
    space = F.when(F.col("unit").isNotNull(), F.concat(F.length("unit").cast("string"), F.lit(":"), "label"))
    rows = materialize(rows.select("id", "unit", space.alias("space"), F.md5("unit").alias("print")), "vectors")
    nodes = materialize(rows.where("space is not null").groupBy("space", "print")
                        .agg(F.first("unit").alias("unit"), F.count("*").alias("copies"))
                        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    doubtful = {r.space for r in nodes.select("space").distinct().collect()}  # a row per label
    found, clusterings, overlap = _links(nodes, 1, shard, OVERLAP, cosine), 1, OVERLAP
    while doubtful := _lossy(nodes, found, doubtful, cosine):
        clusterings, overlap = clusterings + 1, 2 * overlap
        again = F.col("space").isin(list(doubtful))
        found = found.where(~again).unionByName(_links(nodes.where(again), clusterings, shard, overlap, cosine))
    groups = connected_components(found.where("partner is not null").select(F.col("node").alias("a"), F.col("partner").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    facts = (nodes.select("node", "space", "print", "copies").join(counts, "node").join(groups, "node", "left")
             .select("space", "print", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("group")))
    placed = materialize(rows.select("id", "space", "print").join(facts, ["space", "print"], "left"), "placed-vectors")
    names = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return (placed.join(names, "group", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, and whether it is the one that stays."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
