"""Mixing documents of overlapping sources to target sizes.

Documents are summed by membership pattern, the set of sources they belong to.
A minimum-cost flow then sends each pattern's words to the sources' quotas; a
pattern's words cost more each time they are repeated, so repeats are spread
before anything is taken a third time.  Only patterns and sources, never
documents, reach the flow.

Each pattern's documents are put in a seeded order.  What a pattern sends to its
sources are stretches of that order, gone through again for repeats, and every
document is taken as often as stretches cover its middle.  A last document per
source closes most of the gap that whole documents leave.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialize, read_table

BUCKETS = 4096  # parts of a pattern's order, each summed and sorted on its own
REPEATS = 2
SEED = 17


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("bigint")


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                  repeats: int = REPEATS) -> dict[str | None, float]:
    """Split ``total`` by weight; no source gets over ``repeats`` times its size, the others share the excess."""
    targets, open_sources, left = {}, {s for s in sizes if weights[s] > 0}, total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > repeats * sizes[s]}
        for source in full or open_sources:
            targets[source] = float(repeats * sizes[source]) if full else weights[source] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route(patterns: list[tuple[frozenset, int]], targets: dict, repeats: int = REPEATS) -> dict[tuple[int, object], int]:
    """Words that each pattern sends to each source, by pattern index and source.

    Paths of least cost are filled one after another, where the k-th use of a
    pattern's words costs k.  Quotas that the words cannot fill stay open.
    """
    sent = {(p, s): 0 for p, (members, _) in enumerate(patterns) for s in members}
    need = {s: round(t) for s, t in targets.items()}
    users = {s: [p for p, (members, _) in enumerate(patterns) if s in members] for s in targets}
    used = [0] * len(patterns)
    for level in range(1, repeats + 1):  # costs rise with each use, so levels fill in turn
        for source in need:
            while need[source] > 0:
                # From the source to a pattern with words left, maybe by way of sources that can move elsewhere.
                came, queue, end = {("s", source): None}, deque([("s", source)]), None
                while queue and end is None:
                    kind, node = queue.popleft()
                    if kind == "s":
                        nexts = [("p", p) for p in users[node]]
                    elif used[node] < level * patterns[node][1]:
                        end = ("p", node)
                        break
                    else:
                        nexts = [("s", s) for s in patterns[node][0] if sent[node, s] > 0]
                    for step in nexts:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                amount = min([need[source], level * patterns[end[1]][1] - used[end[1]],
                              *(sent[b[1], a[1]] for a, b in zip(path, path[1:], strict=False) if a[0] == "s")])
                used[end[1]] += amount
                need[source] -= amount
                for a, b in zip(path, path[1:], strict=False):
                    if a[0] == "p":
                        sent[a[1], b[1]] += amount
                    else:
                        sent[b[1], a[1]] -= amount
    return sent


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``before``, the words ahead of each in its pattern's seeded order.

    The order is cut into buckets of about equal share; their sums place them,
    and each is sorted for itself, so no task holds a whole pattern.
    """
    keyed = docs.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    ahead = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (keyed.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
            .select("pattern", "bucket", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead")))
    inside = Window.partitionBy("pattern", "bucket").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(sums, ["pattern", "bucket"]).withColumn("before", F.col("ahead") + F.col("inside")))


def mix_sources(docs: DataFrame, targets: dict, id_col: str = "doc_id", sources_col: str = "sources",
                size_col: str = "size", repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """How often each document is taken: id, sources, size, times.

    ``sources_col`` lists a document's sources, of which there are few in all,
    null among them, and ``targets`` gives each one's size in the mix; a source
    without a target gets nothing.  A document is taken up to ``repeats``
    times, and never if it has no sources or no size.  Reruns choose alike; of
    rows that repeat each other, any may be chosen.
    """
    sources = F.array_sort(F.array_distinct(sources_col))
    rows = docs.select(F.col(id_col).alias("id"), sources.alias("sources"), F.coalesce(size_col, F.lit(0)).alias("size"))
    rows = materialize(rows.withColumn("pattern", F.to_json(F.struct("sources"))).withColumn("row", F.monotonically_increasing_id())
                       .withColumn("draw", F.xxhash64(F.lit(seed), "id", "size", "pattern")), "mix-documents")
    totals = (rows.where("size > 0").groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words"))
              .orderBy("pattern").collect())
    wanted = {s: t for s, t in targets.items() if t}
    sent = route([(frozenset(s for s in r.sources or [] if s in wanted), r.words) for r in totals], wanted, repeats)
    stretches, ends = [], [0] * len(totals)
    for (p, source), words in sorted(sent.items(), key=str):
        stretches.append((totals[p].pattern, source, ends[p], ends[p] + words, totals[p].words))
        ends[p] += words
    plan = F.broadcast(docs.sparkSession.createDataFrame(stretches, "pattern string, source string, start bigint, end bigint, words bigint"))
    # A document's middle lies in a stretch once for each time that the order is gone through.
    places = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.col("before") + F.col("size") / 2 + k * F.col("words"))
    times = F.size(F.filter(places, lambda x: (x >= F.col("start")) & (x < F.col("end"))))
    taken = materialize(_in_order(rows.where("size > 0")).join(plan, "pattern").select("row", "draw", "size", "source", times.alias("times")), "mix-taken")
    changes = _closing_documents(taken, docs.sparkSession.createDataFrame(
        [(s, float(t)) for s, t in wanted.items()], "_source string, target double"), repeats)
    times = taken.select("row", "times").unionByName(changes).groupBy("row").agg(F.sum("times").alias("times"))
    return rows.join(times, "row", "left").select("id", "sources", "size", F.coalesce("times", F.lit(0)).cast("int").alias("times"))


def _closing_documents(taken: DataFrame, targets: DataFrame, repeats: int) -> DataFrame:
    """Per source, the document that one more or one less use of brings closest to the target."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    gaps = (taken.groupBy("source").agg(F.sum(F.col("times") * F.col("size")).alias("got")).join(F.broadcast(targets), same)
            .select("_source", (F.col("target") - F.col("got")).alias("gap")))
    uses = taken.groupBy("row").agg(F.sum("times").alias("uses"))
    rest = F.abs(F.abs("gap") - F.col("size"))
    able = F.when(F.col("gap") > 0, F.col("uses") < repeats).otherwise(F.col("times") > 0)
    best = (taken.join(F.broadcast(gaps), same).where(rest < F.abs("gap")).join(uses, "row").where(able)
            .groupBy("source").agg(F.min(F.struct(rest.alias("rest"), "draw", "row", F.signum("gap").cast("int").alias("times"))).alias("best")))
    # Where two sources choose one document, the first change holds.
    return best.groupBy("best.row").agg(F.first("best.times").alias("times"))


def mix_to_shares(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5) -> DataFrame:
    """:func:`mix_sources` with targets by weight, and each document's source_size and target.

    ``docs`` has doc_id, sources with one entry, and size.  Sources in
    code-point order, null last, take the ``weights`` in turn, and share
    ``total`` times all words; none gets more than its repeats can fill.
    """
    source = F.col("sources")[0]
    sizes = {r.source: r.words for r in docs.groupBy(source.alias("source")).agg(F.sum("size").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, total * sum(sizes.values()))
    goals = docs.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in names], "_source string, source_size bigint, target double")
    return mix_sources(docs, targets).join(F.broadcast(goals), source.eqNullSafe(F.col("_source"))).drop("_source")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    return mix_to_shares(materialize(docs, "document-sizes")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
