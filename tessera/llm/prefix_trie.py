"""A trie of all conversations' openings, to see what caching shared prefixes saves.

Two conversations share a node for every run of first turns that they have in
common.  The trie is kept compacted, as in a z-fast trie: a node stands where
conversations part or end, and is found under its handle, the digest of its
turns up to the one depth between its parent's and its own that is divisible
by the highest power of two.  A conversation finds the place where it leaves the
trie by a binary search over those depths, one join a step.

Conversations are inserted in batches.  Of all that leave the trie at one place
with the same next turn, a batch inserts one, drawn by its digest; the others
search again, from where they are, in the next batch.  An inserted conversation
brings a path of its own below the place where it left, so the paths form a tree
of about logarithmic height.  Counts are summed over that tree by doubling steps,
and the edges are expanded into one row per depth at the end.

Conversations are cut into stretches of ``STRETCH`` turns, each inserted under the
digest of all turns before it, so no task ever holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialize

STRETCH = 1024
ROOT = hashlib.blake2b(b"", digest_size=16).digest()
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _stretches(stretch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Digests and character totals (before and) after each turn, for every stretch of each sorted conversation."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", "id", "root", "start", "digests", "sums", "ended"]
        empty = (ROOT, None, -1, [ROOT], [0, 0])  # the root, as the path of a conversation without turns
        kind, now, seen, out = None, None, False, []
        root, digest, depth, total, digests, sums = ROOT, ROOT, 0, 0, [], [0]

        def close(ended: bool) -> None:
            path = (digest, root, depth - len(digests), digests, sums) if digests else empty
            out.append((now, *path, ended))

        def rows() -> pa.RecordBatch:
            kinds = [kind, pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
            columns = [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)]
            out.clear()
            return pa.record_batch(columns, names=names)

        for batch in batches:
            kind = batch.schema.field("conversation").type
            for conversation, spoken, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if not seen or conversation != now:
                    if seen:
                        close(ended=True)
                    else:
                        out.append((conversation, *empty, False))
                    now, seen = conversation, True
                    root, digest, depth, total, digests, sums = ROOT, ROOT, 0, 0, [], [0]
                if not spoken:
                    continue
                if len(digests) == stretch:
                    close(ended=False)
                    root, digests, sums = digest, [], [total]
                role = role.encode()
                digest = hashlib.blake2b(b"%b%d\n%b%b" % (digest, len(role), role, text.encode()), digest_size=16).digest()
                depth, total = depth + 1, total + len(text)
                digests.append(digest)
                sums.append(total)
            yield rows()
        if seen:
            close(ended=True)
            yield rows()

    return stream


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversations that end at each node, streamed in order."""
    now, state = None, None
    for batch in batches:
        done = []
        for node, conversation in zip(batch.column("node").to_pylist(), batch.column("conversation").to_pylist(), strict=True):
            if state is None or node != now:
                if state is not None:
                    done.append((now, state.hexdigest()))
                now, state = node, hashlib.sha256(str(conversation).encode())
            else:
                state.update(f",{conversation}".encode())
        yield pa.record_batch([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], names=["node", "ends_sha256"])
    if state is not None:
        yield pa.record_batch([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def _fattest(low: str, high: str) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    return F.expr(f"shiftleft(shiftright({high}, length(bin({low} ^ {high})) - 1), length(bin({low} ^ {high})) - 1)")


def _nodes(placed: DataFrame, paths: DataFrame) -> DataFrame:
    """Compacted nodes of all stretches: owner, depth, end digest, handle, and the digests of the edge above."""
    # A path has at most a stretch's different depths, so its list is bounded.
    cuts = (placed.where("size > own").select(F.col("id").alias("owner"), F.col("size").alias("depth"))
            .unionByName(placed.where("own > 0").select("owner", F.col("own").alias("depth")))
            .groupBy("owner").agg(F.sort_array(F.collect_set("depth")).alias("depths")))
    edges = (cuts.join(placed.where("size > own").select(F.col("id").alias("owner"), "own"), "owner")
             .join(paths.select(F.col("id").alias("owner"), "digests"), "owner")
             .select("owner", "digests", "own", "depths", F.posexplode("depths").alias("i", "depth"))
             .withColumn("above", F.when(F.col("i") == 0, F.col("own")).otherwise(F.get("depths", F.col("i") - 1)))
             .withColumn("fattest", _fattest("above", "depth")))
    return edges.select("owner", F.col("depth").alias("node_depth"), F.get("digests", F.col("depth") - 1).alias("end"),
                        F.get("digests", F.col("fattest") - 1).alias("handle"),
                        F.slice("digests", F.col("above") + 1, F.col("depth") - F.col("above")).alias("edge"))


def _leave(waiting: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Where each waiting path leaves the trie: id, size, owner of the place, own (its depth), next (digest beyond)."""
    handles = nodes.select("handle", F.col("owner").alias("_owner"), "node_depth", "end")
    found = waiting.withColumn("high", F.col("size"))
    for _ in range(steps):
        probe = F.when(F.col("low") < F.col("high"), _fattest("low", "high"))
        found = found.withColumn("probe", probe).withColumn("key", F.coalesce(F.get("digests", F.col("probe") - 1), F.col("id")))
        match = F.coalesce(F.col("probe").isNotNull() & (F.get("digests", F.col("node_depth") - 1) == F.col("end")), F.lit(False))
        found = found.join(handles, F.col("key") == F.col("handle"), "left").select(
            "id", "size", "digests", "root", F.when(match, F.col("_owner")).otherwise(F.col("owner")).alias("owner"),
            F.when(match, F.col("node_depth")).otherwise(F.col("low")).alias("low"),
            F.when(match | F.col("probe").isNull(), F.col("high")).otherwise(F.col("probe") - 1).alias("high"))
    # The edge that goes on with the path's next turn, if there is one, may share more turns.
    doors = nodes.select(F.get("edge", F.lit(0)).alias("door"), F.col("owner").alias("_owner"), "edge")
    found = found.join(doors, F.coalesce(F.get("digests", "low"), F.col("id")) == F.col("door"), "left")
    shared = F.when(F.col("edge").isNull() | (F.col("low") == F.col("size")), 0).otherwise(
        F.size(F.filter("edge", lambda x, i: x == F.get("digests", F.col("low") + i))))
    return found.withColumn("own", F.col("low") + shared).select(
        "id", "size", F.when(shared > 0, F.col("_owner")).otherwise(F.col("owner")).alias("owner"), "own", "low",
        F.when(F.col("own") == 0, F.col("root")).otherwise(F.get("digests", F.col("own") - 1)).alias("at"),
        F.get("digests", F.col("own")).alias("next"))


def _insert_all(paths: DataFrame) -> DataFrame:
    """The place of every path: id, size, owner and at (path and node that it hangs on; null for the root), own (depth of that)."""
    slim = paths.select("id", "root", "digests", F.size("digests").alias("size"))
    steps = (slim.agg(F.max("size")).first()[0] or 0).bit_length()
    first = slim.where("root is not null").select("id", "size", F.col("root").alias("owner"), F.lit(0).alias("own"), F.lit(0).alias("low"),
                                                  F.col("root").alias("at"), F.get("digests", F.lit(0)).alias("next"))
    placed = slim.where("root is null").select("id", "size", F.lit(None).cast("binary").alias("owner"), F.lit(0).alias("own"),
                                               F.lit(None).cast("binary").alias("at"))
    trie, left = None, first  # the root is no part of what is searched
    while True:
        left = materialize(left, "trie-places")
        drawn = left.where("own < size").groupBy("next").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("drawn"))
        batch = materialize(left.join(drawn, "id", "left").withColumn("placed", F.coalesce("drawn", F.col("own") == F.col("size"))), "trie-batch")
        new = batch.where("placed").select("id", "size", "owner", "own", "at")
        placed, trie = placed.unionByName(new), trie.unionByName(new) if trie else new
        waiting = batch.where("not placed")
        if waiting.isEmpty():
            return placed
        waiting = waiting.select("id", F.col("owner"), "low").join(slim, "id")
        left = _leave(waiting, materialize(_nodes(trie, paths), "trie-nodes"), steps)


def _sum_below(tree: DataFrame, sums: Sequence[str]) -> DataFrame:
    """``sums`` added up, and ``least`` minimised, over everything that hangs on each path (id, owner)."""
    now = tree.withColumn("up", F.col("owner"))
    while True:
        now = materialize(now, "trie-sums")
        if now.where("up is not null").isEmpty():
            return now.drop("up")
        below = (now.where("up is not null").groupBy("up").agg(*[F.sum(c).alias(f"_{c}") for c in sums], F.min("least").alias("_least"))
                 .withColumnRenamed("up", "id"))
        jump = now.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        kept = [c for c in tree.columns if c not in (*sums, "least")]
        now = now.join(below, "id", "left").join(jump, "up", "left").select(
            *kept, F.least("least", "_least").alias("least"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums],
            F.col("_up").alias("up"))


def prefix_trie(turns: DataFrame, conversation_col: str = "conv_id", order_cols: Sequence[str] = ("turn", "role", "text"),
                role_col: str = "role", text_col: str = "text", conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """Every distinct run of first turns (role and text) as a row.

    Columns: ``node`` and ``parent`` (digests), ``conv_id`` (least conversation
    that starts with the run), ``depth`` (turns), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved_tokens`` (characters below that a cache spares, if each node's last text is
    read once instead of once per conversation) and ``ends_sha256`` (digest of
    the conversations that end here).

    Turns are ordered by ``order_cols``, nulls first.  A null role or text counts as
    empty.  Conversations named only in ``conversations`` have no turns and end at
    the root.  A null conversation id is a conversation of its own.  Without any
    conversation there are no rows.
    """
    column = lambda c: F.coalesce(F.col(c), F.lit(""))
    order = [column(c) if c in (role_col, text_col) else F.col(c) for c in order_cols]
    spoken = turns.select(F.col(conversation_col).alias("conversation"), F.lit(True).alias("spoken"), column(role_col).alias("role"),
                          column(text_col).alias("text"), F.struct(*[x.alias(f"k{i}") for i, x in enumerate(order)]).alias("place"))
    if conversations is not None:
        silent = conversations.select(F.col(conversation_col).alias("conversation"), F.lit(False).alias("spoken"), F.lit("").alias("role"),
                                      F.lit("").alias("text"), F.lit(None).cast(spoken.schema["place"].dataType).alias("place"))
        spoken = spoken.unionByName(silent)
    kind = spoken.schema["conversation"].dataType.simpleString()
    stretches = materialize(
        spoken.repartition("conversation").sortWithinPartitions("conversation", "place").select("conversation", "spoken", "role", "text")
        .mapInArrow(_stretches(stretch), f"conversation {kind}, id binary, root binary, start bigint, digests array<binary>, sums array<bigint>, ended boolean"),
        "trie-stretches")
    paths = materialize(stretches.groupBy("id").agg(
        F.any_value("root").alias("root"), F.any_value("start").alias("start"), F.any_value("digests").alias("digests"), F.any_value("sums").alias("sums"),
        F.count_if("ended").alias("n_convs"), F.min("conversation").alias("least")), "trie-paths")
    placed = materialize(_insert_all(paths), "trie-placed")

    branches = placed.where("own < size").groupBy(F.col("at").alias("id")).agg(F.lit(True).alias("parted"))
    tree = materialize(placed.join(paths, "id").join(branches, "id", "left").select(
        "id", "owner", "own", "size", "at", "least", "n_convs",
        F.when((F.col("own") < F.col("size")) & F.col("parted").isNull(), 1).otherwise(0).alias("n_leaves"),
        (F.col("n_convs") * F.get("sums", "size")).alias("read"),  # characters of the conversations that end here
        (F.get("sums", "size") - F.get("sums", "own")).alias("kept")), "trie-tree")  # and of this path's own turns
    sums = ["n_convs", "n_leaves", "read", "kept"]
    hanging = (_sum_below(tree, sums).where("at is not null").groupBy(F.col("at").alias("node"))
               .agg(*[F.sum(c).alias(f"_{c}") for c in sums], F.min("least").alias("_least"), F.count_if(F.col("own") < F.col("size")).alias("branches")))

    # One row for every depth of every path's own turns; what lies below a depth hangs on it or on a deeper one.
    edges = (tree.where("own < size").join(paths.select("id", "root", "start", "digests", F.col("sums").alias("totals")), "id")
             .withColumn("place", F.explode(F.sequence(F.col("own") + 1, F.col("size"))))
             .withColumn("node", F.get("digests", F.col("place") - 1)).join(hanging, "node", "left"))
    last = F.col("place") == F.col("size")
    below = Window.partitionBy("id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chars = F.get("totals", "place") - F.get("totals", F.col("place") - 1)
    added = lambda c, own: F.sum(own + F.coalesce(f"_{c}", F.lit(0))).over(below)
    at_end = lambda c: F.when(last, F.col(c)).otherwise(0)
    n_convs = added("n_convs", at_end("n_convs"))
    nodes = materialize(edges.select(
        "node", F.coalesce(F.get("digests", F.col("place") - 2), F.col("root")).alias("parent"),
        F.min(F.least(F.when(last, F.col("least")), F.col("_least"))).over(below).alias("conv_id"),
        (F.col("start") + F.col("place")).alias("depth"), n_convs.alias("n_convs"),
        (F.coalesce("branches", F.lit(0)) + F.when(last, 0).otherwise(1)).cast("bigint").alias("n_children"),
        added("n_leaves", at_end("n_leaves")).alias("n_leaves"),
        (added("read", at_end("read")) - n_convs * F.get("totals", F.col("place") - 1) - added("kept", chars)).alias("saved_tokens")), "trie-rows")
    ends = (stretches.where("ended").select(F.col("id").alias("node"), "conversation").repartition("node").sortWithinPartitions("node", "conversation")
            .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(ends, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
