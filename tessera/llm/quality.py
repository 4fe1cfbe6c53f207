"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector, and its word vector sums the
index vectors of its neighbours over the whole corpus.  Words share rows of one
table by hash, so the table's size is fixed.  A document is the mean and the
spread of its words' vectors; a small two-layer network, trained with numpy on
a bounded sample of labelled documents, turns them into a probability, and a
temperature fitted on documents it was not trained on calibrates it.

Runs of letters or digits are words, and so is every other visible character,
so that marks and their neighbours count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import byte_codes, mix, slices, span_hashes, text_bytes
from tessera.sources.tables import read_table

ROWS_BITS = 14  # table rows that words share by hash
WIDTH = 32  # numbers in a vector
ENTRIES = 4  # non-zero entries of an index vector
REACH = 2  # neighbours on either side
BLOCK = 1 << 10  # table rows summed as one piece
FIT_DOCS = 20_000  # labelled documents to train on, about
HIDDEN = 32
EPOCHS = 60


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table row of every word of all texts, and the number of words before each text."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = np.zeros(256, np.uint8)  # 0 white space, 1 letters and digits, 2 other marks
    kind[33:] = 2
    kind[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kinds = kind[data]
    opens = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2))
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data))
    visible = kinds[starts] > 0
    starts, ends = starts[visible], ends[visible]
    hashes = span_hashes(data, starts, ends, byte_codes(fold_case=False))
    return (hashes >> np.uint64(64 - ROWS_BITS)).astype(np.int64), np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The fixed random vector of every table row: places and signs of its few entries, which may share a place."""
    draws = mix(np.arange(1, (1 << ROWS_BITS) * ENTRIES + 1, dtype=np.uint64)).reshape(-1, ENTRIES)
    return (draws % np.uint64(WIDTH)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This partition's sums of neighbours' index vectors, in blocks of table rows."""
    places, signs = _index_vectors()
    near, counts = np.zeros((1 << ROWS_BITS) * WIDTH), np.zeros(1 << ROWS_BITS)
    for batch in batches:
        for rows in slices(batch, "text"):
            words, edges = _words(rows.column("text"))
            text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            counts += np.bincount(words, minlength=len(counts))
            for reach in range(1, REACH + 1):
                together = text[reach:] == text[:-reach]
                left, right = words[:-reach][together], words[reach:][together]
                for word, neighbour in ((left, right), (right, left)):
                    cells = word[:, None] * WIDTH + places[neighbour]
                    near += np.bincount(cells.ravel(), signs[neighbour].ravel(), minlength=len(near))
    yield from _blocks(np.hstack([near.reshape(-1, WIDTH), counts[:, None]]).reshape(-1, BLOCK * (WIDTH + 1)))


def _blocks(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch({"block": used.astype(np.int32),
                           "sums": pa.array([sums[i].tobytes() for i in used], pa.binary())})


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(((1 << ROWS_BITS) // BLOCK, BLOCK * (WIDTH + 1)))
    for batch in batches:
        for block, values in zip(batch.column("block").to_pylist(), batch.column("sums"), strict=True):
            sums[block] += np.frombuffer(values.as_buffer(), np.float64)
    yield from _blocks(sums)


def fit_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Word vectors over all texts of ``docs``: a fixed table, scaled to unit length.

    Partitions send one table each; partial sums meet in ever fewer tasks, so
    no task reads more than a fixed number of tables.
    """
    schema = "block int, sums binary"
    sums = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_pairs, schema)
    blocks = (1 << ROWS_BITS) // BLOCK
    # First within groups of partitions, then over the groups.
    salted = sums.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(64)))
    partial = salted.repartition("block", "salt").select("block", "sums").mapInArrow(_add_blocks, schema)
    table = np.zeros((blocks, BLOCK * (WIDTH + 1)))
    for row in partial.repartition("block").mapInArrow(_add_blocks, schema).collect():
        table[row["block"]] += np.frombuffer(row["sums"], np.float64)
    table = table.reshape(-1, WIDTH + 1)
    vectors = table[:, :WIDTH] / np.maximum(table[:, WIDTH:], 1)
    vectors -= (vectors * table[:, WIDTH:]).sum(axis=0) / max(table[:, WIDTH].sum(), 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    pooled = [np.zeros((0, 2 * WIDTH))]
    for rows in slices(pa.record_batch({"text": column}), "text"):
        words, edges = _words(rows.column("text"))
        counts = np.maximum(np.diff(edges), 1)[:, None]
        sums = np.zeros((len(edges) - 1, 2 * WIDTH))
        filled = np.flatnonzero(np.diff(edges))
        if len(filled):
            found = vectors[words]
            sums[filled, :WIDTH] = np.add.reduceat(found, edges[filled], axis=0, dtype=np.float64)
            sums[filled, WIDTH:] = np.add.reduceat(found * found, edges[filled], axis=0, dtype=np.float64)
        mean = sums[:, :WIDTH] / counts
        pooled.append(np.hstack([mean, np.sqrt(np.maximum(sums[:, WIDTH:] / counts - mean ** 2, 0))]))
    return np.concatenate(pooled)


@dataclass
class QualityModel:
    """Word vectors, the network's layers on standardised inputs, and its temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.center) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, column: pa.Array) -> np.ndarray:
        scores = 1 / (1 + np.exp(-np.clip(self.logits(_pool(column, self.vectors)) / self.temperature, -50, 50)))
        return np.round(scores, 12)  # the last digits depend on the texts that share a batch


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray, seed: int) -> None:
    """Adam on the logistic loss."""
    draw, x = np.random.default_rng(seed), (x - model.center) / model.scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.layers]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 128)):
            w1, b1, w2, b2 = model.layers
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
            step += 1
            for w, g, m in zip(model.layers, slopes, moments, strict=True):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)


def fit_quality(corpus: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                fit_docs: int = FIT_DOCS, seed: int = 7) -> QualityModel:
    """Learn word vectors from all texts of ``corpus``, and the network from ``labelled``.

    About ``fit_docs`` labelled documents are used, chosen by a hash of their
    text; rows without a label of 0 or 1 teach nothing.  Of these, a fifth sets
    the temperature.  With a single class, or no labels, all scores are its share.
    """
    vectors = fit_word_vectors(corpus, text_col)
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, fit_docs / max(rows.count(), 1))
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1_000_000))).where(F.col("draw") < share * 1_000_000)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = _pool(batch.column("text"), vectors)
            yield pa.record_batch({"label": batch.column("label"), "draw": batch.column("draw"),
                                   "x": pa.array(list(pooled), pa.list_(pa.float64()))})

    found = rows.mapInArrow(pool, "label int, draw bigint, x array<double>").toPandas().sort_values(["draw", "label"])
    y = found["label"].to_numpy(float)
    x = np.stack(found["x"]) if len(found) else np.zeros((0, 2 * WIDTH))
    draw = np.random.default_rng(seed)
    center, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(2 * WIDTH), np.ones(2 * WIDTH))
    base = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if len(np.unique(y)) < 2:
        return QualityModel(vectors, center, scale, [np.zeros((2 * WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([base])])
    model = QualityModel(vectors, center, scale, [
        draw.normal(0, (2 * WIDTH) ** -0.5, (2 * WIDTH, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.array([base])])
    aside = found["draw"].to_numpy() % 5 == 0  # copies of a text stay together
    if len(np.unique(y[~aside])) < 2:
        aside[:] = False
    _train(model, x[~aside], y[~aside], seed)
    if aside.any():
        logits, grid = model.logits(x[aside]), np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, np.where(y[aside] == 1, -logits, logits) / t).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(losses))])
    return model


def quality_of(model: QualityModel) -> Callable[[str | Column], Column]:
    """A column function from text to the probability of label 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))
    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them, chosen by id, lends no labels."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs, docs.where("not held_out").join(labels, "doc_id"))
    return (docs.select("doc_id", "held_out", quality_of(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
