"""Topics of a corpus: word distributions whose mixes make its documents most probable.

Expectation maximisation: every round finds each document's best mix of the present
topics, shares out its terms among them, and adds the shares up to the next topics.
Documents stay distributed; what tasks and driver exchange is one number for each topic
and term of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX_STEPS = 20
CHUNK = 500  # documents worked on at a time
LEAST = 1e-9  # so that no topic rules a term out


def documents(bow: DataFrame, key: str = "name") -> DataFrame:
    """``key``, and the list of terms (idx) and counts of every document of ``bow``."""
    terms = F.sort_array(F.collect_list(F.struct("idx", "count")))
    return bow.groupBy(key).agg(terms.alias("terms")).select(key, F.col("terms.idx").alias("idx"), F.col("terms.count").alias("count"))


def _mixes(batch: pa.RecordBatch, topics: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each chunk: the documents' best mixes, their terms, and each term's count shared out among the topics."""
    for start in range(0, batch.num_rows, CHUNK):
        rows = batch.slice(start, CHUNK)
        lengths = rows.column("idx").value_lengths().to_numpy()
        first, doc = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
        idx, counts = rows.column("idx").flatten().to_numpy(), rows.column("count").flatten().to_numpy()
        given, mix = topics[:, idx].T, np.full((len(lengths), len(topics)), 1 / len(topics))
        for _ in range(MIX_STEPS):
            shared = mix[doc] * given
            shared *= (counts / shared.sum(axis=1))[:, None]
            mix = np.add.reduceat(shared, first, axis=0)
            mix /= mix.sum(axis=1, keepdims=True)
        yield mix, idx, shared


def _share_out(topics: np.ndarray):
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(topics)
        for batch in batches:
            for _, idx, shared in _mixes(batch, topics):
                for topic, own in enumerate(sums):
                    own += np.bincount(idx, shared[:, topic], len(own))
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "n": sums.ravel()[cells]})

    return share


def fit_topics(docs: DataFrame, n_terms: int, k: int = 10, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """``k`` topics over terms 0 to ``n_terms`` - 1, one a row, learned from :func:`documents`."""
    topics = np.random.default_rng(seed).dirichlet(np.ones(n_terms), k) + LEAST
    for _ in range(rounds):
        topics /= topics.sum(axis=1, keepdims=True)
        sums = docs.select("idx", "count").mapInArrow(_share_out(topics), "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        topics = np.zeros(topics.size)
        topics[sums["cell"]] = sums["n"]
        topics = topics.reshape(k, n_terms)
        topics += LEAST * (1 + topics.sum(axis=1, keepdims=True))
    return topics / topics.sum(axis=1, keepdims=True)


def topic_mixes(docs: DataFrame, topics: np.ndarray, key: str = "name") -> DataFrame:
    """``key`` and ``shares``, each document's best mix of ``topics``."""
    def mixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mix for mix, _, _ in _mixes(batch, topics)]
            if found:
                yield pa.record_batch({key: batch.column(key), "shares": pa.array(np.concatenate(found).tolist(), pa.list_(pa.float64()))})

    return docs.select(key, "idx", "count").mapInArrow(mixes, f"{key} {docs.schema[key].dataType.simpleString()}, shares array<double>")
