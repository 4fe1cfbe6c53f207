"""Dropping lines that many documents share.

Lines travel as hashes, never as text.  They are range-partitioned by hash and
document and sorted by hash, document and position, so one pass over a
partition meets each line's documents in order and counts first occurrences; a
line shared by a third of all documents spreads over many partitions.  The
runs cut by partition borders, two per partition at most, are settled by adding
up their parts.  The result is a compressed keep bitmap per changed document.

A hash has 64 bits: among 10^12 lines, a handful may be taken for another one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import byte_codes, slices, span_hashes, text_bytes
from tessera.sources.tables import materialize, read_table

MIN_DOCS = 10
MIN_CHARS = 1


def _trimmed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines without outer white space, and the lines before each row."""
    is_end = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets, is_end, side="right") - 1
    n_lines = np.bincount(row, minlength=len(offsets) - 1) + 1
    before = np.concatenate([[0], np.cumsum(n_lines)])
    starts = np.empty(before[-1], np.int64)
    starts[before[:-1]] = offsets[:-1]
    inner = np.ones(before[-1], bool)
    inner[before[:-1]] = False
    starts[inner] = is_end + 1
    ends = np.empty_like(starts)
    ends[before[1:] - 1] = offsets[1:]
    ends[:-1][inner[1:]] = is_end
    solid = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    if not len(solid):
        return starts, starts, before
    first = np.searchsorted(solid, starts)
    last = np.searchsorted(solid, ends) - 1
    empty = last < first
    first, last = np.minimum(first, len(solid) - 1), np.maximum(last, 0)
    return np.where(empty, starts, solid[first]), np.where(empty, starts, solid[last] + 1), before


def _hash_lines(min_chars: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_codes(fold_case=True)
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                starts, ends, before = _trimmed(data, offsets)
                n_lines = np.diff(before)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = chars[ends] - chars[starts] >= min_chars
                row = np.repeat(np.arange(len(n_lines)), n_lines)[long]
                position = (np.arange(len(starts)) - np.repeat(before[:-1], n_lines))[long]
                yield pa.record_batch({
                    "line": span_hashes(data, starts[long], ends[long], codes).view(np.int64),
                    "id": rows.column("id").take(pa.array(row)), "doc": rows.column("doc").take(pa.array(row)),
                    "position": position.astype(np.int32), "n_lines": n_lines[row].astype(np.int32)})
    return hashes


def _shared_lines(min_docs: int):
    """Rows of lines with ``min_docs`` documents or more in this partition, and of runs its borders may cut."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, border, carry, known = TaskContext.get().partitionId(), None, None, None

        def marked(rows, docs, lead, open_run):
            n = rows.num_rows
            return pa.record_batch([*rows.columns, np.full(n, part, np.int32), docs.astype(np.int64), lead,
                                    np.broadcast_to(open_run, n).copy()],
                                   names=[*rows.schema.names, "part", "docs", "lead", "open"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if carry is not None:
                batch = pa.Table.from_batches([carry, batch]).combine_chunks().to_batches()[0]
            line, doc = (batch.column(x).to_numpy() for x in ("line", "doc"))
            border = line[0] if border is None else border
            new_run = np.append(True, line[1:] != line[:-1])
            run = np.cumsum(new_run) - 1
            docs = np.bincount(run[new_run | np.append(True, doc[1:] != doc[:-1])])
            if known == line[0]:  # its earlier rows are out already
                docs[0], new_run[0] = min_docs, False
            common = docs >= min_docs
            cut = (line == border) & ~common[run]
            last = run == run[-1]
            out = common[run] | cut & ~last
            yield marked(batch.filter(pa.array(out)), docs[run][out], new_run[out], cut[out])
            known = line[-1] if common[-1] else None
            carry = None if common[-1] else batch.filter(pa.array(last))
        if carry is not None:
            docs = len(np.unique(carry.column("doc").to_numpy()))
            yield marked(carry, np.full(carry.num_rows, docs), np.arange(carry.num_rows) == 0, True)
    return stream


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for positions, n_lines in zip(batch.column("positions"), batch.column("n_lines").to_pylist(), strict=True):
            bits = np.ones(n_lines, bool)
            bits[positions.values.to_numpy()] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.record_batch([*batch.columns[:-1], pa.array(keep, pa.binary())],
                              names=["id", "doc", "n_lines", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
                 min_chars: int = MIN_CHARS, keep_first: bool = False) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: id, doc, n_lines, n_dropped, keep.

    Lines are equal if they match without outer white space and regardless of
    A-Z case.  Lines of ``min_chars`` characters or more found in ``min_docs``
    documents or more are dropped everywhere, but with ``keep_first`` their
    first occurrence, by document id and position, stays.  Rows with equal id
    and text are one document; ``doc`` is a hash of both, and ``keep`` holds
    a bit per line, packed and compressed with zlib.  A null text is one empty
    line, and an empty line has no characters.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"),
                        F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    columns = f"line bigint, id {id_type}, doc bigint, position int, n_lines int"
    lines = materialize(texts.mapInArrow(_hash_lines(min_chars), columns), "lines")
    ordered = lines.repartitionByRange("line", "id", "doc").sortWithinPartitions("line", "id", "doc", "position")
    found = materialize(ordered.mapInArrow(
        _shared_lines(min_docs), f"{columns}, part int, docs bigint, lead boolean, open boolean"), "shared-lines")
    # At most two lines per partition are open, so these tables are small at any size.
    cut = F.broadcast(found.where("open").select("line").distinct())
    shared = (found.join(cut, "line").groupBy("line", "part").agg(F.max("docs").alias("docs"))
              .groupBy("line").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("line"))
    dropped = found.where("not open").unionByName(found.where("open").join(F.broadcast(shared), "line"))
    if keep_first:
        leads = found.where("lead").groupBy("line").agg(F.min("part").alias("part"), F.lit(True).alias("lead"))
        dropped = dropped.join(leads, ["line", "part", "lead"], "left_anti")
    return (dropped.groupBy("id", "doc")
            .agg(F.first("n_lines").alias("n_lines"), F.countDistinct("position").cast("int").alias("n_dropped"),
                 F.collect_set("position").alias("positions"))
            .mapInArrow(_pack, f"id {id_type}, doc bigint, n_lines int, n_dropped int, keep binary"))


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("").to_pylist()
        for i, keep in enumerate(batch.column("keep").to_pylist()):
            if keep is not None:
                lines = texts[i].split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                texts[i] = "\n".join(lines[k] for k in np.flatnonzero(bits))
        yield pa.record_batch([*batch.columns[:3], pa.array(texts, pa.string())], names=["id", "n_lines", "n_dropped", "text"])


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its kept lines as text: id, n_lines, n_dropped, text; a null text becomes empty."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    marks = bitmaps.select(F.col("id").alias("_id"), F.col("doc").alias("_doc"), "n_dropped", "keep")
    joined = texts.join(marks, (F.col("doc") == F.col("_doc")) & F.col("id").eqNullSafe(F.col("_id")), "left")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    id_type = texts.schema["id"].dataType.simpleString()
    return (joined.select("id", n_lines.cast("bigint").alias("n_lines"),
                          F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"), "keep", "text")
            .mapInArrow(_kept_text, f"id {id_type}, n_lines bigint, n_dropped bigint, text string"))


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's line counts and the SHA-256 of what is left after shared lines are dropped."""
    docs = read_table(spark, tables_dir, "documents")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
