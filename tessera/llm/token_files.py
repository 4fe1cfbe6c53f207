"""Token files: whole texts as token ids in Parquet, sorted by document id.

Every row holds one document: its id, the file part it belongs to, the number
of ids before it in that part, its number of ids and the ids themselves.  Token
ids are dictionary-encoded, the other columns delta-encoded; row groups and
pages are small enough, and carry indexes, so that a reader who asks for a few
documents, or for the counts alone, touches little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_arrays import give_back_memory, slices
from tessera.llm.token_encoder import default_tokenizer, encoder, read_tokenizer
from tessera.session import output_root
from tessera.sources.tables import publish, read_table

END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2_000


def write_tokens(docs: DataFrame, root: str, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID, row_group_bytes: int = ROW_GROUP_BYTES,
                 page_rows: int = PAGE_ROWS) -> str:
    """Write the token files of ``docs`` as a new snapshot under ``root`` and return its folder.

    A null text counts as empty, so it has the end id alone.  Rows without an
    id come first; rows with equal ids all stay, ordered by their text's hash.
    Other columns of ``docs`` are not read.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, tool = TaskContext.get().partitionId(), 0, encoder(tokenizer_json)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, counts = tool.encode(rows.column("text"))
                ends = np.cumsum(counts + 1)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "part": np.full(len(ends), part, np.int32),
                    "first": first + ends - counts - 1, "n_tokens": counts + 1,
                    "tokens": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))})
                first += int(ends[-1])
        tool.forget()
        give_back_memory()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(encode, f"doc_id {id_type}, part int, first bigint, n_tokens bigint, tokens array<int>"))
    return publish(rows, root, "tokens", options={
        "compression": "zstd", "parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows,
        "parquet.writer.version": "v2", "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true", "parquet.dictionary.page.size": 1 << 20})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: doc_id, start, n_tokens, tokens.

    ``start`` counts the ids of all documents before it.  Columns that are not
    selected, and pages outside a filter on ``doc_id``, are not read.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row per file part
             .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base")))
    return (rows.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "tokens"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of each row's ids, as little-endian 32-bit integers, in their place."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        digest, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, and return each one's place, size and checksum read back."""
    path = write_tokens(read_table(spark, tables_dir, "documents"), output_root(spark, "documents"),
                        tokenizer_path or default_tokenizer())
    return with_checksum(read_tokens(spark, path))
