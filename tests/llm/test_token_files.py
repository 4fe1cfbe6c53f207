"""Token files: exact ids, places and checksums, and the promised Parquet layout."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tessera.llm.token_encoder import default_tokenizer, encoder, read_tokenizer
from tessera.llm.token_files import document_tokens, read_tokens, write_tokens

TEXTS = ["", None, " ", "  a  b", "x\n y \n", "don't  <|endoftext|> a", "   y é  é   z", "a 　b", "日本 語", "12 345 6\t7 ", "%%% a,b", "end "]


def test_pieces_encode_like_whole_texts():
    tool = encoder(read_tokenizer(default_tokenizer()))
    for column in (TEXTS, TEXTS[::-1], [None], []):
        ids, counts = tool.encode(pa.array(column, pa.string()))
        want = [tool.tokenizer.encode(t or "", add_special_tokens=False).ids for t in column]
        assert counts.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_files_and_selective_reads(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}", "x") for i in range(5000)] + [(7, "again", "x"), (None, None, "x")], "doc_id bigint, text string, tokens string")
    path = write_tokens(docs, str(tmp_path), default_tokenizer(), row_group_bytes=1 << 14, page_rows=100)
    rows = read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(8), 7, *range(8, 5000)]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert rows[0].tokens == [0]
    files = [pq.ParquetFile(f) for f in Path(path).glob("*.parquet")]
    column = {c.path_in_schema: c for c in (files[-1].metadata.row_group(0).column(k) for k in range(5))}
    assert any("DICTIONARY" in e for e in column["tokens.list.element"].encodings) and "DELTA_BINARY_PACKED" in column["doc_id"].encodings
    assert column["doc_id"].has_column_index and column["doc_id"].has_offset_index
    assert read_tokens(spark, path).where("doc_id = 4321").select("n_tokens").count() == 1


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert read_tokens(spark, write_tokens(docs, str(tmp_path), default_tokenizer())).count() == 0


def test_whole_table(spark, tables_dir):
    tool, start = encoder(read_tokenizer(default_tokenizer())).tokenizer, 0
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect())
    found = {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, tables_dir).collect()}
    for doc_id, text in texts:
        ids = [*tool.encode(text, add_special_tokens=False).ids, 0]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
