"""The corpus stages, each on rows made for it, and one whole run."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tessera.llm.token_encoder import default_tokenizer, encoder, read_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 0) for i, text, source in rows], SCHEMA)


def ids(df):
    return sorted(str(r.doc_id) for r in df.collect())


def test_language_stage_drops_texts_without_language(spark):
    rows = docs(spark, [(1, "plain words in a row", "a"), (2, None, "a"), (3, "12 34 --", "a"), (4, "plain words in a row", None)])
    kept = pipeline.keep_known_languages(spark, rows, "")
    assert ids(kept) == ["1", "4"] and kept.columns == rows.columns


def test_one_document_of_each_group_stays(spark):
    rows = docs(spark, [(2, "a b c", "a"), (1, "a b c", "a"), (1, "a b c", "a"), (None, "A b c", "a"), (3, "other", None), (4, None, "a")])
    kept = pipeline.keep_one_of_near_duplicates(spark, rows, "")
    assert ids(kept) == ["1", "3", "4"] and kept.columns == rows.columns
    assert pipeline.keep_one_of_near_duplicates(spark, rows.limit(0), "").count() == 0


def test_contaminated_documents_go(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = docs(spark, [(1, passage, "a"), (2, "clean text", "a"), (3, None, "a"), (4, passage + " filler" * 1000, "a")])
    kept = pipeline.drop_contaminated(spark, rows, str(tmp_path))
    assert ids(kept) == ["2", "3", "4"] and kept.columns == rows.columns


def test_mix_repeats_documents(spark):
    rows = docs(spark, [(i, f"some text {i}", "ab"[i % 2]) for i in range(40)])
    mixed = pipeline.mix_to_weights(spark, rows, "")
    assert mixed.count() == 60 and mixed.columns == rows.columns


def test_whole_run(spark, tables_dir):
    rows = pipeline.run(spark, tables_dir).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    tool, start = encoder(read_tokenizer(default_tokenizer())).tokenizer, 0
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.tokens) and r.tokens[-1] == 0
        assert r.tokens[:-1] == tool.encode(texts[r.doc_id], add_special_tokens=False).ids
        start += r.n_tokens
    assert len(rows) > 0.8 * len(texts)


def test_stages_keep_columns_that_share_their_own_names(spark, tmp_path):
    spark.createDataFrame([(1, "some passage")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["id", "contamination", "found", "_times", "_copy", "size"]
    rows = docs(spark, [(i, f"plain words in row {i}", "a") for i in range(3)]).withColumns({c: F.lit(c) for c in names})
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, rows, str(tmp_path))
        assert kept.columns == rows.columns
        assert all(r[c] == c for r in kept.collect() for c in names)
