"""Quality scores: held-out ranking, calibration range, odd texts and labels."""

import numpy as np
import pyarrow as pa

from tessera.llm.quality import REACH, WIDTH, _index_vectors, _words, document_quality, fit_quality, fit_word_vectors, quality_of


def auc(scores, labels):
    good, bad = scores[labels == 1], scores[labels == 0]
    return np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))


def test_word_vectors_match_a_plain_count(spark):
    texts = ["the cat, the hat", None, "", "a b c d e f", "the cat sat", "é!! é"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    places, signs = _index_vectors()
    index = np.zeros((len(places), WIDTH))
    for k in range(places.shape[1]):
        index[np.arange(len(places)), places[:, k]] += signs[:, k]
    sums, counts = np.zeros((len(index), WIDTH)), np.zeros(len(index))
    for text in texts:
        words = _words(pa.array([text], pa.string()))[0]
        for i, word in enumerate(words):
            counts[word] += 1
            sums[word] += sum(index[words[k]] for k in range(max(0, i - REACH), min(len(words), i + REACH + 1)) if k != i)
    mean = sums / np.maximum(counts, 1)[:, None]
    mean -= (mean * counts[:, None]).sum(axis=0) / counts.sum()
    want = mean / np.maximum(np.linalg.norm(mean, axis=1, keepdims=True), 1e-9)
    assert np.allclose(fit_word_vectors(docs), want, atol=1e-5)


def test_words_split_at_marks_and_rows():
    words, edges = _words(pa.array(["ab,ab", "ab", None, "ab!!", " \n"]))
    assert list(np.diff(edges)) == [3, 1, 0, 3, 0]
    assert words[0] == words[2] == words[3] == words[4] and words[5] == words[6] != words[0]


def test_odd_texts_and_labels(spark):
    # Made-up labelled texts.
    rows = [("plain words in a row", 1), ("%% $$ ## %% $$", 0)] * 30 + [(None, 1), ("", 0), ("unlabelled", None), ("odd label", 7)]
    docs = spark.createDataFrame(rows, "text string, quality int")
    model = fit_quality(docs, docs)
    texts = spark.createDataFrame([(t,) for t in ["words in a row", "$$ %% ##", None, "", "w " * 300_000]], "text string")
    scores = [r[0] for r in texts.select(quality_of(model)("text")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]


def test_no_labels(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    model = fit_quality(docs, docs.selectExpr("text", "cast(null as int) quality"))
    assert [r[0] for r in docs.select(quality_of(model)("text")).collect()] == [0.5, 0.5]


def test_held_out_documents(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = document_quality(spark, tables_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert auc(rows["score"].to_numpy(), rows["quality"].to_numpy()) > 0.9
    assert (rows["predicted"] == (rows["score"] >= 0.3)).all()
