"""Language identification: held-out accuracy and odd texts."""

import numpy as np

from tessera.llm.language_id import _places, _trigrams, document_languages, fit_language_filters, language_of

# Short made-up training texts.
TRAINING = [("the cat sat on the mat and then the hat", "aa"), ("the thing that they thought of there", "aa"),
            ("zug und burg sind gut und klug", "bb"), ("jung und dumm und stur und kugelrund", "bb"),
            (None, "aa"), ("no language given", None), ("", "cc")]


def predict(spark, texts, training=TRAINING):
    model = fit_language_filters(spark.createDataFrame(training, "text string, lang string"))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, lang string")
    found = rows.select("id", language_of(model)("text").alias("p")).orderBy("id").collect()
    return [(r.p.lang, r.p.score) for r in found]


def test_odd_texts(spark):
    texts = ["the hat that they sat on", "DUMM UND KLUG!!", None, "", "123 -- 45\n", "the " * 100_000, "日本", "the hat that they sat on"]
    found = predict(spark, texts)
    assert [x[0] for x in found][:6] == ["aa", "bb", "und", "und", "und", "aa"]
    assert found[6][1] < 0.1 and found[7] == found[0]
    assert all(0 <= score <= 1 for _, score in found)
    assert all(score == 0 for lang, score in found if lang == "und")


def test_nothing_learned(spark):
    assert predict(spark, ["some text", None], []) == [("und", 0.0), ("und", 0.0)]


def test_more_languages_than_bits_in_a_word(spark):
    training = [(f"{chr(0x4E00 + 3 * i)}{chr(0x4E01 + 3 * i)}{chr(0x4E02 + 3 * i)}", f"l{i:03}") for i in range(130)]
    assert [x[0] for x in predict(spark, [t for t, _ in training], training)] == [name for _, name in training]


def test_filters_hold_every_kept_trigram(spark):
    model = fit_language_filters(spark.createDataFrame(TRAINING, "text string, lang string"))
    codes, _ = _trigrams(["zug und burg sind gut und klug"])
    first, second = _places(codes)
    assert np.all(model.cells[first, 0] & model.cells[second, 0] & np.uint64(1 << model.languages.index("bb")))


def test_held_out_accuracy(spark, tables_dir):
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables_dir).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
