"""Column expressions against brute-force Python versions on generated text."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.sampling import hash_keep
from tessera.functions.text import clean_text, letter_terms, tokenize

WHITE_SPACE = ({9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
               | set(range(0x2000, 0x200B)))
ALPHABET = st.sampled_from(list("abcXYZéÉñÖßäΣσжЖ019.,!?-_<>[]") + ["\n", "\r", "\t", " ", " ",
                                                                 "　", "​", "\x1c"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def py_tokens(text):
    out, cur = [], ""
    for ch in text:
        if ord(ch) in WHITE_SPACE:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + ([cur] if cur else [])


def py_terms(text):
    runs, cur = [], ""
    for ch in text:
        if ch.isalpha():
            cur += ch
        else:
            if cur:
                runs.append(cur)
            cur = ""
    if cur:
        runs.append(cur)
    return [r.lower() for r in runs if 2 <= len(r.lower()) <= 15]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")


@SETTINGS
@given(texts=TEXTS)
def test_tokens_match_python(spark, texts):
    got = {r.i: list(r.tok) for r in _frame(spark, texts).select("i", tokenize("t").alias("tok")).collect()}
    assert got == {i: py_tokens(t) for i, t in enumerate(texts)}


@SETTINGS
@given(texts=TEXTS)
def test_terms_and_cleaning_match_python(spark, texts):
    rows = _frame(spark, texts).select("i", letter_terms(clean_text("t")).alias("terms"),
                                       clean_text("t").alias("clean")).collect()
    table = str.maketrans("", "", "\n<>[]")
    for r in rows:
        assert r.clean == texts[r.i].translate(table)
        assert list(r.terms) == py_terms(texts[r.i].translate(table))


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-2**62, max_value=2**62), min_size=1, max_size=50, unique=True),
       fraction=st.floats(min_value=0.0, max_value=1.0), seed=st.integers(min_value=0, max_value=10**6))
def test_hash_sample_matches_md5(spark, keys, fraction, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k for r in df.where(hash_keep("k", fraction, seed)).collect()}
    want = {k for k in keys
            if int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) < fraction * 2 ** 32}
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=300),
       parts=st.integers(min_value=1, max_value=11))
def test_global_position_matches_python_sort(spark, values, parts):
    from pyspark.sql import functions as F

    from tessera.operators.ranking import global_position
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(parts)
    ranked = global_position(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    want = sorted(enumerate(values), key=lambda t: (-t[1], t[0]))
    assert sorted((r.rank, r.id) for r in ranked) == [(pos + 1, i) for pos, (i, _) in enumerate(want)]


NUMBER_TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,xn/a?") + ["\t"]), max_size=8)


@SETTINGS
@given(texts=st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_decimal_parsing_matches_python(spark, texts):
    import re

    from tessera.functions.numbers import DECIMAL_PATTERN, to_double_or_default

    def py_parse(text):
        trimmed = text.strip(" \t")
        return float(trimmed) if re.fullmatch(DECIMAL_PATTERN.strip("^$"), trimmed) else 0.0

    rows = _frame(spark, texts).select("i", to_double_or_default("t").alias("x")).collect()
    assert {r.i: r.x for r in rows} == {i: py_parse(t) for i, t in enumerate(texts)}
