"""Word queries against SQL over the same tables, plus hand-made edge cases."""

import pytest

from conftest import assert_same_rows, rows_of
from tessera.operators import lines as ops
from tessera.plans import lines as plans

CASES = {
    "tokenize_lines": (plans.tokenize_lines, plans.TOKENIZE_LINES_SQL),
    "word_pairs": (plans.word_pairs, plans.WORD_PAIRS_SQL),
    "line_word_counts": (plans.line_word_counts, plans.LINE_WORD_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, tables_dir, duck):
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_unicode_white_space(spark):
    # Made-up lines: a tab, doubled spaces, an ideographic space, empty and blank lines,
    # and a zero-width space (not white space, so it stays inside a token).
    lines = spark.createDataFrame(
        [(1, "Banco,\tbanco  x"), (2, "a b　c"), (3, ""), (4, "   "), (5, "​z")],
        "line_id bigint, value string")
    assert rows_of(ops.tokenize_lines(lines)) == [
        (1, ("Banco,", "banco", "x")), (2, ("a", "b", "c")), (3, ()), (4, ()), (5, ("​z",))]
    counts = dict((r.word, r.n) for r in ops.word_counts(lines).collect())
    assert counts == {"Banco,": 1, "banco": 1, "x": 1, "a": 1, "b": 1, "c": 1, "​z": 1}
    assert ops.word_pairs(lines).count() == 7
