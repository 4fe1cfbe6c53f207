"""Phrase search on odd lines, and on the whole table against SQL that reads every line."""

from conftest import assert_same_rows
from tessera.operators import phrases
from tessera.operators.phrases import find_phrases, word_places
from tessera.plans import lines

# Made-up lines: other case and signs between words, overlapping hits, accents, digits, and runs across lines.
LINES = ["One two, one two ONE!", "two", "one", None, "", "one-two\tone two", "oné two", "room 101 101", "one  two", "x one"]


def test_odd_lines(spark):
    index = word_places(spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, value string"))
    search = lambda *phrases: sorted((r.phrase, r.line_id, r.position) for r in find_phrases(index, phrases).collect())
    assert search("one TWO") == [("one TWO", 0, 1), ("one TWO", 0, 3), ("one TWO", 5, 1), ("one TWO", 5, 3), ("one TWO", 8, 1)]
    assert search("one two one", "one two one") == [("one two one", 0, 1), ("one two one", 0, 3), ("one two one", 5, 1)]
    assert search("101 101", "nowhere", "", "...") == [("101 101", 7, 2)]
    assert search("...") == [] and find_phrases(index, []).columns == ["phrase", "line_id", "position"]


def test_files_and_tasks_grow_in_number(spark, monkeypatch):
    """A search deals the places of its words over tasks by their number, and so does the index its text."""
    monkeypatch.setattr(phrases, "CHARACTERS_PER_FILE", 500)
    monkeypatch.setattr(phrases, "PLACES_PER_TASK", 100)
    index = word_places(spark.createDataFrame([(i, "one two three") for i in range(400)], "line_id bigint, value string"))
    hits = find_phrases(index, ["one two"])
    assert index.rdd.getNumPartitions() == 11 and hits.rdd.getNumPartitions() == 9
    assert hits.count() == 400


def test_whole_table(spark, tables_dir, duck, tmp_path):
    found = lines.line_phrase_search(spark, tables_dir, out_root=str(tmp_path))
    assert found.count() > 0
    assert_same_rows(found, duck, lines.LINE_PHRASE_SEARCH_SQL)
