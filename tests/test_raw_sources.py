"""Original-format readers give the table columns the jobs expect."""

from conftest import rows_of
from tessera.operators import itemsets, mail, points
from tessera.sources import raw


def test_header_csv_drops_repeated_header_and_quotes(spark, tmp_path):
    path = tmp_path / "calls.csv"
    # Made-up campaign lines: a repeated header, a quoted separator, short and blank lines, CRLF.
    path.write_text('"age";"job";"y"\n30;"admin.";"no"\n"age";"job";"y"\n41;"a;b";"yes"\n7;x\n\n52;"blue";"no"\r\n')
    got = rows_of(raw.read_header_csv(spark, str(path)))
    # The quoted separator still splits, so that line has four fields and is dropped.
    assert got == [("30", "admin.", "no"), ("52", "blue", "no")]


def test_flower_text_and_arity(spark, tmp_path):
    path = tmp_path / "flowers.txt"
    # Made-up flowers: whole and signed numbers, a measurement that is no number, four fields, six fields, a blank line.
    path.write_text("7,-0.5,1e1,.25,Testia\n2,two,2,2,Testia\n1,1,1,Testia\n1,1,1,1,Testia,1\n\n")
    got = [(r.sepal_length, r.sepal_width, r.species) for r in raw.read_flower_text(spark, str(path)).collect()]
    assert sorted(got, key=repr) == [(2.0, None, "Testia"), (7.0, -0.5, "Testia")]


def test_points_baskets_labels_and_ratings(spark, tmp_path):
    # Made-up point, basket, label and rating lines in their original formats.
    (tmp_path / "p.txt").write_text("0 1 2\n1 a b\n")
    pts = points.check_points(raw.read_point_lines(spark, str(tmp_path / "p.txt")))
    assert sorted(r.status for r in pts.collect()) == ["quarantined", "valid"]
    (tmp_path / "b.txt").write_text("milk,bread\n\n")
    baskets = itemsets.basket_items(raw.read_basket_lines(spark, str(tmp_path / "b.txt")))
    assert sorted(tuple(r.items) for r in baskets.collect()) == [(), ("bread", "milk")]
    (tmp_path / "labels").write_text("0 a.eml\n1\tb.eml\n")
    labels, _ = mail.resolve_labels(mail.check_label_lines(raw.read_label_file(spark, str(tmp_path / "labels"))))
    assert rows_of(labels) == [("a.eml", 0.0), ("b.eml", 1.0)]
    (tmp_path / "r.dat").write_text("-4;70000000000;3;0\n12;8;;99\n")
    assert rows_of(raw.read_ratings_text(spark, str(tmp_path / "r.dat"))) == [
        (-4, 70000000000, 3, 0), (12, 8, None, 99)]


def test_lemmas_and_stopwords(spark):
    terms = spark.createDataFrame([("m", ["runs", "ran", "the", "cat"])], "name string, terms array<string>")
    lemmas = spark.createDataFrame([("runs", "run"), ("ran", "run")], "term string, lemma string")
    stop = spark.createDataFrame([("the",)], "term string")
    got = rows_of(mail.term_counts(terms, lemmas=lemmas, stopwords=stop))
    assert got == [("m", "cat", 1.0), ("m", "run", 2.0)]


def test_chatlogs_json_with_text_account_numbers(spark, tmp_path):
    # Made-up chat records: the account number as a number, as text, and as junk.
    path = tmp_path / "chats.json"
    path.write_text(
        '{"conversation_id": "1", "account_num": 12, "agent_name": "A", "messages": []}\n'
        '{"conversation_id": "2", "account_num": "999", "agent_name": "B",'
        ' "messages": [{"seq": 1, "sender": "agent", "sent_at": "2020-01-01T00:00:00", "text": "hi"}]}\n'
        '{"conversation_id": "3", "account_num": "n/a", "agent_name": "C"}\n')
    got = {r.conversation_id: (r.account_num, len(r.messages or [])) for r in
           raw.read_chatlogs_json(spark, str(path)).collect()}
    assert got == {"1": (12, 0), "2": (999, 1), "3": (None, 0)}


def test_stream_tables_read_empty_before_first_batch(spark, tmp_path):
    from tessera.streaming import lines
    assert lines.read_lines_table(spark, str(tmp_path / "none")).count() == 0
    assert lines.read_word_counts(spark, str(tmp_path / "none")).count() == 0
