"""Raw-format readers: whole files, delimited text and lines."""

from conftest import rows_of
from tessera.sources import schemas
from tessera.sources.text import read_delimited, read_lines, read_whole_files


def test_whole_files_keep_empty_and_odd_names(spark, tmp_path):
    # Made-up mail files: a CRLF body, an empty file with a space and a plus in
    # its name, and a file with a deliberately invalid UTF-8 byte.
    (tmp_path / "TRAINING").mkdir()
    (tmp_path / "TESTING").mkdir()
    (tmp_path / "TRAINING" / "TRAIN_1.eml").write_bytes(b"Subject: a\n\nhello\r\nworld")
    (tmp_path / "TESTING" / "TEST a+b.eml").write_bytes(b"")
    (tmp_path / "TESTING" / "bad.eml").write_bytes(b"\xffok")
    got = rows_of(read_whole_files(spark, str(tmp_path)))
    assert got == sorted([("TRAINING/TRAIN_1.eml", "Subject: a\n\nhello\r\nworld"),
                          ("TESTING/TEST a+b.eml", ""), ("TESTING/bad.eml", "�ok")], key=repr)


def test_delimited_and_lines(spark, tmp_path):
    path = tmp_path / "movies.txt"  # made-up movie lines, one with a quoted separator
    path.write_text('1;"Quoted; Title";Comedy|Drama\n2;Plain;Action\n')
    got = rows_of(read_delimited(spark, str(path), schemas.MOVIES))
    assert got == [(1, '"Quoted', ' Title"'), (2, "Plain", "Action")]
    assert read_lines(spark, str(path)).count() == 2
