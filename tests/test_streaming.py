"""Streaming jobs on small landed files: exactly-once ingestion and counts across restarts."""

import datetime as dt

from tessera.session import few_listing_tasks
from tessera.sources.schemas import DOC_LINES
from tessera.streaming import lines


def _land(spark, path, rows):
    spark.createDataFrame(rows, DOC_LINES).coalesce(1).write.mode("append").parquet(path)


def test_ingest_and_count_survive_restart(spark, tmp_path):
    land, t = str(tmp_path / "landing"), dt.datetime(2020, 1, 1)
    # Made-up dispatch lines, including an empty line and a no-break space.
    _land(spark, land, [(1, "a.txt", 1, "Banco, banco", t), (2, "a.txt", 2, "", t)])
    table, counts = str(tmp_path / "table"), str(tmp_path / "counts")
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    lines.ingest_lines(spark, land, table, ck1).awaitTermination()
    lines.running_word_counts(spark, land, counts, ck2).awaitTermination()
    # A late file arrives; the jobs restart on the same checkpoints.
    _land(spark, land, [(3, "b.txt", 1, "banco x y", t - dt.timedelta(days=2))])
    lines.ingest_lines(spark, land, table, ck1).awaitTermination()
    lines.running_word_counts(spark, land, counts, ck2).awaitTermination()
    # A restart with nothing new changes nothing.
    lines.ingest_lines(spark, land, table, ck1).awaitTermination()
    lines.running_word_counts(spark, land, counts, ck2).awaitTermination()
    got = sorted(r.line_id for r in lines.read_lines_table(spark, table).collect())
    assert got == [1, 2, 3]
    words = {r.word: r.n for r in lines.read_word_counts(spark, counts).collect()}
    assert words == {"Banco,": 1, "banco": 2, "x": 1, "y": 1}


def test_repeated_stops_lose_and_repeat_nothing(spark, tmp_path):
    import time

    land, t = str(tmp_path / "landing"), dt.datetime(2021, 5, 1)
    # Made-up lines in five landed files.
    for f in range(5):
        _land(spark, land, [(f * 10 + i, f"f{f}.txt", i, f"w{i} shared w{f}", t) for i in range(1, 4)])
    table, counts = str(tmp_path / "table"), str(tmp_path / "counts")
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")

    def stop_after_first_batch(query):
        while query.isActive and not query.recentProgress:
            time.sleep(0.02)
        query.stop()

    for _ in range(3):  # three interrupted runs, each stopped after its first batch
        stop_after_first_batch(lines.ingest_lines(spark, land, table, ck1))
        stop_after_first_batch(lines.running_word_counts(spark, land, counts, ck2))
    lines.ingest_lines(spark, land, table, ck1).awaitTermination()
    lines.running_word_counts(spark, land, counts, ck2).awaitTermination()
    ids = [r.line_id for r in lines.read_lines_table(spark, table).collect()]
    assert sorted(ids) == sorted(f * 10 + i for f in range(5) for i in range(1, 4))
    words = {r.word: r.n for r in lines.read_word_counts(spark, counts).collect()}
    # w1 is the first word of one line per file (5) and the last word of file 1 (3).
    assert words["shared"] == 15 and words["w1"] == 8 and words["w4"] == 3


def test_json_landing(spark, tmp_path):
    land, t = str(tmp_path / "landing"), dt.datetime(2022, 1, 1)
    spark.createDataFrame([(1, "a.txt", 1, "uno dos", t), (2, "a.txt", 2, "dos", t)], DOC_LINES) \
        .write.json(land)
    table, counts = str(tmp_path / "table"), str(tmp_path / "counts")
    lines.ingest_lines(spark, land, table, str(tmp_path / "ck1"), fmt="json").awaitTermination()
    lines.running_word_counts(spark, land, counts, str(tmp_path / "ck2"), fmt="json").awaitTermination()
    assert lines.read_lines_table(spark, table).count() == 2
    assert {r.word: r.n for r in lines.read_word_counts(spark, counts).collect()} == {"uno": 1, "dos": 2}


def test_batches_are_written_by_few_tasks(spark, tmp_path):
    """60 files at once, over 50 partitions of state: no more files are written than there are cores."""
    landing, before = tmp_path / "landing", spark.conf.get("spark.sql.shuffle.partitions")
    landing.mkdir()
    for i in range(60):
        (landing / f"{i}.txt").write_text("one two\n")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        lines.running_file_totals(spark, str(landing), str(tmp_path / "totals"), str(tmp_path / "checkpoint"), 60).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    found = lines.read_file_totals(spark, str(tmp_path / "totals")).collect()
    assert len(found) == 60 and {(r.n_lines, r.n_words) for r in found} == {(1, 2)}
    assert len(list((tmp_path / "totals").glob("*.parquet"))) <= spark.sparkContext.defaultParallelism


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    spark.range(60).selectExpr("id AS folder", "'x' AS value").write.partitionBy("folder").text(str(tmp_path / "landing"))

    def most_tasks(group):
        spark.sparkContext.setJobGroup(group, group)
        try:
            lines.line_stream(spark, str(tmp_path / "landing"), fmt="text")
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds)

    with few_listing_tasks(spark):
        assert most_tasks("few") == 4 * spark.sparkContext.defaultParallelism
    assert most_tasks("many") == 60


def test_text_files_are_counted_once_across_stops(spark, tmp_path):
    from tessera.streaming.lines import read_file_totals, running_file_totals
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.txt").write_bytes("one two\r\n\n three four\n".encode())
    (landing / "b.txt").write_bytes(b"x\ry")
    args = (spark, str(landing), str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
    running_file_totals(*args).awaitTermination()
    (landing / "c.txt").write_bytes(b"\n")
    running_file_totals(*args).awaitTermination()
    running_file_totals(*args).awaitTermination()
    found = {r.file_name.rsplit("/", 1)[1]: (r.n_lines, r.n_words) for r in read_file_totals(spark, str(tmp_path / "totals")).collect()}
    assert found == {"a.txt": (3, 4), "b.txt": (2, 2), "c.txt": (1, 0)}
