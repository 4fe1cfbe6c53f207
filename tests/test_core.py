"""Distributed global positions, bounded top-k and snapshot publishing."""

import os

from pyspark.sql import functions as F

from tessera.operators.ranking import global_position, head_rows, top_k
from tessera.sources.tables import latest_snapshot, publish, read_published


def test_global_position_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("key"), (F.col("id") % 13).alias("g"))
    ranked = global_position(df.repartition(9), [F.col("g").desc(), F.col("key").asc()])
    rows = ranked.orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 5001))
    expected = sorted(((r.g, r.key) for r in rows), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.key) for r in rows] == expected


def test_top_k_ranks_within_cut(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, v int")
    got = [(r.rank, r.id) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 4).collect()]
    assert sorted(got) == [(1, 2), (2, 5), (3, 8), (4, 1)]
    assert head_rows(df, 3, [F.col("id").desc()]).count() == 3


def test_snapshots_replace_and_ignore_uncommitted(spark, tmp_path):
    root = str(tmp_path / "out")
    publish(spark.createDataFrame([(1,)], "x int"), root, "t")
    second = publish(spark.createDataFrame([(2,), (3,)], "x int"), root, "t")
    assert sorted(r.x for r in read_published(spark, root, "t").collect()) == [2, 3]
    # A snapshot folder without a commit marker (a crashed write) is never read.
    os.makedirs(os.path.join(root, "t", "v-99999999999999999999-crashed"))
    assert latest_snapshot(spark, root, "t") == second


def test_spark_splits_a_hot_key_of_the_title_join(spark):
    from tessera.operators.ratings import ratings_with_titles
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up ratings: movie 1 holds nearly all rows.
        ids = F.when(F.col("id") % 50 == 0, F.col("id") % 40).otherwise(1)
        ratings = spark.range(0, 60_000, numPartitions=8).select(
            F.col("id").alias("user_id"), ids.alias("movie_id"), F.lit(3).alias("rating"), F.col("id").alias("rated_at"))
        movies = spark.range(40).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"))
        joined = ratings_with_titles(ratings, movies)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_cluster_settings_scale_with_input():
    from tessera.session import cluster_settings
    small, big = cluster_settings(10 << 30), cluster_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_stage_scope_removes_only_its_own_stages(spark, tmp_path):
    from tessera.sources.tables import materialize, stage_scope
    keep = materialize(spark.range(3), "outside")
    with stage_scope(spark):
        inner = materialize(spark.range(5), "inside")
        assert inner.count() == 5
        inner_path = inner.inputFiles()[0].rsplit("/", 1)[0]
    assert keep.count() == 3                      # made outside the scope: untouched
    assert not os.path.exists(inner_path.removeprefix("file:"))
