"""The call list: a full ranking that beats the overall share and ignores what is not known before the call."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from tessera.plans.campaign import campaign_call_list
from tessera.sources.tables import read_published


def test_ranking_and_losses(spark, tmp_path):
    tables = data_dir("sf0.1")  # its test calls are enough to judge by
    rows = campaign_call_list(spark, tables, out_root=str(tmp_path)).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r.probability, r.call_id) for r in rows] == sorted((-r.probability, r.call_id) for r in rows)
    errors = {r.source_file: r for r in read_published(spark, str(tmp_path), "errors").collect()}
    assert errors["test"].n_calls == len(rows) >= 1000
    assert all(r.log_loss < r.log_loss_of_share for r in errors.values())


def test_outcome_and_duration_of_test_calls_change_nothing(spark, tables_dir, tmp_path):
    calls = spark.read.parquet(os.path.join(tables_dir, "campaign_calls.parquet"))
    in_test = (F.col("source_file") == "test") & F.col("y").isin("yes", "no")
    calls.withColumns({"y": F.when(in_test, F.when(F.col("y") == "yes", "no").otherwise("yes")).otherwise(F.col("y")),
                       "duration": F.when(in_test, "7").otherwise(F.col("duration"))}).write.parquet(f"{tmp_path}/campaign_calls.parquet")
    ranked = lambda tables: [tuple(r) for r in campaign_call_list(spark, tables).orderBy("rank").collect()]
    assert ranked(tables_dir) == ranked(str(tmp_path))


def test_without_training_calls(spark, tables_dir, tmp_path):
    calls = spark.read.parquet(os.path.join(tables_dir, "campaign_calls.parquet"))
    calls.where("source_file = 'test'").write.parquet(f"{tmp_path}/campaign_calls.parquet")
    assert {r.probability for r in campaign_call_list(spark, str(tmp_path)).collect()} == {0.5}
