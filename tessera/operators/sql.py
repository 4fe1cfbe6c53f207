"""Running SQL over DataFrames registered as session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_view(spark: SparkSession, df: DataFrame, name: str, query: str, **args) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` against it.

    Named parameters in ``query`` (``:param``) are bound from ``args``, so
    values never need to be pasted into the SQL text.
    """
    df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or None)
