"""Intermediate tables, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adrecs.sources.files import new_run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    What reads the result no longer depends on the steps before it, so an
    executor lost later costs none of them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
