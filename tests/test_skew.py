"""A hot advertiser does not land in one task on the shuffled membership path."""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.active import ActiveList


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_salted_join_spreads_a_hot_advertiser(spark):
    landed = dt.datetime(2024, 12, 10, 1, tzinfo=dt.timezone.utc)
    # Made-up traffic: advertiser HOT holds a third of 300k rows, 200 others share the rest.
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("ADV"), (F.col("id") % 200).cast("string")))
        .alias("advertiser_id"),
        (F.col("id") % 997).cast("string").alias("product_id"),
        F.lit("click").alias("type"),
        F.lit("2024-12-10").alias("date"),
        F.lit(landed).alias("received_at"),
    )
    ids = spark.createDataFrame([("HOT",)] + [(f"ADV{i}",) for i in range(200)], S.ADVERTISER_IDS)
    with settings(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        kept = ActiveList(ids, limit=0).keep(rows)
        per_task = kept.where(F.col("advertiser_id") == "HOT").groupBy(F.spark_partition_id().alias("p")).count()
        counts = [r["count"] for r in per_task.collect()]
    assert sum(counts) == 100_000
    assert max(counts) < 0.25 * 100_000
