"""The two stored ranking tables: creation, reading and partitioned writes.

A stored table is a Parquet folder partitioned by ``date``.  Inside each date
the rows are range-partitioned and sorted by advertiser, so Parquet row-group
statistics let an advertiser lookup skip most of a day's files, and a date
filter prunes whole folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.sources.files import path_exists


def read_model(spark: SparkSession, path: str, model: S.Model) -> DataFrame:
    """Read a stored table with its fixed schema (plain file or partitioned folder)."""
    return spark.read.schema(model.schema).parquet(path).select(*model.schema.fieldNames())


def create_model_table(spark: SparkSession, path: str, model: S.Model) -> bool:
    """Create an empty stored table at ``path`` unless one exists.

    Parquet keeps neither keys nor not-null constraints; both are enforced by
    ``operators.upsert.check_model_rows`` before every write.  Returns True
    when the table was created.
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], model.schema).write.mode("errorifexists").partitionBy("date").parquet(path)
    return True


def conform_model_rows(rows: DataFrame, model: S.Model) -> DataFrame:
    """Select and cast ranking rows to the stored table's columns and types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in model.schema.fields])


def write_model_partitions(rows: DataFrame, path: str, model: S.Model, in_ranges: bool = False) -> None:
    """Replace exactly the date partitions present in ``rows``; other dates stay.

    Rows are range-partitioned by (date, advertiser_id) so each date is spread
    over several files, each holding a contiguous advertiser range.  With
    ``in_ranges`` they already lie so and are not moved.
    """
    out = conform_model_rows(rows, model)
    (
        (out if in_ranges else out.repartitionByRange("date", "advertiser_id"))
        .sortWithinPartitions("date", "advertiser_id", "product_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def _as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def scan_model(
    stored: DataFrame,
    model_name: str,
    advertisers: Iterable[str] | DataFrame | None = None,
    from_date: dt.date | str | None = None,
    to_date: dt.date | str | None = None,
) -> DataFrame:
    """Stored rows of one model inside optional advertiser and date bounds.

    Parameters are bound as values (literals or a join), never spliced into
    query text, so an id holding quotes or SQL matches only an equal stored
    id.  ``advertisers`` may be a list of ids or a DataFrame with an
    ``advertiser_id`` column for large sets.  ``metric`` is ctr, or views as
    DOUBLE.
    """
    model = S.model_named(model_name)
    df = stored
    if from_date is not None:
        df = df.where(F.col("date") >= _as_date(from_date))
    if to_date is not None:
        df = df.where(F.col("date") <= _as_date(to_date))
    if isinstance(advertisers, DataFrame):
        df = df.join(advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct(),
                     "advertiser_id", "left_semi")
    elif advertisers is not None:
        ids = [a for a in advertisers if a is not None]
        df = df.where(F.col("advertiser_id").isin(ids)) if ids else df.where(F.lit(False))
    return df.select("advertiser_id", "product_id", "date", F.col(model.metric).cast("double").alias("metric"))
