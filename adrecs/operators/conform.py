"""Conforming raw log rows to typed rows fit for ranking.

A raw row is kept when advertiser_id and product_id are present (neither null
nor empty) and its date text names a valid day; the kept row carries that day
as a DATE.  Every other row is rejected with the first reason that applies:
``null_advertiser``, ``null_product``, then ``bad_date``.  Per log, kept rows
plus rejected rows equal the input rows; repeated rows all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrecs import schemas as S
from adrecs.functions.dates import parse_day

REJECTED_COLUMNS = ["source", "reason", "advertiser_id", "product_id", "type", "date", "received_at"]

REJECTED_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "received_at" else T.StringType()) for c in REJECTED_COLUMNS]
)


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def rejection_reason() -> Column:
    """First reason that rejects a raw log row, or null when the row is fit."""
    return (
        F.when(_missing("advertiser_id"), F.lit("null_advertiser"))
        .when(_missing("product_id"), F.lit("null_product"))
        .when(parse_day("date").isNull(), F.lit("bad_date"))
    )


def _conform(raw: DataFrame, value_columns: list[str]) -> DataFrame:
    return raw.where(rejection_reason().isNull()).select(
        *value_columns, parse_day("date").alias("date"), "received_at"
    )


def conform_ads_views(raw: DataFrame) -> DataFrame:
    """Typed ad rows: ids as written, ``type`` untouched, ``date`` a DATE."""
    return _conform(raw, ["advertiser_id", "product_id", "type"])


def conform_product_views(raw: DataFrame) -> DataFrame:
    """Typed view rows: ids as written (long pasted values too), ``date`` a DATE."""
    return _conform(raw, ["advertiser_id", "product_id"])


def rejected_rows(raw: DataFrame, source: str) -> DataFrame:
    """Rows of one raw log that conforming rejects, raw values unchanged."""
    type_col = F.col("type") if "type" in raw.columns else F.lit(None).cast("string")
    return (
        raw.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(
            F.lit(source).alias("source"),
            "reason",
            "advertiser_id",
            "product_id",
            type_col.alias("type"),
            "date",
            "received_at",
        )
    )


def rejected_log_rows(ads_raw: DataFrame, views_raw: DataFrame) -> DataFrame:
    """Rejected rows of both logs, tagged by source."""
    return rejected_rows(ads_raw, S.ADS_SOURCE).unionByName(rejected_rows(views_raw, S.VIEWS_SOURCE))


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected rows aside as a Parquet folder partitioned by source."""
    rejected.write.mode("overwrite").partitionBy("source").parquet(path)
