"""Readers for the raw logs and the active-advertiser list.

Logs are read with fixed schemas, never inferred: Parquet with the schema
below, CSV as text with header names trimmed and columns picked by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrecs import schemas as S
from adrecs.sources.files import read_csv_text


# Columns a CSV log may lack: logs exported without their landing time.
OPTIONAL_CSV_COLUMNS = ("received_at",)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` as ``schema``; ``fmt`` is ``parquet`` or ``csv``.

    A CSV file without a landing-time column reads with ``received_at`` null.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        df = read_csv_text(spark, path)
        missing = [f.name for f in schema.fields if f.name not in df.columns and f.name not in OPTIONAL_CSV_COLUMNS]
        if missing:
            raise ValueError(f"{path}: missing columns {missing}")

        def column(f: T.StructField):
            if f.name not in df.columns:
                return F.lit(None).cast(f.dataType).alias(f.name)
            if isinstance(f.dataType, T.StringType):
                return F.col(f.name)
            return F.col(f.name).try_cast(f.dataType).alias(f.name)

        return df.select(*[column(f) for f in schema.fields])
    raise ValueError(f"unsupported format {fmt!r}")


def read_ads_views(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw ad log: advertiser_id, product_id, type, date (text), received_at."""
    return read_with_schema(spark, path, S.ADS_VIEWS_RAW, fmt)


def read_product_views(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw product-view log: advertiser_id, product_id, date (text), received_at."""
    return read_with_schema(spark, path, S.PRODUCT_VIEWS_RAW, fmt)


def read_advertiser_ids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The active-advertiser list as written (repeats and nulls included)."""
    return read_with_schema(spark, path, S.ADVERTISER_IDS, fmt)
