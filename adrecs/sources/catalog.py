"""A folder of input tables, one Parquet file (or folder) per table name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adrecs import schemas as S
from adrecs.sources.logs import read_advertiser_ids, read_ads_views, read_product_views
from adrecs.sources.models import read_model


@dataclass(frozen=True)
class TableFolder:
    """Locations of the five tables under one root folder.

    The logs and the active list are ``<name>.parquet`` or, with
    ``fmt="csv"``, headered ``<name>.csv`` files or folders read as text.
    The stored ranking tables are always Parquet.
    """

    root: str
    fmt: str = "parquet"

    def path(self, name: str, fmt: str = "parquet") -> str:
        return f"{self.root.rstrip('/')}/{name}.{fmt}"

    def ads_views(self, spark: SparkSession) -> DataFrame:
        return read_ads_views(spark, self.path("ads_views", self.fmt), self.fmt)

    def product_views(self, spark: SparkSession) -> DataFrame:
        return read_product_views(spark, self.path("product_views", self.fmt), self.fmt)

    def advertiser_ids(self, spark: SparkSession) -> DataFrame:
        return read_advertiser_ids(spark, self.path("advertiser_ids", self.fmt), self.fmt)

    def model(self, spark: SparkSession, model: S.Model) -> DataFrame:
        return read_model(spark, self.path(model.table), model)

    def top_ctr_model(self, spark: SparkSession) -> DataFrame:
        return self.model(spark, S.TOP_CTR)

    def top_products_model(self, spark: SparkSession) -> DataFrame:
        return self.model(spark, S.TOP_PRODUCT)
