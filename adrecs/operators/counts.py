"""Counting log rows per advertiser, product and day.

Counted rows have a non-null advertiser_id and product_id and a valid day
(see ``functions.dates``).  For the ad log only the exact types ``click`` and
``impression`` count; case and spaces matter, other values are ignored.
Repeated rows are separate events and are all counted.

Counts are plain ``groupBy`` aggregations: Spark combines rows map-side, so
the shuffle moves one row per key and map task, whatever the traffic of a
hot advertiser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.functions.dates import parse_day
from adrecs.operators.active import ActiveList, active


def _ids_present() -> F.Column:
    return F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull()


def counted_ad_rows(ads: DataFrame, *extra: str) -> DataFrame:
    """Ad rows that the counts use: advertiser_id, product_id, type, date (DATE), then ``extra``."""
    return (
        ads.where(_ids_present() & F.col("type").isin(S.CLICK, S.IMPRESSION))
        .select("advertiser_id", "product_id", "type", parse_day("date").alias("date"), *extra)
        .where(F.col("date").isNotNull())
    )


def counted_view_rows(views: DataFrame, *extra: str) -> DataFrame:
    """View rows that the counts use: advertiser_id, product_id, date (DATE), then ``extra``."""
    return (
        views.where(_ids_present())
        .select("advertiser_id", "product_id", parse_day("date").alias("date"), *extra)
        .where(F.col("date").isNotNull())
    )


def ad_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks and impressions of counted ad rows per ``keys`` (0 when none)."""
    return rows.groupBy(*keys).agg(
        F.count_if(F.col("type") == S.CLICK).alias("clicks"),
        F.count_if(F.col("type") == S.IMPRESSION).alias("impressions"),
    )


def daily_ad_counts(ads: DataFrame) -> DataFrame:
    """Clicks and impressions per (advertiser_id, product_id, date), all advertisers."""
    return ad_counts(counted_ad_rows(ads), S.KEY)


def daily_product_view_counts(views: DataFrame) -> DataFrame:
    """Page views per (advertiser_id, product_id, date), all advertisers."""
    return counted_view_rows(views).groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("views"))


def active_daily_ad_counts(ads: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Daily ad counts of listed advertisers only."""
    listed = active(advertiser_ids)
    return listed.after_aggregate(ad_counts(counted_ad_rows(listed.before_aggregate(ads)), S.KEY))


def active_daily_view_counts(views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Daily view counts of listed advertisers only."""
    listed = active(advertiser_ids)
    return listed.after_aggregate(daily_product_view_counts(listed.before_aggregate(views)))
