"""Distinct products over any ranges of days.

Ranges are a short list of (first day, last day), both inclusive, which each row
is joined with; they may overlap, and one given twice counts once.  Exact counts
come from the stored rankings, which are small.  For the view log a table keeps
one sketch per advertiser and day; ranges then merge sketches and read no log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.active import ActiveList, active
from adrecs.operators.counts import counted_view_rows
from adrecs.operators.stored import stored_model_rows

RANGE = ["from_date", "to_date"]
#: Sketch size as a power of two: a standard error of 0.8%, so that 5% is off by six of them.
SKETCH_BITS = 14
SUMMARIES = "advertiser_id string, date date, products binary"


def in_ranges(rows: DataFrame, day_ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Each row once for every range that holds its ``date``, with the range's days."""
    spark = rows.sparkSession
    given = F.broadcast(spark.createDataFrame(sorted(set(day_ranges)), "from_date date, to_date date"))
    return rows.join(given, F.col("date").between(F.col("from_date"), F.col("to_date")))


def model_overlap_in_ranges(top_ctr_model: DataFrame, top_products_model: DataFrame, day_ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per range and advertiser: distinct products stored under each model, and under both, on any of its days."""
    rows = in_ranges(stored_model_rows(top_ctr_model, top_products_model), day_ranges)
    held = rows.groupBy(*RANGE, "advertiser_id", "product_id").agg(
        F.bool_or(F.col("model") == S.TOP_CTR.name).alias("ctr"), F.bool_or(F.col("model") == S.TOP_PRODUCT.name).alias("views")
    )
    return held.groupBy(*RANGE, "advertiser_id").agg(
        F.count_if("ctr").alias("ctr_products"), F.count_if("views").alias("view_products"), F.count_if(F.col("ctr") & F.col("views")).alias("shared")
    )


def extend_view_summaries(new_views: DataFrame, table: str, batch: str) -> None:
    """Add newly landed view rows to the daily summaries: one sketch of products per advertiser and day.

    ``batch`` names the rows; adding the same batch again replaces it.  All
    advertisers are kept, so one that is listed later has its whole past.
    """
    # Sketches leave out empty texts, hence the hash.
    products = F.hll_sketch_agg(F.xxhash64("product_id"), SKETCH_BITS).alias("products")
    daily = counted_view_rows(new_views).groupBy("advertiser_id", "date").agg(products)
    daily.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def products_viewed_in_ranges(
    spark: SparkSession, table: str, advertiser_ids: DataFrame | ActiveList, day_ranges: Iterable[tuple[dt.date, dt.date]]
) -> DataFrame:
    """Estimated distinct products viewed per range and active advertiser, from the daily summaries alone."""
    daily = active(advertiser_ids).keep(spark.read.schema(SUMMARIES).parquet(table))
    merged = in_ranges(daily, day_ranges).groupBy(*RANGE, "advertiser_id").agg(F.hll_union_agg("products").alias("products"))
    return merged.select(*RANGE, "advertiser_id", F.hll_sketch_estimate("products").cast("double").alias("products_estimate"))
