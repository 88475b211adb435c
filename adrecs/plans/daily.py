"""The whole daily job on the caller's own tables, and the day's lookups answered from what it wrote.

All outputs lie at fixed places in a working folder and are replaced by each
run: both filtered logs, then both ranked lists.  The lists are then upserted
into the stored tables.  Each upsert keeps its steps in a folder of its own under
``runs``; if a run was stopped, the next one first finishes the replacing of
stored days that it may have begun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.active import ActiveList, active
from adrecs.operators.logs import write_filtered_logs
from adrecs.operators.ranking import top_ctr, top_products
from adrecs.operators.reports import recommendations
from adrecs.operators.upsert import complete_upsert
from adrecs.parallel import run_together
from adrecs.plans.refresh import upsert_both
from adrecs.sources.files import folder_names, path_exists, touch, write_csv
from adrecs.sources.logs import read_ads_views, read_product_views
from adrecs.sources.models import read_model


def staged_list(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write a ranked list as a headered CSV folder, replacing the previous one, and read it back.

    Each file lists its rows by advertiser, day and rank.  Ids may hold line
    breaks or be empty, so the list -- at most 20 rows per advertiser-day -- is
    read across line ends and an empty field is an empty id.
    """
    write_csv(rows.sortWithinPartitions("advertiser_id", "date", "rank"), path)
    read = spark.read.schema(rows.schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return read.fillna("", ["advertiser_id", "product_id"])


def daily_recommendations(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    ctr_table: str,
    products_table: str,
    work_dir: str,
    as_of: dt.date,
) -> DataFrame:
    """Filter, rank and upsert, then return each advertiser's lists stored for ``as_of``.

    Columns date, advertiser_id, model and recommendations.  ``work_dir``
    belongs to this pair of stored tables and holds ``filtered/ads_views``,
    ``filtered/product_views``, ``lists/top_ctr`` and ``lists/top_products``.
    """
    runs, tables = f"{work_dir}/runs", ((S.TOP_CTR, ctr_table), (S.TOP_PRODUCT, products_table))
    earlier = folder_names(spark, runs)
    if earlier and not path_exists(spark, f"{runs}/{earlier[-1]}/finished"):
        for model, table in tables:
            complete_upsert(spark, table, model, f"{runs}/{earlier[-1]}")
    run = f"{runs}/{len(earlier):09d}"
    touch(spark, f"{run}/started")

    ads_path, views_path = f"{work_dir}/filtered/{S.ADS_SOURCE}", f"{work_dir}/filtered/{S.VIEWS_SOURCE}"
    listed = active(advertiser_ids)
    write_filtered_logs(ads, views, listed, ads_path, views_path)
    ctr_rows, product_rows = run_together(
        lambda: staged_list(spark, top_ctr(read_ads_views(spark, ads_path), listed), f"{work_dir}/lists/top_ctr"),
        lambda: staged_list(spark, top_products(read_product_views(spark, views_path), listed), f"{work_dir}/lists/top_products"),
    )
    upsert_both(spark, ctr_rows, product_rows, ctr_table, products_table, run)
    touch(spark, f"{run}/finished")
    found = recommendations(*[read_model(spark, table, model) for model, table in tables], as_of)
    return found.select(F.lit(as_of).alias("date"), "advertiser_id", "model", "recommendations")
