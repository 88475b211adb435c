"""Log-level jobs: the active filter and reports on traffic and input quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.functions.dates import day_is_timed, parse_day, utc_date
from adrecs.operators.active import ActiveList, active
from adrecs.operators.counts import counted_ad_rows, counted_view_rows
from adrecs.parallel import run_together
from adrecs.sources.files import write_csv

LOG_COLUMNS = ["source", "advertiser_id", "product_id", "type", "date", "received_at"]


def tagged_logs(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Both raw logs as one set: source, ids, type (null for views), date text, received_at."""
    a = ads.select(F.lit(S.ADS_SOURCE).alias("source"), "advertiser_id", "product_id", "type", "date", "received_at")
    v = views.select(
        F.lit(S.VIEWS_SOURCE).alias("source"),
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "date",
        "received_at",
    )
    return a.unionByName(v)


def filter_active(log: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Rows of one raw log whose advertiser is listed; every other column untouched.

    When the list is too large to broadcast this is a shuffle join of raw
    rows; its output feeds no aggregate, so adaptive execution may split the
    partition of a hot advertiser across tasks.
    """
    return active(advertiser_ids).keep(log)


def filter_active_logs(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Active rows of both logs, tagged by source, raw values unchanged."""
    listed = active(advertiser_ids)
    return tagged_logs(filter_active(ads, listed), filter_active(views, listed)).select(*LOG_COLUMNS)


def write_filtered_logs(
    ads: DataFrame, views: DataFrame, advertiser_ids, ads_out: str, views_out: str, fmt: str = "parquet"
) -> None:
    """Write the filtered ad and view logs, replacing previous outputs.

    ``fmt`` is ``parquet`` or ``csv`` (headered, values written as they are,
    readable again with ``sources.logs`` and ``fmt="csv"``).
    """
    listed = active(advertiser_ids)

    def write(rows: DataFrame, path: str) -> None:
        if fmt == "csv":
            write_csv(rows, path)
        elif fmt == "parquet":
            rows.write.mode("overwrite").parquet(path)
        else:
            raise ValueError(f"unsupported format {fmt!r}")

    # The two logs are independent: write them as two concurrent Spark jobs.
    run_together(
        lambda: write(filter_active(ads, listed), ads_out),
        lambda: write(filter_active(views, listed), views_out),
    )


def _rows_per_advertiser(ads: DataFrame, views: DataFrame) -> DataFrame:
    logs = ads.select(F.lit(S.ADS_SOURCE).alias("source"), "advertiser_id").unionByName(
        views.select(F.lit(S.VIEWS_SOURCE).alias("source"), "advertiser_id")
    )
    return logs.groupBy("source", "advertiser_id").agg(F.count(F.lit(1)).alias("rows"))


def advertiser_traffic_share(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Each advertiser id's rows and share of all rows of each log; null is one group.

    Totals come from a separate two-row aggregate that is broadcast, so no
    window ever gathers a whole log's advertisers in one task.
    """
    per_id = _rows_per_advertiser(ads, views)
    totals = per_id.groupBy("source").agg(F.sum("rows").alias("total"))
    shared = per_id.join(F.broadcast(totals), "source")
    flagged = active(advertiser_ids).flag(shared)
    return flagged.select(
        "source", "advertiser_id", "rows", (F.col("rows") / F.col("total")).alias("share"), "listed"
    )


def inactive_advertiser_traffic(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Rows per advertiser id that the active filter drops (unlisted ids and null)."""
    return active(advertiser_ids).drop(_rows_per_advertiser(ads, views)).select("source", "advertiser_id", "rows")


def active_advertisers_without_traffic(
    ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList
) -> DataFrame:
    """Listed ids that no row of either log carries, whatever its other columns hold."""
    seen = ads.select("advertiser_id").unionByName(views.select("advertiser_id")).where(
        F.col("advertiser_id").isNotNull()
    ).distinct()
    return active(advertiser_ids).ids.join(seen, "advertiser_id", "left_anti")


def unmatched_event_types(ads: DataFrame) -> DataFrame:
    """Type values other than exactly click or impression, with their row counts."""
    counted = F.coalesce(F.col("type").isin(S.CLICK, S.IMPRESSION), F.lit(False))
    return ads.where(~counted).groupBy("type").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_log_rows(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal, received_at included) with their copies."""

    def repeated(log: DataFrame, *columns: str) -> DataFrame:
        return log.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)

    # Each log is grouped by its own columns only: nearly every row is a group, so the width of the key is what costs.
    a = repeated(ads, "advertiser_id", "product_id", "type", "date", "received_at").withColumn("source", F.lit(S.ADS_SOURCE))
    v = repeated(views, "advertiser_id", "product_id", "date", "received_at").withColumn("source", F.lit(S.VIEWS_SOURCE))
    return a.unionByName(v.withColumn("type", F.lit(None).cast("string"))).select(*LOG_COLUMNS, "copies")


def _quality(log: DataFrame, source: str, has_type: bool, listed: ActiveList) -> DataFrame:
    columns = ["advertiser_id", "product_id", "type", "date", "received_at"] if has_type else [
        "advertiser_id", "product_id", "date", "received_at"
    ]
    # Identical rows collapse first; every count below is weighted by copies.
    groups = log.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def weighted(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    day = parse_day("date")
    if has_type:
        unknown = weighted(~F.coalesce(F.col("type").isin(S.CLICK, S.IMPRESSION), F.lit(False)))
    else:
        unknown = F.lit(None).cast("bigint")
    defects = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
        weighted(F.col("advertiser_id").isNull()).alias("null_advertiser"),
        weighted(F.col("product_id").isNull()).alias("null_product"),
        weighted(day.isNull()).alias("bad_date"),
        weighted(day_is_timed("date")).alias("timed_date"),
        unknown.alias("unknown_type"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated"),
    )
    # Rolled up from the groups above, so the log is scanned and shuffled once.
    per_id = groups.groupBy("advertiser_id").agg(F.sum(n).alias("rows_of_id"))
    # A left join that flags listed ids stays above the shared aggregate (an
    # anti join or a filter would be pushed below it), so both branches reuse
    # one shuffle of the log.
    not_listed = ~F.col("listed") & F.col("advertiser_id").isNotNull()
    unlisted = listed.flag(per_id).agg(
        F.coalesce(F.sum(F.when(not_listed, F.col("rows_of_id"))), F.lit(0)).cast("bigint").alias("unlisted")
    )
    # Two global aggregates of one row each: the cross join is 1 x 1.
    return defects.crossJoin(unlisted).select(
        F.lit(source).alias("source"),
        "rows",
        "null_advertiser",
        "null_product",
        "bad_date",
        "timed_date",
        "unknown_type",
        "unlisted",
        "repeated",
    )


def log_quality_summary(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Per log: rows and the count of each defect class (a row may count in several)."""
    listed = active(advertiser_ids)
    return _quality(ads, S.ADS_SOURCE, True, listed).unionByName(_quality(views, S.VIEWS_SOURCE, False, listed))


def late_arrivals(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Rows per source, valid day and landing delay in UTC calendar days."""
    logs = tagged_logs(ads, views).select("source", parse_day("date").alias("date"), "received_at")
    return (
        logs.where(F.col("date").isNotNull())
        .select("source", "date", F.datediff(utc_date("received_at"), F.col("date")).alias("lag_days"))
        .groupBy("source", "date", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dates_touched_since(
    ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList, since: dt.datetime
) -> DataFrame:
    """Active advertiser-days with rows landed strictly after ``since``; any type counts.

    The landing-time bound is pushed into both Parquet scans; logs that land
    in time order let row-group statistics skip everything older.
    """
    listed = active(advertiser_ids)
    moment = F.lit(since).cast("timestamp")

    def new_rows(log: DataFrame) -> DataFrame:
        rows = log.where(F.col("received_at") > moment)
        rows = rows.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())
        return listed.before_aggregate(rows).select("advertiser_id", parse_day("date").alias("date"))

    touched = (
        new_rows(ads)
        .unionByName(new_rows(views))
        .where(F.col("date").isNotNull())
        .groupBy("advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("new_rows"))
    )
    return listed.after_aggregate(touched)


def advertiser_daily_summary(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Per active advertiser and day: impressions, clicks, views and overall CTR.

    Both logs are unioned and counted in one aggregation, so there is no join.
    """
    listed = active(advertiser_ids)
    a = counted_ad_rows(listed.before_aggregate(ads)).select("advertiser_id", "date", "type")
    v = counted_view_rows(listed.before_aggregate(views)).select(
        "advertiser_id", "date", F.lit(None).cast("string").alias("type")
    )
    counts = a.unionByName(v).groupBy("advertiser_id", "date").agg(
        F.count_if(F.col("type") == S.IMPRESSION).alias("impressions"),
        F.count_if(F.col("type") == S.CLICK).alias("clicks"),
        F.count_if(F.col("type").isNull()).alias("views"),
    )
    return listed.after_aggregate(counts).select(
        "advertiser_id",
        "date",
        "impressions",
        "clicks",
        "views",
        F.try_divide(F.col("clicks").cast("double"), F.nullif(F.col("impressions"), F.lit(0))).alias("ctr"),
    )
