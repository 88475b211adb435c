"""Runnable jobs over a folder of input tables.

Each function takes a session and a folder holding ``advertiser_ids``,
``ads_views``, ``product_views``, ``top_ctr_model`` and ``top_products_model``
(one Parquet file or folder each) and returns the job's result as a
DataFrame.  Jobs that write -- staged lists, quarantine folders, stored
tables, document exports -- write into a fresh run folder under the
session's ``spark.checkpoint.dir``, which a cluster points at shared
storage; the input folder is only read.

Parameters the lookups need are derived from the tables:

* ``as_of`` -- for lookups in the stored tables a day near their end, for jobs
  over the logs the latest valid day; most jobs accept another one;
* ``since`` -- midnight UTC at the start of ``as_of``, the moment of the
  previous nightly run;
* day ranges -- the seven days ending on ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.functions.dates import parse_day
from adrecs.operators import (
    approx,
    audit,
    backtest,
    conform,
    counts,
    forecast,
    levels,
    logs,
    ranges,
    ranking,
    reports,
    settling,
    smoothing,
    stored,
)
from adrecs.operators.active import ActiveList
from adrecs.plans import daily, nightly, refresh
from adrecs.parallel import run_together
from adrecs.streaming import pipelines as streaming
from adrecs.sources.catalog import TableFolder
from adrecs.sources.files import new_run_dir
from adrecs.operators.upsert import stage, upsert_model
from adrecs.sources.models import conform_model_rows, read_model, scan_model, write_model_partitions


def _t(tables_dir: str) -> TableFolder:
    return TableFolder(tables_dir)


#: Rankings are stored for up to this many days ahead of the day that lookups answer for.
STORED_AHEAD_DAYS = 3


def _latest_day(log: DataFrame) -> dt.date:
    day = log.select(F.max(parse_day("date")).alias("d")).first()["d"]
    if day is None:
        raise ValueError("the log has no valid day")
    return day


def latest_traffic_day(spark: SparkSession, tables_dir: str) -> dt.date:
    """The latest valid day of the ad log."""
    return _latest_day(_t(tables_dir).ads_views(spark))


def lookup_day(spark: SparkSession, tables_dir: str) -> dt.date:
    """The day that lookups answer for by default, found in the stored tables alone.

    It lies a few days before the last stored day, so that there are stored
    rows before and after it.
    """
    days = [m.select("date") for m in _models(spark, tables_dir)]
    last = days[0].unionByName(days[1]).agg(F.max("date").alias("d")).first()["d"]
    if last is None:
        raise ValueError(f"{tables_dir}: the stored tables are empty")
    return last - dt.timedelta(days=STORED_AHEAD_DAYS)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- logs


def filter_active_logs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write both logs filtered to active advertisers; return them tagged by source.

    They are written to ``ads_views`` and ``product_views`` in the folder
    ``out``, replacing those of the run before, or in a new folder.
    """
    t = _t(tables_dir)
    run = out or new_run_dir(spark, "filter_active_logs")
    logs.write_filtered_logs(
        t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), f"{run}/ads_views", f"{run}/product_views"
    )
    return logs.tagged_logs(
        spark.read.schema(S.ADS_VIEWS_RAW).parquet(f"{run}/ads_views"),
        spark.read.schema(S.PRODUCT_VIEWS_RAW).parquet(f"{run}/product_views"),
    ).select(*logs.LOG_COLUMNS)


def conform_ads_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad rows; rejected rows are written to a quarantine folder."""
    raw = _t(tables_dir).ads_views(spark)
    conform.write_quarantine(conform.rejected_rows(raw, S.ADS_SOURCE), new_run_dir(spark, "quarantine"))
    return conform.conform_ads_views(raw)


def conform_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view rows; rejected rows are written to a quarantine folder."""
    raw = _t(tables_dir).product_views(spark)
    conform.write_quarantine(conform.rejected_rows(raw, S.VIEWS_SOURCE), new_run_dir(spark, "quarantine"))
    return conform.conform_product_views(raw)


def rejected_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of both logs with their reason, read back from the quarantine folder."""
    t = _t(tables_dir)
    path = new_run_dir(spark, "quarantine")
    conform.write_quarantine(conform.rejected_log_rows(t.ads_views(spark), t.product_views(spark)), path)
    return spark.read.schema(conform.REJECTED_SCHEMA).parquet(path).select(*conform.REJECTED_COLUMNS)


def daily_ad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and impressions per advertiser, product and day over all ad rows."""
    return counts.daily_ad_counts(_t(tables_dir).ads_views(spark))


def daily_product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per advertiser, product and day over all view rows."""
    return counts.daily_product_view_counts(_t(tables_dir).product_views(spark))


def advertiser_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active advertiser and day: impressions, clicks, views and overall CTR."""
    t = _t(tables_dir)
    return logs.advertiser_daily_summary(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def traffic_levels(
    spark: SparkSession, tables_dir: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    """Stretches of steady daily traffic per measure and active advertiser, by default over up to a year of the log."""
    run = new_run_dir(spark, "traffic_levels")
    summary = stage(spark, advertiser_daily_summary(spark, tables_dir), f"{run}/summary")
    ends = summary.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    to_date = to_date or ends["last"]
    if to_date is None:
        raise ValueError("no active advertiser has traffic")
    from_date = from_date or max(ends["first"] or to_date, to_date - dt.timedelta(days=364))
    return levels.traffic_levels(spark, summary, from_date, to_date, run)


def advertiser_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each advertiser id's row count and share of each log, and whether it is listed."""
    t = _t(tables_dir)
    return logs.advertiser_traffic_share(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def inactive_advertiser_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per unlisted (or null) advertiser id: what the active filter drops."""
    t = _t(tables_dir)
    return logs.inactive_advertiser_traffic(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def active_advertisers_without_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed advertisers without any row in either log."""
    t = _t(tables_dir)
    return logs.active_advertisers_without_traffic(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def unmatched_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad event types the ranking ignores, with their row counts."""
    return logs.unmatched_event_types(_t(tables_dir).ads_views(spark))


def log_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: rows and counts of each defect class."""
    t = _t(tables_dir)
    return logs.log_quality_summary(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical log rows with their number of copies."""
    t = _t(tables_dir)
    return logs.duplicate_log_rows(t.ads_views(spark), t.product_views(spark))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per log, day and landing delay in days."""
    t = _t(tables_dir)
    return logs.late_arrivals(t.ads_views(spark), t.product_views(spark))


def dates_touched_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser-days with rows landed after midnight starting the latest traffic day."""
    t = _t(tables_dir)
    since = _midnight(latest_traffic_day(spark, tables_dir))
    return logs.dates_touched_since(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), since)


# ---------------------------------------------------------------- rankings


def _staged_list(spark: SparkSession, rows: DataFrame, name: str, path: str | None) -> DataFrame:
    return daily.staged_list(spark, rows, path or f"{new_run_dir(spark, 'staged')}/{name}")


def top_ctr(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The staged TopCTR list, written as CSV to ``out`` or a new folder and read back."""
    t = _t(tables_dir)
    return _staged_list(spark, ranking.top_ctr(t.ads_views(spark), t.advertiser_ids(spark)), "top_ctr", out)


def top_products(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The staged TopProduct list, written as CSV to ``out`` or a new folder and read back."""
    t = _t(tables_dir)
    return _staged_list(spark, ranking.top_products(t.product_views(spark), t.advertiser_ids(spark)), "top_products", out)


def ctr_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every TopCTR candidate with its rank, before the cut at 20."""
    t = _t(tables_dir)
    return ranking.ctr_candidates(t.ads_views(spark), t.advertiser_ids(spark))


def clicks_without_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TopCTR candidates clicked without any impression that day."""
    t = _t(tables_dir)
    return ranking.clicks_without_impressions(t.ads_views(spark), t.advertiser_ids(spark))


def ctr_above_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TopCTR candidates with more clicks than impressions."""
    t = _t(tables_dir)
    return ranking.ctr_above_one(t.ads_views(spark), t.advertiser_ids(spark))


def ties_at_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser-days whose cut at 20 falls inside a tie, per model."""
    t = _t(tables_dir)
    return ranking.ties_at_cut(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def ranking_settling_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and delay in days, how many daily lists late rows stopped changing after that delay."""
    t = _t(tables_dir)
    return settling.ranking_settling_time(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def backtest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and active advertiser, how well daily lists foresee the next day's clicks."""
    t = _t(tables_dir)
    return backtest.backtest_models(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))


def smoothed_top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lists by click-through rates that allow for few impressions.

    How well they and the TopCTR lists foresee the next day's clicks is written
    beside the counts, to ``comparison`` in the job's folder.
    """
    t = _t(tables_dir)
    run = new_run_dir(spark, "smoothed_top_ctr")
    daily_counts = stage(spark, counts.active_daily_ad_counts(t.ads_views(spark), t.advertiser_ids(spark)), f"{run}/counts")
    lists = stage(spark, smoothing.smoothed_top_ctr(daily_counts), f"{run}/lists")
    backtest.compare_with_top_ctr(daily_counts, lists, "SmoothedCTR").write.parquet(f"{run}/comparison")
    return lists


def next_day_recommendations(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each active advertiser's products with most expected clicks on the day after ``as_of``, by default the latest.

    How well such lists and both stored models foresaw the clicks of the days
    before is written to ``comparison`` in the job's folder.
    """
    t = _t(tables_dir)
    as_of = as_of or latest_traffic_day(spark, tables_dir)
    run = new_run_dir(spark, "next_day_recommendations")
    landed = forecast.landed_counts(t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark))
    landed = stage(spark, landed, f"{run}/counts")
    measures = stage(spark, forecast.compare_on_past_days(landed, as_of), f"{run}/comparison")
    return forecast.next_day_recommendations(landed, as_of, forecast.best_prior(measures))


def weekly_top_products(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Top 20 most viewed products per active advertiser over seven days, by default the last of the log."""
    t = _t(tables_dir)
    views = t.product_views(spark)
    return ranking.weekly_top_products(views, t.advertiser_ids(spark), as_of or _latest_day(views))


def weekly_top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 CTR products per active advertiser over the seven days ending on the latest day."""
    t = _t(tables_dir)
    as_of = latest_traffic_day(spark, tables_dir)
    return ranking.weekly_top_ctr(t.ads_views(spark), t.advertiser_ids(spark), as_of)


def top_advertisers_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten active advertisers with most clicks over the seven days ending on the latest day."""
    t = _t(tables_dir)
    as_of = latest_traffic_day(spark, tables_dir)
    return ranking.top_advertisers_by_clicks(
        t.ads_views(spark), t.advertiser_ids(spark), as_of - dt.timedelta(days=6), as_of
    )


def approx_distinct_products_per_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct products viewed per active advertiser."""
    t = _t(tables_dir)
    return approx.approx_distinct_products_per_advertiser(t.product_views(spark), t.advertiser_ids(spark))


def approx_daily_distinct_products_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct products viewed per active advertiser and day."""
    t = _t(tables_dir)
    return approx.approx_daily_distinct_products_viewed(t.product_views(spark), t.advertiser_ids(spark))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily top 20 most viewed products, from a frequent-items sketch."""
    t = _t(tables_dir)
    return approx.approx_top_products(t.product_views(spark), t.advertiser_ids(spark))


# ---------------------------------------------------------------- stored tables: lookups


def _models(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = _t(tables_dir)
    return t.top_ctr_model(spark), t.top_products_model(spark)


def recommendations(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every advertiser's ordered lists under both models for the lookup day."""
    return reports.recommendations(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def recommendations_for_advertiser(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    advertiser: str | None = None,
    model: str = S.TOP_CTR.name,
) -> DataFrame:
    """One advertiser's list under one model; by default the smallest id that has one that day."""
    as_of = as_of or lookup_day(spark, tables_dir)
    rows = _t(tables_dir).model(spark, S.model_named(model))
    if advertiser is None:
        advertiser = rows.where(F.col("date") == F.lit(as_of)).agg(F.min("advertiser_id").alias("a")).first()["a"]
    return reports.recommendations_for_advertiser(rows, advertiser, model, as_of)


def recommendations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered lists for every advertiser, model and stored day."""
    return reports.recommendations_by_day(*_models(spark, tables_dir))


def advertisers_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct advertisers ever stored in either table."""
    return reports.advertisers_count(*_models(spark, tables_dir))


def approx_advertisers_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of stored advertisers."""
    return reports.approx_advertisers_count(*_models(spark, tables_dir))


def advertiser_variation(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The five advertisers with most distinct products recommended on the lookup day."""
    return reports.advertiser_variation(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def advertiser_variation_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products recommended per advertiser and stored day."""
    return reports.advertiser_variation_by_day(*_models(spark, tables_dir))


def model_overlap(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Products both models recommend per advertiser on the lookup day."""
    return reports.model_overlap(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def model_overlap_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products both models recommend per advertiser and stored day."""
    return reports.model_overlap_by_day(*_models(spark, tables_dir))


def _default_ranges(last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The last day, week and four weeks, and the week before the last."""
    return [(last - dt.timedelta(days=a), last - dt.timedelta(days=b)) for a, b in ((0, 0), (6, 0), (27, 0), (13, 7))]


def model_overlap_in_ranges(
    spark: SparkSession, tables_dir: str, day_ranges: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Products that each model, and both, stored per advertiser in ranges of days.

    By default the ranges are the lookup day, the 7 and the 28 days ending on
    it, and the 7 days before the last 7.
    """
    day_ranges = _default_ranges(lookup_day(spark, tables_dir)) if day_ranges is None else day_ranges
    return ranges.model_overlap_in_ranges(*_models(spark, tables_dir), day_ranges)


def products_viewed_in_ranges(
    spark: SparkSession, tables_dir: str, day_ranges: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Estimated distinct products viewed per active advertiser in ranges of days, from a kept table of daily summaries.

    The table is filled from the view log in two steps, as two nightly runs
    would.  The default ranges are those of ``model_overlap_in_ranges``, ending
    on the latest valid day of the log.
    """
    t, table = _t(tables_dir), f"{new_run_dir(spark, 'products_viewed')}/summaries"
    views = t.product_views(spark)
    last = _latest_day(views)
    landed_late = F.coalesce(F.col("received_at") >= F.lit(_midnight(last)), F.lit(False))
    ranges.extend_view_summaries(views.where(~landed_late), table, "until-yesterday")
    ranges.extend_view_summaries(views.where(landed_late), table, "today")
    return ranges.products_viewed_in_ranges(spark, table, t.advertiser_ids(spark), _default_ranges(last) if day_ranges is None else day_ranges)


def model_agreement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser and day: rows per model, shared products and their share."""
    return reports.model_agreement_by_day(*_models(spark, tables_dir))


def stats(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The three global statistics of the lookup day in one row."""
    return reports.stats(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored rows of both models from the lookup day minus seven on, as flat rows."""
    return reports.history(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def history_for_advertiser(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, advertiser: str | None = None
) -> DataFrame:
    """One advertiser's recent stored rows of both models, newest day first; by default the smallest stored id.

    The id is compared as a value.  One without recent rows gives an empty result.
    """
    models = _models(spark, tables_dir)
    if advertiser is None:
        ids = models[0].select("advertiser_id").unionByName(models[1].select("advertiser_id"))
        advertiser = ids.agg(F.min("advertiser_id").alias("a")).first()["a"]
    rows = reports.history(*models, as_of or lookup_day(spark, tables_dir), advertisers=[advertiser])
    return rows.orderBy(F.desc("date"))


def history_nested(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each advertiser's recent lists nested as day, model and ordered products."""
    return reports.history_nested(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def export_recommendation_documents(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Recommendation documents for the lookup day, also written as JSON lines."""
    docs = reports.recommendation_documents(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))
    reports.write_documents(docs, new_run_dir(spark, "recommendation_documents"))
    return docs


def export_history_documents(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """History documents as of the lookup day, also written as JSON lines."""
    docs = reports.history_documents(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))
    reports.write_documents(docs, new_run_dir(spark, "history_documents"))
    return docs


def scan_stored_models(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored TopCTR rows of the seven days ending on the lookup day."""
    as_of = as_of or lookup_day(spark, tables_dir)
    ctr, _ = _models(spark, tables_dir)
    return scan_model(ctr, S.TOP_CTR.name, None, as_of - dt.timedelta(days=6), as_of)


def stored_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows of both tables, tagged by model."""
    return stored.stored_model_rows(*_models(spark, tables_dir))


def model_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per column and repeated keys of both stored tables."""
    return stored.constraint_violations(*_models(spark, tables_dir))


def stored_days_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored advertiser-days holding more than 20 products, per model."""
    return stored.stored_days_over_limit(*_models(spark, tables_dir))


def future_dated_stored_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored rows dated after the lookup day."""
    return stored.future_dated_stored_rows(*_models(spark, tables_dir), as_of or lookup_day(spark, tables_dir))


def ranking_churn_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products entered, dropped and kept per model, advertiser and day."""
    return stored.ranking_churn_day_over_day(*_models(spark, tables_dir))


def product_days_in_top_list(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored days per model, advertiser and product over the seven days ending on the lookup day."""
    as_of = as_of or lookup_day(spark, tables_dir)
    return stored.product_days_in_top_list(*_models(spark, tables_dir), as_of - dt.timedelta(days=6), as_of)


def stale_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of re-ranked days that a fresh ranking no longer holds."""
    t = _t(tables_dir)
    return audit.stale_stored_rows(
        t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), *_models(spark, tables_dir)
    )


def stored_vs_recomputed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values that differ from a recomputation over the current logs."""
    t = _t(tables_dir)
    return audit.stored_vs_recomputed_drift(t.ads_views(spark), t.product_views(spark), *_models(spark, tables_dir))


def missing_stored_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertiser-days that should hold a stored list under a model but hold none."""
    t = _t(tables_dir)
    return audit.missing_stored_lists(
        t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), *_models(spark, tables_dir)
    )


def refresh_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, how the next daily refresh would change the stored table; nothing is written."""
    t = _t(tables_dir)
    return audit.refresh_preview(
        t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), *_models(spark, tables_dir)
    )


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed advertiser: products viewed, ever recommended, and both."""
    t = _t(tables_dir)
    return audit.catalog_coverage(t.product_views(spark), t.advertiser_ids(spark), *_models(spark, tables_dir))


# ---------------------------------------------------------------- stored tables: writes


def _copy_models(spark: SparkSession, tables_dir: str, run: str) -> tuple[str, str]:
    """Copy the given stored tables into date-partitioned tables of a run folder."""
    t = _t(tables_dir)
    paths = [f"{run}/tables/{m.table}" for m in (S.TOP_CTR, S.TOP_PRODUCT)]
    run_together(
        lambda: write_model_partitions(t.model(spark, S.TOP_CTR), paths[0], S.TOP_CTR),
        lambda: write_model_partitions(t.model(spark, S.TOP_PRODUCT), paths[1], S.TOP_PRODUCT),
    )
    return paths[0], paths[1]


def refresh_stored_tables(
    spark: SparkSession, tables_dir: str, ctr_table: str, products_table: str, run_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """The daily job on the caller's own stored tables: rank the folder's logs and upsert both rankings.

    ``ctr_table`` and ``products_table`` are date-partitioned Parquet tables.
    Repeating a stopped run with the same ``run_dir`` completes it.
    """
    t = TableFolder(tables_dir, fmt)
    return refresh.refresh_models(
        spark, t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), ctr_table, products_table, run_dir
    )


def refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job over the whole logs, upserting into copies of the stored tables."""
    t = _t(tables_dir)
    run = new_run_dir(spark, "refresh_models")
    ctr_table, products_table = _copy_models(spark, tables_dir, run)
    return refresh.refresh_models(
        spark, t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), ctr_table, products_table,
        f"{run}/work",
    )


def refresh_models_for_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the last three traffic days only."""
    t = _t(tables_dir)
    as_of = latest_traffic_day(spark, tables_dir)
    run = new_run_dir(spark, "refresh_models_for_dates")
    ctr_table, products_table = _copy_models(spark, tables_dir, run)
    days = [as_of - dt.timedelta(days=i) for i in range(3)]
    return refresh.refresh_models(
        spark, t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), ctr_table, products_table,
        f"{run}/work", dates=days,
    )


def _upsert_one(spark: SparkSession, tables_dir: str, model: S.Model) -> DataFrame:
    t = _t(tables_dir)
    run = new_run_dir(spark, f"upsert_{model.table}")
    table = f"{run}/tables/{model.table}"
    write_model_partitions(t.model(spark, model), table, model)
    listed = ActiveList(t.advertiser_ids(spark))
    if model is S.TOP_CTR:
        rows = ranking.top_ctr(t.ads_views(spark), listed)
    else:
        rows = ranking.top_products(t.product_views(spark), listed)
    new = stage(spark, conform_model_rows(rows, model), f"{run}/work/new/{model.table}")
    upsert_model(spark, table, new, model, f"{run}/work")
    return read_model(spark, table, model)


def upsert_top_ctr_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_ctr_model after upserting fresh TopCTR rows into a copy of it."""
    return _upsert_one(spark, tables_dir, S.TOP_CTR)


def upsert_top_products_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_products_model after upserting fresh TopProduct rows into a copy of it."""
    return _upsert_one(spark, tables_dir, S.TOP_PRODUCT)


def incremental_refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-rank advertiser-days touched since midnight of the latest traffic day."""
    t = _t(tables_dir)
    since = _midnight(latest_traffic_day(spark, tables_dir))
    run = new_run_dir(spark, "incremental_refresh_models")
    ctr_table, products_table = _copy_models(spark, tables_dir, run)
    return refresh.incremental_refresh_models(
        spark, t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), ctr_table, products_table,
        f"{run}/work", f"{run}/state", since=since,
    )


def replay_daily_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the seven nightly runs ending on the latest traffic day."""
    t = _t(tables_dir)
    as_of = latest_traffic_day(spark, tables_dir)
    run = new_run_dir(spark, "replay_daily_refreshes")
    ctr_table, products_table = _copy_models(spark, tables_dir, run)
    days = [as_of - dt.timedelta(days=i) for i in range(6, -1, -1)]
    return refresh.replay_daily_refreshes(
        spark, t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), ctr_table, products_table,
        days, f"{run}/work",
    )


def daily_recommendations_job(
    spark: SparkSession,
    tables_dir: str,
    ctr_table: str | None = None,
    products_table: str | None = None,
    run_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The whole daily job on the caller's stored tables; returns every advertiser's lists for ``as_of``.

    ``run_dir`` is the job's working folder, the same for every run.  Without
    table locations, copies of the folder's stored tables are updated.
    ``as_of`` is the lookup day unless given.
    """
    t, run = _t(tables_dir), run_dir or new_run_dir(spark, "daily_recommendations")
    if (ctr_table is None) != (products_table is None):
        raise ValueError("give the locations of both stored tables or of neither")
    if ctr_table is None:
        ctr_table, products_table = _copy_models(spark, tables_dir, new_run_dir(spark, "daily_tables"))
    return daily.daily_recommendations(
        spark, t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), ctr_table, products_table, run,
        as_of or lookup_day(spark, tables_dir),
    )


def _run_nights(spark: SparkSession, tables_dir: str, purpose: str, all_days: bool = False) -> tuple[str, str, str]:
    """The seven nightly runs ending on the latest traffic day, on copies of the stored tables: tables and state folder."""
    t, run = _t(tables_dir), new_run_dir(spark, purpose)
    as_of = latest_traffic_day(spark, tables_dir)
    places = (*_copy_models(spark, tables_dir, run), f"{run}/state")
    nightly.keep_given_rows(spark, *places)
    listed = ActiveList(t.advertiser_ids(spark))
    for i in range(6, -1, -1):
        day = as_of - dt.timedelta(days=i)
        nightly.nightly_refresh(spark, t.ads_views(spark), t.product_views(spark), listed, *places, day, all_days)
    return places


def refresh_from_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored tables after seven nightly runs, each of which read only the rows landed since the one before."""
    ctr_table, products_table, _ = _run_nights(spark, tables_dir, "refresh_from_new_rows")
    return refresh.tagged_models(spark, ctr_table, products_table)


def refresh_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of seven nightly runs did to each stored table: dates ranked, rows inserted, updated and kept."""
    return nightly.run_log(spark, _run_nights(spark, tables_dir, "refresh_run_log", all_days=True)[2])


def stored_row_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that the stored tables held over seven nightly runs, and between which runs."""
    return nightly.row_versions(spark, _run_nights(spark, tables_dir, "stored_row_versions")[2])


# ---------------------------------------------------------------- streaming


def _landing_glob(path: str) -> str:
    """A file-stream path for one landed table: a glob naming exactly that table."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _streams(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = _t(tables_dir)
    ads = streaming.read_log_stream(spark, _landing_glob(t.path("ads_views")), S.ADS_VIEWS_RAW)
    views = streaming.read_log_stream(spark, _landing_glob(t.path("product_views")), S.PRODUCT_VIEWS_RAW)
    return ads, views


_CAUGHT_UP = {"availableNow": True}


def stream_filter_active_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both logs through the active filter until caught up; return the appended rows."""
    run = new_run_dir(spark, "stream_filter_active_logs")
    ads, views = _streams(spark, tables_dir)
    listed = streaming.frozen_active_list(_t(tables_dir).advertiser_ids(spark))
    queries = streaming.start_filter_active(
        ads, views, listed, f"{run}/ads_views", f"{run}/product_views", f"{run}/checkpoints", _CAUGHT_UP
    )
    streaming.run_until_caught_up(queries)
    return logs.tagged_logs(
        spark.read.schema(S.ADS_VIEWS_RAW).parquet(f"{run}/ads_views"),
        spark.read.schema(S.PRODUCT_VIEWS_RAW).parquet(f"{run}/product_views"),
    ).select(*logs.LOG_COLUMNS)


def stream_rejected_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both logs into quarantine folders until caught up; return the quarantined rows."""
    run = new_run_dir(spark, "stream_rejected_log_rows")
    ads, views = _streams(spark, tables_dir)
    streaming.run_until_caught_up(
        streaming.start_rejected(ads, views, f"{run}/quarantine", f"{run}/checkpoints", _CAUGHT_UP)
    )
    # Each sink folder is read by its own path, so only committed files count.
    ads_q, views_q = (
        spark.read.schema(conform.REJECTED_SCHEMA).parquet(f"{run}/quarantine/{name}")
        for name in (S.ADS_SOURCE, S.VIEWS_SOURCE)
    )
    return ads_q.unionByName(views_q).select(*conform.REJECTED_COLUMNS)


def _start_ranker(spark: SparkSession, tables_dir: str, kind: str, lists: bool, model: bool):
    """Start one ranking stream over a landed log; returns (run folder, query)."""
    run = new_run_dir(spark, f"stream_{kind}")
    ads, views = _streams(spark, tables_dir)
    listed = streaming.frozen_active_list(_t(tables_dir).advertiser_ids(spark))
    spec = S.TOP_CTR if kind == "ads" else S.TOP_PRODUCT
    model_table = None
    if model:
        model_table = f"{run}/tables/{spec.table}"
        write_model_partitions(_t(tables_dir).model(spark, spec), model_table, spec)
    tables = streaming.RankerTables(
        counts=f"{run}/counts", work=f"{run}/work", lists=f"{run}/lists" if lists else None, model=model_table
    )
    start = streaming.start_ad_ranker if kind == "ads" else streaming.start_view_ranker
    stream = ads if kind == "ads" else views
    return run, start(spark, stream, listed, tables, f"{run}/checkpoint", _CAUGHT_UP)


def _run_ranker(spark: SparkSession, tables_dir: str, kind: str, lists: bool, model: bool) -> str:
    run, query = _start_ranker(spark, tables_dir, kind, lists, model)
    streaming.run_until_caught_up([query])
    return run


def stream_daily_ad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running click/impression counts of active advertisers, kept by a stream."""
    run = _run_ranker(spark, tables_dir, "ads", lists=False, model=False)
    return streaming.read_counts(spark, f"{run}/counts", streaming.AD_COUNTS).select(
        "advertiser_id", "product_id", "date", "clicks", "impressions"
    )


def stream_top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily TopCTR lists kept current by a stream."""
    run = _run_ranker(spark, tables_dir, "ads", lists=True, model=False)
    return streaming.read_table(spark, f"{run}/lists", streaming.TOP_CTR_LIST).select(
        *[f.name for f in streaming.TOP_CTR_LIST.fields]
    )


def stream_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily TopProduct lists kept current by a stream."""
    run = _run_ranker(spark, tables_dir, "views", lists=True, model=False)
    return streaming.read_table(spark, f"{run}/lists", streaming.TOP_PRODUCTS_LIST).select(
        *[f.name for f in streaming.TOP_PRODUCTS_LIST.fields]
    )


def stream_refresh_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stored tables kept current by two streams that upsert re-ranked days."""
    ctr_run, ctr_query = _start_ranker(spark, tables_dir, "ads", lists=False, model=True)
    views_run, views_query = _start_ranker(spark, tables_dir, "views", lists=False, model=True)
    # Both streams run at the same time; each owns its table.
    streaming.run_until_caught_up([ctr_query, views_query])
    return refresh.tagged_models(
        spark, f"{ctr_run}/tables/{S.TOP_CTR.table}", f"{views_run}/tables/{S.TOP_PRODUCT.table}"
    )


def stream_hourly_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and late rows per log and landing hour, kept by a windowed stream."""
    run = new_run_dir(spark, "stream_hourly_landing_counts")
    ads, views = _streams(spark, tables_dir)
    q = streaming.start_hourly_landing(
        spark, ads, views, f"{run}/hourly", f"{run}/work", f"{run}/checkpoint", _CAUGHT_UP
    )
    streaming.run_until_caught_up([q])
    return streaming.read_table(spark, f"{run}/hourly", streaming.HOURLY_LANDING).select(
        "source", "window_start", "rows", "late_rows"
    )
