"""The daily refresh and its variants: backfill of chosen days, incremental
refresh of touched advertiser-days, and replay of past nightly runs.

Each job ranks both models from the raw logs, stages the new rankings in the
run folder, checks them, and upserts them into the two stored tables (see
``operators.upsert``).  Rankings of an advertiser-day depend only on that
advertiser-day's log rows, which is what lets the variants rank a subset and
still match a full refresh on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.functions.dates import parse_day
from adrecs.operators.active import ActiveList, active
from adrecs.operators.logs import dates_touched_since
from adrecs.operators.counts import counted_ad_rows, counted_view_rows
from adrecs.operators.ranking import lists_over_time, top_ctr, top_products
from adrecs.operators.upsert import check_model_rows, stage, upsert_model
from adrecs.parallel import run_together
from adrecs.sources.files import path_exists
from adrecs.sources.models import conform_model_rows, create_model_table, read_model

MODEL_COLUMNS = ["model", "advertiser_id", "product_id", "date", "ctr", "views"]


def tagged_models(spark: SparkSession, ctr_table: str, products_table: str) -> DataFrame:
    """Both stored tables as one set: model, KEY, ctr (TopCTR only), views (TopProduct only)."""
    ctr = read_model(spark, ctr_table, S.TOP_CTR).select(
        F.lit(S.TOP_CTR.name).alias("model"), *S.KEY, "ctr", F.lit(None).cast("int").alias("views")
    )
    views = read_model(spark, products_table, S.TOP_PRODUCT).select(
        F.lit(S.TOP_PRODUCT.name).alias("model"), *S.KEY, F.lit(None).cast("double").alias("ctr"), "views"
    )
    return ctr.unionByName(views).select(*MODEL_COLUMNS)


def upsert_both(
    spark: SparkSession,
    ctr_rows: DataFrame,
    product_rows: DataFrame,
    ctr_table: str,
    products_table: str,
    run_dir: str,
) -> None:
    """Stage new rankings of both models in the run folder, check both, then upsert each into its table."""
    ctr_new, views_new = run_together(
        lambda: stage(spark, conform_model_rows(ctr_rows, S.TOP_CTR), f"{run_dir}/new/{S.TOP_CTR.table}"),
        lambda: stage(spark, conform_model_rows(product_rows, S.TOP_PRODUCT), f"{run_dir}/new/{S.TOP_PRODUCT.table}"),
    )
    # Both sets are checked before either table is written.
    ctr_dates, views_dates = run_together(
        lambda: check_model_rows(ctr_new, S.TOP_CTR),
        lambda: check_model_rows(views_new, S.TOP_PRODUCT),
    )
    run_together(
        lambda: upsert_model(spark, ctr_table, ctr_new, S.TOP_CTR, run_dir, ctr_dates),
        lambda: upsert_model(spark, products_table, views_new, S.TOP_PRODUCT, run_dir, views_dates),
    )


def refresh_models(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    ctr_table: str,
    products_table: str,
    run_dir: str,
    dates: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Rank both models over the logs and upsert them; return both tables afterwards.

    With ``dates``, only ranking rows of those days are upserted and every
    other stored day is left untouched (an empty set changes nothing).
    ``run_dir`` is this run's folder in shared storage; rerunning with the
    same folder after a stop completes the run without repeating finished
    writes.
    """
    listed = active(advertiser_ids)
    ctr_rows = top_ctr(ads, listed)
    product_rows = top_products(views, listed)
    if dates is not None:
        chosen = sorted(set(dates))
        ctr_rows = ctr_rows.where(F.col("date").isin(chosen))
        product_rows = product_rows.where(F.col("date").isin(chosen))
    upsert_both(spark, ctr_rows, product_rows, ctr_table, products_table, run_dir)
    return tagged_models(spark, ctr_table, products_table)


def _touched_rankings(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    listed: ActiveList,
    since: dt.datetime,
    run_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Rankings of the advertiser-days that received rows after ``since``."""
    touched = stage(
        spark, dates_touched_since(ads, views, listed, since).select("advertiser_id", "date"), f"{run_dir}/touched"
    )
    # Touched days are at most one per calendar day; filtering on them before
    # aggregating skips the counting of untouched days entirely.
    days = sorted(r["date"] for r in touched.select("date").distinct().collect())

    def on_days(log: DataFrame) -> DataFrame:
        return log.where(parse_day("date").isin(days)) if days else log.where(F.lit(False))

    ctr_rows = top_ctr(on_days(ads), listed).join(touched, ["advertiser_id", "date"], "left_semi")
    product_rows = top_products(on_days(views), listed).join(touched, ["advertiser_id", "date"], "left_semi")
    return ctr_rows, product_rows


def last_run_moment(spark: SparkSession, state_dir: str) -> dt.datetime | None:
    """Latest landing moment recorded by a finished incremental refresh, if any."""
    if not path_exists(spark, state_dir):
        return None
    row = spark.read.schema("last_run timestamp").parquet(state_dir).agg(F.max("last_run").alias("m")).first()
    return row["m"] if row else None


def incremental_refresh_models(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    ctr_table: str,
    products_table: str,
    run_dir: str,
    state_dir: str,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Re-rank only advertiser-days that received rows after the last run, then upsert.

    ``since`` defaults to the moment recorded in ``state_dir`` by the last
    finished run; without one, everything is ranked.  The new moment -- the
    latest landing time in the logs at the first attempt -- is appended to ``state_dir``
    only after both tables are written, so a stopped run is redone from the
    old moment and the idempotent upsert neither loses nor repeats rows.
    """
    listed = active(advertiser_ids)
    newest_row = ads.select("received_at").unionByName(views.select("received_at")).agg(F.max("received_at").alias("newest"))
    if since is None:
        since = last_run_moment(spark, state_dir)
    # The first attempt fixes which rows the run covers; a repeated one reads the same rows.
    span = stage(spark, newest_row.withColumn("since", F.lit(since).cast("timestamp")), f"{run_dir}/span").first()
    since, newest = span["since"], span["newest"]
    ads, views = (log.where(F.col("received_at").isNull() | (F.col("received_at") <= F.lit(newest))) for log in (ads, views))
    if since is None:
        ctr_rows, product_rows = top_ctr(ads, listed), top_products(views, listed)
    else:
        ctr_rows, product_rows = _touched_rankings(spark, ads, views, listed, since, run_dir)
    upsert_both(spark, ctr_rows, product_rows, ctr_table, products_table, run_dir)
    if newest is not None:
        spark.createDataFrame([(newest,)], "last_run timestamp").write.mode("append").parquet(state_dir)
    return tagged_models(spark, ctr_table, products_table)


def _landing_run(cutoffs: list[dt.datetime]) -> F.Column:
    """Index of the first nightly run whose cutoff is after the row landed; null after the last."""
    run = None
    for i, c in enumerate(cutoffs):
        cond = F.col("received_at") < F.lit(c).cast("timestamp")
        run = F.when(cond, F.lit(i)) if run is None else run.when(cond, F.lit(i))
    return run


def _replayed(counts: DataFrame, model: S.Model, columns: list[str]) -> DataFrame:
    """Each key's ranking row from the last run that ranked it; ``counts`` holds per (KEY, run) the rows landed for that run."""
    lists = lists_over_time(counts, model, columns, "run")
    ranked = lists.select("advertiser_id", "date", F.explode(F.flatten(F.transform("lists", lambda e: e["best"]))).alias("row"))
    rows = ranked.select("advertiser_id", "row.product_id", "date", "row.since", (-F.col("row.order")).alias(model.metric))
    return rows.groupBy(*S.KEY).agg(F.max_by(model.metric, "since").alias(model.metric))


def replay_rankings(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    run_days: Iterable[dt.date],
    run_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """TopCTR and TopProduct rows as nightly runs on ``run_days`` would have upserted them, last run winning.

    The counts are staged in ``run_dir``, so a repeated run does not scan the logs again.
    """
    listed = active(advertiser_ids)
    days = sorted(set(run_days))
    cutoffs = [dt.datetime.combine(d + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc) for d in days]
    run = _landing_run(cutoffs)

    ad_rows = counted_ad_rows(listed.before_aggregate(ads).withColumn("run", run), "run").where(F.col("run").isNotNull())
    ad_counts = listed.after_aggregate(
        ad_rows.groupBy(*S.KEY, "run").agg(
            F.count_if(F.col("type") == S.CLICK).alias("clicks"),
            F.count_if(F.col("type") == S.IMPRESSION).alias("impressions"),
        )
    )

    view_rows = counted_view_rows(listed.before_aggregate(views).withColumn("run", run), "run").where(F.col("run").isNotNull())
    view_counts = listed.after_aggregate(view_rows.groupBy(*S.KEY, "run").agg(F.count(F.lit(1)).alias("views")))

    ad_counts, view_counts = run_together(
        lambda: stage(spark, ad_counts, f"{run_dir}/counts/{S.ADS_SOURCE}"),
        lambda: stage(spark, view_counts, f"{run_dir}/counts/{S.VIEWS_SOURCE}"),
    )
    return (
        _replayed(ad_counts, S.TOP_CTR, ["clicks", "impressions"]),
        _replayed(view_counts, S.TOP_PRODUCT, ["views"]),
    )


def replay_daily_refreshes(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    ctr_table: str,
    products_table: str,
    run_days: Iterable[dt.date],
    run_dir: str,
) -> DataFrame:
    """Rebuild the stored tables as nightly runs on ``run_days`` would have left them.

    The run of day d ranks the rows landed before the next midnight UTC and
    upserts into what the previous run left.  Since nothing is deleted, a key
    ends with the value of the last run that ranked it, and an
    advertiser-day's ranking changes only in runs that received rows for it.
    The replay therefore computes every run's rankings in one distributed
    plan (see ``replay_rankings``) and upserts the result once.
    """
    days = sorted(set(run_days))
    if days:
        ctr_rows, product_rows = replay_rankings(spark, ads, views, advertiser_ids, days, run_dir)
        upsert_both(spark, ctr_rows, product_rows, ctr_table, products_table, run_dir)
    else:
        create_model_table(spark, ctr_table, S.TOP_CTR)
        create_model_table(spark, products_table, S.TOP_PRODUCT)
    return tagged_models(spark, ctr_table, products_table)
