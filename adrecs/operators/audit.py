"""Audits that compare the stored tables with the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.active import ActiveList, active
from adrecs.operators.counts import counted_view_rows, daily_ad_counts, daily_product_view_counts
from adrecs.operators.ranking import ctr_candidates, top_ctr, top_products, view_candidates
from adrecs.operators.stored import TAGGED_COLUMNS, stored_model_rows

# Relative tolerance when comparing a stored ctr with a recomputed one.
CTR_RELATIVE_TOLERANCE = 1e-9


def current_rankings(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Fresh TopCTR and TopProduct rankings tagged by model: model and KEY."""
    listed = active(advertiser_ids)
    ctr = top_ctr(ads, listed).select(F.lit(S.TOP_CTR.name).alias("model"), *S.KEY)
    views_ = top_products(views, listed).select(F.lit(S.TOP_PRODUCT.name).alias("model"), *S.KEY)
    return ctr.unionByName(views_)


def stale_stored_rows(
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    top_ctr_model: DataFrame,
    top_products_model: DataFrame,
) -> DataFrame:
    """Stored rows of re-ranked advertiser-days that the fresh ranking no longer holds."""
    fresh = current_rankings(ads, views, advertiser_ids)
    ranked_days = fresh.select("model", "advertiser_id", "date").distinct()
    stored = stored_model_rows(top_ctr_model, top_products_model)
    return (
        stored.join(ranked_days, ["model", "advertiser_id", "date"], "left_semi")
        .join(fresh, ["model", *S.KEY], "left_anti")
        .select(*TAGGED_COLUMNS)
    )


def stored_vs_recomputed_drift(
    ads: DataFrame, views: DataFrame, top_ctr_model: DataFrame, top_products_model: DataFrame
) -> DataFrame:
    """Stored values that differ from a recomputation over all current log rows.

    The recomputation has neither the cut at 20 nor the active filter: ctr is
    clicks / impressions, 0 with clicks but no impressions, null without
    clicks; views is the row count, null without rows.  A null recomputation
    always differs; ctr is compared to a relative tolerance, views exactly.
    The stored side is joined to log counts by key (left outer), so only
    stored keys are looked up.
    """
    ctr_counts = daily_ad_counts(ads).where(F.col("clicks") > 0)
    ctr_now = ctr_counts.select(
        *S.KEY,
        F.coalesce(F.try_divide(F.col("clicks").cast("double"), F.nullif("impressions", F.lit(0))), F.lit(0.0)).alias(
            "recomputed"
        ),
    )
    views_now = daily_product_view_counts(views).select(*S.KEY, F.col("views").cast("double").alias("recomputed"))

    def drift(stored: DataFrame, model: S.Model, now: DataFrame, relative: bool) -> DataFrame:
        joined = stored.select(*S.KEY, F.col(model.metric).cast("double").alias("stored")).join(now, S.KEY, "left")
        s, r = F.col("stored"), F.col("recomputed")
        if relative:
            same = F.abs(s - r) <= F.lit(CTR_RELATIVE_TOLERANCE) * F.greatest(F.abs(s), F.abs(r))
        else:
            same = s == r
        return joined.where(r.isNull() | ~same).select(
            F.lit(model.name).alias("model"), *S.KEY, "stored", "recomputed"
        )

    return drift(top_ctr_model, S.TOP_CTR, ctr_now, True).unionByName(
        drift(top_products_model, S.TOP_PRODUCT, views_now, False)
    )


def catalog_coverage(
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    top_ctr_model: DataFrame,
    top_products_model: DataFrame,
) -> DataFrame:
    """Per listed advertiser: products viewed, products ever recommended, and both."""
    listed = active(advertiser_ids)
    viewed = counted_view_rows(listed.before_aggregate(views)).select(
        "advertiser_id", "product_id", F.lit(1).alias("viewed"), F.lit(0).alias("recommended")
    )
    recommended = (
        top_ctr_model.select("advertiser_id", "product_id")
        .unionByName(top_products_model.select("advertiser_id", "product_id"))
        .select("advertiser_id", "product_id", F.lit(0).alias("viewed"), F.lit(1).alias("recommended"))
    )
    per_product = (
        viewed.unionByName(recommended)
        .groupBy("advertiser_id", "product_id")
        .agg(F.max("viewed").alias("v"), F.max("recommended").alias("r"))
    )
    per_advertiser = per_product.groupBy("advertiser_id").agg(
        F.sum("v").cast("bigint").alias("viewed"),
        F.sum("r").cast("bigint").alias("recommended"),
        F.count_if((F.col("v") == 1) & (F.col("r") == 1)).alias("both"),
    )
    # One row per advertiser by now, so the membership join is small either way.
    return listed.keep(per_advertiser).select("advertiser_id", "viewed", "recommended", "both")


def missing_stored_lists(
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    top_ctr_model: DataFrame,
    top_products_model: DataFrame,
) -> DataFrame:
    """Advertiser-days with ranking candidates in the logs but no stored list, per model.

    This is what a failed or partial nightly run leaves behind: an active
    advertiser had clicked (TopCTR) or viewed (TopProduct) products that day,
    yet the stored table holds no row for that advertiser and day.
    ``candidates`` is the number of products that would compete for the list.
    """
    listed = active(advertiser_ids)
    day = ["advertiser_id", "date"]
    expected = (
        ctr_candidates(ads, listed).select(F.lit(S.TOP_CTR.name).alias("model"), *day)
        .unionByName(view_candidates(views, listed).select(F.lit(S.TOP_PRODUCT.name).alias("model"), *day))
        .groupBy("model", *day)
        .agg(F.count(F.lit(1)).alias("candidates"))
    )
    stored_days = stored_model_rows(top_ctr_model, top_products_model).select("model", *day).distinct()
    return expected.join(stored_days, ["model", *day], "left_anti")


def refresh_preview(
    ads: DataFrame,
    views: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    top_ctr_model: DataFrame,
    top_products_model: DataFrame,
) -> DataFrame:
    """How the next daily refresh would change each stored table, without writing.

    Per model: ``inserted`` new keys, ``updated`` keys whose metric changes,
    ``unchanged`` keys ranked again with the same metric, ``kept`` stored rows
    of re-ranked days that leave the list but stay (nothing is deleted),
    ``untouched`` stored rows of advertiser-days without new rankings, and
    ``rows_after`` the table's size afterwards.  Fresh and stored rows meet in
    one aggregation by key.
    """
    listed = active(advertiser_ids)
    fresh = (
        top_ctr(ads, listed).select(F.lit(S.TOP_CTR.name).alias("model"), *S.KEY, F.col("ctr").alias("metric"))
        .unionByName(
            top_products(views, listed).select(
                F.lit(S.TOP_PRODUCT.name).alias("model"), *S.KEY, F.col("views").cast("double").alias("metric")
            )
        )
    )
    stored = stored_model_rows(top_ctr_model, top_products_model)
    both = (
        fresh.select("model", *S.KEY, F.col("metric").alias("new"), F.lit(None).cast("double").alias("old"))
        .unionByName(stored.select("model", *S.KEY, F.lit(None).cast("double").alias("new"), F.col("metric").alias("old")))
        .groupBy("model", *S.KEY)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"), F.count("new").alias("n_new"))
    )
    reranked_days = fresh.select("model", "advertiser_id", "date").distinct().withColumn("reranked", F.lit(True))
    flagged = both.join(reranked_days, ["model", "advertiser_id", "date"], "left")
    new, old = F.col("new"), F.col("old")
    is_new = F.col("n_new") > 0
    return flagged.groupBy("model").agg(
        F.count_if(is_new & old.isNull()).alias("inserted"),
        F.count_if(is_new & old.isNotNull() & (new != old)).alias("updated"),
        F.count_if(is_new & old.isNotNull() & (new == old)).alias("unchanged"),
        F.count_if(~is_new & F.col("reranked").isNotNull()).alias("kept"),
        F.count_if(~is_new & F.col("reranked").isNull()).alias("untouched"),
        F.count(F.lit(1)).alias("rows_after"),
    )
