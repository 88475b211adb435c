"""The two ranking models and the reports built on their candidates.

TopCTR ranks, per active advertiser and day, the products clicked at least
once that day by click-through rate; TopProduct ranks the products viewed
that day by page views.  Ties fall to the smaller product_id (code-point
order, Spark's binary string order), and the cut at ``k`` is by row number,
so it can fall inside a tie.

The cut is a ``row_number() <= k`` filter, which Spark turns into a
``WindowGroupLimit`` applied before and after the shuffle: at most ``k`` rows
per advertiser-day leave each map task, so a hot advertiser-day moves at
most ``k`` rows per task rather than its whole candidate list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.functions.metrics import click_through_rate
from adrecs.operators.active import ActiveList, active
from adrecs.operators.counts import (
    active_daily_ad_counts,
    active_daily_view_counts,
    ad_counts,
    counted_ad_rows,
    counted_view_rows,
)

CTR_COLUMNS = ["advertiser_id", "product_id", "date", "clicks", "impressions", "ctr"]


def _date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def with_rank(df: DataFrame, partition: list[str], metric: str) -> DataFrame:
    """Number rows 1, 2, ... per ``partition`` by metric descending, then product_id."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc(), F.col("product_id").asc())
    return df.withColumn("rank", F.row_number().over(w))


def ctr_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """TopCTR candidates from click/impression counts: clicked at least once.

    ``impressions`` is null when there were none, and ``ctr`` is then 0.
    """
    impressions = F.nullif(F.col("impressions"), F.lit(0))
    return counts.where(F.col("clicks") > 0).select(
        *keys,
        "clicks",
        impressions.alias("impressions"),
        click_through_rate(F.col("clicks"), impressions).alias("ctr"),
    )


def ctr_candidates(ads: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Every TopCTR candidate with its rank, before the cut."""
    candidates = ctr_from_counts(active_daily_ad_counts(ads, advertiser_ids), S.KEY)
    ranked = with_rank(candidates, ["advertiser_id", "date"], "ctr")
    return ranked.select(*CTR_COLUMNS, "rank")


def lists_over_time(counts: DataFrame, model: S.Model, columns: list[str], moment: str, k: int = S.TOP_K) -> DataFrame:
    """Per advertiser-day, its top ``k`` after each moment that may have changed it, as ``lists`` in order of time.

    ``counts`` has the counts that each KEY gained at each ``moment``.  A
    product's totals stand from one of its moments until its next.  Of rows that
    stand over the same span only the best ``k`` can ever be listed, so only
    those are gathered, and no row is repeated for later moments.  Each list
    has its ``moment`` and ``best``: rows of ``order`` (the negated metric),
    ``product_id``, ``since`` and ``until``.
    """
    day, by_time = ["advertiser_id", "date"], Window.partitionBy(*S.KEY).orderBy(moment)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span = [F.col(moment).alias("since"), F.lead(moment).over(by_time).alias("until")]
    totals = counts.select(*S.KEY, *span, *[F.sum(c).over(so_far).alias(c) for c in columns])
    candidates = ctr_from_counts(totals, [*S.KEY, "since", "until"]) if model is S.TOP_CTR else totals
    best = with_rank(candidates, [*day, "since", "until"], model.metric).where(F.col("rank") <= k)
    row = F.struct((-F.col(model.metric)).alias("order"), "product_id", "since", "until")
    days = best.groupBy(*day).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    moments = F.array_union(F.transform("rows", lambda r: r["since"]), F.transform("rows", lambda r: r["until"]))

    def list_after(m: Column) -> Column:
        standing = F.filter("rows", lambda r: (r["since"] <= m) & (r["until"].isNull() | (r["until"] > m)))
        return F.struct(m.alias("moment"), F.slice(standing, 1, k).alias("best"))

    return days.select(*day, F.transform(F.array_sort(F.array_compact(moments)), list_after).alias("lists"))


def top_ctr(ads: DataFrame, advertiser_ids: DataFrame | ActiveList, k: int = S.TOP_K) -> DataFrame:
    """Staged TopCTR list: the best ``k`` candidates per advertiser and day."""
    return ctr_candidates(ads, advertiser_ids).where(F.col("rank") <= k)


def view_candidates(views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Every viewed product of an active advertiser-day with its views and rank."""
    counts = active_daily_view_counts(views, advertiser_ids)
    ranked = with_rank(counts, ["advertiser_id", "date"], "views")
    return ranked.select(*S.KEY, "views", "rank")


def top_products(views: DataFrame, advertiser_ids: DataFrame | ActiveList, k: int = S.TOP_K) -> DataFrame:
    """Staged TopProduct list: the ``k`` most viewed products per advertiser and day."""
    return view_candidates(views, advertiser_ids).where(F.col("rank") <= k)


def clicks_without_impressions(ads: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Candidates clicked on a day without any impression: ctr 0, ranked last."""
    return (
        ctr_candidates(ads, advertiser_ids)
        .where(F.col("impressions").isNull())
        .select(*S.KEY, "clicks")
    )


def ctr_above_one(ads: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Candidates with more clicks than impressions; nothing caps the rate."""
    return (
        ctr_candidates(ads, advertiser_ids)
        .where(F.col("impressions").isNotNull() & (F.col("clicks") > F.col("impressions")))
        .select(*CTR_COLUMNS)
    )


def _ties(candidates: DataFrame, model: str, metric: str, k: int) -> DataFrame:
    day = ["advertiser_id", "date"]
    m = F.col(metric).cast("double")
    cut = (
        candidates.where(F.col("rank").isin(k, k + 1))
        .groupBy(*day)
        .agg(
            F.max(F.when(F.col("rank") == k, m)).alias("at_k"),
            F.max(F.when(F.col("rank") == k + 1, m)).alias("after_k"),
        )
        .where(F.col("after_k").isNotNull() & (F.col("at_k") == F.col("after_k")))
        .select(*day, F.col("at_k").alias("metric"))
    )
    return (
        candidates.select(*day, m.alias("metric"), "rank")
        .join(cut, [*day, "metric"], "left_semi")
        .groupBy(*day, "metric")
        .agg(F.count(F.lit(1)).alias("tied"), F.count_if(F.col("rank") <= k).alias("kept"))
        .select(F.lit(model).alias("model"), *day, "metric", "tied", "kept")
    )


def ties_at_cut(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList, k: int = S.TOP_K) -> DataFrame:
    """Advertiser-days whose cut at ``k`` falls inside a tie, per model.

    ``tied`` counts the candidates sharing the metric of ranks k and k+1;
    ``kept`` counts how many of them made the list.
    """
    listed = active(advertiser_ids)
    return _ties(ctr_candidates(ads, listed), S.TOP_CTR.name, "ctr", k).unionByName(
        _ties(view_candidates(views, listed), S.TOP_PRODUCT.name, "views", k)
    )


def _in_week(rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    end = _date(as_of)
    return rows.where((F.col("date") >= F.date_sub(end, 6)) & (F.col("date") <= end))


def weekly_top_products(
    views: DataFrame, advertiser_ids: DataFrame | ActiveList, as_of: dt.date | str, k: int = S.TOP_K
) -> DataFrame:
    """Each active advertiser's ``k`` most viewed products over the 7 days ending ``as_of``."""
    listed = active(advertiser_ids)
    rows = _in_week(counted_view_rows(listed.before_aggregate(views)), as_of)
    counts = rows.groupBy("advertiser_id", "product_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = with_rank(listed.after_aggregate(counts), ["advertiser_id"], "views")
    return ranked.where(F.col("rank") <= k).select("advertiser_id", "product_id", "views", "rank")


def weekly_top_ctr(ads: DataFrame, advertiser_ids: DataFrame | ActiveList, as_of: dt.date | str, k: int = S.TOP_K) -> DataFrame:
    """Each active advertiser's ``k`` best-CTR products over the 7 days ending ``as_of``."""
    keys = ["advertiser_id", "product_id"]
    listed = active(advertiser_ids)
    counts = listed.after_aggregate(ad_counts(_in_week(counted_ad_rows(listed.before_aggregate(ads)), as_of), keys))
    ranked = with_rank(ctr_from_counts(counts, keys), ["advertiser_id"], "ctr")
    return ranked.where(F.col("rank") <= k).select(*keys, "clicks", "impressions", "ctr", "rank")


def top_advertisers_by_clicks(
    ads: DataFrame,
    advertiser_ids: DataFrame | ActiveList,
    from_date: dt.date | str,
    to_date: dt.date | str,
    n: int = 10,
) -> DataFrame:
    """The ``n`` active advertisers with most clicks between two days (inclusive).

    Ties go to the smaller advertiser_id.  Spark plans the ordered limit as a
    per-task top-n followed by a merge of ``n`` rows per task.
    """
    listed = active(advertiser_ids)
    rows = counted_ad_rows(listed.before_aggregate(ads))
    rows = rows.where((F.col("date") >= _date(from_date)) & (F.col("date") <= _date(to_date)))
    counts = listed.after_aggregate(ad_counts(rows, ["advertiser_id"])).where(F.col("clicks") > 0)
    return counts.orderBy(F.col("clicks").desc(), F.col("advertiser_id").asc()).limit(n)
