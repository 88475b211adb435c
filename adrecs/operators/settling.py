"""How long late rows keep changing a day's top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.functions.dates import utc_date
from adrecs.operators.active import ActiveList, active
from adrecs.operators.counts import ad_counts, counted_ad_rows, counted_view_rows
from adrecs.operators.ranking import lists_over_time


def _settled(counts: DataFrame, model: S.Model, columns: list[str]) -> DataFrame:
    """Per advertiser-day, the days until the landing date from which on the list equals the final one."""
    lists = F.transform("lists", lambda e: F.struct(e["moment"].alias("landed"), F.transform(e["best"], lambda r: r["product_id"]).alias("products")))
    by_day = lists_over_time(counts, model, columns, "landed").select("date", lists.alias("lists"))
    final = F.element_at("lists", -1)["products"]
    changing = F.filter("lists", lambda e: e["products"] != final)
    last_other = F.array_max(F.transform(changing, lambda e: e["landed"]))
    since = F.filter("lists", lambda e: last_other.isNull() | (e["landed"] > last_other))
    return by_day.select(F.lit(model.name).alias("model"), F.date_diff(F.element_at(since, 1)["landed"], "date").alias("lag_days"))


def ranking_settling_time(ads: DataFrame, views: DataFrame, advertiser_ids: DataFrame | ActiveList) -> DataFrame:
    """Per model, how many top lists took how many days after their day until late rows changed them no more.

    The list after a date ranks the rows landed by then (UTC); only products and
    their order count, not their metrics.  ``lag_days`` is negative when a list
    was complete before its day.  ``settled_share`` is the share of the model's
    lists with that lag or less.  Rows without a landing time are left out.
    """
    listed = active(advertiser_ids)

    def landed(log: DataFrame) -> DataFrame:
        return listed.before_aggregate(log).where("received_at IS NOT NULL").withColumn("landed", utc_date("received_at"))

    keys = [*S.KEY, "landed"]
    ad_rows = listed.after_aggregate(ad_counts(counted_ad_rows(landed(ads), "landed"), keys))
    view_rows = listed.after_aggregate(counted_view_rows(landed(views), "landed").groupBy(*keys).agg(F.count("*").alias("views")))
    lags = _settled(ad_rows, S.TOP_CTR, ["clicks", "impressions"]).union(_settled(view_rows, S.TOP_PRODUCT, ["views"]))
    counts = lags.groupBy("model", "lag_days").agg(F.count("*").alias("lists"))
    whole = Window.partitionBy("model")
    share = F.sum("lists").over(whole.orderBy("lag_days")) / F.sum("lists").over(whole)
    return counts.select("model", "lag_days", "lists", share.alias("settled_share"))
