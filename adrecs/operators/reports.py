"""Lookups and statistics over the stored ranking tables.

These answer the recommendation, statistics and history questions for every
advertiser in one job.  ``as_of`` is the day asked about; left out, it is
today (``current_date()``).  Stored lists are never capped: rows left by earlier
runs beyond the top 20 are part of the answer.  Product lists are ordered by
metric descending, then product_id ascending (code-point order).

Comparisons between the two models are single aggregations over the union of
both tables rather than joins: one shuffle by key, then one by advertiser.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.stored import as_date, stored_model_rows, tag

DAY_FORMAT = "yyyy-MM-dd"


def ordered_products() -> Column:
    """Aggregate: product_ids of the group, metric descending then product_id."""
    entries = F.sort_array(F.collect_list(F.struct(F.negative("metric").alias("m"), F.col("product_id"))))
    return F.transform(entries, lambda e: e["product_id"])


def _on_day(df: DataFrame, as_of) -> DataFrame:
    return df.where(F.col("date") == as_date(as_of))


def recommendations(top_ctr_model: DataFrame, top_products_model: DataFrame, as_of=None) -> DataFrame:
    """Each advertiser's ordered list under each model for the day ``as_of``."""
    rows = stored_model_rows(_on_day(top_ctr_model, as_of), _on_day(top_products_model, as_of))
    return rows.groupBy("advertiser_id", "model").agg(ordered_products().alias("recommendations"))


def recommendations_for_advertiser(stored: DataFrame, advertiser_id: str, model: str, as_of=None) -> DataFrame:
    """One advertiser's list under one model on one day; no rows when none are stored.

    ``stored`` is the table of ``model``.  An unknown model name raises
    ``ValueError`` before anything is read.  The advertiser id is bound as a
    value and matched exactly.
    """
    spec = S.model_named(model)
    rows = _on_day(stored, as_of).where(F.col("advertiser_id") == F.lit(advertiser_id))
    return tag(rows, spec).groupBy("advertiser_id", "model").agg(ordered_products().alias("recommendations"))


def recommendations_by_day(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """Ordered lists for every advertiser, model and stored day."""
    rows = stored_model_rows(top_ctr_model, top_products_model)
    return rows.groupBy("advertiser_id", "model", "date").agg(ordered_products().alias("recommendations"))


def advertisers_count(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """Number of distinct advertisers ever stored in either table (not the active list)."""
    ids = top_ctr_model.select("advertiser_id").unionByName(top_products_model.select("advertiser_id"))
    return ids.agg(F.count_distinct("advertiser_id").alias("advertisers_count"))


def approx_advertisers_count(
    top_ctr_model: DataFrame, top_products_model: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of ``advertisers_count`` (relative standard error ``rsd``)."""
    ids = top_ctr_model.select("advertiser_id").unionByName(top_products_model.select("advertiser_id"))
    return ids.agg(F.approx_count_distinct("advertiser_id", rsd).cast("double").alias("advertisers_estimate"))


def product_presence(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """One row per stored (advertiser, product, day): row counts under each model."""
    rows = stored_model_rows(top_ctr_model, top_products_model)
    return rows.groupBy(*S.KEY).agg(
        F.count_if(F.col("model") == S.TOP_CTR.name).alias("ctr_rows"),
        F.count_if(F.col("model") == S.TOP_PRODUCT.name).alias("view_rows"),
    )


def _day_stats(presence: DataFrame, keys: list[str]) -> DataFrame:
    shared = (F.col("ctr_rows") > 0) & (F.col("view_rows") > 0)
    return presence.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_products"),
        F.count_if(shared).alias("overlapping_products"),
        F.sum("ctr_rows").alias("ctr_products"),
        F.sum("view_rows").alias("view_products"),
    )


def advertiser_variation_by_day(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """Distinct products across both models per advertiser and stored day."""
    stats = _day_stats(product_presence(top_ctr_model, top_products_model), ["advertiser_id", "date"])
    return stats.select("advertiser_id", "date", "distinct_products")


def model_overlap_by_day(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """Products both models hold per advertiser and day; days without overlap are absent."""
    stats = _day_stats(product_presence(top_ctr_model, top_products_model), ["advertiser_id", "date"])
    return stats.where(F.col("overlapping_products") > 0).select("advertiser_id", "date", "overlapping_products")


def model_agreement_by_day(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """Per advertiser and day: rows of each model, shared products, and their share."""
    stats = _day_stats(product_presence(top_ctr_model, top_products_model), ["advertiser_id", "date"])
    return stats.select(
        "advertiser_id",
        "date",
        "ctr_products",
        "view_products",
        F.col("overlapping_products").alias("shared"),
        (F.col("overlapping_products") / F.col("distinct_products")).alias("agreement"),
    )


def _day_presence(top_ctr_model: DataFrame, top_products_model: DataFrame, as_of) -> DataFrame:
    return product_presence(_on_day(top_ctr_model, as_of), _on_day(top_products_model, as_of))


def advertiser_variation(top_ctr_model: DataFrame, top_products_model: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """The ``n`` advertisers with most distinct products over both models on ``as_of``.

    Ties go to the smaller advertiser_id.  No other day is compared.
    """
    stats = _day_stats(_day_presence(top_ctr_model, top_products_model, as_of), ["advertiser_id"])
    return (
        stats.select("advertiser_id", "distinct_products")
        .orderBy(F.col("distinct_products").desc(), F.col("advertiser_id").asc())
        .limit(n)
    )


def model_overlap(top_ctr_model: DataFrame, top_products_model: DataFrame, as_of=None) -> DataFrame:
    """Per advertiser, products held by both models on ``as_of``; no row without overlap."""
    stats = _day_stats(_day_presence(top_ctr_model, top_products_model, as_of), ["advertiser_id"])
    return stats.where(F.col("overlapping_products") > 0).select("advertiser_id", "overlapping_products")


def _ordered_pairs(count_col: str) -> Column:
    """Aggregate: (advertiser_id, count) structs, count descending then id ascending."""
    pairs = F.collect_list(F.struct(F.col("advertiser_id"), F.col(count_col)))

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(left[count_col] > right[count_col], -1)
            .when(left[count_col] < right[count_col], 1)
            .when(left["advertiser_id"] < right["advertiser_id"], -1)
            .when(left["advertiser_id"] > right["advertiser_id"], 1)
            .otherwise(0)
        )

    return F.array_sort(pairs, compare)


def stats(top_ctr_model: DataFrame, top_products_model: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """The three global statistics for ``as_of`` packed into one row.

    The ``model_overlap`` array holds one entry per advertiser with overlap,
    so this row grows with the number of advertisers; at scale read
    ``model_overlap`` and ``advertiser_variation`` as tables instead.
    """
    count = advertisers_count(top_ctr_model, top_products_model)
    variation = advertiser_variation(top_ctr_model, top_products_model, as_of, n).agg(
        _ordered_pairs("distinct_products").alias("top_advertisers_variation")
    )
    overlap = model_overlap(top_ctr_model, top_products_model, as_of).agg(
        _ordered_pairs("overlapping_products").alias("model_overlap")
    )
    # Three global aggregates of one row each: the cross joins are 1 x 1.
    return count.crossJoin(variation).crossJoin(overlap)


def _select_advertisers(rows: DataFrame, advertisers: Iterable[str] | DataFrame | None) -> DataFrame:
    if advertisers is None:
        return rows
    if isinstance(advertisers, DataFrame):
        ids = advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()
        return rows.join(ids, "advertiser_id", "left_semi")
    ids = [a for a in advertisers if a is not None]
    return rows.where(F.col("advertiser_id").isin(ids)) if ids else rows.where(F.lit(False))


def history_rows(
    top_ctr_model: DataFrame,
    top_products_model: DataFrame,
    as_of=None,
    days: int = 7,
    advertisers: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Tagged stored rows dated on or after ``as_of - days``; no upper bound.

    Rows dated after ``as_of`` are included, as the history lookup does.
    The date bound is applied to each table before the union, so it prunes
    date partitions of both.
    """
    since = F.date_sub(as_date(as_of), days)

    def recent(df: DataFrame) -> DataFrame:
        return _select_advertisers(df.where(F.col("date") >= since), advertisers)

    return stored_model_rows(recent(top_ctr_model), recent(top_products_model))


def history(top_ctr_model, top_products_model, as_of=None, days: int = 7, advertisers=None) -> DataFrame:
    """Flat history rows: advertiser_id, date, model, product_id."""
    rows = history_rows(top_ctr_model, top_products_model, as_of, days, advertisers)
    return rows.select("advertiser_id", "date", "model", "product_id")


def _entries_by_key(entries: Column) -> Column:
    """Sort an array of (key, value) structs by key; works when values are maps."""
    return F.array_sort(
        entries,
        lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0),
    )


def history_nested(top_ctr_model, top_products_model, as_of=None, days: int = 7, advertisers=None) -> DataFrame:
    """Per advertiser: map day text -> map model -> ordered product list."""
    rows = history_rows(top_ctr_model, top_products_model, as_of, days, advertisers)
    lists = rows.groupBy("advertiser_id", "date", "model").agg(ordered_products().alias("products"))
    by_day = lists.groupBy("advertiser_id", "date").agg(
        F.map_from_entries(
            _entries_by_key(F.collect_list(F.struct(F.col("model").alias("key"), F.col("products").alias("value"))))
        ).alias("models")
    )
    return by_day.groupBy("advertiser_id").agg(
        F.map_from_entries(
            _entries_by_key(
                F.collect_list(
                    F.struct(F.date_format("date", DAY_FORMAT).alias("key"), F.col("models").alias("value"))
                )
            )
        ).alias("history")
    )


def recommendation_documents(top_ctr_model, top_products_model, as_of=None) -> DataFrame:
    """One JSON document per advertiser and model, shaped like the lookup response."""
    recs = recommendations(top_ctr_model, top_products_model, as_of)
    doc = F.to_json(
        F.struct(F.col("advertiser_id").alias("advertiser"), F.col("model"), F.col("recommendations"))
    )
    return recs.select("advertiser_id", "model", doc.alias("document"))


def history_documents(top_ctr_model, top_products_model, as_of=None, days: int = 7, advertisers=None) -> DataFrame:
    """One JSON history document per advertiser, shaped like the history lookup response."""
    nested = history_nested(top_ctr_model, top_products_model, as_of, days, advertisers)
    doc = F.to_json(F.struct(F.col("advertiser_id").alias("advertiser"), F.col("history")))
    return nested.select("advertiser_id", doc.alias("document"))


def write_documents(documents: DataFrame, path: str) -> None:
    """Write the ``document`` column as a JSON-lines folder, replacing the previous one."""
    documents.select("document").write.mode("overwrite").text(path)
