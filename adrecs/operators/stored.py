"""Tagged views over the two stored ranking tables and simple audits of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecs import schemas as S

TAGGED_COLUMNS = ["model", "advertiser_id", "product_id", "date", "metric"]


def as_date(value: dt.date | str | Column | None) -> Column:
    """A DATE from a date, an ISO text or a column; None means today (``current_date()``)."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def tag(stored: DataFrame, model: S.Model) -> DataFrame:
    """Stored rows of one model tagged with its name; metric as DOUBLE."""
    return stored.select(
        F.lit(model.name).alias("model"),
        "advertiser_id",
        "product_id",
        "date",
        F.col(model.metric).cast("double").alias("metric"),
    )


def stored_model_rows(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """All stored rows of both tables as one tagged set, nothing filtered or merged."""
    return tag(top_ctr_model, S.TOP_CTR).unionByName(tag(top_products_model, S.TOP_PRODUCT))


def future_dated_stored_rows(top_ctr_model: DataFrame, top_products_model: DataFrame, as_of=None) -> DataFrame:
    """Stored rows dated after ``as_of``; each table is pruned before the union."""
    day = as_date(as_of)
    return stored_model_rows(
        top_ctr_model.where(F.col("date") > day), top_products_model.where(F.col("date") > day)
    )


def stored_days_over_limit(top_ctr_model: DataFrame, top_products_model: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """Advertiser-days holding more than ``k`` stored products, per model."""
    return (
        stored_model_rows(top_ctr_model, top_products_model)
        .groupBy("model", "advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("products"))
        .where(F.col("products") > k)
    )


def constraint_counts(rows: DataFrame, model: S.Model) -> DataFrame:
    """One row: null count per stored column, number of repeated keys, and the dates.

    ``dates`` is the sorted set of distinct dates, at most one entry per
    calendar day.  The key check shuffles by key, so it spreads evenly.
    """
    columns = ["advertiser_id", "product_id", "date", model.metric]
    nulls = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
        F.array_sort(F.collect_set("date")).alias("dates"),
    )
    dup = (
        rows.groupBy(*S.KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_key"))
    )
    # Both sides are single-row global aggregates, so the cross join is 1 x 1.
    return nulls.crossJoin(dup)


def model_constraint_violations(rows: DataFrame, model: S.Model) -> DataFrame:
    """Null counts per stored column and the number of repeated keys, one row per check.

    Every check appears, with 0 violations when clean.
    """
    checks = [f"null_{c}" for c in ["advertiser_id", "product_id", "date", model.metric]] + ["duplicate_key"]
    stack = ", ".join(f"'{c}', `{c}`" for c in checks)
    return constraint_counts(rows, model).select(
        F.lit(model.table).alias("target_table"),
        F.expr(f"stack({len(checks)}, {stack}) as (check, violations)"),
    )


def constraint_violations(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """``model_constraint_violations`` for both stored tables."""
    return model_constraint_violations(top_ctr_model, S.TOP_CTR).unionByName(
        model_constraint_violations(top_products_model, S.TOP_PRODUCT)
    )


def product_days_in_top_list(
    top_ctr_model: DataFrame, top_products_model: DataFrame, from_date, to_date
) -> DataFrame:
    """Per model, advertiser and product: stored days in the range, first and last."""
    lo, hi = as_date(from_date), as_date(to_date)

    def bounded(df: DataFrame) -> DataFrame:
        return df.where((F.col("date") >= lo) & (F.col("date") <= hi))

    return (
        stored_model_rows(bounded(top_ctr_model), bounded(top_products_model))
        .groupBy("model", "advertiser_id", "product_id")
        .agg(
            F.count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def ranking_churn_day_over_day(top_ctr_model: DataFrame, top_products_model: DataFrame) -> DataFrame:
    """Products entered, dropped and kept per model, advertiser and day.

    Each stored (model, advertiser, product, day) is emitted once as present
    on its day and once, shifted a day later, as present the day before.  Two
    aggregations then count the three cases; no self-join is needed.
    """
    rows = stored_model_rows(top_ctr_model, top_products_model).select(
        "model", "advertiser_id", "product_id", "date"
    )
    today = rows.select("*", F.lit(1).alias("now"), F.lit(0).alias("before"))
    tomorrow = rows.select(
        "model", "advertiser_id", "product_id", F.date_add("date", 1).alias("date"),
        F.lit(0).alias("now"), F.lit(1).alias("before"),
    )
    per_product = (
        today.unionByName(tomorrow)
        .groupBy("model", "advertiser_id", "product_id", "date")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    return (
        per_product.groupBy("model", "advertiser_id", "date")
        .agg(
            F.count_if((F.col("now") == 1) & (F.col("before") == 0)).alias("entered"),
            F.count_if((F.col("now") == 0) & (F.col("before") == 1)).alias("dropped"),
            F.count_if((F.col("now") == 1) & (F.col("before") == 1)).alias("kept"),
        )
        .where((F.col("entered") + F.col("kept")) > 0)
    )
