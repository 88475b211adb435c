"""Reports over the small made-up logs, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from adrecs import schemas as S
from adrecs.operators import audit, logs, ranking, reports, stored
from adrecs.plans import refresh
from adrecs.sources.models import read_model
from fixtures import LANDED, active_df, ads_df, views_df

D2, D3, D10, D11 = (dt.date(2024, 12, d) for d in (2, 3, 10, 11))
LANDED_TEXT = dt.datetime(2024, 12, 10, 23, 0)


@pytest.fixture(scope="module")
def tables(spark):
    return ads_df(spark), views_df(spark), active_df(spark)


@pytest.fixture(scope="module")
def models(spark):
    """Made-up stored tables of both models."""
    ctr = [("A", "p1", 0.5, D10), ("A", "p2", 0.9, D10), ("A", "p1", 0.5, D11), ("B", "p1", 0.1, D10)]
    views = [("A", "p3", 3, D10), ("A", "p1", 3, D10), ("A", "p9", 1, D11)]
    return spark.createDataFrame(ctr, S.TOP_CTR.schema), spark.createDataFrame(views, S.TOP_PRODUCT.schema)


def same(df, expected):
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(expected, key=repr)


def test_traffic_by_advertiser(tables):
    unlisted = [("ads_views", a, 1) for a in ("a", "A ", "Z", None)] + [("product_views", "Z", 9)]
    same(logs.inactive_advertiser_traffic(*tables), unlisted)
    same(logs.active_advertisers_without_traffic(*tables), [("C",)])
    same(
        logs.advertiser_traffic_share(*tables),
        [("ads_views", a, 1, 1 / 33, False) for a in ("a", "A ", "Z", None)]
        + [("ads_views", "A", 29, 29 / 33, True), ("product_views", "A", 11, 11 / 23, True)]
        + [("product_views", "B", 3, 3 / 23, True), ("product_views", "Z", 9, 9 / 23, False)],
    )


def test_input_quality(tables):
    ads, views, _ = tables
    same(logs.unmatched_event_types(ads), [("Click", 1), (" click", 1)])
    same(
        logs.log_quality_summary(*tables),
        [("ads_views", 33, 1, 1, 2, 1, 2, 3, 16), ("product_views", 23, 0, 0, 1, 3, None, 9, 13)],
    )
    repeated_ads = [("p0", "click", 2), ("p0", "impression", 8), ("p1", "impression", 4), ("p2", "click", 2), ("p4", "impression", 5)]
    repeated_views = [("A", "p1", "2024-12-10", 3), ("A", "p4", "2024-12-10T08:00:00", 3), ("B", "p1", "2024-12-10", 2), ("Z", "p1", "2024-12-10", 9)]
    same(
        logs.duplicate_log_rows(ads, views),
        [("ads_views", "A", p, t, "2024-12-10", LANDED_TEXT, n) for p, t, n in repeated_ads]
        + [("product_views", a, p, None, d, LANDED_TEXT, n) for a, p, d, n in repeated_views],
    )


def test_landing(tables):
    ads, views, _ = tables
    late = [(D10, 0, 19), (D3, 7, 1), (D2, 8, 1), (D11, -1, 1)]
    same(logs.late_arrivals(ads, views), [("ads_views", D10, 0, 31)] + [("product_views", *x) for x in late])
    touched = [("A", D10, 33), ("A", D3, 1), ("A", D2, 1), ("A", D11, 1), ("B", D10, 3)]
    same(logs.dates_touched_since(*tables, LANDED - dt.timedelta(seconds=1)), touched)
    same(logs.dates_touched_since(*tables, LANDED), [])


def test_clicks(tables):
    ads, _, listed = tables
    same(ranking.clicks_without_impressions(ads, listed), [("A", "p3", D10, 1)])
    same(ranking.ctr_above_one(ads, listed), [("A", "p2", D10, 2, 1, 2.0)])
    same(ranking.top_advertisers_by_clicks(ads, listed, D3, D10), [("A", 6, 18)])
    viewed_only = [("A", D3, 0, 0, 1, None), ("A", D2, 0, 0, 1, None), ("A", D11, 0, 0, 1, None), ("B", D10, 0, 0, 3, None)]
    same(logs.advertiser_daily_summary(*tables), [("A", D10, 18, 6, 7, 6 / 18), *viewed_only])


def test_stored_lists(spark, tables, models):
    same(reports.model_agreement_by_day(*models), [("A", D10, 2, 2, 1, 1 / 3), ("A", D11, 1, 1, 0, 0.0), ("B", D10, 1, 0, 0, 0.0)])
    lists = [("TopCTR", D10, ["p2", "p1"]), ("TopCTR", D11, ["p1"]), ("TopProduct", D10, ["p1", "p3"]), ("TopProduct", D11, ["p9"])]
    same(reports.recommendations_by_day(*models), [("A", *x) for x in lists] + [("B", "TopCTR", D10, ["p1"])])
    days = [("TopCTR", "A", "p1", 2, D10, D11), ("TopCTR", "A", "p2", 1, D10, D10), ("TopCTR", "B", "p1", 1, D10, D10)]
    days += [("TopProduct", "A", "p1", 1, D10, D10), ("TopProduct", "A", "p3", 1, D10, D10), ("TopProduct", "A", "p9", 1, D11, D11)]
    same(stored.product_days_in_top_list(*models, D10, D11), days)
    same(audit.catalog_coverage(*tables[1:], *models), [("A", 6, 4, 3), ("B", 2, 1, 1)])
    many = spark.createDataFrame([("A", f"p{i}", 0.5, D10) for i in range(21)] + [("B", f"p{i}", 0.5, D10) for i in range(20)], S.TOP_CTR.schema)
    same(stored.stored_days_over_limit(many, models[1]), [("TopCTR", "A", D10, 21)])


def test_backfill_ranks_only_the_chosen_days(spark, tables, scratch):
    refresh.refresh_models(spark, *tables, f"{scratch}/ctr", f"{scratch}/views", f"{scratch}/run", dates=[D3, D11])
    same(read_model(spark, f"{scratch}/ctr", S.TOP_CTR), [])
    same(read_model(spark, f"{scratch}/views", S.TOP_PRODUCT).select(*S.KEY, "views"), [("A", "p7", D3, 1), ("A", "p9", D11, 1)])


def test_rows_after_a_day(models):
    later = [("TopCTR", "A", "p1", D11, 0.5), ("TopProduct", "A", "p9", D11, 1.0)]
    same(stored.future_dated_stored_rows(*models, D10), later)


def test_stale_rows(tables, models):
    """Of ranked days, only stored products that a new ranking no longer holds are stale."""
    same(audit.stale_stored_rows(*tables, *models), [("TopProduct", "A", "p3", D10, 3.0)])


def test_missing_lists(tables, models):
    """Days with clicked or viewed products but no stored list, with the number of those products."""
    ctr, views = models
    missing = [("TopProduct", "A", D3, 1), ("TopProduct", "A", D2, 1), ("TopProduct", "B", D10, 2)]
    same(audit.missing_stored_lists(*tables, ctr, views), missing)
    same(audit.missing_stored_lists(*tables, ctr.where("date > '2024-12-10'"), views), [("TopCTR", "A", D10, 4), *missing])


def test_drift_of_stored_values(tables, models):
    changed = [("TopCTR", "A", "p1", D10, 0.5, 0.25), ("TopCTR", "A", "p2", D10, 0.9, 2.0)]
    gone = [("TopCTR", "A", "p1", D11, 0.5, None), ("TopCTR", "B", "p1", D10, 0.1, None), ("TopProduct", "A", "p3", D10, 3.0, None)]
    same(audit.stored_vs_recomputed_drift(*tables[:2], *models), changed + gone)
