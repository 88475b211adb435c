"""Ranking rules on hand-built logs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators import counts, ranking
from fixtures import AS_OF, active_df, ads_df, views_df

D = dt.date(2024, 12, 10)


def test_top_ctr_rules(spark):
    rows = ranking.top_ctr(ads_df(spark), active_df(spark)).collect()
    got = sorted((r.advertiser_id, r.product_id, r.date, r.clicks, r.impressions, r.ctr, r.rank) for r in rows)
    assert got == [
        ("A", "p0", D, 2, 8, 0.25, 2),
        ("A", "p1", D, 1, 4, 0.25, 3),
        ("A", "p2", D, 2, 1, 2.0, 1),
        ("A", "p3", D, 1, None, 0.0, 4),
    ]


def test_top_ctr_schema(spark):
    df = ranking.top_ctr(ads_df(spark), active_df(spark))
    assert df.schema.simpleString() == (
        "struct<advertiser_id:string,product_id:string,date:date,clicks:bigint,"
        "impressions:bigint,ctr:double,rank:int>"
    )


def test_top_products_rules(spark):
    rows = ranking.top_products(views_df(spark), active_df(spark)).where(F.col("date") == F.lit(D)).collect()
    got = sorted((r.advertiser_id, r.product_id, r.views, r.rank) for r in rows)
    # B's empty product id is text, not a missing value, so it is ranked.
    assert got == [("A", "p1", 3, 1), ("A", "p2", 1, 3), ("A", "p4", 3, 2), ("B", "", 1, 2), ("B", "p1", 2, 1)]


def test_cut_at_twenty_falls_inside_tie(spark):
    views = [("A", f"q{i:02d}", "2024-12-10", 1) for i in range(25)]
    df = ranking.top_products(views_df(spark, views), active_df(spark))
    assert sorted(r.product_id for r in df.collect()) == [f"q{i:02d}" for i in range(20)]
    ties = ranking.ties_at_cut(ads_df(spark, []), views_df(spark, views), active_df(spark)).collect()
    assert [(t.model, t.metric, t.tied, t.kept) for t in ties] == [("TopProduct", 1.0, 25, 20)]


def test_row_order_and_partitioning_do_not_matter(spark):
    ads = ads_df(spark)
    base = sorted(ranking.top_ctr(ads, active_df(spark)).collect())
    shuffled = ads.repartition(7).orderBy(F.rand(seed=3))
    assert sorted(ranking.top_ctr(shuffled, active_df(spark)).collect()) == base


def test_daily_counts_ignore_active_list(spark):
    rows = counts.daily_ad_counts(ads_df(spark)).collect()
    keys = {(r.advertiser_id, r.product_id) for r in rows}
    assert ("Z", "p1") in keys and ("a", "p7") in keys and ("A ", "p7") in keys
    assert ("A", "p5") not in keys  # only exact types count
    assert ("A", "p6") not in keys  # no valid day


def test_weekly_top_products_window(spark):
    df = ranking.weekly_top_products(views_df(spark), active_df(spark), AS_OF)
    got = {(r.advertiser_id, r.product_id): r.views for r in df.collect()}
    # The seven days ending 12-10 run from 12-04: p7 (12-03), p8 (12-02) and p9 (12-11) fall outside.
    assert got == {("A", "p1"): 3, ("A", "p4"): 3, ("A", "p2"): 1, ("B", "p1"): 2, ("B", ""): 1}


def test_ctr_candidates_law(spark, data_dir):
    from adrecs.sources.catalog import TableFolder

    t = TableFolder(f"{data_dir}/sf0.001")
    cand = ranking.ctr_candidates(t.ads_views(spark), t.advertiser_ids(spark))
    top = ranking.top_ctr(t.ads_views(spark), t.advertiser_ids(spark))
    assert sorted(cand.where("rank <= 20").collect()) == sorted(top.collect())
    per_day = top.groupBy("advertiser_id", "date").count().agg(F.max("count")).first()[0]
    assert per_day <= 20


@pytest.mark.parametrize("text,expected", [
    ("2024-12-10", D), ("2024-12-10 23:59:59", D), ("2024-12-10T08:00", D), ("2024-12-10 08:00:00.123", D),
    ("2024-02-30", None), ("n/a", None), ("31/12/2024", None), ("2024-12-10 25:00:00", None),
    ("2024-12-10x", None), (" 2024-12-10", None), ("2024-12-10\n", None), ("0000-01-01", None), (None, None),
])
def test_parse_day(spark, text, expected):
    from adrecs.functions.dates import parse_day

    got = spark.createDataFrame([(text,)], "t string").select(parse_day("t").alias("d")).first().d
    assert got == expected


def test_large_list_path_gives_the_same_rows(spark, data_dir):
    """Without a broadcast the list is joined salted after aggregation; results must not change."""
    from adrecs.operators import logs
    from adrecs.operators.active import ActiveList
    from adrecs.sources.catalog import TableFolder
    from compare import bag

    t = TableFolder(f"{data_dir}/odd")
    ads, views, ids = t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark)
    small, large = ActiveList(ids), ActiveList(ids, limit=0)
    assert small.broadcast and not large.broadcast
    for job in (
        lambda a: ranking.top_ctr(ads, a),
        lambda a: ranking.top_products(views, a),
        lambda a: logs.filter_active_logs(ads, views, a),
        lambda a: ranking.weekly_top_ctr(ads, a, "2026-04-05"),
    ):
        assert bag(job(large).collect()) == bag(job(small).collect())


def test_lists_over_time_repeat_no_counts_for_later_moments(spark):
    day = dt.date(2024, 12, 1)
    rows = [("A", "p1", day, 1, 1, 1), ("A", "p2", day, 1, 1, 2), ("A", "p1", day, 2, 0, 3)]
    counts = spark.createDataFrame(rows, "advertiser_id string, product_id string, date date, run int, clicks long, impressions long")
    found = ranking.lists_over_time(counts, S.TOP_CTR, ["clicks", "impressions"], "run", k=1)
    # p2 gets first place without new rows, as the rate of p1 falls.
    lists = found.first()["lists"]
    assert [(e["moment"], [r["product_id"] for r in e["best"]]) for e in lists] == [(1, ["p1"]), (2, ["p2"])]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
