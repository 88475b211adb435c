"""Nightly runs over landed rows, the daily job, settling times and ranges of days, against plain recounts.

All log rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from adrecs import schemas as S
from adrecs.operators import ranges, upsert
from adrecs.operators.settling import ranking_settling_time
from adrecs.plans import daily, refresh
from adrecs.sources.models import create_model_table, read_model

FIRST = dt.date(2024, 12, 1)
NIGHTS = [FIRST + dt.timedelta(days=i) for i in (1, 2, 4)]


def _logs(spark, seed=1, rows=900):
    """Ads and views of three advertisers over four days, landing up to three days later; "C" is never listed."""
    rng = random.Random(seed)
    ads, views = [], []
    for _ in range(rows):
        day = FIRST + dt.timedelta(days=rng.randrange(4))
        landed = dt.datetime.combine(day, dt.time(rng.randrange(24)), tzinfo=dt.timezone.utc) + dt.timedelta(days=rng.choice([0, 0, 0, 1, 3]))
        who, what = rng.choice("AAABC"), f"p{rng.randrange(28):02d}"
        ads.append((who, what, rng.choice(["click", "impression", "impression", "other"]), str(day), landed))
        views.append((who, what, str(day), landed))
    views.append(("A", "p00", str(FIRST), None))
    return spark.createDataFrame(ads, S.ADS_VIEWS_RAW), spark.createDataFrame(views, S.PRODUCT_VIEWS_RAW)


def _ids(spark, names="AB"):
    return spark.createDataFrame([(n,) for n in names], S.ADVERTISER_IDS)


def _given(spark, folder):
    """Stored tables with a product that no ranking has and one that rankings may replace."""
    tables = f"{folder}/ctr", f"{folder}/views"
    rows = {S.TOP_CTR: [("A", "old", 0.5, FIRST), ("A", "p01", 9.0, FIRST)], S.TOP_PRODUCT: [("A", "old", 5, FIRST), ("B", "p01", 900, FIRST)]}
    for model, table in zip(rows, tables, strict=True):
        create_model_table(spark, table, model)
        upsert.write_model_partitions(spark.createDataFrame(rows[model], model.schema), table, model)
    return tables


def _content(spark, tables):
    return {tuple(r) for r in refresh.tagged_models(spark, *tables).collect()}


def test_the_daily_job_replaces_its_outputs_and_survives_stops(spark, scratch, monkeypatch):
    ads, views = _logs(spark, 3, 300)
    clean, broken = _given(spark, f"{scratch}/clean"), _given(spark, f"{scratch}/broken")

    def run(tables, name, logs=(ads, views)):
        rows = daily.daily_recommendations(spark, *logs, _ids(spark), *tables, f"{scratch}/{name}/work", FIRST).collect()
        return {(r.date, r.advertiser_id, r.model): r.recommendations for r in rows}

    found = run(clean, "clean")
    stored = [r for r in read_model(spark, clean[1], S.TOP_PRODUCT).collect() if r.advertiser_id == "A" and r.date == FIRST]
    assert found[FIRST, "A", "TopProduct"] == [r.product_id for r in sorted(stored, key=lambda r: (-r.views, r.product_id))]
    assert "old" in found[FIRST, "A", "TopCTR"]

    for module, step in ((daily, "write_filtered_logs"), (daily, "staged_list"), (upsert, "write_model_partitions"), (upsert, "touch")):
        real = getattr(module, step)

        def stop(*args, real=real, step=step):
            if step == "write_model_partitions":
                real(args[0].where("advertiser_id = 'B'"), *args[1:])  # days half written
            raise RuntimeError("stopped")

        monkeypatch.setattr(module, step, stop)
        with pytest.raises(RuntimeError):
            run(broken, "broken")
        monkeypatch.setattr(module, step, real)
    assert run(broken, "broken") == found == run(clean, "clean")
    assert _content(spark, broken) == _content(spark, clean)

    run(clean, "clean", (ads.where("product_id < 'p03'"), views.where("product_id < 'p03'")))
    for place in ("filtered/ads_views", "filtered/product_views"):
        assert {r.product_id for r in spark.read.parquet(f"{scratch}/clean/work/{place}").collect()} == {"p00", "p01", "p02"}
    assert spark.read.option("header", True).csv(f"{scratch}/clean/work/lists/top_products").where("product_id > 'p02'").count() == 0


def test_settling_times_equal_a_replay_of_every_landing_date(spark):
    ads, views = _logs(spark, 4, 700)
    views = views.where("received_at IS NOT NULL")
    expected = Counter()
    for model, rank, log in (("TopCTR", refresh.top_ctr, ads), ("TopProduct", refresh.top_products, views)):
        after = []
        for n in range(8):
            until = dt.datetime.combine(FIRST + dt.timedelta(days=n + 1), dt.time(0), tzinfo=dt.timezone.utc)
            lists = defaultdict(list)
            for r in sorted(rank(log.where(log.received_at < until), _ids(spark)).collect(), key=lambda r: r.rank):
                lists[r.advertiser_id, r.date].append(r.product_id)
            after.append(lists)
        for key, final in after[-1].items():
            n = max(i for i in range(8) if i == 0 or after[i - 1].get(key) != final)
            expected[model, n - (key[1] - FIRST).days] += 1
    found = ranking_settling_time(ads, views, _ids(spark)).collect()
    assert {(r.model, r.lag_days): r.lists for r in found} == expected
    last = {model: max(r.lag_days for r in found if r.model == model) for model in ("TopCTR", "TopProduct")}
    assert all(r.settled_share == 1 for r in found if r.lag_days == last[r.model])


def test_products_over_ranges_of_days(spark, scratch):
    _, views = _logs(spark, 5, 600)
    many = [("A", f"x{i}", str(FIRST), None) for i in range(9000)] * 2
    views = views.union(spark.createDataFrame(many, S.PRODUCT_VIEWS_RAW))
    day_ranges = [(FIRST, FIRST), (FIRST, FIRST + dt.timedelta(days=3)), (FIRST, FIRST), (FIRST + dt.timedelta(days=2), FIRST + dt.timedelta(days=9))]
    products = defaultdict(set)
    for r in views.collect():
        for a, b in day_ranges:
            if r.advertiser_id in "AB" and str(a) <= r.date <= str(b):
                products[a, b, r.advertiser_id].add(r.product_id)
    for batch, rows in (("1", views.where("product_id < 'p10'")), ("2", views.where("product_id >= 'p10'")), ("2", views.where("product_id >= 'p10'"))):
        ranges.extend_view_summaries(rows, f"{scratch}/summaries", batch)
    found = {tuple(r)[:3]: r.products_estimate for r in ranges.products_viewed_in_ranges(spark, f"{scratch}/summaries", _ids(spark), day_ranges).collect()}
    assert found.keys() == products.keys()
    assert all(abs(found[k] - len(products[k])) <= 0.05 * len(products[k]) for k in found)

    ctr = spark.createDataFrame([("A", p, 0.1, FIRST + dt.timedelta(days=d)) for p, d in (("p", 0), ("p", 1), ("q", 1), ("r", 3))], S.TOP_CTR_MODEL)
    held = spark.createDataFrame([("A", p, 1, FIRST + dt.timedelta(days=d)) for p, d in (("q", 0), ("r", 0), ("s", 9))], S.TOP_PRODUCTS_MODEL)
    overlap = {tuple(r) for r in ranges.model_overlap_in_ranges(ctr, held, day_ranges).collect()}
    assert overlap == {(*day_ranges[0], "A", 1, 2, 0), (*day_ranges[1], "A", 3, 2, 2), (*day_ranges[3], "A", 1, 1, 0)}
