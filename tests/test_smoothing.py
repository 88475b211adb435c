"""Smoothed click-through lists against a direct evaluation of their definition on made-up counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from adrecs.operators.smoothing import smoothed_top_ctr

COUNTS = "advertiser_id string, product_id string, date date, clicks bigint, impressions bigint"
FIRST = dt.date(2024, 12, 1)


def _score(rows, advertiser, day, clicks, impressions):
    products = {}
    for a, product, date, c, n in rows:
        if a == advertiser and date <= day:
            old = products.get(product, (0, 0))
            products[product] = (old[0] + c, old[1] + n)
    seen = [(c, n) for c, n in products.values() if n > 0]
    p = sum(c for c, _ in seen) / sum(n for _, n in seen) if seen else 0
    if p == 0:
        return 0.0

    def scatter(m):
        return sum((c - n * p) ** 2 / (n * p * (1 + n / m)) for c, n in seen)

    if len(seen) == 1 or scatter(float("inf")) <= len(seen) - 1:
        return p
    low, high = 1e-12, 1e15
    for _ in range(300):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if scatter(middle) < len(seen) - 1 else (low, middle)
    return (clicks + low * p) / (impressions + low)


def _made_up_counts():
    draw = random.Random(5)
    rows = []
    for advertiser, spread in (("even", 0.0), ("uneven", 0.3), ("hidden", 0.1)):
        for number in range(30):
            rate = 0.05 + spread * draw.random()
            for day in range(6):
                if draw.random() < 0.6:
                    shown = 0 if advertiser == "hidden" else draw.choice([0, 1, 5, 80])
                    clicks = sum(draw.random() < rate for _ in range(max(shown, 2)))
                    if clicks or shown:
                        rows.append((advertiser, f"p{number:02}", FIRST + dt.timedelta(day), clicks, shown))
    return rows


def test_scores_follow_the_definition(spark):
    rows = _made_up_counts()
    out = smoothed_top_ctr(spark.createDataFrame(rows, COUNTS), k=1000).collect()
    assert len(out) == sum(r[3] > 0 for r in rows)
    for r in out:
        assert r.score == pytest.approx(_score(rows, r.advertiser_id, r.date, r.clicks, r.impressions or 0), rel=1e-9)
    for r in smoothed_top_ctr(spark.createDataFrame(rows, COUNTS), k=3).collect():
        better = [o for o in out if (o.advertiser_id, o.date) == (r.advertiser_id, r.date)
                  and (-o.score, -o.clicks, o.product_id) < (-r.score, -r.clicks, r.product_id)]
        assert r["rank"] == len(better) + 1 <= 3


def test_later_days_never_change_a_list(spark):
    rows = _made_up_counts()
    day = FIRST + dt.timedelta(2)
    whole = smoothed_top_ctr(spark.createDataFrame(rows, COUNTS)).where(f"date <= DATE'{day}'").collect()
    early = smoothed_top_ctr(spark.createDataFrame([r for r in rows if r[2] <= day], COUNTS)).collect()
    assert sorted(whole) == sorted(early)


def test_one_click_on_one_impression_does_not_rank_first(spark):
    rows = [("A", "lucky", FIRST, 1, 1), ("A", "proven", FIRST, 300, 1000), ("A", "weak", FIRST, 10, 1000)]
    rows += [("A", f"x{i}", FIRST, 100, 1000) for i in range(5)]
    assert smoothed_top_ctr(spark.createDataFrame(rows, COUNTS)).where("rank = 1").first().product_id == "proven"


def test_no_rows(spark):
    assert smoothed_top_ctr(spark.createDataFrame([], COUNTS)).collect() == []
