"""Changes of level are found in made-up traffic, and only there."""

from __future__ import annotations

import datetime as dt

import numpy as np

from adrecs.operators.levels import traffic_levels

SUMMARY = "advertiser_id string, date date, impressions bigint, clicks bigint, views bigint"
FIRST = dt.date(2024, 11, 4)
DAYS = 42


def _found(spark, scratch, series):
    """The first days of the stretches of each measure and advertiser; checks that stretches cover all."""
    rows = [
        (advertiser, FIRST + dt.timedelta(day), *map(int, counts[:, day]))
        for advertiser, counts in series.items() for day in range(DAYS) if counts[:, day].any()
    ]
    last = FIRST + dt.timedelta(DAYS - 1)
    out = traffic_levels(spark, spark.createDataFrame(rows, SUMMARY), FIRST, last, scratch).collect()
    stretches = {}
    for r in sorted(out, key=lambda r: r.first_date):
        stretches.setdefault((r.measure, r.advertiser_id), []).append(r)
        assert r.daily_mean == r.total / ((r.last_date - r.first_date).days + 1)
    for (measure, advertiser), found in stretches.items():
        assert sum(r.total for r in found) == series[advertiser][["impressions", "clicks", "views"].index(measure)].sum()
        assert found[0].first_date == FIRST and found[-1].last_date == last
        assert all(b.first_date - a.last_date == dt.timedelta(1) for a, b in zip(found, found[1:]))
    return {key: [(r.first_date - FIRST).days for r in found] for key, found in stretches.items()}


def test_shared_rhythm_and_growth_are_not_changes(spark, scratch):
    draw = np.random.default_rng(3)
    day = np.arange(DAYS)
    shared = np.where(day % 7 >= 5, 0.6, 1.15) * (1 + 0.01 * day)
    series, changes = {}, {}
    for n in range(120):
        level = np.full((3, DAYS), 10 ** draw.uniform(1.9, 3.2))
        if n % 4 == 0:
            changes[f"a{n}"] = at = int(draw.integers(14, DAYS - 13))
            level[:, at:] *= 0.5 if n % 8 else 2
        series[f"a{n}"] = draw.poisson(level * shared)
    found = _found(spark, scratch, series)
    steady = [starts for (_, advertiser), starts in found.items() if advertiser not in changes]
    assert sum(len(starts) > 1 for starts in steady) <= len(steady) / 100
    caught = [any(abs(s - changes[a]) <= 1 for s in starts[1:]) for (_, a), starts in found.items() if a in changes]
    assert np.mean(caught) >= 0.95


def test_one_advertiser_whose_clicks_stop(spark, scratch):
    counts = np.random.default_rng(4).poisson(60, (3, DAYS))
    counts[1, 20:] = 0
    counts[2] = 0
    assert _found(spark, scratch, {"A": counts}) == {("impressions", "A"): [0], ("clicks", "A"): [0, 20]}


def test_no_traffic(spark, scratch):
    assert _found(spark, scratch, {}) == {}
