"""Streams over landing folders: a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt

import pytest

from adrecs import schemas as S
from adrecs.operators import ranking
from adrecs.streaming import pipelines as P
from adrecs.sources.files import folder_names
from adrecs.streaming.tables import BatchCounts
from fixtures import ADS, active_df, ads_df, views_df

CAUGHT_UP = {"availableNow": True}


def _land(spark, folder, rows, name):
    ads_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_ranker_restart_and_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    first, second = ADS[:6], ADS[6:]
    # A made-up row for an old day that lands last.
    late = [("A", "p9", "click", "2024-12-01", 3)]
    _land(spark, landing, first, "drop=1")
    listed = P.frozen_active_list(active_df(spark))
    tables = P.RankerTables(counts=f"{scratch}/counts", work=f"{scratch}/work", lists=f"{scratch}/lists")

    def run():
        stream = P.read_log_stream(spark, f"{landing}/*", S.ADS_VIEWS_RAW, max_files_per_trigger=1)
        P.run_until_caught_up([P.start_ad_ranker(spark, stream, listed, tables, f"{scratch}/ckpt", CAUGHT_UP)])

    run()
    _land(spark, landing, second, "drop=2")
    _land(spark, landing, late, "drop=3")
    run()
    got = sorted(P.read_table(spark, tables.lists, P.TOP_CTR_LIST).collect())
    expected = sorted(ranking.top_ctr(ads_df(spark, ADS + late), active_df(spark)).collect())
    assert got == expected
    assert any(r.date == dt.date(2024, 12, 1) for r in got)


def test_hourly_landing_counts(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, ADS, "drop=1")
    stream = P.read_log_stream(spark, f"{landing}/*", S.ADS_VIEWS_RAW)
    views = spark.readStream.schema(S.PRODUCT_VIEWS_RAW).parquet(f"{landing}/*").where("false").drop("type")
    q = P.start_hourly_landing(spark, stream, views, f"{scratch}/hourly", f"{scratch}/work", f"{scratch}/ckpt", CAUGHT_UP)
    P.run_until_caught_up([q])
    rows = P.read_table(spark, f"{scratch}/hourly", P.HOURLY_LANDING).collect()
    total = sum(n for *_, n in ADS)
    assert [(r.source, r.rows) for r in rows] == [("ads_views", total)]
    assert rows[0].window_start == dt.datetime(2024, 12, 10, 23, 0)
    assert rows[0].late_rows == 0


def test_batch_that_fails_midway_is_applied_once(spark, scratch, monkeypatch):
    """A batch stopped after merging its counts is re-run after restart without counting twice."""
    from adrecs.streaming import tables as T

    landing = f"{scratch}/landing"
    _land(spark, landing, ADS, "drop=1")
    listed = P.frozen_active_list(active_df(spark))
    tables = P.RankerTables(counts=f"{scratch}/counts", work=f"{scratch}/work", lists=f"{scratch}/lists")
    real = T.rewrite_dates

    def stop_before_lists(spark_, table, schema, dates, compute, batch_dir, name, order):
        if name == "lists":
            raise RuntimeError("stopped")
        return real(spark_, table, schema, dates, compute, batch_dir, name, order)

    def start():
        stream = P.read_log_stream(spark, f"{landing}/*", S.ADS_VIEWS_RAW)
        return P.start_ad_ranker(spark, stream, listed, tables, f"{scratch}/ckpt", CAUGHT_UP)

    monkeypatch.setattr(P, "rewrite_dates", stop_before_lists)
    q = start()
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(P, "rewrite_dates", real)
    P.run_until_caught_up([start()])
    got = sorted(P.read_table(spark, tables.lists, P.TOP_CTR_LIST).collect())
    assert got == sorted(ranking.top_ctr(ads_df(spark), active_df(spark)).collect())
    counts = {(r.product_id, r.date): (r.clicks, r.impressions) for r in P.read_counts(spark, tables.counts, P.AD_COUNTS).collect()
              if r.advertiser_id == "A"}
    assert counts[("p0", dt.date(2024, 12, 10))] == (2, 8)


def test_counts_are_merged_now_and_then(spark, scratch):
    """Sums stay right over merges and a repeated batch, and old folders go."""
    day = dt.date(2024, 12, 10)
    counts = BatchCounts(spark, scratch, P.VIEW_COUNTS, merge_every=2)
    for batch in range(6):
        for _ in range(1 + (batch == 3)):  # the fourth batch is repeated
            counts.add(spark.createDataFrame([("A", "p1", day, 10**batch)], P.VIEW_COUNTS), batch)
        counts.merge(batch)
        expected = int("1" * (batch + 1))
        assert [tuple(r) for r in P.read_counts(spark, scratch, P.VIEW_COUNTS).collect()] == [("A", "p1", day, expected)]
    assert [n[-1] for n in folder_names(spark, scratch)] == ["4", "5", "3", "5"]


def test_view_ranker_restart(spark, scratch):
    """Views that land before and after a restart are ranked together; each batch adds one folder of counts."""
    landing = f"{scratch}/landing"
    listed = P.frozen_active_list(active_df(spark))
    tables = P.RankerTables(counts=f"{scratch}/counts", work=f"{scratch}/work", lists=f"{scratch}/lists")
    drops = [[("A", "p1", "2024-12-10", 2), ("Z", "p1", "2024-12-10", 5)], [("A", "p2", "2024-12-10", 3), ("A", "p1", "2024-12-10", 2)]]
    for i, rows in enumerate(drops):
        views_df(spark, rows).coalesce(1).write.parquet(f"{landing}/drop={i}")
        stream = P.read_log_stream(spark, f"{landing}/*", S.PRODUCT_VIEWS_RAW)
        P.run_until_caught_up([P.start_view_ranker(spark, stream, listed, tables, f"{scratch}/ckpt", CAUGHT_UP)])
    day = dt.date(2024, 12, 10)
    got = sorted(tuple(r) for r in P.read_table(spark, tables.lists, P.TOP_PRODUCTS_LIST).collect())
    assert got == [("A", "p1", day, 4, 1), ("A", "p2", day, 3, 2)]
    second = spark.read.schema(P.VIEW_COUNTS).parquet(f"{tables.counts}/batch-{1:012d}")
    assert sorted(tuple(r) for r in second.collect()) == [("A", "p1", day, 2), ("A", "p2", day, 3)]


def test_filter_and_quarantine_restart(spark, scratch):
    """Each landed row is written once, whether it lands before or after a restart."""
    landing = f"{scratch}/landing"
    listed = P.frozen_active_list(active_df(spark))
    views_df(spark, [("A", "p1", "2024-12-10", 2), ("Z", "p1", "2024-12-10", 1)]).write.parquet(f"{landing}/views/drop=0")
    drops = [[("A", "p0", "click", "2024-12-10", 2)], [("A", "p0", "click", "not-a-date", 3), ("Z", "p0", "click", "2024-12-10", 4)]]
    for i, rows in enumerate(drops):
        _land(spark, f"{landing}/ads", rows, f"drop={i}")
        ads = P.read_log_stream(spark, f"{landing}/ads/*", S.ADS_VIEWS_RAW)
        views = P.read_log_stream(spark, f"{landing}/views/*", S.PRODUCT_VIEWS_RAW)
        outs = f"{scratch}/ads", f"{scratch}/views"
        P.run_until_caught_up(P.start_filter_active(ads, views, listed, *outs, f"{scratch}/filter", CAUGHT_UP))
        P.run_until_caught_up(P.start_rejected(ads, views, f"{scratch}/bad", f"{scratch}/rejected", CAUGHT_UP))
    assert spark.read.parquet(outs[0]).groupBy("advertiser_id").count().collect() == [("A", 5)]
    assert spark.read.parquet(outs[1]).groupBy("advertiser_id").count().collect() == [("A", 2)]
    assert spark.read.parquet(f"{scratch}/bad/ads_views").count() == 3


def test_hourly_landing_restart(spark, scratch):
    """An hour's rows that land before and after a restart are counted together, late ones too."""
    landing = f"{scratch}/landing"
    views_df(spark, [("A", "p1", "2024-12-08", 1)]).write.parquet(f"{landing}/views/drop=0")
    drops = [[("A", "p0", "click", "2024-12-10", 2)], [("Z", "p0", "click", "2024-12-01", 3)]]
    for i, rows in enumerate(drops):
        _land(spark, f"{landing}/ads", rows, f"drop={i}")
        ads = P.read_log_stream(spark, f"{landing}/ads/*", S.ADS_VIEWS_RAW)
        views = P.read_log_stream(spark, f"{landing}/views/*", S.PRODUCT_VIEWS_RAW)
        folders = f"{scratch}/hourly", f"{scratch}/work", f"{scratch}/checkpoint"
        P.run_until_caught_up([P.start_hourly_landing(spark, ads, views, *folders, CAUGHT_UP)])
    got = P.read_table(spark, f"{scratch}/hourly", P.HOURLY_LANDING)
    hour = dt.datetime(2024, 12, 10, 23, 0)
    assert sorted(tuple(r) for r in got.select("source", "window_start", "rows", "late_rows").collect()) == [
        ("ads_views", hour, 5, 3),
        ("product_views", hour, 1, 1),
    ]
