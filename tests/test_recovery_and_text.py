"""Restarts lose no rows, and ids pass through text files as they are."""

from __future__ import annotations

import datetime as dt

import pytest

from adrecs import jobs
from adrecs import schemas as S
from adrecs.operators import audit, logs
from adrecs.plans import refresh
from adrecs.sources.files import read_csv_text
from adrecs.streaming import pipelines

FIRST = dt.datetime(2024, 12, 10, 1, tzinfo=dt.timezone.utc)
SECOND = dt.datetime(2024, 12, 10, 5, tzinfo=dt.timezone.utc)


def _views(spark, rows):
    return spark.createDataFrame(rows, S.PRODUCT_VIEWS_RAW)


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], S.ADVERTISER_IDS)


def test_rows_landing_between_a_stopped_run_and_its_repeat_are_ranked_later(spark, scratch, monkeypatch):
    ads = spark.createDataFrame([], S.ADS_VIEWS_RAW)
    early = _views(spark, [("A", "p1", "2024-12-10", FIRST)])
    later = _views(spark, [("A", "p1", "2024-12-10", FIRST), ("A", "p2", "2024-12-10", SECOND)])
    tables = f"{scratch}/ctr", f"{scratch}/products"

    def run(views, folder):
        return refresh.incremental_refresh_models(spark, ads, views, _ids(spark, "A"), *tables, f"{scratch}/{folder}", f"{scratch}/state")

    real = refresh.upsert_both
    stop = lambda *a, **k: (real(*a, **k), (_ for _ in ()).throw(RuntimeError("stopped")))
    monkeypatch.setattr(refresh, "upsert_both", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        run(early, "one")
    monkeypatch.setattr(refresh, "upsert_both", real)
    run(later, "one")
    rows = run(later, "two").where("model = 'TopProduct'").collect()
    assert sorted((r.advertiser_id, r.product_id) for r in rows) == [("A", "p1"), ("A", "p2")]


def test_a_new_checkpoint_does_not_take_over_another_streams_batches(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/work/batches/000000000000/increments")
    with pytest.raises(ValueError, match="another checkpoint"):
        pipelines._check_same_stream(spark, f"{scratch}/work", f"{scratch}/checkpoint")
    pipelines._check_same_stream(spark, f"{scratch}/unused", f"{scratch}/checkpoint")


def test_ids_pass_through_a_staged_list_unchanged(spark, scratch):
    # Made-up ids with everything that a text file could mistake for its own marks.
    ids = ["a,b", 'say "x", y', "end\\", "two\nlines", "", " padded "]
    _views(spark, [("A", i, "2024-12-10", FIRST) for i in ids]).write.parquet(f"{scratch}/t/product_views.parquet")
    _ids(spark, "A").write.parquet(f"{scratch}/t/advertiser_ids.parquet")
    for _ in range(2):  # the second run replaces the first
        rows = jobs.top_products(spark, f"{scratch}/t", f"{scratch}/list").collect()
        assert sorted(r.product_id for r in rows) == sorted(ids)


def test_doubled_quotes_in_a_csv_log_are_one_field(spark, tmp_path):
    (tmp_path / "log.csv").write_text('advertiser_id,product_id\nA,"q""x, y"\nB\\,p\n')
    assert [tuple(r) for r in read_csv_text(spark, f"file://{tmp_path}/log.csv").collect()] == [("A", 'q"x, y'), ("B\\", "p")]


def test_lookups_need_only_the_stored_tables_and_see_new_days(spark, scratch):
    def store(day):
        rows = [("A", "p1", 0.5, day), ("B'; --", "p2", 0.5, day)]
        spark.createDataFrame(rows, S.TOP_CTR_MODEL).write.mode("append").parquet(f"{scratch}/t/top_ctr_model.parquet")
        rows = [("A", "p1", 5, day)]
        spark.createDataFrame(rows, S.TOP_PRODUCTS_MODEL).write.mode("append").parquet(f"{scratch}/t/top_products_model.parquet")

    store(dt.date(2024, 12, 10))
    assert jobs.lookup_day(spark, f"{scratch}/t") == dt.date(2024, 12, 7)
    store(dt.date(2024, 12, 13))
    assert {r.advertiser_id for r in jobs.recommendations(spark, f"{scratch}/t").collect()} == {"A", "B'; --"}
    one = jobs.history_for_advertiser(spark, f"{scratch}/t", dt.date(2024, 12, 20), "B'; --").collect()
    assert [tuple(r) for r in one] == [("B'; --", dt.date(2024, 12, 13), "TopCTR", "p2")]
    assert jobs.history_for_advertiser(spark, f"{scratch}/t", advertiser="nobody").count() == 0


def test_an_empty_log_has_no_defects(spark):
    ads, views = spark.createDataFrame([], S.ADS_VIEWS_RAW), spark.createDataFrame([], S.PRODUCT_VIEWS_RAW)
    for row in logs.log_quality_summary(ads, views, _ids(spark, "A")).collect():
        assert (row["rows"], row.null_advertiser, row.null_product, row.bad_date, row.repeated) == (0, 0, 0, 0, 0)


def test_preview_keeps_what_stale_rows_lists(spark, data_dir):
    t = jobs.TableFolder(f"{data_dir}/sf0.001")
    tables = t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark), t.top_ctr_model(spark), t.top_products_model(spark)
    stale = {r["model"]: r["count"] for r in audit.stale_stored_rows(*tables).groupBy("model").count().collect()}
    assert {r.model: r.kept for r in audit.refresh_preview(*tables).collect()} == stale
