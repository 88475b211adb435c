"""Upserts and refreshes: nothing deleted, idempotent, restartable, day-scoped."""

from __future__ import annotations

import datetime as dt

import pytest

from adrecs import jobs
from adrecs import schemas as S
from adrecs.operators import upsert as upsert_mod
from adrecs.plans import refresh
from adrecs.sources.models import read_model
from fixtures import active_df, ads_df, views_df

D = "2024-12-10"


def _views(extra=()):
    rows = [("A", f"q{i:02d}", D, 1) for i in range(25)]
    return rows + list(extra)


def _stored_views(spark, table):
    return {(r.product_id): r.views for r in read_model(spark, table, S.TOP_PRODUCT).collect()}


def test_cut_and_stale_rows(spark, scratch):
    ctr, prod = f"{scratch}/ctr", f"{scratch}/prod"
    active = active_df(spark)
    refresh.refresh_models(spark, ads_df(spark, []), views_df(spark, _views()), active, ctr, prod, f"{scratch}/r1")
    first = _stored_views(spark, prod)
    assert sorted(first) == [f"q{i:02d}" for i in range(20)]
    refresh.refresh_models(spark, ads_df(spark, []), views_df(spark, _views()), active, ctr, prod, f"{scratch}/r2")
    assert _stored_views(spark, prod) == first
    more = _views([("A", "q00", D, 1), ("A", "q24", D, 1)])
    refresh.refresh_models(spark, ads_df(spark, []), views_df(spark, more), active, ctr, prod, f"{scratch}/r3")
    after = _stored_views(spark, prod)
    assert len(after) == 21 and after["q00"] == 2 and after["q24"] == 2 and after["q19"] == 1


def test_rerun_after_a_stop_gives_one_clean_run(spark, scratch, monkeypatch):
    active = active_df(spark)
    clean_ctr, clean_prod = f"{scratch}/clean_ctr", f"{scratch}/clean_prod"
    refresh.refresh_models(spark, ads_df(spark), views_df(spark), active, clean_ctr, clean_prod, f"{scratch}/clean")

    ctr, prod, run = f"{scratch}/ctr", f"{scratch}/prod", f"{scratch}/run"
    real = upsert_mod.write_model_partitions
    calls = {"n": 0}

    def stop_on_second_table(rows, path, model):
        calls["n"] += 1
        if model is S.TOP_PRODUCT:
            raise RuntimeError("stopped")
        return real(rows, path, model)

    monkeypatch.setattr(upsert_mod, "write_model_partitions", stop_on_second_table)
    with pytest.raises(RuntimeError):
        refresh.refresh_models(spark, ads_df(spark), views_df(spark), active, ctr, prod, run)
    monkeypatch.setattr(upsert_mod, "write_model_partitions", real)
    refresh.refresh_models(spark, ads_df(spark), views_df(spark), active, ctr, prod, run)
    for table, clean, model in ((ctr, clean_ctr, S.TOP_CTR), (prod, clean_prod, S.TOP_PRODUCT)):
        assert sorted(read_model(spark, table, model).collect()) == sorted(read_model(spark, clean, model).collect())


def test_refresh_is_idempotent_and_keeps_other_days(spark, scratch):
    ctr, prod = f"{scratch}/ctr", f"{scratch}/prod"
    old = [("A", "old", 9.0, dt.date(2030, 1, 1)), ("A", "p0", 0.5, dt.date(2024, 12, 10))]
    spark.createDataFrame(old, S.TOP_CTR_MODEL).write.partitionBy("date").parquet(ctr)
    once = refresh.refresh_models(spark, ads_df(spark), views_df(spark), active_df(spark), ctr, prod, f"{scratch}/a")
    once = sorted(once.collect())
    twice = refresh.refresh_models(spark, ads_df(spark), views_df(spark), active_df(spark), ctr, prod, f"{scratch}/b")
    assert sorted(twice.collect()) == once
    got = {(r.product_id, r.date): r.ctr for r in once if r.model == "TopCTR"}
    assert got[("old", dt.date(2030, 1, 1))] == 9.0 and got[("p0", dt.date(2024, 12, 10))] == 0.25


def test_refresh_for_no_dates_changes_nothing(spark, scratch):
    ctr, prod = f"{scratch}/ctr", f"{scratch}/prod"
    out = refresh.refresh_models(
        spark, ads_df(spark), views_df(spark), active_df(spark), ctr, prod, f"{scratch}/w", dates=[]
    )
    assert out.count() == 0


def test_incremental_from_the_beginning_equals_full_refresh(spark, scratch):
    full = refresh.refresh_models(
        spark, ads_df(spark), views_df(spark), active_df(spark), f"{scratch}/c1", f"{scratch}/p1", f"{scratch}/w1"
    )
    inc = refresh.incremental_refresh_models(
        spark, ads_df(spark), views_df(spark), active_df(spark), f"{scratch}/c2", f"{scratch}/p2", f"{scratch}/w2",
        f"{scratch}/state", since=dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc),
    )
    assert sorted(inc.collect()) == sorted(full.collect())
    assert refresh.last_run_moment(spark, f"{scratch}/state") is not None


def test_constraint_check_rejects_repeated_keys(spark):
    rows = [("A", "p", 1.0, dt.date(2024, 1, 1)), ("A", "p", 2.0, dt.date(2024, 1, 1)), (None, "q", 1.0, None)]
    df = spark.createDataFrame(rows, S.TOP_CTR_MODEL)
    with pytest.raises(upsert_mod.ConstraintViolation) as err:
        upsert_mod.check_model_rows(df, S.TOP_CTR)
    assert "duplicate_key" in str(err.value) and "null_advertiser_id" in str(err.value)


def test_replay_equals_nightly_refreshes_in_order(spark, scratch):
    """The replay equals running refresh_models night by night on the rows landed by then."""
    from adrecs import schemas as S2
    from fixtures import ADS, VIEWS

    def landed(day, hour):
        return dt.datetime(2024, 12, day, hour, tzinfo=dt.timezone.utc)

    # Made-up rows landing over three nights, including a late row for an old day.
    ads_rows = [(a, p, t, d, landed(10 + i % 3, 5)) for i, (a, p, t, d, n) in enumerate(ADS) for _ in range(n)]
    ads_rows += [("A", "p1", "click", "2024-12-10", landed(12, 1))] * 5
    ads_rows += [("A", "p0", "impression", "2024-12-10", landed(13, 1))] * 4
    view_rows = [(a, p, d, landed(10 + i % 2, 7)) for i, (a, p, d, n) in enumerate(VIEWS) for _ in range(n)]
    view_rows += [("A", "p4", "2024-12-10", landed(11, 9))] * 2
    ads = spark.createDataFrame(ads_rows, S2.ADS_VIEWS_RAW)
    views = spark.createDataFrame(view_rows, S2.PRODUCT_VIEWS_RAW)
    active = active_df(spark)
    stored = [("A", "p2", 7.0, dt.date(2024, 12, 10)), ("A", "zz", 1.0, dt.date(2024, 12, 10))]
    run_days = [dt.date(2024, 12, d) for d in (10, 11, 12)]

    seq_ctr, seq_prod = f"{scratch}/seq_ctr", f"{scratch}/seq_prod"
    spark.createDataFrame(stored, S2.TOP_CTR_MODEL).write.partitionBy("date").parquet(seq_ctr)
    for i, day in enumerate(run_days):
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
        bound = f"received_at < timestamp'{cutoff.strftime('%Y-%m-%d %H:%M:%S')}+00:00'"
        refresh.refresh_models(spark, ads.where(bound), views.where(bound), active, seq_ctr, seq_prod, f"{scratch}/s{i}")
    expected = sorted(refresh.tagged_models(spark, seq_ctr, seq_prod).collect())

    rep_ctr, rep_prod = f"{scratch}/rep_ctr", f"{scratch}/rep_prod"
    spark.createDataFrame(stored, S2.TOP_CTR_MODEL).write.partitionBy("date").parquet(rep_ctr)
    got = refresh.replay_daily_refreshes(spark, ads, views, active, rep_ctr, rep_prod, run_days, f"{scratch}/r")
    assert sorted(got.collect()) == expected


def test_failed_incremental_run_keeps_the_old_moment(spark, scratch, monkeypatch):
    state = f"{scratch}/state"
    start = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    args = (spark, ads_df(spark), views_df(spark), active_df(spark), f"{scratch}/c", f"{scratch}/p")

    def fail(*a, **k):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "upsert_model", fail)
    with pytest.raises(RuntimeError):
        refresh.incremental_refresh_models(*args, f"{scratch}/w1", state, since=start)
    assert refresh.last_run_moment(spark, state) is None
    monkeypatch.undo()
    refresh.incremental_refresh_models(*args, f"{scratch}/w1", state, since=start)
    assert refresh.last_run_moment(spark, state) is not None


def test_replay_without_run_days_changes_nothing(spark, scratch):
    ctr = f"{scratch}/ctr"
    spark.createDataFrame([("A", "p", 1.0, dt.date(2024, 1, 1))], S.TOP_CTR_MODEL).write.partitionBy("date").parquet(ctr)
    out = refresh.replay_daily_refreshes(
        spark, ads_df(spark), views_df(spark), active_df(spark), ctr, f"{scratch}/prod", [], f"{scratch}/w"
    )
    assert [(r.model, r.product_id) for r in out.collect()] == [("TopCTR", "p")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_preview_matches_the_refresh(spark, data_dir, scratch, folder):
    from adrecs.operators import audit, ranking
    from adrecs.sources.catalog import TableFolder
    from adrecs.sources.models import write_model_partitions

    t = TableFolder(f"{data_dir}/{folder}")
    ads, views, ids = t.ads_views(spark), t.product_views(spark), t.advertiser_ids(spark)
    preview = {r.model: r for r in audit.refresh_preview(ads, views, ids, t.top_ctr_model(spark), t.top_products_model(spark)).collect()}
    ctr, prod = f"{scratch}/ctr", f"{scratch}/prod"
    write_model_partitions(t.top_ctr_model(spark), ctr, S.TOP_CTR)
    write_model_partitions(t.top_products_model(spark), prod, S.TOP_PRODUCT)
    after = refresh.refresh_models(spark, ads, views, ids, ctr, prod, f"{scratch}/w")
    sizes = {r.model: r["count"] for r in after.groupBy("model").count().collect()}
    fresh = {"TopCTR": ranking.top_ctr(ads, ids).count(), "TopProduct": ranking.top_products(views, ids).count()}
    for model, row in preview.items():
        assert row.rows_after == sizes[model]
        assert row.inserted + row.updated + row.unchanged == fresh[model]


def test_daily_job_updates_the_callers_tables(spark, scratch):
    """Two nightly runs on the same stored tables; a lookup then sees the second ranking."""
    day = dt.date(2024, 12, 10)
    active_df(spark).write.parquet(f"{scratch}/in/advertiser_ids.parquet")
    views_df(spark, [("A", "p1", "2024-12-10", 3)]).write.parquet(f"{scratch}/in/product_views.parquet")
    ctr_table, products_table = f"{scratch}/{S.TOP_CTR.table}.parquet", f"{scratch}/{S.TOP_PRODUCT.table}.parquet"
    nights = [[("A", "p1", "click", "2024-12-10", 1), ("A", "p1", "impression", "2024-12-10", 4)],
              [("A", "p2", "click", "2024-12-10", 1), ("A", "p2", "impression", "2024-12-10", 2)]]
    for i, rows in enumerate(nights):
        ads_df(spark, rows).write.mode("append").parquet(f"{scratch}/in/ads_views.parquet")
        jobs.refresh_stored_tables(spark, f"{scratch}/in", ctr_table, products_table, f"{scratch}/run{i}")
    assert sorted(tuple(r) for r in read_model(spark, ctr_table, S.TOP_CTR).select(*S.KEY, "ctr").collect()) == [
        ("A", "p1", day, 0.25), ("A", "p2", day, 0.5)
    ]
    found = jobs.recommendations_for_advertiser(spark, scratch, as_of=day, advertiser="A").collect()
    assert "p2" in str(found) and str(found).index("p2") < str(found).index("p1")


def test_replay_scans_each_log_once(spark, scratch):
    """The replayed rankings read the staged counts, not the logs."""
    ads_df(spark).write.parquet(f"{scratch}/ads")
    views_df(spark).write.parquet(f"{scratch}/views")
    logs = spark.read.parquet(f"{scratch}/ads"), spark.read.parquet(f"{scratch}/views")
    for rows in refresh.replay_rankings(spark, *logs, active_df(spark), [dt.date(2024, 12, 10)], f"{scratch}/run"):
        files = rows.inputFiles()
        assert files and all("/run/counts/" in f for f in files)


def test_replay_repeats_no_counts_for_later_runs(spark, scratch):
    logs = spark.createDataFrame([], S.ADS_VIEWS_RAW), spark.createDataFrame([], S.PRODUCT_VIEWS_RAW)
    for rows in refresh.replay_rankings(spark, *logs, active_df(spark), [dt.date(2024, 12, 10)], f"{scratch}/run"):
        assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
