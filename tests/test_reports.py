"""Lookups and statistics over stored tables built from the hand-made logs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators import reports, stored
from adrecs.plans import refresh
from adrecs.sources.models import read_model
from fixtures import AS_OF, active_df, ads_df, views_df


@pytest.fixture(scope="module")
def models(spark):
    from adrecs.sources.files import new_run_dir

    run = new_run_dir(spark, "tests-reports")
    ctr, prod = f"{run}/top_ctr_model", f"{run}/top_products_model"
    refresh.refresh_models(spark, ads_df(spark), views_df(spark), active_df(spark), ctr, prod, f"{run}/work")
    return read_model(spark, ctr, S.TOP_CTR), read_model(spark, prod, S.TOP_PRODUCT)


def test_recommendations(models):
    rows = {(r.advertiser_id, r.model): r.recommendations for r in reports.recommendations(*models, AS_OF).collect()}
    assert rows[("A", "TopCTR")] == ["p2", "p0", "p1", "p3"]
    assert rows[("A", "TopProduct")] == ["p1", "p4", "p2"]
    assert ("B", "TopCTR") not in rows


def test_recommendations_for_advertiser(models):
    ctr, _ = models
    assert reports.recommendations_for_advertiser(ctr, "A", "TopCTR", AS_OF).first().recommendations == [
        "p2", "p0", "p1", "p3"
    ]
    assert reports.recommendations_for_advertiser(ctr, "B", "TopCTR", AS_OF).count() == 0
    assert reports.recommendations_for_advertiser(ctr, "A ", "TopCTR", AS_OF).count() == 0
    with pytest.raises(ValueError):
        reports.recommendations_for_advertiser(ctr, "A", "topctr", AS_OF)


def test_statistics(models):
    assert reports.advertisers_count(*models).first().advertisers_count == 2
    assert [tuple(r) for r in reports.advertiser_variation(*models, AS_OF).collect()] == [("A", 5), ("B", 2)]
    assert [tuple(r) for r in reports.model_overlap(*models, AS_OF).collect()] == [("A", 2)]
    row = reports.stats(*models, AS_OF).first()
    assert row.advertisers_count == 2
    assert [tuple(x) for x in row.top_advertisers_variation] == [("A", 5), ("B", 2)]
    assert [tuple(x) for x in row.model_overlap] == [("A", 2)]


def test_statistics_on_an_empty_day(models):
    row = reports.stats(*models, dt.date(2030, 1, 1)).first()
    assert row.top_advertisers_variation == [] and row.model_overlap == []


def test_history_has_no_upper_bound(models):
    rows = reports.history(*models, AS_OF, advertisers=["A"]).collect()
    assert len(rows) == 9
    assert {r.product_id for r in rows if r.date != AS_OF} == {"p7", "p9"}


def test_history_nested(models):
    nested = {r.advertiser_id: r.history for r in reports.history_nested(*models, AS_OF).collect()}
    assert nested["A"] == {
        "2024-12-03": {"TopProduct": ["p7"]},
        "2024-12-10": {"TopCTR": ["p2", "p0", "p1", "p3"], "TopProduct": ["p1", "p4", "p2"]},
        "2024-12-11": {"TopProduct": ["p9"]},
    }


def test_history_documents_parse(models):
    import json

    docs = {r.advertiser_id: json.loads(r.document) for r in reports.history_documents(*models, AS_OF).collect()}
    assert docs["B"] == {"advertiser": "B", "history": {"2024-12-10": {"TopProduct": ["p1", ""]}}}


def _brute_nested(rows, as_of):
    """History nesting computed in plain Python from collected stored rows."""
    out = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in sorted(rows, key=lambda r: (-r.metric, r.product_id)):
        if r.date >= as_of - dt.timedelta(days=7):
            out[r.advertiser_id][r.date.isoformat()][r.model].append(r.product_id)
    return {a: {d: dict(m) for d, m in h.items()} for a, h in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_nested_matches_brute_force(spark, data_dir, folder):
    from adrecs.sources.catalog import TableFolder

    t = TableFolder(f"{data_dir}/{folder}")
    ctr, prod = t.top_ctr_model(spark), t.top_products_model(spark)
    as_of = dt.date(2026, 4, 5)
    got = {r.advertiser_id: r.history for r in reports.history_nested(ctr, prod, as_of).collect()}
    assert got == _brute_nested(stored.stored_model_rows(ctr, prod).collect(), as_of)


def test_churn_counts(spark):
    rows = [("A", "x", 1.0, dt.date(2024, 1, 1)), ("A", "y", 1.0, dt.date(2024, 1, 1)),
            ("A", "y", 1.0, dt.date(2024, 1, 2)), ("A", "z", 1.0, dt.date(2024, 1, 2)),
            ("A", "z", 1.0, dt.date(2024, 1, 4))]
    ctr = spark.createDataFrame(rows, S.TOP_CTR_MODEL)
    prod = spark.createDataFrame([], S.TOP_PRODUCTS_MODEL)
    got = sorted((r.date.day, r.entered, r.dropped, r.kept) for r in stored.ranking_churn_day_over_day(ctr, prod).collect())
    assert got == [(1, 2, 0, 0), (2, 1, 1, 1), (4, 1, 0, 0)]


def test_scan_binds_parameters(spark):
    # A made-up advertiser id that looks like injected SQL.
    odd = "x' OR '1'='1"
    rows = [(odd, "p", 0.5, dt.date(2024, 1, 1)), ("y", "p", 0.2, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, S.TOP_CTR_MODEL)
    from adrecs.sources.models import scan_model

    assert [r.advertiser_id for r in scan_model(df, "TopCTR", [odd]).collect()] == [odd]
    assert scan_model(df, "TopCTR", ["x"]).count() == 0
    assert scan_model(df, "TopCTR", None, "2024-01-02").count() == 0
    with pytest.raises(ValueError):
        scan_model(df, "Top CTR")


def test_as_of_defaults_to_today(spark):
    today = dt.date.today()
    rows = [("A", "p", 0.5, today), ("A", "q", 0.7, today - dt.timedelta(days=1))]
    ctr = spark.createDataFrame(rows, S.TOP_CTR_MODEL)
    prod = spark.createDataFrame([], S.TOP_PRODUCTS_MODEL)
    assert [r.recommendations for r in reports.recommendations(ctr, prod).collect()] == [["p"]]


def test_documents_written_as_json_lines(spark, models, scratch):
    import json

    docs = reports.recommendation_documents(*models, AS_OF)
    reports.write_documents(docs, f"{scratch}/docs")
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/docs").collect()]
    assert sorted(map(json.dumps, lines)) == sorted(json.dumps(json.loads(r.document)) for r in docs.collect())
    assert all(set(d) == {"advertiser", "model", "recommendations"} for d in lines)
