"""Physical plans: pruned scans, broadcast membership, top-k on both sides of the shuffle."""

from __future__ import annotations

import contextlib
import io

from adrecs import schemas as S
from adrecs.operators import ranking
from adrecs.operators.logs import duplicate_log_rows
from adrecs.sources.catalog import TableFolder


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_ctr_plan(spark, data_dir):
    t = TableFolder(f"{data_dir}/sf0.001")
    plan = _plan(ranking.top_ctr(t.ads_views(spark), t.advertiser_ids(spark)))
    assert plan.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for f in ("IsNotNull(advertiser_id)", "IsNotNull(product_id)", "In(type, [click,impression])"):
        assert f in pushed
    assert "ReadSchema: struct<advertiser_id:string,product_id:string,type:string,date:string>" in plan
    assert "EvalPython" not in plan


def test_top_products_plan_reads_no_landing_time(spark, data_dir):
    t = TableFolder(f"{data_dir}/sf0.001")
    plan = _plan(ranking.top_products(t.product_views(spark), t.advertiser_ids(spark)))
    assert "received_at" not in plan.split("ReadSchema")[1].splitlines()[0]
    assert plan.count("WindowGroupLimit") >= 2


def test_lookups_prune_date_partitions(spark, data_dir, scratch):
    from adrecs import schemas as S
    from adrecs.operators import reports
    from adrecs.sources.models import read_model, write_model_partitions

    t = TableFolder(f"{data_dir}/sf0.001")
    paths = {}
    for model in (S.TOP_CTR, S.TOP_PRODUCT):
        paths[model.name] = f"{scratch}/{model.table}"
        write_model_partitions(t.model(spark, model), paths[model.name], model)
    ctr = read_model(spark, paths["TopCTR"], S.TOP_CTR)
    prod = read_model(spark, paths["TopProduct"], S.TOP_PRODUCT)
    for df in (reports.history(ctr, prod, "2026-04-05"), reports.recommendations(ctr, prod, "2026-04-05")):
        plan = _plan(df)
        filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
        assert len(filters) == 2 and all("date" in f for f in filters)


def test_day_filter_reaches_the_scan(spark, data_dir):
    """A backfill of chosen days filters log rows before they are counted."""
    import datetime as dt

    from pyspark.sql import functions as F

    t = TableFolder(f"{data_dir}/sf0.001")
    df = ranking.top_ctr(t.ads_views(spark), t.advertiser_ids(spark)).where(F.col("date").isin([dt.date(2026, 4, 5)]))
    plan = _plan(df)
    scan_filter = [line for line in plan.splitlines() if line.startswith("Condition") and "length(date" in line]
    assert scan_filter and "2026-04-05" in scan_filter[0]


def test_repeated_rows_are_grouped_by_the_columns_of_their_log(spark):
    logs = spark.createDataFrame([], S.ADS_VIEWS_RAW), spark.createDataFrame([], S.PRODUCT_VIEWS_RAW)
    plan = duplicate_log_rows(*logs)._jdf.queryExecution().analyzed().toString()
    keys = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(keys) == 2 and not any("source#" in line for line in keys)
