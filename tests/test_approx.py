"""Sketch estimates stay inside their stated error bounds."""

from __future__ import annotations

import pytest

from adrecs.operators import reports
from adrecs.sources.catalog import TableFolder


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return TableFolder(f"{data_dir}/{request.param}")


def test_advertiser_count_estimate(spark, tables):
    ctr, prod = tables.top_ctr_model(spark), tables.top_products_model(spark)
    exact = reports.advertisers_count(ctr, prod).first()[0]
    est = reports.approx_advertisers_count(ctr, prod).first()[0]
    assert abs(est - exact) <= 0.05 * exact
