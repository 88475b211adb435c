"""Reading raw CSV logs with fixed schemas, and writing staged CSV lists."""

from __future__ import annotations

import datetime as dt

from adrecs.operators.conform import conform_product_views, rejected_rows
from adrecs.sources.files import write_csv
from adrecs.sources.logs import read_product_views

# A made-up CSV export: padded header names, numeric-looking ids, a time of
# day, the text NA, an impossible date and an empty id.
DIRTY_CSV = [
    "advertiser_id, product_id ,date",
    "A,012345,2024-12-10",
    "A,12e345,2024-12-10 10:00:00",
    "NA,abc123,2024-12-10",
    "A,abc123,2024-02-30",
    "A,,2024-12-10",
]


def test_dirty_csv(spark, scratch):
    path = f"{scratch}/views_csv"
    spark.createDataFrame([(line,) for line in DIRTY_CSV], "value string").coalesce(1).write.text(path)
    raw = read_product_views(spark, path, fmt="csv")
    kept = sorted((r.advertiser_id, r.product_id, r.date) for r in conform_product_views(raw).collect())
    day = dt.date(2024, 12, 10)
    assert kept == [("A", "012345", day), ("A", "12e345", day), ("NA", "abc123", day)]
    reasons = sorted(r.reason for r in rejected_rows(raw, "product_views").collect())
    assert reasons == ["bad_date", "null_product"]


def test_csv_round_trip_keeps_spaces(spark, scratch):
    from adrecs import schemas as S
    from adrecs.sources.logs import read_ads_views

    landed = dt.datetime(2024, 12, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(" A", "007", " click ", "2024-12-10", landed), ("B", "x", None, "n/a", landed)]
    df = spark.createDataFrame(rows, S.ADS_VIEWS_RAW)
    write_csv(df, f"{scratch}/ads")
    back = sorted(read_ads_views(spark, f"{scratch}/ads", fmt="csv").collect())
    assert back == sorted(df.collect())


def test_filtered_logs_as_csv_read_back_unchanged(spark, scratch):
    from adrecs.operators.logs import filter_active_logs, write_filtered_logs
    from adrecs.sources.logs import read_product_views
    from compare import bag
    from fixtures import active_df, ads_df, views_df

    write_filtered_logs(ads_df(spark), views_df(spark), active_df(spark), f"{scratch}/a", f"{scratch}/v", fmt="csv")
    back = read_product_views(spark, f"{scratch}/v", fmt="csv")
    expected = filter_active_logs(ads_df(spark), views_df(spark), active_df(spark)).where("source = 'product_views'")
    # CSV reading treats an empty field as missing, so an empty id comes back null.
    expected = expected.drop("source", "type").replace("", None, subset=["product_id"])
    assert bag(back.collect()) == bag(expected.collect())
