"""Small hand-built logs with known answers, including odd rows.

Every row here is made up for the tests.  ``copies`` repeats a row, since
identical rows are separate events.
"""

from __future__ import annotations

import datetime as dt

from adrecs import schemas as S

LANDED = dt.datetime(2024, 12, 10, 23, 0, tzinfo=dt.timezone.utc)

# advertiser_id, product_id, type, date, copies
ADS = [
    ("A", "p0", "click", "2024-12-10", 2),
    ("A", "p0", "impression", "2024-12-10", 8),
    ("A", "p1", "click", "2024-12-10", 1),
    ("A", "p1", "impression", "2024-12-10", 4),
    ("A", "p2", "click", "2024-12-10", 2),
    ("A", "p2", "impression", "2024-12-10 09:30:00", 1),
    ("A", "p3", "click", "2024-12-10", 1),
    ("A", "p4", "impression", "2024-12-10", 5),
    ("A", "p5", "Click", "2024-12-10", 1),
    ("A", "p5", " click", "2024-12-10", 1),
    ("A", "p6", "click", "not-a-date", 1),
    ("A", "p6", "click", "2024-02-30", 1),
    ("A", None, "click", "2024-12-10", 1),
    ("a", "p7", "click", "2024-12-10", 1),
    ("A ", "p7", "click", "2024-12-10", 1),
    ("Z", "p1", "click", "2024-12-10", 1),
    (None, "p1", "click", "2024-12-10", 1),
]

# advertiser_id, product_id, date, copies
VIEWS = [
    ("A", "p1", "2024-12-10", 3),
    ("A", "p4", "2024-12-10T08:00:00", 3),
    ("A", "p2", "2024-12-10", 1),
    ("A", "p7", "2024-12-03", 1),
    ("A", "p8", "2024-12-02", 1),
    ("A", "p9", "2024-12-11", 1),
    ("B", "p1", "2024-12-10", 2),
    ("B", "", "2024-12-10", 1),
    ("Z", "p1", "2024-12-10", 9),
    ("A", "p3", "31/12/2024", 1),
]

ACTIVE = ["A", "A", "B", "C", None]

AS_OF = dt.date(2024, 12, 10)


def ads_df(spark, rows=ADS):
    data = [(a, p, t, d, LANDED) for a, p, t, d, n in rows for _ in range(n)]
    return spark.createDataFrame(data, S.ADS_VIEWS_RAW)


def views_df(spark, rows=VIEWS):
    data = [(a, p, d, LANDED) for a, p, d, n in rows for _ in range(n)]
    return spark.createDataFrame(data, S.PRODUCT_VIEWS_RAW)


def active_df(spark, ids=ACTIVE):
    return spark.createDataFrame([(i,) for i in ids], S.ADVERTISER_IDS)
