"""Membership in the active-advertiser list.

The list is small next to the logs but still grows with the number of
advertisers, so it is broadcast only after its size is checked.  Up to
``BROADCAST_ID_LIMIT`` distinct ids the filter is a broadcast semi join
applied to raw log rows inside the scan stage: inactive rows are dropped
before any shuffle.  Beyond the limit, broadcasting is unsafe and a shuffle
join on advertiser_id would send every raw row of a hot advertiser to one
task; the filter then runs after aggregation instead, on one row per key, so
a hot advertiser contributes one row per product and day, not one per event.

``ActiveList.before_aggregate`` and ``ActiveList.after_aggregate`` place the
filter accordingly: exactly one of them filters, the other passes rows on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest active list (distinct ids) that is broadcast to every executor.
# Ids are about 20 characters, so the built hash relation stays well under
# 100 MB at this bound.
BROADCAST_ID_LIMIT = 1_000_000

# Salt buckets of the shuffled membership join: a hot advertiser's rows are
# split over this many join keys, at the price of as many copies of the list.
SALT_BUCKETS = 32


def listed_ids(advertiser_ids: DataFrame) -> DataFrame:
    """Distinct non-null ids of the list; a repeated id counts once."""
    col = F.col("advertiser_id")
    return advertiser_ids.select(col).where(col.isNotNull()).distinct()


class ActiveList:
    """The distinct listed ids, with a size check deciding how to join them."""

    def __init__(self, advertiser_ids: DataFrame, limit: int = BROADCAST_ID_LIMIT, freeze: bool = False):
        """``freeze`` keeps the list as read now, as a reliable checkpoint in the
        shared checkpoint folder, so later jobs (streaming batches) reuse it."""
        self.ids = listed_ids(advertiser_ids)
        if freeze:
            self.ids = self.ids.checkpoint(eager=True)
        # Counting at most limit + 1 ids bounds the check itself.
        self.broadcast = self.ids.limit(limit + 1).count() <= limit

    def _side(self, ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if self.broadcast else ids

    def keep(self, rows: DataFrame, unique_rows: bool = False) -> DataFrame:
        """Rows whose advertiser_id equals a listed id exactly (case and spaces count).

        Null ids never match; listing an id twice does not repeat rows.  A
        list too large to broadcast is joined on (advertiser_id, salt), the
        list copied into every salt bucket, so no advertiser's rows share one
        task.  ``unique_rows`` says no two rows are identical (aggregated
        rows): the salt is then a hash of the other columns; otherwise it is
        a seeded random spread, which also splits a hot group of identical
        rows.
        """
        if self.broadcast:
            return rows.join(F.broadcast(self.ids), "advertiser_id", "left_semi")
        others = [c for c in rows.columns if c != "advertiser_id"]
        if unique_rows and others:
            salt = F.pmod(F.xxhash64(*others), F.lit(SALT_BUCKETS))
        else:
            salt = F.floor(F.rand(seed=SALT_BUCKETS) * SALT_BUCKETS).cast("long")
        buckets = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALT_BUCKETS - 1).cast("long")))
        salted_ids = self.ids.select("advertiser_id", buckets.alias("_salt"))
        # With distinct ids an inner join keeps the same rows as a semi join,
        # and unlike a semi join Spark does not push it below an aggregate.
        return rows.withColumn("_salt", salt).join(salted_ids, ["advertiser_id", "_salt"], "inner").drop("_salt")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Rows whose advertiser_id is null or equals no listed id."""
        return rows.join(self._side(self.ids), "advertiser_id", "left_anti")

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add boolean ``listed``: advertiser_id equals a listed id (false for null)."""
        ids = self.ids.withColumn("listed", F.lit(True))
        joined = rows.join(self._side(ids), "advertiser_id", "left")
        return joined.withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))

    def before_aggregate(self, rows: DataFrame) -> DataFrame:
        """Filter raw rows when the list is broadcast; otherwise pass them on."""
        return self.keep(rows) if self.broadcast else rows

    def after_aggregate(self, rows: DataFrame) -> DataFrame:
        """Filter aggregated rows (one per key) when the list is too large to broadcast."""
        return rows if self.broadcast else self.keep(rows, unique_rows=True)


def active(advertiser_ids: DataFrame | ActiveList) -> ActiveList:
    """Accept either the raw list or an already size-checked ``ActiveList``."""
    return advertiser_ids if isinstance(advertiser_ids, ActiveList) else ActiveList(advertiser_ids)
