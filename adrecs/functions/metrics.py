"""Ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def click_through_rate(clicks: Column, impressions: Column) -> Column:
    """Clicks per impression, 0.0 when there are no impressions.

    The rate is neither smoothed nor capped, so it exceeds 1 when a product
    was clicked more often than shown.  ``try_divide`` keeps ANSI mode from
    failing on a zero denominator; a missing or zero count yields 0.0.
    """
    return F.coalesce(F.try_divide(clicks.cast("double"), F.nullif(impressions, F.lit(0))), F.lit(0.0))
