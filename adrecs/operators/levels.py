"""Lasting falls and rises of an advertiser's daily traffic.

Each series of daily counts is cut where its level changes, by the cheapest of all
ways to cut it: every stretch costs its Poisson misfit plus a fixed price.  The
price follows from how often a series without a change may be cut.  What all
advertisers share, such as a weekly rhythm or slow growth, is estimated from the
others' traffic around their own levels and starts no stretch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs.operators.upsert import stage

MEASURES = ["impressions", "clicks", "views"]
#: How often a series without a change may be cut.
FALSE_CUTS = 0.01
#: Shared days and own levels depend on each other, so both are estimated in turn this many times.
ROUNDS = 3
#: Series cut at once; bounds a task's memory whatever the size of its partition.
_BLOCK = 512

_SERIES = "measure string, advertiser_id string, counts array<bigint>, levels array<double>, pull double"
_STRETCHES = "measure string, advertiser_id string, first int, last int, total bigint"


def daily_series(summary: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """One row per measure and advertiser with any traffic: its counts on each day of the range, 0 where missing."""
    days = (to_date - from_date).days + 1
    cells = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("n")) for m in MEASURES]))
    found = summary.where(F.col("date").between(F.lit(from_date), F.lit(to_date))).select(
        "advertiser_id", F.date_diff("date", F.lit(from_date)).alias("day"), cells
    ).where("n > 0")
    by_day = found.groupBy("measure", "advertiser_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0)))
    return by_day.select("measure", "advertiser_id", counts.alias("counts"))


def scatter(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """How many times more the days of each series scatter than independent events would, 1 at least.

    It compares neighbouring days and takes the median, so changes of level hardly count.
    """
    seen, expected = counts[:, 1:] + counts[:, :-1], shared[:, 1:] + shared[:, :-1]
    share = shared[:, 1:] / expected
    spread = (counts[:, 1:] - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
    return np.maximum(np.median(spread, axis=1) / 0.455, 1) if counts.shape[1] > 2 else np.ones(len(counts))


def cut(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each series and day, the first day of its stretch.

    With the series' total given, the events of its first days are binomial; by
    Chernoff's bound one cut then gains more than the price with a probability of
    at most ``FALSE_CUTS``, over all days and both directions.
    """
    rows, days = counts.shape
    price = np.log(2 * max(days - 1, 1) / FALSE_CUTS) * scatter(counts, shared)
    events = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, axis=1)], axis=1)
    exposure = np.concatenate([np.zeros((rows, 1)), np.cumsum(shared, axis=1)], axis=1)
    best, start = np.zeros((rows, days + 1)), np.zeros((rows, days + 1), dtype=int)
    every = np.arange(rows)
    for end in range(1, days + 1):
        n, e = events[:, [end]] - events[:, :end], exposure[:, [end]] - exposure[:, :end]
        cost = best[:, :end] - n * np.log(np.maximum(n, 1) / e) + price[:, None]
        start[:, end] = cost.argmin(axis=1)
        best[:, end] = cost[every, start[:, end]]
    first, end = np.zeros((rows, days), dtype=int), np.full(rows, days)
    for day in range(days - 1, -1, -1):
        first[:, day] = start[every, end]
        end = np.where(first[:, day] == day, day, end)
    return first


def _others(block: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """What the other advertisers share on each day: their traffic over their levels.

    One more steady advertiser of middling size stands for knowing nothing, which
    counts where there are few.
    """
    levels, pull = np.stack(block["levels"]), block["pull"].to_numpy()[:, None]
    seen, expected = np.stack(block["all_seen"]), np.stack(block["all_expected"])
    steady = (expected.mean(axis=1) / block["advertisers"].to_numpy())[:, None]
    shared = np.maximum(seen - pull * counts, 0) + steady
    return shared / (np.maximum(expected - pull * levels, 0) + steady)


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    for frame in frames:
        for at in range(0, len(frame), _BLOCK):
            block = frame.iloc[at : at + _BLOCK]
            counts = np.stack(block["counts"]).astype(float)
            shared = _others(block, counts)
            yield block, counts, shared, cut(counts, shared)


def _levels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each series with the level of each day's stretch, without what all share."""
    for block, counts, shared, first in _blocks(frames):
        levels = np.empty_like(counts)
        for row, starts in enumerate(first):
            size = counts.shape[1]
            levels[row] = (np.bincount(starts, counts[row], size) / np.maximum(np.bincount(starts, shared[row], size), 1e-12))[starts]
        yield block[["measure", "advertiser_id", "counts", "pull"]].assign(levels=list(levels))[
            ["measure", "advertiser_id", "counts", "levels", "pull"]
        ]


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, _, _, first in _blocks(frames):
        for measure, advertiser, counts, starts in zip(block["measure"], block["advertiser_id"], block["counts"], first):
            begin = np.unique(starts)
            yield pd.DataFrame({
                "measure": measure, "advertiser_id": advertiser, "first": begin,
                "last": np.append(begin[1:], len(starts)) - 1, "total": np.add.reduceat(counts, begin),
            })


def _with_others(series: DataFrame) -> DataFrame:
    """Each series beside its measure's sums per day; there is one such row for each of the three measures."""
    days = series.select("measure", "pull", F.posexplode(F.arrays_zip("counts", "levels")).alias("day", "at"))
    sums = days.groupBy("measure", "day").agg(
        F.sum(F.col("pull") * F.col("at.counts")).alias("seen"), F.sum(F.col("pull") * F.col("at.levels")).alias("expected"),
        F.count("*").alias("advertisers"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("day", "seen", "expected")))
    whole = sums.groupBy("measure").agg(ordered.alias("days"), F.max("advertisers").alias("advertisers"))
    whole = whole.select("measure", "advertisers", F.col("days.seen").alias("all_seen"), F.col("days.expected").alias("all_expected"))
    return series.join(F.broadcast(whole), "measure")


def traffic_levels(spark: SparkSession, summary: DataFrame, from_date: dt.date, to_date: dt.date, work_dir: str) -> DataFrame:
    """Stretches of steady traffic per measure and advertiser; together they cover every day of the range once.

    ``summary`` holds impressions, clicks and views per advertiser and day.
    Series and levels are kept in ``work_dir`` between the rounds.  An advertiser
    weighs by the square root of its traffic in what all share, so that a large
    one does not set it alone.
    """
    mean = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b) / F.size("counts")
    series = daily_series(summary, from_date, to_date).select(
        "*", F.transform("counts", lambda _: mean).alias("levels"), (1 / F.sqrt(mean)).alias("pull")
    )
    series = stage(spark, series, f"{work_dir}/series")
    for n in range(1, ROUNDS):
        series = stage(spark, _with_others(series).mapInPandas(_levels, _SERIES), f"{work_dir}/levels{n}")
    found = _with_others(series).mapInPandas(_stretches, _STRETCHES)
    start = F.lit(from_date)
    return found.select(
        "measure", "advertiser_id", F.date_add(start, F.col("first")).alias("first_date"), F.date_add(start, F.col("last")).alias("last_date"),
        "total", (F.col("total") / (F.col("last") - F.col("first") + 1)).alias("daily_mean"),
    )
