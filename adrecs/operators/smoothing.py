"""Daily click-through lists that allow for few impressions.

A product's rate is drawn towards its advertiser's mean rate ``p``, as if ``m``
more impressions with that rate had been seen.  ``m`` is fitted to how far the
rates of the advertiser's products really differ: if they scatter no more than
chance explains, only the mean counts.

The fit needs clicks and impressions of every product as they stood on every
day.  Products with equally many impressions enter it only through their number,
their clicks and the squares of these, so they are summed into one cell.  An
advertiser with N impressions has less than sqrt(2 N) cells on a day, however
large its catalogue.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.ranking import CTR_COLUMNS, ctr_from_counts

_DAY = ["advertiser_id", "date"]
#: Halvings of the range of log m, from the widest range down to the precision of a double.
_STEPS = 64
_WIDEST = 60.0


def prior_weight(
    impressions: pd.Series, products: pd.Series, clicks: pd.Series, squares: pd.Series, p: pd.Series
) -> pd.Series:
    """The number of impressions m that the mean rate counts for, infinite if chance explains all differences.

    Each row holds the cells of one advertiser and day.  The scatter
    sum((c - n p)^2 / (n p (1 + n / m))) grows with m; m is where it equals the
    number of products less one.
    """
    sizes = impressions.map(len).to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(int)
    n, k, c, cc = (np.concatenate(list(s)).astype(float) for s in (impressions, products, clicks, squares))
    rate = np.repeat(p.to_numpy(dtype=float), sizes)
    terms = np.maximum(cc - 2 * n * rate * c + k * (n * rate) ** 2, 0) / (n * rate)
    expected = np.add.reduceat(k, starts) - 1
    unlimited = (np.add.reduceat(terms, starts) <= expected) | (expected == 0)
    low, high = np.full(len(p), -_WIDEST), np.full(len(p), _WIDEST)
    for _ in range(_STEPS):
        middle = (low + high) / 2
        scatter = np.add.reduceat(terms / (1 + n * np.repeat(np.exp(-middle), sizes)), starts)
        below = scatter < expected
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return pd.Series(np.where(unlimited, np.inf, np.exp((low + high) / 2)))


def _cells(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Per advertiser, day and number of impressions so far: products, their clicks and squared clicks.

    A product moves from one cell to another on the days when it has rows; sums
    of these moves give each cell until its next change.
    """
    so_far = Window.partitionBy("advertiser_id", "product_id").orderBy("date")
    state = counts.select(
        *_DAY, "clicks", "impressions", F.sum("clicks").over(so_far).alias("c"), F.sum("impressions").over(so_far).alias("n")
    )

    def move(sign: int, n: F.Column, c: F.Column) -> F.Column:
        return F.struct(n.alias("n"), F.lit(sign).alias("k"), (sign * c).alias("c"), (sign * c * c).alias("cc"))

    before = move(-1, F.col("n") - F.col("impressions"), F.col("c") - F.col("clicks"))
    moves = state.select(*_DAY, F.inline(F.array(move(1, F.col("n"), F.col("c")), before))).where("n > 0")
    sums = moves.groupBy(*_DAY, "n").agg(*[F.sum(x).alias(x) for x in ("k", "c", "cc")])
    cell = Window.partitionBy("advertiser_id", "n").orderBy("date")
    held = sums.select(
        "advertiser_id", "n", *[F.sum(x).over(cell).alias(x) for x in ("k", "c", "cc")],
        F.col("date").alias("since"), F.lead("date").over(cell).alias("until"),
    ).where("k > 0")
    dates = days.groupBy("advertiser_id").agg(F.collect_set("date").alias("dates"))
    within = F.filter("dates", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return held.join(dates, "advertiser_id").select("advertiser_id", F.explode(within).alias("date"), "n", "k", "c", "cc")


def smoothed_top_ctr(counts: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """The best ``k`` clicked products per advertiser and day by smoothed click-through rate.

    ``counts`` holds clicks and impressions per advertiser, product and day.  A
    day's list uses the days up to it only, so later days never change it.
    Without clicks on products with impressions so far, every score is 0; ties
    fall to more clicks, then to the smaller product_id.
    """
    candidates = ctr_from_counts(counts, S.KEY)
    cells = _cells(counts, candidates.select(*_DAY)).groupBy(*_DAY).agg(
        F.collect_list(F.struct("n", "k", "c", "cc")).alias("cells"),
        (F.sum("c") / F.sum(F.col("n") * F.col("k"))).alias("p"),
    ).where("p > 0")
    fitted = F.pandas_udf(prior_weight, "double")(*[F.col("cells")[x] for x in ("n", "k", "c", "cc")], F.col("p"))
    priors = cells.select(*_DAY, "p", fitted.alias("m"))
    shown = F.coalesce("impressions", F.lit(0))
    score = (
        F.when(F.col("p").isNull(), 0.0)
        .when(F.col("m") == float("inf"), F.col("p"))
        .otherwise((F.col("clicks") + F.col("m") * F.col("p")) / (shown + F.col("m")))
    )
    best = Window.partitionBy(*_DAY).orderBy(F.desc("score"), F.desc("clicks"), F.asc("product_id"))
    scored = candidates.join(priors, _DAY, "left").select(*CTR_COLUMNS, score.alias("score"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
