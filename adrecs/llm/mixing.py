"""Mixing sources to target weights by temperature.

Each source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural shares, 0 makes all sources equal.  The exponent
is found by bisection: the smallest one that repeats no source more often than
allowed, or the one that meets a wanted entropy.  The weights are then realised
as budgets: each source is dealt out in permuted blocks, as often as its budget
goes round, the last time in part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No source is repeated more often than this in the mixture.
MOST_REPEATS = 2.0
#: Documents of a source in a block, on average.
BLOCK_ROWS = 2_000
BROADCAST_SOURCES = 20_000


def weights_at(shares: np.ndarray, exponent: float) -> np.ndarray:
    """Normalised weights of token shares at an exponent."""
    raised = np.where(shares > 0, np.power(np.maximum(shares, 1e-300), exponent), 0.0)
    return raised / raised.sum()


def entropy(weights: np.ndarray) -> float:
    """Entropy in bits."""
    kept = weights[weights > 0]
    return float(-(kept * np.log2(kept)).sum())


def _bisect(enough: Callable[[float], bool]) -> float:
    """The least exponent in 0..1 from which ``enough`` holds."""
    if enough(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if enough(middle) else (middle, high)
    return high


def uses(shares: np.ndarray, weights: np.ndarray, budget: float | None) -> np.ndarray:
    """How often each source goes round in a mixture of ``budget`` times all tokens.

    Without a budget it is the smallest that uses every source in full.
    """
    ratio = weights / np.maximum(shares, 1e-300)
    return ratio / ratio.min() if budget is None else ratio * budget


def exponent_for_repeats(shares: np.ndarray, most: float, budget: float | None = None) -> float:
    """The flattest mixture in which no source goes round more than ``most`` times."""
    return _bisect(lambda e: bool((uses(shares, weights_at(shares, e), budget) <= most + 1e-9).all()))


def exponent_for_entropy(shares: np.ndarray, bits: float) -> float:
    """The exponent at which the weights have an entropy of ``bits``, or the nearest possible."""
    return _bisect(lambda e: entropy(weights_at(shares, e)) <= bits)


_SOURCES = "source_key string, blocks long, full long, last_block long, last_key long, rounds double"


def mix_sources(
    documents: DataFrame,
    most_repeats: float = MOST_REPEATS,
    entropy_bits: float | None = None,
    budget: float | None = None,
    seed: int = 1,
    marks: bool = True,
) -> DataFrame:
    """The documents of the mixture, each as often as it is used, with all their columns.

    ``documents`` needs doc_id, text and source.  ``entropy_bits`` sets the
    exponent if given, else ``most_repeats`` does.  ``budget`` is the size of the
    mixture in units of all tokens (white-space words); without it the mixture is
    the smallest that uses every document at least once.  With ``marks`` two
    columns are added, in place of any of the same name: ``pass`` (0 for a
    document's first use) and ``place`` (0 to 1; sorting by it interleaves the
    sources).

    A source that goes round n.f times is used n times in full; of the last
    round it gives the first f of its tokens, in permuted blocks.  Texts do not
    move between tasks.  A null source is a source like any other.  A null or
    blank text counts as one token, so it stays with its source.  Equal rows
    are dealt alike.  An empty table gives an empty mixture.
    """
    spark = documents.sparkSession
    tokens = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long")
    # A hash of the document gives its place in its source, so a task run again deals alike.
    rows = documents.select(
        F.struct("*").alias("document"),
        F.to_json(F.struct("source")).alias("source_key"),
        tokens.alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )
    sizes = rows.groupBy("source_key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).toPandas()
    if sizes.empty:
        sizes = sizes.reindex([0]).fillna({"source_key": "", "tokens": 1, "n": 0})
    shares = (sizes["tokens"] / sizes["tokens"].sum()).to_numpy(float)
    exponent = exponent_for_repeats(shares, most_repeats, budget) if entropy_bits is None else exponent_for_entropy(shares, entropy_bits)
    rounds = np.round(uses(shares, weights_at(shares, exponent), budget), 9)
    sizes["rounds"], sizes["full"] = rounds, np.floor(rounds).astype(int)
    sizes["blocks"] = np.maximum(1, sizes["n"].to_numpy(int) // BLOCK_ROWS)
    sizes["rest"] = np.round((rounds - sizes["full"]) * sizes["tokens"]).astype(int)

    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    shape = _few(spark.createDataFrame(sizes[["source_key", "blocks", "full", "rest", "rounds"]]), len(sizes))
    narrow = rows.select("source_key", "tokens", "key").join(shape.where("rest > 0"), "source_key").withColumn("block", block)
    # The block in which a source's last round ends, then the document there.
    blocks = narrow.groupBy("source_key", "block", "rest").agg(F.sum("tokens").alias("tokens"))
    ends = blocks.withColumn("end", F.expr("sum(tokens) OVER (PARTITION BY source_key ORDER BY block)"))
    ends = ends.where("end >= rest AND end - tokens < rest").select("source_key", F.col("block").alias("last_block"), (F.col("rest") - F.col("end") + F.col("tokens")).alias("left"))
    inside = narrow.join(_few(ends, len(sizes)), "source_key").where("block = last_block")
    inside = inside.withColumn("before", F.expr("sum(tokens) OVER (PARTITION BY source_key ORDER BY key) - tokens")).where("before < left")
    last = {r.source_key: (r.last_block, r.last_key) for r in inside.groupBy("source_key", "last_block").agg(F.max("key").alias("last_key")).collect()}

    plan = [(r.source_key, int(r.blocks), int(r.full), *last.get(r.source_key, (-1, 0)), float(r.rounds)) for r in sizes.itertuples()]
    dealt = rows.join(_few(spark.createDataFrame(plan, _SOURCES), len(plan)), "source_key").withColumn("block", block)
    again = (F.col("block") < F.col("last_block")) | (F.col("block") == F.col("last_block")) & (F.col("key") <= F.col("last_key"))
    times = F.col("full") + again.cast("int")
    dealt = dealt.where(times > 0).withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
    if not marks:
        return dealt.select("document.*")
    within = (F.col("block") + F.pmod("key", F.lit(1 << 20)) / (1 << 20)) / F.col("blocks")
    place = F.least(F.lit(1.0), (F.col("pass") + within) / F.col("rounds"))
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c.lower() not in ("pass", "place")]
    return dealt.select(*kept, F.col("pass").cast("int").alias("pass"), place.alias("place"))


def _few(small: DataFrame, rows: int) -> DataFrame:
    """``small`` marked for broadcast if it has few rows (some 100 bytes each), as it is otherwise."""
    return F.broadcast(small) if rows <= BROADCAST_SOURCES else small
