"""Quality rules: robust multivariate outliers among text statistics.

Each document gets a vector of transformed statistics.  For each language and
source a minimum-covariance-determinant estimate gives the centre and spread of
the tightest three quarters of its documents, so junk cannot widen its own
limits, and a document too far from the centre by Mahalanobis distance is
rejected.  The estimates of a source are blended with those of its language, and
these with those of the whole corpus: the fewer documents, the less their own
estimate counts.  Two fixed rules reject very short and very repetitive texts before
that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecs.llm.staging import staged
from adrecs.llm.words import NEWLINE, mix, slices, split, text_bytes, windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: Documents that the estimate of a language counts for beside a source's own, and that of the corpus beside a language's own.
PRIOR_DOCUMENTS = 500
#: Part of each group that its estimate rests on.
CORE = 0.75
STEPS = 5
#: Squared Mahalanobis distance beyond which a document is rejected.
MAX_DISTANCE = 25.0
#: Estimates of up to this many groups are broadcast (some 300 bytes each); more are joined.
BROADCAST_GROUPS = 20_000

#: Log of the word count; mean word length; roots of the shares of symbols, repeated lines and repeated words; variety of words.
FEATURES = ("size", "length", "symbols", "lines", "repeats", "variety")
#: Least standard deviation of each feature, for groups in which one hardly varies.
FLOORS = (0.5, 0.3, 0.08, 0.4, 0.3, 0.05)

_STATISTICS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " + ", ".join(
    f"{f} double" for f in FEATURES
)
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(SYMBOLS)] = 1


def _repeated(words: np.ndarray) -> int:
    """Words that lie in a window found twice or more."""
    found = windows(words, REPEAT_WINDOW)
    if not len(found):
        return 0
    _, index, counts = np.unique(found, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[index] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            data, offsets = text_bytes(part.column("text"))
            words, lines = split(data, offsets), split(data, offsets, NEWLINE)
            n = part.num_rows
            n_words = np.diff(words.bounds)
            # Code points are the bytes that do not continue one; words hold all that are not white space.
            heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            rows = words.rows()
            chars = np.bincount(rows, heads[words.ends] - heads[words.starts], n).astype(np.int64)
            marks = np.concatenate([[0], np.cumsum(_KINDS[data], dtype=np.int64)])
            symbols = marks[offsets[1:]] - marks[offsets[:-1]]
            worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
            line_rows, line_hashes = lines.rows()[worded], lines.hashes[worded]
            distinct = np.unique(line_hashes + mix(line_rows.astype(np.uint64)), return_index=True)[1]
            n_lines = np.bincount(line_rows, minlength=n)
            dup_lines = n_lines - np.bincount(line_rows[distinct], minlength=n)
            repeats = np.array([_repeated(words.row(i)) for i in range(n)], np.int64)
            # Variety is taken over stretches of 256 words, so it does not fall with a text's length.
            stretch = (np.arange(len(rows)) - words.bounds[:-1][rows]) >> 8
            kinds = np.unique(words.hashes + mix((rows << 24 | stretch).astype(np.uint64)), return_index=True)[1]
            variety = np.bincount(rows[kinds], minlength=n)
            per_word = np.maximum(n_words, 1)
            features = (
                np.log1p(n_words),
                chars / per_word,
                np.sqrt(symbols / np.maximum(chars, 1)),
                np.sqrt(dup_lines / np.maximum(n_lines, 1)),
                np.sqrt(repeats / per_word),
                variety / per_word,
            )
            counts = (n_words, chars, symbols, dup_lines, repeats)
            arrays = [part.column(c) for c in ("doc_id", "lang", "source")]
            arrays += [pa.array(x.astype(np.int64)) for x in counts] + [pa.array(x.astype(float)) for x in features]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES])


def _label(*columns: str) -> Column:
    """One text for the values of ``columns``, in which null differs from any value."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _sized(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if it has few rows, and as it is otherwise."""
    return F.broadcast(small) if small.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS else small


def _distance() -> Column:
    """Squared Mahalanobis distance from the columns centre and inverse."""
    k = len(FEATURES)
    gaps = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    terms = [F.col("inverse")[i * k + j] * gaps[i] * gaps[j] * (1 if i == j else 2) for i in range(k) for j in range(i, k)]
    return sum(terms[1:], terms[0])


_ESTIMATE = "group string, n double, centre array<double>, spread array<double>, inverse array<double>"
_JUDGE = "own string, centre array<double>, inverse array<double>"


def _inverse(spread: np.ndarray) -> list[float]:
    """The inverse covariance for distances, from the covariance of a group's nearest documents."""
    # The nearest documents understate the spread of all by about a quarter at this core size.
    return np.linalg.inv(spread * 1.35 + np.diag(np.square(FLOORS))).ravel().tolist()


def _solve(bins: pd.DataFrame) -> pd.DataFrame:
    """Number of documents, and centre and covariance of a group's nearest documents, from its moments by distance."""
    bins = bins.sort_values("ring")
    counts = bins["n"].to_numpy(float)
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    share = np.clip((CORE * counts.sum() - before) / counts, 0, 1)
    n, k = (share * counts).sum(), len(FEATURES)
    sums = np.stack(bins["sums"].to_numpy())
    products = np.stack(bins["products"].to_numpy())
    centre = (share[:, None] * sums).sum(axis=0) / n
    spread = np.zeros((k, k))
    spread[np.triu_indices(k)] = (share[:, None] * products).sum(axis=0) / n
    spread = spread + np.triu(spread, 1).T - np.outer(centre, centre)
    return pd.DataFrame({
        "group": [bins["group"].iloc[0]], "n": [counts.sum()], "centre": [centre.tolist()],
        "spread": [spread.ravel().tolist()], "inverse": [_inverse(spread)],
    })


def _blend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The centre and inverse covariance that judge each source; its language and itself can lack estimates."""
    k = len(FEATURES)
    for frame in frames:
        judges = []
        for row in frame.itertuples(index=False):
            centre, spread = np.asarray(row.corpus["centre"]), np.reshape(row.corpus["spread"], (k, k))
            for part in (row.language, row.source):
                if part is not None:
                    share = part["n"] / (part["n"] + PRIOR_DOCUMENTS)
                    gap = np.asarray(part["centre"]) - centre
                    spread = share * np.reshape(part["spread"], (k, k)) + (1 - share) * (spread + share * np.outer(gap, gap))
                    centre = centre + share * gap
            judges.append((row.own, centre.tolist(), _inverse(spread)))
        yield pd.DataFrame(judges, columns=["own", "centre", "inverse"])


def _judges(statistics: DataFrame) -> DataFrame:
    """Centre and inverse covariance for the documents of each language and source."""
    fed = statistics.where("NOT base_failed").withColumn("group", F.explode(F.array("own", "by_lang", F.lit(""))))
    estimates = _estimates(fed)
    found = estimates.select("group", F.struct("n", "centre", "spread").alias("estimate"))
    sources = statistics.select("own", "by_lang").distinct()
    for key, name in (("own", "source"), ("by_lang", "language")):
        sources = sources.join(_sized(found.select(F.col("group").alias(key), F.col("estimate").alias(name))), key, "left")
    corpus = found.where(F.col("group") == "").select(F.col("estimate").alias("corpus"))  # one row at most
    return sources.crossJoin(F.broadcast(corpus)).select("own", "source", "language", "corpus").mapInPandas(_blend, _JUDGE).checkpoint()


def _estimates(rows: DataFrame) -> DataFrame:
    """One row per group after repeated concentration on the nearest documents.

    Each step reads the statistics of all documents once.  A group's rows are
    summed in rings of equal distance before they move, so a hot group brings
    at most a few hundred rows to one task.
    """
    k = len(FEATURES)
    values = F.array(*FEATURES)
    medians = rows.groupBy("group").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f) for f in FEATURES])
    start = [float(1 / f**2 if i == j else 0) for i, f in enumerate(FLOORS) for j in range(k)]
    estimates = medians.select("group", values.alias("centre"), F.array(*map(F.lit, start)).alias("inverse")).checkpoint()
    for _ in range(STEPS):
        ring = F.round(F.log(_distance() + 1e-3) * 8)
        pairs = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in range(k) for j in range(i, k)]
        bins = rows.join(_sized(estimates), "group").groupBy("group", ring.alias("ring"))
        bins = bins.agg(F.count("*").alias("n"), F.array(*map(F.sum, FEATURES)).alias("sums"), F.array(*pairs).alias("products"))
        estimates = bins.groupBy("group").applyInPandas(_solve, _ESTIMATE).checkpoint()
    return estimates


def quality_rules(documents: DataFrame) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``documents`` needs doc_id, text, lang and source; other columns are
    ignored.  A null or blank text has no words and fails.  A null language or
    source is a group like any other.  Documents that fail a fixed rule take
    no part in the estimates.  ``distance`` is the squared Mahalanobis distance,
    null if no estimate exists because every document fails; ``kept`` is then
    false.  Equal rows are each returned and count each; an empty table gives
    an empty result.
    """
    wanted = documents.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    statistics = staged(wanted.mapInArrow(_statistics, _STATISTICS), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    labels = {"base_failed": failed, "own": _label("lang", "source"), "by_lang": _label("lang")}
    statistics = statistics.withColumns(labels)
    judged = statistics.join(_sized(_judges(statistics)), "own", "left").withColumn("distance", _distance())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False))).alias("kept"),
    )
