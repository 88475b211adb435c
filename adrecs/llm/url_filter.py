"""URL filters: rules first, then exact membership in a list of hosts by a Bloom filter cascade.

The first level encodes the listed hosts.  Some hosts of the corpus that are
not listed pass it by chance; the second level encodes those, the third the
listed hosts that pass the second, and so on until a level lets nobody pass by
mistake.  Because the levels are built over every host of the corpus, the
first level that a host fails gives an exact answer for each of them, and no
URL is joined with the list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 8
PROBES = 5
#: Bits of a level that tasks hold at most (128 MB); a longer list is refused.
MOST_BITS = 1 << 30


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The lower-case host of a URL; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """The path of a URL without query and fragment; empty without one."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null if none does; the first listed wins ties."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.name)):
        found = F.when(fits(rule), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class Level:
    """One Bloom filter: its bits, and the number that tells its hashes from other levels'."""

    number: int
    bits: np.ndarray


def _places(key: Column, number: int, size: int) -> list[Column]:
    """The bits of a key in a level of ``size`` bits."""
    return [F.pmod(F.xxhash64(F.lit(number * PROBES + i), key), F.lit(size)) for i in range(PROBES)]


def _level(keys: DataFrame, number: int, size: int) -> Level:
    """Encode the column ``key``; bits are combined by 64-bit word before they reach the driver."""
    bits = keys.select(F.explode(F.array(*_places(F.col("key"), number, size))).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("set")).toPandas()
    level = np.zeros(size // 64, np.int64)
    level[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64)
    return Level(number, level)


def _passes(rows: DataFrame, level: Level) -> DataFrame:
    """Rows with a column ``passed``: whether the level may hold their ``key``."""
    held = rows.sparkSession.sparkContext.broadcast(level.bits)

    @F.pandas_udf("boolean")
    def test(places):
        at = np.stack(places.to_numpy())
        return _series((held.value[at >> 6] >> (at & 63) & 1).all(axis=1))

    return rows.withColumn("passed", test(F.array(*_places(F.col("key"), level.number, 64 * len(level.bits)))))


def _series(values: np.ndarray):
    import pandas as pd

    return pd.Series(values)


def build_cascade(hosts: DataFrame) -> list[Level]:
    """Levels for the distinct hosts (key, listed); exact for each of them.

    Raises ValueError if the listed hosts need more than ``MOST_BITS``.
    """
    levels: list[Level] = []
    left = hosts.where("key IS NOT NULL").persist()
    encoded = True
    while n := left.where(F.col("listed") == encoded).count():
        size = 64 * (BITS_PER_KEY * n // 64 + 1)
        if size > MOST_BITS:
            raise ValueError(f"{n} hosts need more than {MOST_BITS} bits")
        levels.append(_level(left.where(F.col("listed") == encoded), len(levels), size))
        # Of the hosts on the other side only those that pass by mistake go on; the encoded ones all do.
        following = _passes(left, levels[-1]).where("passed").drop("passed").persist()
        following.count()
        left.unpersist()
        left, encoded = following, not encoded
    left.unpersist()
    return levels


def is_listed(rows: DataFrame, levels: list[Level]) -> DataFrame:
    """Rows with a column ``listed`` for their ``key``, by the first level that it fails."""
    bits = rows.sparkSession.sparkContext.broadcast([(x.number, x.bits) for x in levels])
    places = [F.array(*_places(F.col("key"), x.number, 64 * len(x.bits))).alias(f"at{x.number}") for x in levels]

    @F.pandas_udf("boolean")
    def test(places):
        depth = np.zeros(len(places), np.int64)
        passing = np.ones(len(places), bool)
        for number, held in bits.value:
            at = np.stack(places[f"at{number}"].to_numpy())
            passing &= (held[at >> 6] >> (at & 63) & 1).all(axis=1)
            depth += passing
        return _series(depth % 2 == 1)

    return rows.withColumn("listed", test(F.struct(*places)) if levels else F.lit(False))


def judge_urls(pages: DataFrame, rules: list[Rule], listed: Column) -> DataFrame:
    """Columns page_id, host, path, rule and verdict (allow or block) of every page's URL.

    The longest rule that fits decides; else a host for which ``listed``, a
    condition on the column ``key``, is true is blocked and any other allowed.
    The condition is asked once for each distinct host.  A null URL or one
    without ``://`` has an empty host and path, fits no rule and is allowed.
    Equal rows are each returned; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = rows.select(F.col("host").alias("key")).where("host <> ''").distinct().withColumn("listed", F.coalesce(listed, F.lit(False)))
    levels = build_cascade(hosts)
    judged = is_listed(rows.withColumn("key", F.col("host")), levels)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["verdict"], F.when(F.col("listed") & (F.col("host") != ""), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", rule["rule"].alias("rule"), verdict.alias("verdict"))
