"""How the sources of each language differ in their words: exact term counts and a divergence of their shares.

The first pass counts in how many documents of its language each term occurs and
keeps the terms with enough of them.  The kept terms are dealt to shards, and
each shard gets a minimal perfect hash: a function that gives every kept term a
slot of its own, without gaps.  The second pass broadcasts the hashes, looks up
the words of all texts, compares the stored term with the word, since any other
word has a slot too, and adds to a dense row of slots for each source.

Only so many bytes of hashes are broadcast at once.  A larger vocabulary is
counted in several passes over the texts, each with its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.staging import staged
from adrecs.llm.words import mix, slices, split, text_bytes

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms of a shard, about.
SHARD_TERMS = 4096
#: Bytes of hashes that are broadcast at once.
BROADCAST_BYTES = 64 << 20
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 4 << 20
#: Share of a term: this many parts at most, after adding ``PRIOR`` occurrences to each term.
PARTS, PRIOR = 1_000_000_000, 2

_LETTER = np.ones(256, bool)
_LETTER[:0x80] = False
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True

_TRIES = np.arange(1, 257, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _placed(hashes: np.ndarray, seeds: np.ndarray, slots: int) -> np.ndarray:
    return (mix(hashes ^ (seeds * _STEP)) % np.uint64(slots)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """Seeds of a minimal perfect hash of distinct 64-bit values: one for each bucket of about four.

    A bucket's seed sends its values to free slots; the seed of a bucket with
    one value is that value's slot itself, as ``-slot - 1``.
    """
    n = len(hashes)
    buckets = (mix(hashes) % np.uint64(n // 4 + 1)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    bounds = np.searchsorted(buckets[order], np.arange(n // 4 + 2))
    sizes = np.diff(bounds)
    seeds, taken = np.zeros(len(sizes), np.int64), np.zeros(n, bool)
    for bucket in np.argsort(-sizes, kind="stable"):
        own = hashes[order[bounds[bucket] : bounds[bucket + 1]]]
        if len(own) < 2:
            break
        first = 0
        while True:
            slots = np.sort(_placed(own[None, :], _TRIES[:, None] + np.uint64(first), n), axis=1)
            good = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if good.any():
                seeds[bucket] = first + int(good.argmax()) + 1
                taken[slots[good.argmax()]] = True
                break
            first += len(_TRIES)
    single = np.flatnonzero(sizes == 1)
    seeds[single] = -np.flatnonzero(~taken)[: len(single)] - 1
    return seeds


def slots_of(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each hash under the seeds of a perfect hash of ``n`` values."""
    own = seeds[(mix(hashes) % np.uint64(n // 4 + 1)).astype(np.int64)]
    return np.where(own < 0, -own - 1, _placed(hashes, own.astype(np.uint64), n))


@dataclass
class Shard:
    """One shard of the kept terms: a perfect hash and the term of each slot."""

    seeds: np.ndarray
    terms: list[bytes]
    first: int


def _words(column: pa.Array):
    """Each row's terms as hashes and spans, and the lower-case bytes they stand in."""
    data, offsets = text_bytes(column)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return split(data, offsets, ~_LETTER, fold=True), lower[data].tobytes()


_TERMS = "lang string, term binary, documents long"


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, the documents that hold each term, counted over parts of the table."""
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            words, lower = _words(part.column("text"))
            if not len(words.hashes):
                continue
            langs = part.column("lang").dictionary_encode()
            names, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            # Each document once for each of its terms, then the documents of each language.
            pairs = np.unique(words.rows() * np.int64(len(names)) + which)
            keys = langs.indices.to_numpy()[pairs // len(names)].astype(np.int64) * len(names) + pairs % len(names)
            keys, counts = np.unique(keys, return_counts=True)
            spans = zip(words.starts[first[keys % len(names)]].tolist(), words.ends[first[keys % len(names)]].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys // len(names))), pa.array([lower[a:b] for a, b in spans], pa.binary()), pa.array(counts)],
                names=["lang", "term", "documents"],
            )


def _term_hashes(terms: list[bytes]) -> np.ndarray:
    return _words(pa.array([t.decode() for t in terms], pa.string()))[0].hashes


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    """The perfect hash of one shard's terms, with the terms in the order of their slots."""
    terms = shard["term"].map(bytes).tolist()
    hashes = _term_hashes(terms)
    seeds = perfect_hash(hashes)
    ordered = [terms[i] for i in np.argsort(slots_of(hashes, seeds, len(terms)))]
    return pd.DataFrame({"shard": [int(shard["shard"].iloc[0])], "seeds": [seeds.tobytes()], "terms": [ordered], "size": [sum(map(len, terms)) + 50 * len(terms)]})


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(shards)).astype(np.int64)


_COUNTS = "lang string, source string, slot long, n long"


def _count(broadcast, shards: int):
    """Occurrences of the broadcast terms for each language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Shard] = broadcast.value
        slots = max(s.first + len(s.terms) for s in found.values())
        rows: dict[tuple[str, str], np.ndarray] = {}

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in rows.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                    names=["lang", "source", "slot", "n"],
                )
            rows.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                words, lower = _words(part.column("text"))
                names, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                places = np.full(len(names), -1, np.int64)
                owners = _shard_of(names, shards)
                for owner in np.unique(owners):
                    if (shard := found.get(int(owner))) is None:
                        continue
                    own = np.flatnonzero(owners == owner)
                    at = slots_of(names[own], shard.seeds, len(shard.terms))
                    spans = zip(words.starts[first[own]].tolist(), words.ends[first[own]].tolist(), strict=True)
                    kept = [shard.terms[slot] == lower[a:b] for slot, (a, b) in zip(at.tolist(), spans, strict=True)]
                    places[own[kept]] = at[kept] + shard.first
                hits, owners = places[which], words.rows()
                owners, hits = owners[hits >= 0], hits[hits >= 0]
                groups: dict[tuple[str, str], list[int]] = {}
                for i, group in enumerate(zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)):
                    groups.setdefault(group, []).append(i)
                numbers = np.empty(part.num_rows, np.int64)
                for number, members in enumerate(groups.values()):
                    numbers[members] = number
                of = numbers[owners]
                order = np.argsort(of, kind="stable")
                bounds = np.searchsorted(of[order], np.arange(len(groups) + 1))
                for number, group in enumerate(groups):
                    if group not in rows:
                        if (len(rows) + 1) * slots > HELD_COUNTS:
                            yield from held()
                        rows[group] = np.zeros(slots, np.int64)
                    own = hits[order[bounds[number] : bounds[number + 1]]]
                    np.add.at(rows[group], own, 1)
        yield from held()

    return count


def kept_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Columns lang and term: the terms in at least ``min_documents`` documents of a language."""
    found = documents.select("lang", "text").mapInArrow(_document_counts, _TERMS)
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).select("lang", "term")


def term_counts(documents: DataFrame, terms: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Columns lang, source, term and n: how often each of ``terms`` occurs in the documents of each language and source."""
    spark = documents.sparkSession
    distinct = staged(terms.select("term").distinct(), "divergence-terms")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "lang string, source string, term binary, n long")
    shards = -(-total // shard_terms)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = _shard_of(_term_hashes(batch.column("term").to_pylist()), shards)
            yield pa.RecordBatch.from_arrays([pa.array(owners), batch.column("term")], names=["shard", "term"])

    built = distinct.mapInArrow(number, "shard long, term binary").groupBy("shard").applyInPandas(_build, "shard long, seeds binary, terms array<binary>, size long")
    built = staged(built, "divergence-hashes")
    # Shards are taken in order until their size reaches the bound: a list of one number for every few thousand terms.
    sizes = sorted(map(tuple, built.select("shard", "size").collect()))
    rounds, size = [[]], 0
    for shard, more in sizes:
        if rounds[-1] and size + more > broadcast_bytes:
            rounds.append([])
            size = 0
        rounds[-1].append(shard)
        size += more
    counted = []
    for chosen in rounds:
        found, first, names = {}, 0, []
        for row in built.where(F.col("shard").between(chosen[0], chosen[-1])).orderBy("shard").collect():
            found[row.shard] = Shard(np.frombuffer(row.seeds, np.int64), list(map(bytes, row.terms)), first)
            names.append((row.shard, first))
            first += len(row.terms)
        counts = documents.select("lang", "source", "text").mapInArrow(_count(spark.sparkContext.broadcast(found), shards), _COUNTS)
        slots = F.broadcast(spark.createDataFrame(names, "shard long, first long")).join(built, "shard")
        slots = slots.select("first", F.posexplode("terms").alias("at", "term")).select((F.col("first") + F.col("at")).alias("slot"), "term")
        counted.append(counts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")).join(slots, "slot").select("lang", "source", "term", "n"))
    result = counted[0]
    for more in counted[1:]:
        result = result.union(more)
    return result


#: Shares compared at once.
MATRIX = 1 << 20


def _share(count: str, total: str, terms: str = "terms") -> str:
    """SQL of a term's share of its group's terms, in whole parts."""
    return f"1 + {PARTS} * CAST({count} + {PRIOR} AS DECIMAL(20, 0)) DIV ({total} + {PRIOR} * {terms})"


def _compare(part: pd.DataFrame) -> pd.DataFrame:
    """The divergence of each two sources of a language, summed over some terms."""
    part = part.sort_values(["term_id", "source"])
    sources = part["source"].iloc[: int((part["term_id"] == part["term_id"].iloc[0]).sum())].to_numpy()
    shares = np.ascontiguousarray(part["share"].to_numpy(np.int64).reshape(-1, len(sources)).T)
    sums = np.array([((shares - own) ** 2 // (shares + own)).sum(axis=1) for own in shares])
    n = len(sources)
    return pd.DataFrame({"lang": part["lang"].iloc[0], "source": np.repeat(sources, n), "item": np.tile(sources, n), "value": sums.ravel()})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """How far the sources of each language are apart, and which terms set each source apart.

    ``documents`` needs text, lang and source; other columns are ignored, and a
    null counts as an empty text.  Terms are runs of letters and of characters
    beyond ASCII, with A-Z as a-z; a language keeps the terms that at least
    ``min_documents`` of its documents hold.  A term's share p in a group is 1
    plus the whole part of 1e9 * (occurrences + 2) / (all occurrences + 2 *
    kept terms); two shares differ by the whole part of (p - q)**2 / (p + q).

    Columns lang, source, part, item, value and rank.  Part ``pair`` has each
    other source of the language with the sum of all differences, 0 if no term
    is kept.  Part ``term`` has the ``top`` terms that are more frequent in the
    source than in its language, by that difference.  Ranks go by value
    downwards, then by item.  An empty table gives an empty result.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = staged(kept_terms(docs, min_documents), "divergence-kept-terms")
    counts = staged(term_counts(docs, terms, broadcast_bytes).join(terms, ["lang", "term"], "left_semi"), "divergence-counts")
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "total"])
    groups = staged(groups, "divergence-groups")

    # Every kept term with its share in every source of the language, in parts that fit a task.
    size = groups.agg(F.sum("terms")).first()[0] or 0
    dense = terms.withColumn("term_id", F.xxhash64("term")).join(groups.where("terms > 0"), "lang").join(counts, ["lang", "source", "term"], "left").fillna(0, ["n"])
    dense = dense.select("lang", "source", "term_id", F.expr(_share("n", "total")).alias("share"), F.pmod("term_id", F.lit(size // MATRIX + 1)).alias("chunk"))
    sums = dense.groupBy("lang", "chunk").applyInPandas(_compare, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shares = counts.join(whole, ["lang", "term"]).join(groups, ["lang", "source"]).join(lang_totals, "lang")
    shares = shares.select("lang", "source", F.col("term").cast("string").alias("item"), F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q"))
    marks = shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"), F.lit("term").alias("part"))

    rank = F.expr("CAST(row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS INT)").alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return pairs.select(*columns, rank).union(marks.select(*columns, rank).where(F.col("rank") <= top))
