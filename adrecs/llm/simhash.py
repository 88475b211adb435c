"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Each text is hashed shingle by shingle; a bit of its fingerprint is set if more
than half of the hashes have it.  Two fingerprints that differ in at most two
of 64 bits agree on at least two of their four blocks of 16 bits.  So each
distinct fingerprint is listed under every pair of its blocks, lists are joined
with themselves, and the differing bits of what meets are counted.

A list can grow long where very many texts resemble each other.  Fingerprints in
long lists are linked in a way that needs no list: within two bits of each other
are exactly those that share a value at most one bit away from both, and no
value has more than 65 fingerprints that near.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecs.llm.components import connected_components
from adrecs.llm.skew import crowded_codes, key_code, spread_join
from adrecs.llm.staging import staged
from adrecs.llm.words import SPACE, slices, split, text_bytes

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
DISTANCE = 2
BLOCK_BITS = 16
#: Fingerprints that may share two blocks before they are linked without a list.
LIST_LIMIT = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The eight bits of each byte value, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose set bits are set in more than half of ``hashes``; zero if there are none."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 18):
        part = hashes[at : at + (1 << 18)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += (np.bincount((part + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = split(data, offsets)
            # The words of all rows with one space after each: a shingle is then a slice.
            ends = np.cumsum(words.ends - words.starts + 1) - 1
            starts = np.concatenate([[0], ends + 1])[:-1]
            joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
            inside = np.ones(len(joined), bool)
            inside[ends] = False
            joined[inside] = _LOWER[data[~SPACE[data]]]
            joined = joined.tobytes()
            found = []
            for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                size = min(SHINGLE_WORDS, last - first)
                spans = zip(starts[first : last + 1 - size].tolist(), ends[first + size - 1 : last].tolist(), strict=True) if size else ()
                found.append(majority(np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "bits"]
            )


def _long(value: int) -> Column:
    """A literal with the given 64 bits."""
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def close_pairs(fingerprints: DataFrame, list_limit: int = LIST_LIMIT) -> DataFrame:
    """Columns (a, b): links that connect all distinct fingerprints (column bits) within ``DISTANCE`` bits of each other."""
    blocks = [((1 << BLOCK_BITS) - 1) << at for at in range(0, BITS, BLOCK_BITS)]
    shared = [a | b for a, b in combinations(blocks, len(blocks) - DISTANCE)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(_long(mask))) for i, mask in enumerate(shared)])
    listed = fingerprints.select("bits", F.explode(keys).alias("key"))
    long_lists = F.broadcast(staged(crowded_codes(listed, "key", list_limit), "simhash-long-lists"))

    short = listed.withColumn("_code", key_code("key")).join(long_lists, "_code", "left_anti").select("bits", "key")
    left, right = (short.select("key", F.col("bits").alias(x)) for x in "ab")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)
    listed_pairs = left.join(right, "key").where(near).select("a", "b")

    crowded = listed.withColumn("_code", key_code("key")).join(long_lists, "_code", "left_semi").select("bits").distinct()
    values = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(_long(1 << i)) for i in range(BITS)])
    around = crowded.select("bits", F.explode(values).alias("value")).groupBy("value").agg(F.collect_list("bits").alias("near"))
    met = around.where(F.size("near") > 1).select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return listed_pairs.union(met).distinct()


def similar_fingerprints(documents: DataFrame, list_limit: int = LIST_LIMIT) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 lower-case hex digits), component_id.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    A-Z counts as a-z, and words are joined by single spaces.  A text of one or
    two words is one shingle.  A null or blank text has the fingerprint zero,
    which is linked like any other.  ``component_id`` is the smallest doc_id
    that a chain of links reaches, the document's own included.  Repeated rows
    are each returned; a row without a doc_id takes part, but is never the
    smallest, so a component of such rows alone has a null component_id.  An
    empty table gives an empty result.
    """
    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, bits long")
    found = staged(found, "simhash-fingerprints")
    first = staged(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    linked = connected_components(close_pairs(first, list_limit)).withColumnRenamed("node", "bits")
    grouped = first.join(linked, "bits", "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = spread_join(grouped, least, "component", "bits").select("bits", "component_id")
    return spread_join(found, named, "bits", "doc_id").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
