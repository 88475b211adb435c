"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked when their sets of distinct five-word shingles have
a Jaccard similarity of at least 0.75.  The join works in these steps:

1. Each text becomes ``COORDINATES`` minwise tokens.  Documents with the same
   shingle set are one document from here on, so exact copies cost nothing.
2. In each of ``TREES`` independent trees, every node picks a few minwise
   coordinates at random and sends each of its documents to one child per
   picked coordinate, named by the document's token there.  Similar documents
   meet in many nodes.  A node with more than ``NODE_LIMIT`` documents
   branches again; one that is still too large after ``MAX_DEPTH`` levels
   holds close copies and is compared in pairs of blocks.
3. A small node is compared exhaustively on estimated similarity, with a wide
   margin below the threshold.  Documents joined by such estimates form a
   family; only links that hold a family together are written, not its pairs.
4. Within each family the full shingle sets are compared exhaustively, and
   only exact similarities count.

A pair at exactly the threshold is missed with a probability of about 1e-5
for each way that connects it; everything reported is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.components import connected_components
from adrecs.llm.skew import possible_members
from adrecs.llm.staging import staged
from adrecs.llm.words import mix, shingle_set, slices, split, text_bytes

SIMILARITY_PERCENT = 75
SHINGLE_WORDS = 5
COORDINATES = 64
TREES = 20
FIRST_DEPTH = 2
#: Deeper nodes would part similar documents too often: in all trees together about one pair in a hundred at this depth.
MAX_DEPTH = 6
NODE_LIMIT = 4096
#: Estimated similarity from which two documents are compared exactly; 4.6 standard errors below the threshold.
ESTIMATE = 0.5

#: Each coordinate's own order of the shingles.
_ORDERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
#: A node picks each coordinate with this probability: one child in expectation per document pair at the threshold.
_PICK = np.uint64(int(2**64 * 100 / SIMILARITY_PERCENT / COORDINATES))
_PLACES = mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle in each coordinate's order, as 32 bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] * _ORDERS[None, :]).min(axis=0)
        least = np.minimum(least, part)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split(*text_bytes(part.column("text")), fold=True)
            sizes, keys, tokens = [], [], []
            for i in range(part.num_rows):
                shingles = shingle_set(words.row(i), SHINGLE_WORDS)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                tokens.append(_minwise(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "tokens"],
            )


def _fixed(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """A binary column of equal lengths as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _children(tokens: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and path of each child that the nodes ``paths`` pick for the documents in them."""
    rows, coordinates = np.nonzero(mix(paths[:, None] ^ _PLACES[None, :]) < _PICK)
    step = tokens[rows, coordinates].astype(np.uint64) * np.uint64(COORDINATES) + coordinates.astype(np.uint64)
    return rows, mix(mix(paths[rows]) + step)


_MEMBERS = "path long, doc_id long, tokens binary"


def _members(ids: np.ndarray, tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 100_000):
        r = rows[at : at + 100_000]
        raw = np.ascontiguousarray(tokens[r].astype(np.uint8)).tobytes()
        low = pa.FixedSizeBinaryArray.from_buffers(pa.binary(COORDINATES), len(r), [None, pa.py_buffer(raw)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths[at : at + 100_000].view(np.int64)), pa.array(ids[r]), low.cast(pa.binary())], names=["path", "doc_id", "tokens"]
        )


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each document down the first levels of every tree."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            ids, tokens = part.column("doc_id").to_numpy(), _fixed(part.column("tokens"), np.uint32, COORDINATES)
            for tree in range(TREES):
                rows, paths = np.arange(len(ids)), np.full(len(ids), tree + 1, np.uint64)
                for _ in range(FIRST_DEPTH):
                    kept, paths = _children(tokens[rows], paths)
                    rows = rows[kept]
                yield from _members(ids, tokens, rows, paths)


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One more level for the documents of nodes that are too large."""
    for batch in batches:
        if batch.num_rows:
            ids, tokens = batch.column("doc_id").to_numpy(), _fixed(batch.column("tokens"), np.uint32, COORDINATES)
            rows, paths = _children(tokens, batch.column("path").to_numpy().view(np.uint64))
            yield from _members(ids, tokens, rows, paths)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Whole groups of rows sorted by ``key``: a table, the bounds of its groups, and whether it is cut short.

    A group of more than ``limit`` rows comes alone, as its first rows only,
    marked as cut short; the rest of it is read past without being kept.
    """
    held: list[pa.RecordBatch] = []
    skipping = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if skipping is not None:
            batch = batch.slice(int(np.searchsorted(keys, skipping, side="right")))
            keys = keys[len(keys) - batch.num_rows :]
        if not batch.num_rows:
            continue
        skipping = None
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1].column(key)[-1].as_py() != keys[0]:
            first = 0 if last == 0 else last
            table = pa.Table.from_batches([*held, batch.slice(0, first)])
            yield table, _group_bounds(table, key), False
            held, batch = [], batch.slice(first)
        held.append(batch)
        if sum(b.num_rows for b in held) > limit:
            table = pa.Table.from_batches(held)
            bounds = _group_bounds(table, key)
            if len(bounds) > 2:  # the last group only is still open
                yield table.slice(0, int(bounds[-2])), bounds[:-1], False
                held = table.slice(int(bounds[-2])).combine_chunks().to_batches()
            if sum(b.num_rows for b in held) > limit:
                skipping = keys[-1]
                yield pa.Table.from_batches(held).slice(0, 1), np.array([0, 1]), True
                held = []
    if held:
        table = pa.Table.from_batches(held)
        yield table, _group_bounds(table, key), False


def _group_bounds(table: pa.Table, key: str) -> np.ndarray:
    keys = table.column(key).to_numpy()
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def single_linkage(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[list[int]]:
    """Groups of 0..n-1 connected by ``linked(i, others)``, which says which of the others i is linked with."""
    rest = np.arange(n)
    while len(rest):
        group, at, rest = [int(rest[0])], 0, rest[1:]
        while at < len(group) and len(rest):
            hits = linked(group[at], rest)
            group += rest[hits].tolist()
            rest, at = rest[~hits], at + 1
        yield group


_EDGES = "a long, b long"


def _edges(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _compare_nodes(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that hold together what each node estimates as similar; a node over the limit gives (path, null)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds, cut in sorted_groups(batches, "path", limit):
            if cut:
                yield _edges([table.column("path")[0].as_py()], [None])
                continue
            sizes = np.diff(bounds)
            shared = np.flatnonzero(np.repeat(sizes > 1, sizes))
            if not len(shared):
                continue
            table = table.take(pa.array(shared))
            ids, tokens = table.column("doc_id").to_numpy(), _fixed(table.column("tokens"), np.uint8, COORDINATES)
            sizes = sizes[sizes > 1]
            starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            pairs = starts[sizes == 2]
            close = pairs[(tokens[pairs] == tokens[pairs + 1]).mean(axis=1) >= ESTIMATE]
            a, b = [ids[close]], [ids[close + 1]]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                own, names = tokens[start : start + size], ids[start : start + size]
                for group in single_linkage(size, lambda i, others, t=own: (t[others] == t[i]).mean(axis=1) >= ESTIMATE):
                    if len(group) > 1:
                        members = names[group]
                        a.append(np.full(len(group) - 1, members.min()))
                        b.append(np.delete(members, members.argmin()))
            yield _edges(np.concatenate(a), np.concatenate(b))

    return compare


def _in_blocks(members: DataFrame, sizes: DataFrame, key: str, limit: int) -> DataFrame:
    """Deal the rows of large groups out to pairs of blocks, so that any two rows of a group meet in a small one.

    ``sizes`` has the columns key and n.  Each row is repeated once for every
    block of its group; no pair of rows is written.
    """
    blocks = F.ceil(F.col("n") / F.lit(limit / 3)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        members.join(sizes.withColumn("blocks", blocks), key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn(key, F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .select(*members.columns)
    )


def _grouped(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _families(sketches: DataFrame, limit: int) -> DataFrame:
    """Columns (node, component): distinct sets that estimates connect."""
    members = sketches.mapInArrow(_plant, _MEMBERS)
    found = staged(_grouped(members, "path").mapInArrow(_compare_nodes(limit), _EDGES), "near-duplicate-links")
    links, depth = found.where("b IS NOT NULL"), FIRST_DEPTH
    large = found.where("b IS NULL").select(F.col("a").alias("path")).distinct()
    while not large.isEmpty():
        deeper = members.select("path", "doc_id").join(large, "path").join(sketches.select("doc_id", "tokens"), "doc_id")
        deeper = staged(deeper.select("path", "doc_id", "tokens"), "near-duplicate-nodes")
        if depth == MAX_DEPTH:
            low = deeper.mapInArrow(_low_tokens, _MEMBERS)
            members = _in_blocks(low, low.groupBy("path").agg(F.count("*").alias("n")), "path", limit)
            last = _grouped(members, "path").mapInArrow(_compare_nodes(4 * limit), _EDGES)
            links = links.union(staged(last, "near-duplicate-links"))
            break
        members = deeper.mapInArrow(_branch, _MEMBERS)
        found = staged(_grouped(members, "path").mapInArrow(_compare_nodes(limit), _EDGES), "near-duplicate-links")
        links = links.union(found.where("b IS NOT NULL"))
        large = found.where("b IS NULL").select(F.col("a").alias("path")).distinct()
        depth += 1
    return connected_components(links)


def _low_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            tokens = _fixed(batch.column("tokens"), np.uint32, COORDINATES)
            yield from _members(batch.column("doc_id").to_numpy(), tokens, np.arange(len(tokens)), batch.column("path").to_numpy().view(np.uint64))


_SETS = "family long, doc_id long, shingles binary"


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split(*text_bytes(part.column("text")), fold=True)
            sets = [shingle_set(words.row(i), SHINGLE_WORDS).tobytes() for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part.column("family"), part.column("doc_id"), pa.array(sets, pa.binary())], names=["family", "doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that hold together what is similar by full sets, within each group of sorted rows."""
    for table, bounds, _ in sorted_groups(batches, "family", 1 << 40):
        ids, shingles = table.column("doc_id").to_numpy(), table.column("shingles")
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start < 2:
                continue
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in shingles.slice(start, end - start)]
            sizes = np.array([len(x) for x in sets])
            names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
            owners = np.repeat(np.arange(len(sets)), sizes)
            at = np.concatenate([[0], np.cumsum(sizes)])
            order = np.argsort(tokens, kind="stable")
            owners, heads = owners[order], np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=len(names)))])

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                own = tokens[at[i] : at[i + 1]]
                counts = heads[own + 1] - heads[own]
                places = np.repeat(heads[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
                both = np.bincount(owners[places], minlength=len(sets))[others]
                return 100 * both >= SIMILARITY_PERCENT * (sizes[i] + sizes[others] - both)

            for group in single_linkage(len(sets), linked):
                least = ids[start + np.array(group)].min()
                a += [least] * len(group)
                b += ids[start + np.array(group)].tolist()
        yield _edges(a, b)


def near_duplicates(documents: DataFrame, node_limit: int = NODE_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``documents`` needs doc_id (integer) and text; other columns are ignored.
    A-Z counts as a-z.  ``n_shingles`` is the number of distinct five-word
    shingles; a text of one to four words is one shingle.  ``component_id`` is
    the smallest doc_id that a chain of links reaches, the document's own
    included; ``kept`` is true for that one document.  A null or blank text has no
    shingles and is linked with nothing, not even with another blank text.
    Rows with the same doc_id and text are each returned.  A null doc_id is
    never linked and is kept.  An empty table gives an empty result.
    """
    sketches = staged(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, tokens binary"),
        "near-duplicate-sketches",
    )
    usable = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    first = usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    distinct = staged(usable.join(first, ["set_key", "doc_id"]).dropDuplicates(["doc_id"]), "near-duplicate-sets")
    families = staged(_families(distinct, node_limit), "near-duplicate-families")

    # Only documents of a family are compared by their full sets.
    wanted = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    texts = possible_members(documents.select(F.col("doc_id").cast("long"), "text"), wanted, "doc_id").join(wanted, "doc_id").dropDuplicates(["doc_id"])
    sets = texts.select("family", "doc_id", "text").mapInArrow(_full_sets, _SETS)
    sizes = families.groupBy(F.col("component").alias("family")).agg(F.count("*").alias("n")).where(F.col("n") > node_limit)
    if sizes.isEmpty():
        links = _grouped(sets, "family").mapInArrow(_confirm, _EDGES).select(F.col("b").alias("doc_id"), F.col("a").alias("component"))
    else:
        sets = staged(sets, "near-duplicate-full-sets")
        dealt = sets.join(sizes.select("family"), "family", "left_anti").union(_in_blocks(sets, sizes, "family", node_limit))
        links = connected_components(_grouped(dealt, "family").mapInArrow(_confirm, _EDGES)).withColumnRenamed("node", "doc_id")

    # Documents whose component is not simply their own id, by shingle set; the others need no join.
    named = distinct.select("doc_id", "set_key", "copies").join(links, "doc_id", "left")
    named = named.select("set_key", F.coalesce("component", "doc_id").alias("component"), "copies", "doc_id")
    named = named.where("copies > 1 OR component <> doc_id").select("set_key", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
