"""Class-based n-gram scores: a Brown class bigram model learned from the corpus.

P(word | previous word) = P(class | previous class) * P(word | class).

Every word of the corpus is counted and has a class of its own choice.  Exchange
clustering begins with the most frequent words and with groups of all others by
their last bytes: each moves to the class that raises the likelihood of the
corpus's class bigrams most, until nothing moves.  Then every word of the groups
moves by itself, to the class that fits its own neighbours best.  The groups
remain for words that the corpus does not have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecs.llm.staging import staged
from adrecs.llm.words import mix, slices, split, text_bytes

CLASSES = 40
#: Frequent words and groups of all other words that clustering begins with.
HEAD_SYMBOLS = 500
TAIL_SYMBOLS = 512
#: Frequent words whose counts and classes every task holds (6 MB at most); those of the rest are joined.
KNOWN_HERE = 250_000
ADDED = 0.1
_END = HEAD_SYMBOLS + TAIL_SYMBOLS
#: A stand-in for the hash of the end of a text.
_END_WORD = np.uint64(0x5EED0FE4D0F7E475)
#: Counts are kept in a task up to so many distinct words before they are passed on.
_HELD = 1_000_000


def _tails(data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The group of each word by its last three bytes, or as many as it has."""
    total = np.zeros(len(ends), np.uint64)
    for k in range(1, 4):
        at = ends - k
        inside = at >= starts
        letters = data[np.maximum(at, 0)]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
        total = total * np.uint64(257) + np.where(inside, letters, 0).astype(np.uint64) + np.uint64(1)
    return (mix(total) % np.uint64(TAIL_SYMBOLS)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names, first, index = np.unique(keys, return_index=True, return_inverse=True)
    return names, np.bincount(index, counts, len(names)).astype(np.int64), extra[first]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns word, tail, n: counts of what this task reads."""
    none = np.zeros(0, np.int64)
    held = (none.astype(np.uint64), none, none)

    def out(part: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(part[0]), 100_000):
            words, counts, tails = (x[at : at + 100_000] for x in part)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tails), pa.array(counts)], names=["word", "tail", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = split(data, offsets, fold=True)
            tails = _tails(data, words.ends, words.starts)
            new = _summed(words.hashes, np.ones(len(tails)), tails)
            ends = (np.array([_END_WORD]), np.array([part.num_rows]), np.array([-1]))
            held = _summed(*(np.concatenate(x) for x in zip(held, new, ends, strict=True)))
            if len(held[0]) > _HELD:
                yield from out(held)
                held = (none.astype(np.uint64), none, none)
    yield from out(held)


@dataclass
class Lookup:
    """Frequent words sorted by hash, with their counts and labels, and the label of each group of other words."""

    words: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    groups: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is here, and where."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return self.words[at] == words, at


def _tokens(part: pa.RecordBatch, known: Lookup) -> tuple[np.ndarray, ...]:
    """Word, label, row and place in ``known`` (-1: elsewhere) of each token, ends of texts included."""
    data, offsets = text_bytes(part.column("text"))
    words = split(data, offsets, fold=True)
    n = part.num_rows
    at = words.bounds[1:]
    hashes = np.insert(words.hashes, at, _END_WORD)
    rows = np.insert(words.rows(), at, np.arange(n))
    tails = np.insert(_tails(data, words.ends, words.starts), at, 0)
    here, place = known.find(hashes)
    return hashes, np.where(here, known.labels[place], known.groups[tails]), rows, np.where(here, place, -1)


def _pairs(labels: np.ndarray, end: int, size: int) -> np.ndarray:
    """Counts of each label after each; a text begins after the end of another."""
    before = np.concatenate([[end], labels[:-1]])
    return np.bincount(before * size + labels, minlength=size * size)


def _pair_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    at = np.flatnonzero(total)
    if len(at):
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])


def _table(pairs: DataFrame, size: int) -> np.ndarray:
    """The sums of all tasks' pair counts as a matrix."""
    sums = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size * size)
    table[sums["pair"].to_numpy(np.int64)] = sums["n"]
    return table.reshape(size, size)


def _bigrams(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns pair, n: counts of each symbol after each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_END + 1) ** 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += _pairs(_tokens(part, known.value)[1], _END, _END + 1)
        yield from _pair_rows(total)

    return count


def _gain(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(bigrams: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each symbol, by exchange clustering of its bigram counts.

    Symbols start in classes by frequency rank.  Each in turn moves to the
    class that gives the class bigrams the highest likelihood; ties go to the
    lower class.  It ends when a round moves nothing, or after ``rounds``.
    """
    n = len(bigrams)
    order = np.argsort(-(bigrams.sum(axis=0) + bigrams.sum(axis=1)), kind="stable")
    own = np.empty(n, np.int64)
    own[order] = np.arange(n) % classes
    member = np.eye(classes)[own]
    after, before = bigrams @ member, bigrams.T @ member  # counts of each symbol with each class
    table = member.T @ after
    for _ in range(rounds):
        moved = 0
        for s in order:
            out, into, twice, old = after[s], before[s], float(bigrams[s, s]), own[s]
            if not out.any() and not into.any():
                continue
            # Take the symbol out of its class; counts with itself are kept apart.
            out, into = out.copy(), into.copy()
            out[old] -= twice
            into[old] -= twice
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= twice
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            change = (_gain(table + out) - _gain(table)).sum(axis=1) + (_gain(table.T + into) - _gain(table.T)).sum(axis=1)
            corner = np.diag(table)
            change += _gain(corner + out + into + twice) - _gain(corner + out) - _gain(corner + into) + _gain(corner)
            # Every class's total grows by its own bigrams with the symbol, wherever that goes.
            rows, columns = rows + into, columns + out
            change -= _gain(rows + out.sum() + twice) - _gain(rows) + _gain(columns + into.sum() + twice) - _gain(columns)
            new = int(change.argmax())
            table[new] += out
            table[:, new] += into
            table[new, new] += twice
            if new != old:
                moved += 1
                own[s] = new
                after[:, old] -= bigrams[:, s]
                after[:, new] += bigrams[:, s]
                before[:, old] -= bigrams[s]
                before[:, new] += bigrams[s]
        if not moved:
            break
    return own


def _steps(moves: np.ndarray) -> np.ndarray:
    """log10 of the probability of each class after each, from counts of both."""
    usual = (moves.sum(axis=0) + 1) / (moves.sum() + CLASSES)
    return np.log10((moves + 5 * usual) / (moves.sum(axis=1, keepdims=True) + 5))


def _neighbours(known, fixed: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns word, slot, n: how often each word that is not ``fixed`` follows a class, and (from ``CLASSES`` on) precedes one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, classes, _, _ = _tokens(part, known.value)
                at = np.flatnonzero(~np.isin(words, fixed))  # ends of texts are fixed, so a word has a token after it
                names, index = np.unique(words[at], return_inverse=True)
                before = np.where(at > 0, classes[at - 1], classes[-1])
                slots = np.concatenate([index * 2 * CLASSES + before, index * 2 * CLASSES + CLASSES + classes[(at + 1) % len(words)]])
                found, n = np.unique(slots, return_counts=True)
                for i in range(0, len(found), 100_000):
                    f = found[i : i + 100_000]
                    arrays = [names[f // (2 * CLASSES)].view(np.int64), (f % (2 * CLASSES)).astype(np.int32), n[i : i + 100_000]]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, arrays)], names=["word", "slot", "n"])

    return count


def _best_classes(fit: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns word, class, count: the class with the highest sum of ``fit`` over a word's neighbours; ties go to the lower class."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                found = part.column("slots")
                rows = np.repeat(np.arange(part.num_rows), found.value_lengths().to_numpy())
                slots, n = (found.flatten().field(i).to_numpy() for i in (0, 1))
                table = np.bincount(rows * 2 * CLASSES + slots, n, part.num_rows * 2 * CLASSES).reshape(-1, 2 * CLASSES)
                best = (table @ fit).argmax(axis=1).astype(np.int32)
                counts = table[:, :CLASSES].sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("word"), pa.array(best), pa.array(counts)], names=["word", "class", "count"])

    return choose


_CODED = "doc_id long, at long, training boolean, codes string, others array<long>, n_known long, logs double"
_CLASSED = "doc_id long, training boolean, classes string, n_known long, logs double"


def _codes(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per text: a byte per token with its class, raised by ``CLASSES`` for words not known here, and those words in order.

    ``logs`` is the sum of log10 of the smoothed counts of the known tokens.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, classes, rows, place = _tokens(part, known.value)
                here, n = place >= 0, part.num_rows
                codes = (classes + CLASSES * ~here).astype(np.uint8)
                logs = np.bincount(rows[here], np.log10(known.value.counts[place[here]] + ADDED), n)
                n_known = np.bincount(rows[here & (known.value.counts[place] > 0)], minlength=n)
                others = pa.ListArray.from_arrays(_offsets(rows[~here], n), pa.array(words[~here].view(np.int64)))
                arrays = [part.column("doc_id"), part.column("at"), part.column("training"), _strings(codes, _offsets(rows, n)), others]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_known), pa.array(logs)], names=_names(_CODED))

    return code


def _offsets(rows: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32))


def _strings(codes: np.ndarray, offsets: pa.Array) -> pa.Array:
    """Codes below 128 as one text per row."""
    return pa.StringArray.from_buffers(len(offsets) - 1, offsets.buffers()[1], pa.py_buffer(codes.tobytes()))


def _classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the joined classes and counts in place; a word that has none is unseen and keeps the class of its group."""
    for batch in batches:
        for part in slices(batch, "codes"):
            data, offsets = text_bytes(part.column("codes"))
            n, found = part.num_rows, part.column("found")
            at = np.flatnonzero(data >= CLASSES)
            rows = np.searchsorted(offsets, at, side="right") - 1
            marks = mix(np.arange(n, dtype=np.uint64))
            keys = part.column("others").flatten().to_numpy().view(np.uint64) + marks[rows]
            values = found.flatten()
            words, classes, counts = (values.field(i).to_numpy() for i in range(3))
            names = words.view(np.uint64) + marks[np.repeat(np.arange(n), found.value_lengths().fill_null(0).to_numpy())]
            codes = data.copy()
            codes[at] -= CLASSES
            times = np.zeros(len(at))
            if len(names):
                order = np.argsort(names)
                place = order[np.minimum(np.searchsorted(names, keys, sorter=order), len(names) - 1)]
                seen = names[place] == keys
                codes[at[seen]] = classes[place[seen]]
                times[seen] = counts[place[seen]]
            n_known = part.column("n_known").to_numpy() + np.bincount(rows[times > 0], minlength=n)
            logs = part.column("logs").to_numpy() + np.bincount(rows, np.log10(times + ADDED), n)
            arrays = [part.column("doc_id"), part.column("training"), _strings(codes, pa.array(offsets.astype(np.int32))), pa.array(n_known), pa.array(logs)]
            yield pa.RecordBatch.from_arrays(arrays, names=_names(_CLASSED))


def _moves(end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns pair, n: counts of each class after each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            total += _pairs(text_bytes(batch.column("classes"))[0].astype(np.int64), end, CLASSES)
        yield from _pair_rows(total)

    return count


_SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _score(end: int, steps: np.ndarray, totals: np.ndarray, base_total: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "classes"):
                data, offsets = text_bytes(part.column("classes"))
                lengths, logs = np.diff(offsets), part.column("logs").to_numpy()
                rows = np.repeat(np.arange(part.num_rows), lengths)
                chances = steps[np.concatenate([[end], data[:-1]]), data] - np.log10(totals[data])
                sums = (lengths, part.column("n_known").to_numpy(), logs - lengths * np.log10(base_total), logs + np.bincount(rows, chances, part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, sums)], names=_names(_SCORED))

    return score


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _frequent(counts: DataFrame) -> DataFrame:
    """The words at least as frequent as the rarest frequency of which ``KNOWN_HERE`` words leave room."""
    kinds = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fitting = kinds[kinds["words"].cumsum() <= KNOWN_HERE]
    return counts.where(F.col("n") >= int(fitting["n"].min() if len(fitting) else 0))


def class_language_model(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text; learn from the rows where ``training`` is true.

    ``documents`` needs doc_id and text; other columns may serve ``training``.
    Tokens are the words, A-Z as a-z, then one end of the text.  Returns doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (the
    log10 probability under smoothed word frequencies alone) and score (under
    the class model).  An unseen word counts as the unknown word of its class.
    A null or blank text has the end as its only token.  Equal rows are each
    scored.  Without any training row every token is unknown and both scores
    follow from smoothing alone; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    share = spark.sparkContext.broadcast
    texts = documents.where(training).select("text")
    counted = texts.mapInArrow(_count_words, "word long, tail long, n long")
    counts = staged(counted.groupBy("word", "tail").agg(F.sum("n").alias("n")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()

    top = _frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    if not (top["tail"] == -1).any():
        top.loc[len(top)] = [int(np.array([_END_WORD]).view(np.int64)[0]), -1, int(size.tokens and counts.where("tail = -1").agg(F.sum("n")).first()[0])]
    tails = top["tail"].to_numpy(np.int64)
    symbols = np.where(np.arange(len(top)) < HEAD_SYMBOLS, np.arange(len(top)), HEAD_SYMBOLS + tails)
    symbols[tails == -1] = _END
    top["symbol"] = symbols
    top["key"] = top["word"].to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("key", ignore_index=True)
    known = Lookup(top["key"].to_numpy(), top["n"].to_numpy(np.int64), top["symbol"].to_numpy(), HEAD_SYMBOLS + np.arange(TAIL_SYMBOLS))
    bigrams = _table(texts.mapInArrow(_bigrams(share(known)), "pair long, n long"), _END + 1)
    classes = exchange_classes(bigrams, CLASSES)
    end = int(classes[_END])

    # Every word of the groups moves to the class under which its own neighbours are likeliest.
    fixed = (known.labels < HEAD_SYMBOLS) | (known.labels == _END)
    member = np.eye(CLASSES)[classes]
    moves = member.T @ bigrams @ member
    steps = _steps(moves)
    fit = np.concatenate([steps - np.log10(moves.sum(axis=0) + 1), steps.T])
    known = Lookup(known.words, known.counts, classes[known.labels], classes[known.groups])
    slots = texts.mapInArrow(_neighbours(share(known), known.words[fixed]), "word long, slot int, n long")
    slots = slots.groupBy("word", "slot").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("slots"))
    moved = staged(slots.mapInArrow(_best_classes(fit), "word long, class int, count long"), "word-classes")
    here = moved.where(F.col("count") >= int(known.counts[~fixed].min(initial=size.tokens + 1))).toPandas()
    found, place = known.find(here["word"].to_numpy(np.int64).view(np.uint64))
    known.labels[place[found]] = here["class"].to_numpy()[found]

    rows = documents.select(
        F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("at"), F.coalesce(training, F.lit(False)).alias("training")
    )
    coded = staged(rows.mapInArrow(_codes(share(known)), _CODED), "word-codes")
    others = coded.select("at", F.explode(F.array_distinct("others")).alias("word")).join(moved, "word")
    others = others.groupBy("at").agg(F.collect_list(F.struct("word", "class", "count")).alias("found"))
    classed = coded.join(others, "at", "left").select("doc_id", "training", "codes", "others", "n_known", "logs", "found")
    classed = staged(classed.mapInArrow(_classed, _CLASSED), "text-classes")

    moves = _table(classed.where("training").mapInArrow(_moves(end), "pair long, n long"), CLASSES)
    kinds = np.bincount(known.labels[fixed], minlength=CLASSES)
    for row in moved.groupBy("class").count().collect():
        kinds[row["class"]] += row["count"]
    totals = moves.sum(axis=0) + ADDED * (kinds + 1)
    scored = classed.mapInArrow(_score(end, _steps(moves), totals, size.tokens + ADDED * (size.words + 1)), _SCORED)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(size.tokens)).alias("train_tokens"), "base_score", "score")
