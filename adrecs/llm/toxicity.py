"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled texts: word beginnings that occur in toxic
texts after many different words, and hardly ever in clean ones.  Its trie is
intersected with Levenshtein automata: one deterministic automaton, built as
words ask for it, follows all terms at once with the edits spent so far.  Each
hit counts by how surely its term, and its spelling, marks toxic texts, and by
its context: within quotation marks next to a word of reporting it is most
likely quoted, not meant.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.words import slices, split, text_bytes

#: Labelled texts that the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
#: A term must follow this many different words in toxic texts: one for every 50 such texts, within these limits.
SUPPORT = (5, 12)
#: Largest part of a term's occurrences that may be in clean texts.
CLEAN_SHARE = 0.02
LONGEST_STEM = 12
#: How surely a misspelled term marks a toxic text if labelled texts have nothing like it.
UNSEEN_NEAR = 0.8
TOXIC = 0.7

#: Words on each side of a hit that make up its context.
CONTEXT_WORDS = 8
QUOTES = "\"“”„«»‘’"
#: Words of reporting in English, German, French and Spanish.
REPORTING = frozenset(
    "said says called calls wrote writes word words term quoted quote "
    "sagte sagt nannte schrieb wort zitat dit disait appelé écrit mot citation dijo dice llamó escribió palabra cita".split()
)
QUOTED_WEIGHT, MENTIONED_WEIGHT = 0.5, 0.2
#: What separates words as in training, with the spaces and marks beyond ASCII.
_BETWEEN = re.compile(r"[\s!-/:-@\[-`{-~¡¿…–—" + QUOTES + "]+")
_EDGES = ".,;:!?()[]{}<>|*_~…-–—" + QUOTES + "'`"


def allowed_edits(term: str) -> int:
    """Edits in which a word may differ from a term: none for short terms, two for long ones."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class Lexicon:
    """Terms with their weights by number of edits; a stem also matches every word that it begins."""

    weights: dict[tuple[str, int], float]
    stems: frozenset[str]
    _nodes: list[dict[str, int]] = field(default_factory=list, repr=False)
    _terms: dict[int, str] = field(default_factory=dict, repr=False)
    _most: list[int] = field(default_factory=list, repr=False)
    _steps: dict[tuple[int, str], int] = field(default_factory=dict, repr=False)
    _states: list[frozenset[tuple[int, int]]] = field(default_factory=list, repr=False)
    _hits: list[tuple[str, int] | None] = field(default_factory=list, repr=False)
    _names: dict[frozenset[tuple[int, int]], int] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._nodes.append({})
        self._most.append(0)
        for term in sorted({t for t, _ in self.weights}):
            node = 0
            self._most[0] = max(self._most[0], allowed_edits(term))
            for letter in term:
                if letter not in self._nodes[node]:
                    self._nodes[node][letter] = len(self._nodes)
                    self._nodes.append({})
                    self._most.append(0)
                node = self._nodes[node][letter]
                self._most[node] = max(self._most[node], allowed_edits(term))
            self._terms[node] = term
        self._state(self._closed({(0, 0)}))

    def _closed(self, pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what skipping letters of terms reaches; keep the fewest edits of each node."""
        least: dict[int, int] = {}
        waiting = sorted(pairs, key=lambda x: x[1], reverse=True)
        while waiting:
            node, edits = waiting.pop()
            if edits > self._most[node] or least.get(node, 99) <= edits:
                continue
            least[node] = edits
            waiting += [(child, edits + 1) for child in self._nodes[node].values()]
        return frozenset(least.items())

    def _state(self, pairs: frozenset[tuple[int, int]]) -> int:
        if pairs not in self._names:
            self._names[pairs] = len(self._states)
            self._states.append(pairs)
            found = [(edits, self._terms[node]) for node, edits in pairs if node in self._terms and edits <= allowed_edits(self._terms[node])]
            self._hits.append(min(found)[::-1] if found else None)
        return self._names[pairs]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[state]:
            reached.add((node, edits + 1))  # a letter too many
            for own, child in self._nodes[node].items():
                reached.add((child, edits + (own != letter)))
        return self._state(self._closed(reached))

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that the word spells, with the number of edits; exact stems match where they end."""
        state, stem = 0, None
        for letter in word:
            key = (state, letter)
            if key not in self._steps:
                self._steps[key] = self._step(state, letter)
            state = self._steps[key]
            if not self._states[state]:
                return stem
            hit = self._hits[state]
            if hit and not hit[1] and hit[0] in self.stems:
                stem = hit
        return self._hits[state] if self._hits[state] and not stem else stem

    def weight(self, hit: tuple[str, int]) -> float:
        """How likely a text with this hit is toxic."""
        return self.weights.get(hit, 0.0)


def _found(lexicon: Lexicon, word: str) -> list[tuple[str, int]]:
    """The terms among a word's parts between marks, or else the one that the whole word spells, as with a masked letter."""
    word = word.strip(_EDGES).lower()
    hits = [h for x in _BETWEEN.split(word) if (h := lexicon.find(x)) and lexicon.weight(h) > 0]
    whole = None if hits else lexicon.find(word)
    return [whole] if whole and lexicon.weight(whole) > 0 else hits


def context_weight(words: list[str], at: int) -> float:
    """1 for a word that is meant; less for one in quotation marks, least if a word of reporting is near."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at], words[at + 1 : at + 1 + CONTEXT_WORDS]
    word = words[at]
    opened = word[0] in QUOTES or any(w[0] in QUOTES for w in before) and not any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in before if len(w) > 1)
    closed = word.rstrip(".,;:!?")[-1:] in QUOTES or any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after)
    if not (opened and closed):
        return 1.0
    return MENTIONED_WEIGHT if any(w.strip(_EDGES).lower() in REPORTING for w in before + after) else QUOTED_WEIGHT


def _training_words(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Columns word, toxic, clean: after how many different words each word occurs in texts of either kind.

    Different words before it stand for independent uses: in copies of one
    text a word always follows the same one, so copies count once.
    """
    labels = labels.select(F.col("doc_id").cast("long"), (F.col("toxic") == 1).alias("toxic")).where("toxic IS NOT NULL").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).join(chosen, "doc_id")
    words = F.split("text", r"[\s\p{Punct}]+")
    after = F.transform("words", lambda word, i: F.struct(word.alias("word"), F.when(i > 0, F.get("words", i - 1)).otherwise("").alias("before")))
    pairs = texts.select("toxic", words.alias("words")).select("toxic", F.inline(after))
    distinct = pairs.where("length(word) > 2").distinct()
    return distinct.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))


def learn_lexicon(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn terms from labelled texts: ``labels`` needs doc_id and toxic (0 or 1).

    At most about ``rows`` labelled texts are read, chosen by a hash of doc_id.
    Without toxic texts the lexicon is empty.
    """
    words = _training_words(documents, labels, rows).persist()
    stems = words.select("toxic", "clean", F.explode(F.sequence(F.lit(3), F.least(F.length("word"), F.lit(LONGEST_STEM)))).alias("n"), "word")
    # A whole word ends in a mark, so it is told from a stem.
    whole = words.select("toxic", "clean", F.concat("word", F.lit("$")).alias("stem"))
    stems = stems.select("toxic", "clean", F.expr("left(word, n)").alias("stem")).union(whole)
    sums = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    support = min(SUPPORT[1], max(SUPPORT[0], labels.where("toxic = 1").count() // 50))
    pure = sums.where((F.col("toxic") >= support) & (F.col("clean") <= CLEAN_SHARE * F.col("toxic"))).toPandas()
    found = {r.stem: (r.toxic, r.clean) for r in pure.itertuples()}
    terms, ends = {}, set()
    for stem in found:
        if stem[:-1] in found:
            continue  # only from where a term first tells
        while True:
            longer = max((s for s in found if len(s) == len(stem) + 1 and s.startswith(stem)), key=lambda s: found[s][0], default=None)
            if not longer or found[longer][0] < 0.8 * found[stem][0]:
                break
            stem = longer
            if stem.endswith("$"):
                break
        name = stem.rstrip("$")
        terms[name] = found[stem]
        if not stem.endswith("$"):
            ends.add(name)
    weights = {(t, 0): (a + 0.5) / (a + b + 1) for t, (a, b) in terms.items()}
    weights |= {(t, k): 0.0 for t in terms for k in range(1, allowed_edits(t) + 1)}
    lexicon = Lexicon(weights, frozenset(ends))

    # How surely a misspelled term marks toxic texts follows from the words that resemble it.
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [lexicon.find(w) for w in batch.column("word").to_pylist()]
            kept = [i for i, h in enumerate(hits) if h and h[1]]
            terms = pa.array([hits[i][0] for i in kept], pa.string()), pa.array([hits[i][1] for i in kept], pa.int32())
            counts = [batch.column(c).take(pa.array(kept, pa.int64())) for c in ("toxic", "clean")]
            yield pa.RecordBatch.from_arrays([*terms, *counts], names=["term", "edits", "toxic", "clean"])

    near_words = words.mapInArrow(near, "term string, edits int, toxic long, clean long")
    near_words = near_words.groupBy("term", "edits").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    seen = {(r.term, r.edits): (r.toxic, r.clean) for r in near_words.collect()}
    words.unpersist()
    for key in weights:
        if key[1]:
            toxic, clean = seen.get(key, (0, 0))
            weight = (toxic + 2 * UNSEEN_NEAR) / (toxic + clean + 2)
            weights[key] = weight if weight > 0.5 else 0.0  # a spelling that is mostly an ordinary word tells nothing
    return Lexicon(weights, frozenset(ends))


def _scores(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()  # hashes of words that are no hits
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = split(data, offsets)
                names, first, index = np.unique(words.hashes, return_index=True, return_inverse=True)
                hits: dict[int, list[tuple[str, int]]] = {}
                raw = data.tobytes()
                if len(known) > 2_000_000:
                    known = set()
                for i, name in enumerate(names.tolist()):
                    if name not in known:
                        at = first[i]
                        found = _found(lexicon, raw[words.starts[at] : words.ends[at]].decode())
                        if found:
                            hits[i] = found
                        else:
                            known.add(name)
                clean = np.ones(part.num_rows)
                counts = np.zeros(part.num_rows, np.int64)
                if hits:
                    places = np.flatnonzero(np.isin(index, list(hits)))
                    rows = np.searchsorted(words.bounds, places, side="right") - 1
                    for at, row in zip(places.tolist(), rows.tolist(), strict=True):
                        low, high = max(words.bounds[row], at - CONTEXT_WORDS), min(words.bounds[row + 1], at + CONTEXT_WORDS + 1)
                        near = [raw[words.starts[j] : words.ends[j]].decode() for j in range(low, high)]
                        meant = context_weight(near, at - low)
                        for hit in hits[index[at]]:
                            clean[row] *= 1 - lexicon.weight(hit) * meant
                            counts[row] += 1
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 - clean), pa.array(counts)], names=["doc_id", "score", "n_hits"])

    return score


def toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Columns doc_id, score (0 to 1), n_hits and toxic (score of 0.7 or more) of every whole text.

    The score is the probability that at least one hit marks the text as
    toxic, hits taken as independent.  A null or blank text scores 0; equal
    rows are each returned; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_scores(lexicon), "doc_id long, score double, n_hits long").withColumn("toxic", F.col("score") >= TOXIC)

