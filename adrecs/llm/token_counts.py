"""Token counts of unigram tokenizers, without the tokens.

An Aho-Corasick automaton enumerates every vocabulary piece in a word.  A
Viterbi pass over the word's positions then carries only the best score and
the number of pieces that gives it.  Ties are decided as the tokenizers
library decides them: a later best path must be strictly better.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.words import slices

SPACE_MARK = "▁"
#: How far below the least likely piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
_REMEMBERED = 400_000


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities from a sentencepiece model file.

    A file of merge ranks has no probabilities; they follow from the ranks by
    Zipf's law.  Control and byte pieces, and pieces with an inner space mark,
    are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = [model.id_to_piece(i) for i in ids]
    pieces = [p for p in pieces if SPACE_MARK not in p[1:]]
    total = np.log(np.sum(1 / np.arange(2, len(pieces) + 2)))
    return [(p, float(-np.log(rank + 2) - total)) for rank, p in enumerate(pieces)]


class PieceCounts(dict):
    """The number of pieces of each word seen so far."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.vocabulary = vocabulary

    def __reduce__(self):
        return PieceCounts, (self.vocabulary,)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            found.add_word(piece, (len(piece), score))
        found.make_automaton()
        return found

    @cached_property
    def _unknown(self) -> float:
        return min(score for _, score in self.vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, hit in self._automaton.iter(word):
            ending[end].append(hit)
        # Best score and count of pieces up to each position; unknown runs count as one piece.
        scores, counts, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(n):
            best, count, of_unknown = None, 0, False
            hits = sorted(ending[end], reverse=True)  # longest first, as positions are visited from the left
            if not hits or hits[-1][0] > 1:
                hits.append((1, None))
            for length, score in hits:
                at = end + 1 - length
                total = scores[at] + (self._unknown if score is None else score)
                if best is None or total > best:
                    best, of_unknown = total, score is None
                    count = counts[at] + (0 if of_unknown and unknown[at] else 1)
            scores[end + 1], counts[end + 1], unknown[end + 1] = best, count, of_unknown
        if n < 100:
            self[word] = counts[n]
        return counts[n]

    def of_text(self, text: str) -> int:
        """The number of pieces of a whole text; a space at its start is the first word's own mark."""
        words = text.removeprefix(" ").split(" ") if text else []
        return sum(map(self.__getitem__, map(SPACE_MARK.__add__, words)))


def token_counts(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Columns doc_id, n_chars and n_tokens of every whole text.

    Words are what lies between spaces; each begins with a space mark, the
    first one too, and pieces never cross words.  A null text is empty, with
    no tokens; equal rows are each returned; other columns are ignored.
    """
    pieces = PieceCounts(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [x or "" for x in part.column("text").to_pylist()]
                counts = [pieces.of_text(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())], names=["doc_id", "n_chars", "n_tokens"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_chars long, n_tokens long")
