"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

A piece of text is a row of symbols.  The leaves of a segment tree hold the
merge rank of each adjacent pair, and every inner node the smallest rank of its
children, the leftmost on ties; so the root gives the leftmost pair of the
lowest rank.  A merge changes three leaves, each in logarithmic time, until no
pair can be merged.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.words import slices

_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NONE = 1 << 62
#: Children of a node of the segment tree; most pieces then need the root only.
_CHILDREN = 16
#: Encoded pieces that a task remembers, twice: those seen lately, and those seen before them.
_REMEMBERED = 200_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


def merge_pieces(symbols: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """Merge adjacent symbols, the leftmost pair of the lowest rank first.

    ``merges`` gives for a pair its rank and the symbol that replaces it, as
    rank << 32 | symbol.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    rank_of, low = merges.get, 0xFFFFFFFF
    # An entry orders by rank and then by place, so the smallest is also the leftmost on ties.
    leaves = [_NONE if (hit := rank_of(pair)) is None else hit & ~low | i for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))]
    levels = [leaves]
    while len(levels[-1]) > _CHILDREN:
        below = levels[-1]
        levels.append([min(below[at : at + _CHILDREN]) for at in range(0, len(below), _CHILDREN)])
    top, inner = levels[-1], list(zip(levels[:-1], levels[1:], strict=True))
    symbols, following, before = symbols.copy(), list(range(1, n + 1)), list(range(-1, n - 1))
    while (best := min(top)) < _NONE:
        i = best & low
        gone = following[i]
        after = following[gone]
        symbol = symbols[i] = rank_of((symbols[i], symbols[gone])) & low
        symbols[gone], following[i] = -1, after
        if after < n:
            before[after] = i
            leaves[gone] = _NONE
            leaves[i] = _NONE if (hit := rank_of((symbol, symbols[after]))) is None else hit & ~low | i
        else:
            leaves[i] = _NONE
        left = before[i]
        if left >= 0:
            leaves[left] = _NONE if (hit := rank_of((symbols[left], symbol))) is None else hit & ~low | left
        if inner:
            changed = {i // _CHILDREN, min(gone, n - 2) // _CHILDREN, max(left, 0) // _CHILDREN}
            for below, above in inner:
                for node in changed:
                    above[node] = min(below[node * _CHILDREN : (node + 1) * _CHILDREN])
                changed = {node // _CHILDREN for node in changed}
    return [s for s in symbols if s >= 0]


class ByteBpe(dict):
    """Encoder and decoder for a byte-level BPE vocabulary file; as a dict, the ids of the pieces seen so far."""

    def __init__(self, path: str):
        super().__init__()
        self.path = path
        self._earlier: dict[str, bytes] = {}

    def __reduce__(self):
        return ByteBpe, (self.path,)

    @cached_property
    def _tables(self) -> tuple[list[int], dict[tuple[int, int], int], dict[str, int], dict[int, bytes]]:
        """The id of each byte, the merges, the added tokens, and the bytes of each id."""
        with open(self.path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, merges, letters = file["model"]["vocab"], {}, byte_letters()
        for rank, pair in enumerate(file["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocabulary[a], vocabulary[b]] = rank << 32 | vocabulary[a + b]
        special = {x["content"]: x["id"] for x in file["added_tokens"]}
        values = {letter: b for b, letter in enumerate(letters)}
        texts = {i: bytes(values[c] for c in piece) for piece, i in vocabulary.items() if piece not in special}
        return [vocabulary[letter] for letter in letters], merges, special, texts | {i: name.encode() for name, i in special.items()}

    @cached_property
    def _cut(self) -> regex.Pattern | None:
        names = sorted(self._tables[2], key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self._earlier = dict(self)
            self.clear()
        ids = self._earlier.get(piece)
        if ids is None:
            letters, merges, _, _ = self._tables
            ids = np.array(merge_pieces([letters[b] for b in piece.encode()], merges), "<u4").tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; added tokens written out in it are found as such."""
        parts = self._cut.split(text) if self._cut else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(np.array([self._tables[2][part]], "<u4").tobytes())
            else:
                found += map(self.__getitem__, _SPLIT.findall(part))
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._tables[3].__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Columns doc_id, ids, n_tokens, ids_sha256 and decoded_sha256 of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON format of
    the tokenizers library, readable on every executor.  ``ids_sha256`` hashes
    the ids as little-endian 32-bit integers, ``decoded_sha256`` the decoded
    text in UTF-8.  A null text is empty and has no ids; equal rows are each
    returned; other columns are ignored.
    """
    bpe = ByteBpe(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                flat = pa.array(np.concatenate(found).astype(np.int32) if found else [], pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "ids": pa.ListArray.from_arrays(ends, flat),
                        "n_tokens": pa.array(np.diff(ends).astype(np.int64)),
                        "ids_sha256": [hashlib.sha256(x.tobytes()).hexdigest() for x in found],
                        "decoded_sha256": [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in found],
                    }
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
