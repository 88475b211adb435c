"""Document fingerprints: bottom-k sketches of five-word shingles.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct
shingles.  Fingerprints of parts merge into that of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrecs.llm.words import shingle_set, slices, split, text_bytes

SIZE = 128
SHINGLE_WORDS = 5
#: Documents that are put in order in one task.
RANGE_ROWS = 5_000
#: Most ranges of documents, whatever the size of the table; larger ranges are sorted on disk.
MOST_RANGES = 4_000


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The fingerprint of a sorted array of distinct shingle hashes."""
    return shingles[:SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of the union of two shingle sets."""
    return np.union1d(a, b)[:SIZE]


def distinct_count(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; two empty sets are alike, an empty one and another are not."""
    union = merge(a, b)
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated part of the first set that is in the second; 0 for an empty first set."""
    total = distinct_count(merge(a, b))
    return min(1.0, resemblance(a, b) * total / distinct_count(a)) if len(a) else 0.0


def to_text(a: np.ndarray) -> str:
    """A fingerprint as URL-safe text."""
    return base64.urlsafe_b64encode(a.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The fingerprint that ``to_text`` wrote."""
    return np.frombuffer(base64.urlsafe_b64decode(text), "<u8")


def sketches(column: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text; null is empty."""
    words = split(*text_bytes(column), fold=True)
    return [sketch(shingle_set(words.row(i), SHINGLE_WORDS)) for i in range(len(column))]


def fingerprints(documents: DataFrame) -> DataFrame:
    """Columns doc_id, fingerprint and n_distinct, the estimated number of distinct shingles.

    A null or blank text has an empty fingerprint; equal rows are each returned.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = sketches(part.column("text"))
                arrays = [part.column("doc_id"), pa.array(map(to_text, found), pa.string()), pa.array(map(distinct_count, found), pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "fingerprint", "n_distinct"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(of, "doc_id long, fingerprint string, n_distinct double")


def with_next(documents: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Columns doc_id, text and next_text: the text of the next larger doc_id; after the last comes the first.

    Documents are dealt out by ranges of about ``range_rows`` ids, so each text
    moves once; the first of a range also goes to the range before.  A null
    doc_id comes before all others and follows none.  Rows with the same doc_id
    are in the order of their texts.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).first()
    parts = min(max(1, found.n // range_rows), MOST_RANGES)
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares else []
    # Ranges begin at ids that exist, so the head of a range is what follows the range before it.
    heads = np.array(sorted({found.least, *cuts} - {None}), np.int64)

    @F.pandas_udf("array<struct<range: int, borrowed: boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        values = ids.fillna(0).astype("int64").to_numpy()
        own = np.where(known, np.searchsorted(heads, values, side="right") - 1, 0)
        first = known & np.isin(values, heads)
        return pd.Series([[(o, False), ((o - 1) % len(heads), True)] if f else [(o, False)] for o, f in zip(own.tolist(), first.tolist(), strict=True)])

    dealt = rows.select("*", F.inline(places("doc_id")))
    following = "lead(text) OVER (PARTITION BY range ORDER BY borrowed, doc_id, text)"
    return dealt.withColumn("next_text", F.expr(following)).where("NOT borrowed").select("doc_id", "text", "next_text")


_EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts, following = part.column("text").to_pylist(), [x or "" for x in part.column("next_text").to_pylist()]
            edited = []
            for text, other in zip(texts, following, strict=True):
                half = len(text) // 2
                edited.append(text[: len(text) - half] + other[:half])
            own, changed = sketches(part.column("text")), sketches(pa.array(edited, pa.large_string()))
            # Rows come in order of doc_id, so the next text is mostly that of the next row.
            kept = dict(zip(texts, own, strict=True))
            other = [x for x in set(following) if x not in kept]
            kept |= zip(other, sketches(pa.array(other, pa.large_string())), strict=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": [to_text(x) for x in own],
                    "edited_fingerprint": [to_text(x) for x in changed],
                    "near_edited": pa.array(map(resemblance, own, changed), pa.float64()),
                    "near_next": pa.array([resemblance(x, kept[y]) for x, y in zip(own, following, strict=True)], pa.float64()),
                }
            )


def half_edits(documents: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """How fingerprints respond to an edit of half a text.

    Each text's last half (rounded down) is replaced by as much of the start
    of the next document's text.  Returns doc_id, n_chars, edited_sha256, both
    fingerprints and the resemblance of the own fingerprint to that of the
    edited text and of the next document.  A null text is empty; equal rows
    are each returned; other columns are ignored.
    """
    return with_next(documents, range_rows).mapInArrow(_compare, _EDITED)
