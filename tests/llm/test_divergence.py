"""Divergence of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_texts import ODD

from adrecs.llm.divergence import perfect_hash, slots_of, source_divergence, term_counts

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(rows, least, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        held[lang].update(set(_terms(text)))
        counts[lang, source].update(_terms(text))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole, p = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            marks = [(-((p[s][t] - whole[t]) ** 2 // (p[s][t] + whole[t])), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found))}
    return out


def test_divergence_equals_plain_counting(spark):
    """Odd texts, nulls, a language with one source and one without frequent terms."""
    rng = random.Random(2)
    letters = ["Été", "straße", "a", "B", "b", "日本", "it's", "x1y", "é è", *(f"{a}{b}" for a in "abcdefgh" for b in "qrstuvwx")]
    rows = [(t, "en", "odd") for t in ODD[:7]] + [("rare", "xx", "one"), ("seldom", "xx", "two"), (None, None, None), ("", "en", "silent")]
    for i in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["web", "books", None])
        drawn = rng.choices(letters, weights=range(1, len(letters) + 1) if source == "web" else None, k=rng.randrange(60))
        rows.append((rng.choice([" ", ", ", "\n", "-"]).join(drawn), lang, source if lang != "fr" else "web"))
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence(frame, 10, 5).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected(rows, 10, 5)


def test_a_vocabulary_beyond_the_broadcast_bound_is_counted_in_several_passes(spark):
    names = [f"{a}{b}" for a in "abcdefgh" for b in "qrstuvwx"]
    frame = spark.createDataFrame([(" ".join(names[i:]), "en", "web") for i in range(64)], "text string, lang string, source string")
    terms = spark.createDataFrame([(n.encode(),) for n in names[::2]], "term binary")
    found = {bytes(r.term).decode(): r.n for r in term_counts(frame, terms, broadcast_bytes=1000, shard_terms=4).collect()}
    assert found == {n: i + 1 for i, n in enumerate(names) if i % 2 == 0}


def test_a_perfect_hash_has_one_slot_for_each_value():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 100, 5000):
        hashes = rng.integers(0, 2**64, n, np.uint64)
        assert sorted(slots_of(hashes, perfect_hash(hashes), n)) == list(range(n))


def test_an_empty_table_gives_an_empty_result(frame):
    assert source_divergence(frame(["x"]).where("doc_id < 0")).count() == 0
