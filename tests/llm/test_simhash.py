"""SimHash fingerprints and their links against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from made_texts import ODD, words

from adrecs.llm.simhash import close_pairs, similar_fingerprints


def _fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values):
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    distinct = sorted(set(values))
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 2:
                label[root(a)] = root(b)
    least = {}
    for i, v in enumerate(values):
        least.setdefault(root(v), i)
    return [least[root(v)] for v in values]


@pytest.mark.parametrize("list_limit", [64, 2])
def test_fingerprints_and_components_equal_those_of_all_pairs(frame, list_limit):
    rng = random.Random(3)
    texts = list(ODD)
    for group in range(15):
        base = words(group, 400)
        for _ in range(10):
            copy = base.copy()
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append((" " if rng.random() < 0.5 else "\n").join(copy).upper())
    expected = [_fingerprint(t) for t in texts]
    rows = {r.doc_id: r for r in similar_fingerprints(frame(texts), list_limit).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in expected]
    assert [rows[i].component_id for i in range(len(texts))] == _components(expected)
    assert len({r.component_id for r in rows.values()}) < len(set(expected))


@pytest.mark.parametrize("list_limit", [1000, 3])
def test_links_connect_exactly_what_is_within_two_bits(spark, list_limit):
    """Random 64-bit values, some with a few bits turned, are linked alike in short and in long lists."""
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in values[:20]:
        values += [v ^ sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 3]))}) for _ in range(6)]
    values = list(dict.fromkeys(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    linked = close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), list_limit).collect()
    label = {v: i for i, v in enumerate(signed)}
    for _ in signed:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    assert [label[v] for v in signed] == _components(values)


def test_rows_without_an_id_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (None, "x y z"), (7, "q r s"), (7, "q r s")]
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [(7, 7)] * 3
    assert {r.component_id for r in found if r.doc_id is None} == {7, None}


def test_an_empty_table_gives_an_empty_result(frame):
    assert similar_fingerprints(frame(["x"]).where("doc_id < 0")).count() == 0
