"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from made_texts import ODD, words

from adrecs.llm.components import connected_components
from adrecs.llm.near_duplicates import COORDINATES, ESTIMATE, SIMILARITY_PERCENT, near_duplicates


def _sets(texts):
    for text in texts:
        found = (text or "").lower().encode().split()
        yield {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _components(n, pairs):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _texts():
    rng = random.Random(5)
    texts = [*ODD[:7]]
    for group in range(12):
        base = words(group, 120)
        for _ in range(12):
            copy = base.copy()
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts += [" ".join(copy)] * rng.choice([1, 1, 1, 4])
    texts += [" ".join(words(99, 60) + words(i + 1000, 60)) for i in range(60)]  # a passage that many share
    return texts


@pytest.mark.parametrize("node_limit", [4096, 12])
def test_components_equal_those_of_all_pairs(frame, node_limit):
    texts = _texts()
    sets = list(_sets(texts))
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    rows = {r.doc_id: r for r in near_duplicates(frame(texts), node_limit).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == _components(len(texts), pairs)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())


def test_an_empty_table_has_no_components(frame):
    assert near_duplicates(frame(["x"]).where("doc_id < 0")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    rows = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 300, 301: 300}
    assert rows == expected


def test_components_of_random_graphs(spark):
    """Many small graphs at once, with all shapes of up to nine nodes."""
    rng = random.Random(1)
    edges = [(10 * g + rng.randrange(9), 10 * g + rng.randrange(9)) for g in range(400) for _ in range(rng.randrange(2, 10))]
    edges += [(5000 + a, 5000 + b) for a, b in [(2, 0), (2, 1), (5, 1), (6, 3)]]
    label = _components(6000, edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {node: label[node] for edge in edges for node in edge}


def test_estimates_miss_a_pair_at_the_threshold_less_than_once_in_100000_times():
    p, least = SIMILARITY_PERCENT / 100, math.ceil(ESTIMATE * COORDINATES)
    assert sum(math.comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k) for k in range(least)) < 1e-5
