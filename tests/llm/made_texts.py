"""Texts for the tests, made up; some are odd on purpose."""

from __future__ import annotations

import random


def words(seed: int, n: int, kinds: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


ODD = [None, "", " \t\n", "one", "one", "a b c d", "é ß 漢 😀\u00a0x\u2028y", "x" * 3_000_000, "repeat me " * 5000]
