"""Running independent Spark jobs of one application at the same time.

The two models, and the two stored tables, never depend on each other, so
their jobs are submitted from two driver threads; Spark schedules both
jobs' tasks together and neither waits for the other's tail.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(*actions: Callable[[], T]) -> list[T]:
    """Run each action in its own thread; return their results in order, re-raising any failure."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
