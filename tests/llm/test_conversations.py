"""Repairs of conversations against a search of all edits.  All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from adrecs.llm.conversations import cheapest_edits, repair_conversations

SPACE = " \t\n\v\f\r"


def _apply(rows, faults, edits):
    """The cost and the messages that ``edits`` leave, or None if they can't be applied."""
    cost, left, at = 0, [], 0
    for edit in edits:
        following = "assistant" if left and left[-1][0][:1] == "u" else "user"
        if edit == "I":
            cost, left = cost + 2, [*left, (following, "")]
            continue
        if at == len(rows):
            return None
        (role, text), fault = rows[at], faults[at]
        at += 1
        if edit == "D":
            cost += 3
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += (fault == "truncated") + 2 * (edit == "R")
        left.append((following if edit == "R" else role, text))
    if at < len(rows) or not re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in left)):
        return None
    return cost, left


def _expected(rows):
    """The whole result for (turn, role, text) rows in order, by trying all edits."""
    texts = [(role, text) for _, role, text in rows]
    faults = []
    for i, (role, text) in enumerate(texts):
        if not text.strip(SPACE):
            faults.append("blank")
        elif (role, text) in texts[:i]:
            faults.append("duplicate")
        else:
            faults.append("" if text.rstrip(SPACE)[-1] in ".!?" else "truncated")
    best = None
    for n in range(len(rows), len(rows) + 3):
        for edits in product("DIKR", repeat=n):
            if (edits.count("I") == n - len(rows)) and (found := _apply(texts, faults, edits)):
                best = min(filter(None, [best, (found[0], "".join(edits), found[1])]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for role, _ in texts]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    text = "\n".join(f"{role}:{text}" for role, text in best[2])
    return (gaps, *counts, illegal, best[0], best[1], hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("stretch", [256, 2])
def test_repairs_equal_the_best_of_all_edits(spark, stretch):
    rng = random.Random(4)
    conversations = {}
    for conv_id in range(60):
        rows, turn = [], rng.randrange(3)
        for _ in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""])
            rows.append((turn if turn else None, role, rng.choice(["Hi.", "Yes!", "and then", " \t", "", "Why? \n", "é😀.", "No. no"])))
            turn += rng.choice([1, 1, 2])
            if rng.random() < 0.2:
                rows.append(rows[-1])
        conversations[conv_id if conv_id else None] = rows[:5]
    flat = [(conv_id, turn, role, text, "x") for conv_id, rows in conversations.items() for turn, role, text in rows]
    rng.shuffle(flat)
    frame = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, part string")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(frame, stretch).collect()}
    assert found == {conv_id: _expected(rows) for conv_id, rows in conversations.items()}


def test_a_very_long_conversation_and_nulls(spark):
    """Three thousand good messages, an empty one in their middle, and one without role and text."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(1500)] + [(1, 1500, "user", " ")]
    rows += [(1, i + 1, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(1500, 3000)] + [(2, None, None, None)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps, found[1].illegal) == ("K" * 1500 + "D" + "K" * 1500, 3, 0, 1)
    kept = "\n".join(f"{role}:{text}" for _, _, role, text in rows if text and text != " ")
    assert found[1].repaired_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (1, "D", hashlib.sha256(b"").hexdigest())


def test_an_empty_table_gives_an_empty_result(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_no_messages_need_no_edits():
    assert cheapest_edits([]) == (0, "")
