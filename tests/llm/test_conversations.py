"""Conversation repair against a search over all repairs. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from litlake.llm.conversations import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, audit, lines) of the best repair, found by trying edits in the order of their cost."""
    faults, seen = [], set()
    for role, text in rows:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            return faults, cost, audit, lines
        after = FOLLOWS[state]
        heapq.heappush(heap, (cost + 2, audit + "I", at, after, (*lines, f"{NAMES[after]}:")))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
        if faults[at] in (None, "truncated"):
            extra, initial = int(faults[at] == "truncated"), (role or "")[:1]
            heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, after, (*lines, f"{NAMES[after]}:{text}")))
            if initial == after or (initial, state) == ("s", ""):
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, initial, (*lines, f"{role}:{text}")))


def check(spark, rows):
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = {r["conv_id"]: r for r in summarise_repairs(repair_conversations(turns), turns).collect()}
    by_id = {}
    for conv_id, turn, role, text in rows:
        by_id.setdefault(conv_id, []).append((turn, role, text))
    assert set(found) == set(by_id)
    first_nulls = lambda row: [(value is not None, 0 if value is None else value) for value in row]
    for conv_id, own in by_id.items():
        own.sort(key=first_nulls)
        faults, cost, audit, lines = cheapest([row[1:] for row in own])
        row = found[conv_id]
        assert (row["cost"], row["audit"]) == (cost, audit), conv_id
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        initials = [(role or " ")[:1] for _, role, _ in own]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {turn for turn, _, _ in own if turn is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.fixture
def many_parts(spark):
    """Sorted tables of eight parts, however small they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


ROLES = ("user", "assistant", "system", "tool", "user", "assistant")
TEXTS = ("Yes.", "No!", "Why?", "and then", " \t", "", "More. ")


def test_random_conversations(spark, many_parts):
    rng = random.Random(3)
    rows = [
        (conv, turn, rng.choice(ROLES), rng.choice(TEXTS) + (f" {turn}." if rng.random() < 0.6 else ""))
        for conv in range(40) for turn in range(rng.randint(1, 9)) if rng.random() < 0.9
    ]
    check(spark, rows)


def test_long_conversations_cut_into_parts(spark, many_parts):
    """One conversation over all parts: mixed turns, the user's alone, and nothing but blank turns."""
    rng = random.Random(4)
    check(spark, [(1, t, rng.choice(ROLES), f"Turn {t}" + rng.choice((".", ""))) for t in range(300)])
    check(spark, [(1, t, "user", f"Turn {t}.") for t in range(301)])
    check(spark, [(1, t, "user", " ") for t in range(200)] + [(2, 0, "system", "Be kind.")])


def test_nulls_ties_and_repeated_rows(spark):
    same = [(4, 2, "user", "Same.")] * 5
    check(spark, [
        (None, None, None, None), (None, 1, "user", "Hello."), (1, None, "assistant", "Early."), (1, None, "user", "Early."),
        (2, 7, None, "No role."), (2, 7, "user", None), (3, 5, "", "x"), *same, (5, 1, "user", "long " * 50_000 + "."),
    ])


def test_edits_hold_the_texts_and_empty_tables_give_none(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.", "", ""), (1, 2, "user", "Still there?", "", "")], SCHEMA)
    edits = repair_conversations(turns).orderBy("place", "step").collect()
    assert [(r["edit"], r["role"], r["text"], r["turn"]) for r in edits] == [
        ("K", "user", "Hi.", 1), ("R", "assistant", "Still there?", 2),
    ]
    none = turns.where("conv_id > 1")
    assert repair_conversations(none).count() == 0
    listed = summarise_repairs(repair_conversations(none), turns).collect()
    assert [tuple(r) for r in listed] == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
