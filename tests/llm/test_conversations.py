"""Cheapest repairs against a search through all edits, and repaired texts of made-up conversations."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np

from prorrata.llm import conversations as C


def search(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Try edits in order of cost, then of their letters, until the roles fit."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        place = i, roles if roles == "s" else roles[-1:]
        if place in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(place)
        for role in "ua":
            heappush(queue, (cost + 5, edits + "I", i, roles + role))
        if i < len(turns):
            role, fault = turns[i]
            heappush(queue, (cost + 2, edits + "D", i + 1, roles))
            if fault < 2:
                heappush(queue, (cost + 5 * fault, edits + "K", i + 1, roles + role))
                for other in "ua":
                    heappush(queue, (cost + 5 * fault + 1, edits + "R", i + 1, roles + other))


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(7)
    for _ in range(3000):
        turns = [(rng.choice("suuaa?"), rng.choice((0, 0, 0, 1, 2))) for _ in range(rng.randint(0, 10))]
        kinds = np.array([3 * "sua?".index(role) + fault for role, fault in turns], np.int64)
        assert C.cost_tables().repair(kinds) == search(turns)


ROWS = [  # conversation, turn, role, text, a column that is not used
    (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Where is the river?", 0), (1, 2, "assistant", "In the north.", 0),
    (2, 0, "user", "Hello.", 0), (2, 0, "user", "Hello.", 0), (2, 3, "user", "Good morning.", 0),
    (3, None, None, None, 0), (3, 5, "assistant", " \n", 0),
    (None, 1, "user", "And then", 0), (None, 2, "assistant", "It rained.", 0),
]


def run(spark, rows):
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost int")
    repairs = C.plan_repairs(table)
    repaired = C.apply_repairs(table, repairs)
    return {r.conv_id: r for r in repairs.collect()}, repaired


def test_odd_conversations(spark):
    repairs, repaired = run(spark, ROWS)
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in repairs.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 3, "KDR"), 3: (0, 2, 0, 0, 1, 4, "DD"),
                      None: (0, 0, 0, 1, 0, 4, "DD")}
    turns = {}
    for r in repaired.collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[2] == ["user:Hello.", "assistant:Good morning."] and set(turns) == {1, 2}
    digests = {r.conv_id: r.digest for r in C.conversation_digests(repaired).collect()}
    assert digests == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in turns.items()}


def test_long_conversation_is_gathered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(C, "GATHERED", 8)
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.", 0) for i in range(100)]
    rows[41] = (1, 41, "user", "Line 41.", 0)
    repairs, _ = run(spark, rows)
    assert repairs[1].audit == "K" * 41 + "R" + "K" * 58 and repairs[1].illegal == 2


def test_no_conversations(spark):
    repairs, repaired = run(spark, [])
    assert repairs == {} and repaired.collect() == []
