"""Repair of conversation structure with as few edits as possible.

A conversation for training may start with one system turn and then alternates between
user and assistant, ending with the assistant. Turns that are blank or repeat an earlier one
have to go; turns that break off are better left out. The cheapest edits are found from the
end: four costs, one for each state that a conversation can be in, say what the rest will
take. Only a few patterns of these costs exist once the lowest is subtracted, and turns fall
into twelve kinds, so the effect of any few turns on any pattern is computed once, in a
table, and a conversation is then worked through block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.operators.ordering import attach, number_in_groups

RETYPE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
BLOCK = 3
#: Turns of a conversation that are put in order at once.
GATHERED = 1 << 14
BLANKS = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, END_STATES, FAR = 0, (0, 3), 1 << 20
#: The state after a turn that may stand next, which is the user's unless the user has spoken.
NEXT = (2, 2, 3, 2)
#: For each role (system, user, assistant, other) and state, the state after keeping the turn.
KEPT = ((1, None, None, None), (2, 2, None, 2), (None, None, 3, None), (None,) * 4)
#: A turn's kind is 3 * role + fault: 0 for none, 1 for a text that breaks off, 2 for a turn that has to go.
KINDS, NOTHING = 12, 12


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs if turns may be inserted first; two are enough to get from any state to a later one."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _options(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in alphabetical order: letter, cost, state afterwards."""
    role, fault = divmod(kind, 3)
    yield "D", DELETE, state
    if fault < 2:
        if KEPT[role][state] is not None:
            yield "K", fault * BROKEN, KEPT[role][state]
        yield "R", RETYPE + fault * BROKEN, NEXT[state]


def _before(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs before a turn from those after it."""
    return _with_inserts([min(cost + costs[after] for _, cost, after in _options(kind, q)) for q in range(4)])


class CostTables:
    """All patterns of costs, and what a block of turns does to each of them."""

    def __init__(self) -> None:
        self.patterns = [_with_inserts([0 if q in END_STATES else FAR for q in range(4)])]
        step, cost = [], []
        for pattern in self.patterns:  # grows while it is read
            for kind in range(KINDS):
                costs = _before(pattern, kind)
                least = min(costs)
                reached = tuple(c - least for c in costs)
                if reached not in self.patterns:
                    self.patterns.append(reached)
                step.append(self.patterns.index(reached))
                cost.append(least)
        n = len(self.patterns)
        same = np.arange(n)[:, None]
        self.step = np.hstack([np.array(step).reshape(n, KINDS), same])
        self.cost = np.hstack([np.array(cost).reshape(n, KINDS), 0 * same])
        # [pattern after the block, block]: the pattern before it, and what the lowest cost grows by.
        self.block_step, self.block_cost = same, 0 * same
        for _ in range(BLOCK):
            self.block_cost = np.hstack([self.block_cost + self.cost[self.block_step, k] for k in range(KINDS + 1)])
            self.block_step = np.hstack([self.step[self.block_step, k] for k in range(KINDS + 1)])

    @lru_cache(maxsize=1 << 16)
    def expand(self, after: int, block: int, state: int) -> tuple[str, int]:
        """The alphabetically least of the cheapest edits of a block, and the state that they lead to."""
        kinds = [block // (KINDS + 1) ** i % (KINDS + 1) for i in reversed(range(BLOCK))]
        rest, known = after, []
        for kind in kinds[::-1]:
            known.append((kind, self.patterns[rest]))
            rest = int(self.step[rest, kind])
        edits = ""
        for kind, costs in reversed(known):
            if kind == NOTHING:
                continue
            here = _before(costs, kind)
            while True:
                choices = [*_options(kind, state), ("I", INSERT, NEXT[state])]
                edit, _, state = min(c for c in choices if c[1] + (here if c[0] == "I" else costs)[c[2]] == here[state])
                edits += edit
                if edit != "I":
                    break
        return edits, state

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """Cost and letters of the cheapest edits; the first in the alphabet where several cost the same."""
        padded = np.concatenate([np.full(-len(kinds) % BLOCK, NOTHING), kinds]).reshape(-1, BLOCK)
        blocks = (padded @ (KINDS + 1) ** np.arange(BLOCK)[::-1]).tolist()
        after, total = [0], 0
        for block in reversed(blocks):
            total += int(self.block_cost[after[-1], block])
            after.append(int(self.block_step[after[-1], block]))
        state, edits = START, []
        total += self.patterns[after.pop()][state]
        for block, rest in zip(blocks, reversed(after)):
            letters, state = self.expand(rest, block, state)
            edits.append(letters)
        while state not in END_STATES:
            edits.append("I")
            state = NEXT[state]
        return total, "".join(edits)


@cache
def cost_tables() -> CostTables:
    return CostTables()


def _turns(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with a null role or text as one blank, and `same`, which is equal for equal turns."""
    role, text = F.coalesce(F.col(role), F.lit(" ")), F.coalesce(F.col(text), F.lit(" "))
    same = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    return rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), same.alias("same"), role.alias("role"),
                       text.alias("text"))


def _edits(turns: Column) -> Column:
    """Cost, edits and count of badly ordered neighbours of the turns of whole conversations, given their kinds."""

    @F.pandas_udf("cost long, audit string, illegal long")
    def repair(conversations: pd.Series) -> pd.DataFrame:
        tables, found = cost_tables(), []
        for kinds in conversations:
            kinds = np.frombuffer(kinds, np.uint8).astype(np.int64) - ord("A")
            pairs = kinds[:-1] // 3 * 4 + kinds[1:] // 3
            # system-user, user-assistant and assistant-user
            found.append((*tables.repair(kinds), int((~np.isin(pairs, (1, 6, 9))).sum())))
        return pd.DataFrame(found, columns=["cost", "audit", "illegal"])

    return repair(turns)


def plan_repairs(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Find the cheapest edits that give every conversation its proper order.

    Returns one row per conversation: `gaps` (turn numbers that are missing), the numbers of
    turns that are `blank`, `duplicate` or `truncated` (the first that holds) and of
    neighbours in an `illegal` order, the `cost`, and `audit`, one letter per edit: K keeps a
    turn, R gives it the other role, D deletes it, I inserts one without text.

    Turns stand by number, nulls first; those with one number in a fixed order. A null
    conversation is one of its own, a null role or text is one blank. An empty table gives no
    rows; other columns are ignored. A conversation of any length is put in order in parts. Only
    its kinds of turns meet in one place, one letter for each, as its edits do in the result.
    """
    turns = _turns(rows, conv_id, turn, role, text)
    bare = F.btrim("text", F.lit(BLANKS))
    place = F.position(F.substring("role", 1, 1), F.lit("sua"))
    slim = turns.select("conv_id", "turn", "same", F.when((place > 0) & (F.length("role") > 0), place - 1).otherwise(3).alias("speaker"),
                        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    placed = number_in_groups(slim, ["conv_id"], ["turn", "same"], "turns")
    first = (placed.groupBy("conv_id", "same").agg(F.min("position").alias("earliest"), F.count("*").alias("copies"))
             .where("copies > 1").select("conv_id", "same", "earliest"))
    repeated = F.coalesce(F.col("position") > F.col("earliest"), F.lit(False))
    judged = attach(placed, first, ["conv_id", "same"], "left").withColumn(
        "fault", F.when(F.col("fault") == "blank", "blank").when(repeated, "duplicate").otherwise(F.col("fault")))
    kind = 3 * F.col("speaker") + F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)

    def in_order(by: str, value: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_list(F.struct(by, value.alias("value"))))["value"], "")

    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    parts = judged.groupBy("conv_id", F.floor(F.col("position") / GATHERED).alias("part")).agg(
        in_order("position", F.char(kind + ord("A"))).alias("kinds"), *faults, F.min("turn").alias("low"), F.max("turn").alias("high"))
    whole = parts.groupBy("conv_id").agg(in_order("part", F.col("kinds")).alias("kinds"),
                                         *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
                                         (F.max("high") - F.min("low") + 1).alias("span"))
    numbers = placed.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(F.count("turn").alias("numbers"))
    return attach(whole, numbers, ["conv_id"]).select(
        "conv_id", F.coalesce(F.col("span") - F.col("numbers"), F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        _edits(F.col("kinds").cast("binary")).alias("found")).select("conv_id", "gaps", "blank", "duplicate", "truncated",
                                                                     "found.illegal", "found.cost", "found.audit")


def apply_repairs(rows: DataFrame, repairs: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The repaired conversations as rows of `conv_id`, `role` and `text`.

    The turns of a conversation follow each other in one partition. They stream through it, so a
    long conversation takes no more memory than its list of edits.
    """
    turns = _turns(rows, conv_id, turn, role, text).select("conv_id", F.lit(1).alias("step"), "turn", "same", "role", "text")
    lists = repairs.select("conv_id", F.lit(0).alias("step"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                           F.lit(None).cast("binary").alias("same"), F.lit("").alias("role"), F.col("audit").alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "step", "turn", "same")]
    merged = lists.union(turns).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "step", "role", "text")
    schema = merged.select("conv_id", "role", "text").schema
    names = {2: "user", 3: "assistant"}

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, conversation = "", 0, START, None
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, state
                while edits[at:at + 1] == "I":
                    at, state = at + 1, NEXT[state]
                    out.append((conversation, names[state], ""))

            for conv, step, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if step == 0:
                    edits, at, state, conversation = text, 0, START, conv
                else:
                    letter, at = edits[at], at + 1
                    if letter == "K":
                        state = KEPT["sua".index(role[0])][state]
                        out.append((conv, role, text))
                    elif letter == "R":
                        state = NEXT[state]
                        out.append((conv, names[state], text))
                insert()
            columns = zip(*out) if out else ((), (), ())
            kinds = (batch.schema.field("conv_id").type, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "role", "text"])

    return merged.mapInArrow(edit, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of `apply_repairs`, as lines of `role:text`; `conv_id` and `digest`."""
    schema = repaired.select("conv_id", F.lit("").alias("digest")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield _digest_batch(done, kind)
        if running is not None:
            yield _digest_batch([(current, running.hexdigest())], kind)

    return repaired.mapInArrow(digest, schema)


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "digest"])
