"""Shards of fixed-length token sequences in a random but reproducible training order.

Documents are cut into sequences of token ids, those of a tokenizer or, for plain texts,
their UTF-8 bytes. A keyed
permutation gives every sequence its slot in the global order, without a shuffle buffer
or a table of random numbers: it is computed from the sequence's number, so any run with
the same key finds the same order. Each shard holds a range of slots as records of equal
length; a training run that stops at some slot continues there with a single seek.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.session import store

ROUNDS = 6
#: Documents that are cut at once, which bounds a worker's memory.
DOCUMENTS_AT_ONCE = 256


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map the numbers below `size` one to one onto themselves, in an order that depends on the key.

    A Feistel network permutes the next power of four; a result beyond `size` is permuted
    again until it falls below (cycle-walking), after fewer than four steps on average.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        return left << np.uint64(half) | right

    slots = network(numbers.astype(np.uint64))
    while len(beyond := np.flatnonzero(slots >= size)):
        slots[beyond] = network(slots[beyond])
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Where records lie: `sequence_bytes` of tokens, filled up with zeros, and one closing zero.

    A token id takes `token_bytes`, lowest byte first.
    """

    sequence_bytes: int = 512
    records_per_shard: int = 1 << 17
    token_bytes: int = 1

    def __post_init__(self) -> None:
        if self.sequence_bytes % self.token_bytes:
            raise ValueError("a sequence has to hold whole tokens")

    @property
    def stride(self) -> int:
        return self.sequence_bytes + 1

    def place(self, slot: Column) -> tuple[Column, Column]:
        """The shard of a slot, and the byte in it at which the slot's record starts."""
        shard = F.floor(slot / self.records_per_shard).cast("int")
        return shard, (slot - shard.cast("long") * self.records_per_shard) * self.stride


def _cut(docs: DataFrame, doc_id: str, text: str, layout: ShardLayout) -> DataFrame:
    """The documents as sequences: `doc_id`, `part` (from 0 within the document), `n_tokens` and `tokens`, as bytes."""
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = known.select("doc_id", F.lit(0).alias("part"), F.lit(0).alias("n_tokens"), F.lit(b"").alias("tokens")).schema
    width, length = layout.token_bytes, layout.sequence_bytes

    def packed(tokens: pa.Scalar) -> bytes:
        if not tokens.is_valid:
            return b""
        if not pa.types.is_list(tokens.type):
            return tokens.as_py().encode()
        ids = tokens.values.to_numpy(zero_copy_only=False)
        if len(ids) and (ids.min() < 0 or ids.max() >= 1 << 8 * width):
            raise ValueError(f"a token id does not fit into {width} bytes")
        return ids.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch.slice(start, DOCUMENTS_AT_ONCE)
                rows = [(row, part, data[at:at + length]) for row, data in enumerate(map(packed, some["text"]))
                        for part, at in enumerate(range(0, len(data), length))]
                yield pa.RecordBatch.from_arrays([
                    some["doc_id"].take(pa.array([row for row, _, _ in rows], pa.int64())), pa.array([part for _, part, _ in rows], pa.int32()),
                    pa.array([len(data) // width for *_, data in rows], pa.int32()), pa.array([data for *_, data in rows], pa.binary())],
                    schema.names)

    return known.mapInArrow(cut, schema)


def write_in_training_order(docs: DataFrame, path: str, key: int, layout: ShardLayout = ShardLayout(), doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Write all documents as shards below `path` and return where each sequence lies.

    The column `text` holds arrays of token ids, or texts, whose bytes are then the tokens.
    The result has one row per sequence: `doc_id`, `part` (from 0 within the document), `slot`,
    `shard`, `position` (the byte at which its record starts) and `n_tokens`. Shard n is the
    file `part-<n>...`. Null and empty documents have no sequence; an empty table writes no
    record. Repeated rows are written as often as they stand; other columns are ignored.
    """
    # The id has the task's number in the bits above the row's number within the task.
    cut = store(_cut(docs, doc_id, text, layout).withColumn("row", F.monotonically_increasing_id()), "sequences")
    task = F.shiftright("row", 33)
    counts = dict(cut.groupBy(task).count().collect())
    tasks = np.array(sorted(counts), np.int64)
    starts = np.cumsum([0, *(counts[t] for t in tasks.tolist())])
    total = int(starts[-1])

    @F.pandas_udf("long")
    def slot_of(rows: pd.Series) -> pd.Series:
        rows = rows.to_numpy()
        return pd.Series(permute(starts[tasks.searchsorted(rows >> 33)] + (rows & (1 << 33) - 1), total, key))

    placed = cut.withColumn("slot", slot_of("row"))
    shard, position = layout.place(F.col("slot"))
    record = F.rpad(F.col("tokens"), layout.sequence_bytes, F.lit(b"\0")).cast("string")
    shards = max(1, -(-total // layout.records_per_shard))
    (placed.select("slot", record.alias("record")).repartitionById(shards, shard).sortWithinPartitions("slot")
     .select("record").write.text(path, lineSep="\0"))
    return placed.select("doc_id", "part", "slot", shard.alias("shard"), position.alias("position"), "n_tokens")
