"""Numbering the rows of every group in order, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prorrata.session import store


def attach(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Add the columns of `facts`, which has one row per key, to the rows with that key. Null is a key like any other."""
    named = facts.withColumnsRenamed({k: f"fact_{k}" for k in keys})
    return rows.join(named, [F.col(k).eqNullSafe(F.col(f"fact_{k}")) for k in keys], how).drop(*[f"fact_{k}" for k in keys])


def number_in_groups(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add `position`, from 0 within each group in the given order (nulls first), and `size`, the group's rows.

    Rows are dealt out by ranges of group and order, so a large group is spread over many
    tasks. Each task stores its sorted rows; what comes before them in a group follows from
    one count per task and group. Rows that agree in all of `order` come in any order.
    """
    by = [F.col(c).asc_nulls_first() for c in group + order]
    placed = store(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_row", F.monotonically_increasing_id()), name)
    # The id has the task's number in the bits above the row's number within the task.
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    parts = placed.groupBy(*group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = F.sum("n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*group, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("n").over(whole).alias("size"))
    return (attach(placed, parts, [*group, "_task"])
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size"))
