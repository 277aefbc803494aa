"""Relational building blocks shared by the loaders and the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REJECT_COLUMNS = ["tabla", "fila", "campo", "motivo"]


def first_by(df: DataFrame, keys: list[str], order: str = "fila") -> Column:
    """True on the row with the lowest `order` within each key; a sort-based window."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return F.row_number().over(w) == 1


def reason_chain(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, NULL when every check passes."""
    expr = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def rejects(df: DataFrame, table: str, reason: str = "motivo", field: Column | None = None) -> DataFrame:
    """Rows with a non-NULL reason, in the shared rejects layout."""
    return df.filter(F.col(reason).isNotNull()).select(
        F.lit(table).alias("tabla"),
        F.col("fila").cast("bigint").alias("fila"),
        (field if field is not None else F.lit(None).cast("string")).alias("campo"),
        F.col(reason).alias("motivo"),
    )


def assign_sequence(df: DataFrame, order: list[str], start: int = 1, name: str = "seq",
                    bucket_col: str = "fila", bucket_width: int = 1 << 20) -> DataFrame:
    """Number all rows 1, 2, ... (plus `start - 1`) in `order`, without one global task.

    Rows are grouped into ranges of `bucket_col` (the leading order column, a
    non-negative integer). Each range is numbered on its own, and a small table of
    per-range counts, one row per range, supplies the offsets.
    """
    b = F.floor(F.col(bucket_col) / F.lit(bucket_width)).cast("bigint")
    with_b = df.withColumn("_bucket", b)
    counts = with_b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc() for c in order])
    numbered = with_b.withColumn("_local", F.row_number().over(w))
    return (numbered.join(offsets, "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("int"))
            .drop("_bucket", "_offset", "_local"))


def building_lookup(buildings: DataFrame) -> DataFrame:
    """Map from case- and blank-insensitive building name to its id (lowest id on a clash)."""
    from prorrata.functions import name_key
    return (buildings.select(name_key("nombre").alias("_name_key"), "idConsorcio")
            .groupBy("_name_key").agg(F.min("idConsorcio").alias("idConsorcio")))


def empty_rejects(spark) -> DataFrame:
    return spark.createDataFrame([], "tabla string, fila bigint, campo string, motivo string")
