"""Stored responses of the exchange-rate and holiday web services.

The services are called once a day or once a year and their raw answers are kept
as rows; these functions turn the stored text into typed rows on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prorrata.functions import utc_date


def parse_fx_quotes(raw: DataFrame) -> DataFrame:
    """Selling rate of each stored response; 0.00 when it failed or has no numeric `venta`.

    Columns: fila, consultado, fecha (UTC date of the call), venta decimal(18,2), valida.
    """
    text = F.col("respuesta")
    is_object = F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))
    numeric = F.coalesce(text.rlike(r'"venta"\s*:\s*-?[0-9]'), F.lit(False))
    parsed = F.from_json(text, "venta decimal(38,10)").getField("venta")
    venta = F.when(is_object & numeric, F.round(parsed, 2).try_cast("decimal(18,2)"))
    out = raw.select(
        "fila", "consultado", utc_date("consultado").alias("fecha"),
        F.coalesce(venta, F.lit(0)).cast("decimal(18,2)").alias("venta"))
    return out.withColumn("valida", F.col("venta") > 0)


def rate_value(quotes: DataFrame, at=None):
    """The rate in force at `at` as one Decimal (a single value fetched from a small table)."""
    return rate_at(quotes, at).first()["tipoCambioVenta"]


def rate_at(quotes: DataFrame, at=None) -> DataFrame:
    """One-row DataFrame with the rate in force at timestamp `at` (default: latest quote).

    The rate is the `venta` of the valid quote with the latest `consultado` not after
    `at`, ties to the higher `fila`; 0.00 when there is none.
    """
    valid = quotes.filter("valida")
    if at is not None:
        valid = valid.filter(F.col("consultado") <= F.lit(at).cast("timestamp"))
    best = valid.agg(F.max(F.struct("consultado", "fila", "venta")).alias("b"))
    return best.select(F.coalesce(F.col("b.venta"), F.lit(0)).cast("decimal(18,2)").alias("tipoCambioVenta"))


def rates_at_month_end(quotes: DataFrame, months: DataFrame) -> DataFrame:
    """Rate in force at the end of each (anio, mes) of `months` (UTC), an as-of lookup.

    Month-end markers are merged with the quotes in time order and each marker
    takes the last valid rate before it. Both inputs are small: quotes are one per
    day and months one per calendar month.
    """
    ends = months.select("anio", "mes").distinct().select(
        "anio", "mes",
        (F.to_timestamp(F.date_add(F.last_day(F.make_date("anio", "mes", F.lit(1))), 1))
         - F.expr("INTERVAL 1 MICROSECOND")).alias("t"),
        F.lit(None).cast("decimal(18,2)").alias("venta"), F.lit(1).alias("marker"), F.lit(None).cast("bigint").alias("fila"))
    q = quotes.filter("valida").select(
        F.lit(None).cast("int").alias("anio"), F.lit(None).cast("int").alias("mes"),
        F.col("consultado").alias("t"), "venta", F.lit(0).alias("marker"), "fila")
    w = Window.orderBy("t", "marker", "fila").rowsBetween(Window.unboundedPreceding, 0)
    merged = ends.unionByName(q).withColumn("rate", F.last("venta", ignorenulls=True).over(w))
    return merged.filter("marker = 1").select(
        "anio", "mes", F.coalesce("rate", F.lit(0)).cast("decimal(18,2)").alias("tipoCambioVenta"))


def parse_holidays(raw: DataFrame) -> DataFrame:
    """Distinct holiday dates from the stored yearly responses (columns fecha, anio)."""
    items = F.from_json("respuesta", "array<struct<fecha:string>>")
    dates = (raw.filter(F.col("respuesta").isNotNull())
             .select(F.explode_outer(items).alias("h"))
             .select(F.try_to_date(F.col("h.fecha"), "yyyy-MM-dd").alias("fecha"))
             .filter(F.col("fecha").isNotNull()).distinct())
    return dates.select("fecha", F.year("fecha").cast("int").alias("anio"))
