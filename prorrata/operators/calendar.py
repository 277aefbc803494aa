"""Business-day calendar and the monthly billing schedule.

A business day is neither a Saturday, a Sunday nor a holiday. Bills are issued on
the fifth business day of the month, and requested due days roll forward to the
first business day on or after them. Calendars are bounded by their date range
(a few thousand days), so the windows below run over small data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ISSUE_BUSINESS_DAY = 5


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Consecutive (anio, mes) pairs from `first` to `last` inclusive."""
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def business_calendar(spark: SparkSession, holidays: DataFrame, first=dt.date(2023, 1, 1),
                      last=dt.date(2026, 12, 31)) -> DataFrame:
    """One row per day in [first, last]: fecha, dia_semana (1 Sunday .. 7 Saturday), feriado, habil."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("fecha"))
    hol = holidays.select("fecha", F.lit(True).alias("feriado")).distinct()
    cal = days.join(F.broadcast(hol), "fecha", "left").select(
        "fecha",
        # dayofweek is 1 for Sunday through 7 for Saturday regardless of locale.
        F.dayofweek("fecha").alias("dia_semana"),
        F.coalesce("feriado", F.lit(False)).alias("feriado"))
    return cal.withColumn("habil", ~F.col("feriado") & ~F.col("dia_semana").isin(1, 7))


def billing_schedule(spark: SparkSession, holidays: DataFrame, months: list[tuple[int, int]],
                     d1: int = 10, d2: int | None = 25) -> DataFrame:
    """Issue date and rolled due dates for each billing month.

    Columns: anio, mes, fechaEmision, fechaPrimerVenc, fechaSegundoVenc.
    """
    for d in (d1, d2):
        if d is not None and not 1 <= d <= 28:
            raise ValueError("due days must be between 1 and 28")
    first = dt.date(months[0][0], months[0][1], 1)
    y, m = months[-1]
    # Enough days after the last month for any roll forward.
    last = dt.date(y + (m == 12), m % 12 + 1, 28) + dt.timedelta(days=40)
    cal = business_calendar(spark, holidays, first, last)
    nxt = Window.orderBy("fecha").rowsBetween(0, Window.unboundedFollowing)
    cal = cal.withColumn("siguiente_habil", F.min(F.when(F.col("habil"), F.col("fecha"))).over(nxt))
    nth = Window.partitionBy(F.trunc("fecha", "month")).orderBy("fecha")
    issue = (cal.filter("habil").withColumn("n", F.row_number().over(nth))
             .filter(F.col("n") == ISSUE_BUSINESS_DAY)
             .select(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                     F.col("fecha").alias("fechaEmision")))
    roll = cal.select("fecha", "siguiente_habil")
    wanted = F.explode(F.array(*[F.struct(F.lit(a).alias("anio"), F.lit(mm).alias("mes")) for a, mm in months]))
    sched = spark.range(1).select(wanted.alias("p")).select("p.anio", "p.mes")
    sched = sched.join(issue, ["anio", "mes"], "left")
    r1 = roll.select(F.col("fecha").alias("_d1"), F.col("siguiente_habil").alias("fechaPrimerVenc"))
    sched = sched.withColumn("_d1", F.make_date("anio", "mes", F.lit(d1))).join(r1, "_d1", "left")
    if d2 is not None:
        r2 = roll.select(F.col("fecha").alias("_d2"), F.col("siguiente_habil").alias("fechaSegundoVenc"))
        sched = sched.withColumn("_d2", F.make_date("anio", "mes", F.lit(d2))).join(r2, "_d2", "left")
    else:
        sched = sched.withColumn("fechaSegundoVenc", F.lit(None).cast("date"))
    return sched.select(F.col("anio").cast("int"), F.col("mes").cast("int"), "fechaEmision",
                        "fechaPrimerVenc", "fechaSegundoVenc")
