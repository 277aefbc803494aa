"""Financial statement per building and period, rebuilt in full on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prorrata.operators.billing import BILL_KEY, PERIOD, account_owner_unit, period_totals

STATEMENT_COLUMNS = ["idConsorcio", "anio", "mes", "saldoAnterior", "ingresosEnTermino",
                     "ingresosAdeudados", "egresos", "saldoCierre"]


def income_by_account_holders(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Payments per building and calendar month, counted once per unit holding the account.

    Payments are summed per (account, month) and units counted per (account,
    building) before the two meet, so an account shared by many units multiplies a
    sum instead of fanning out every payment.
    """
    pay = (payments.filter(F.col("fecha").isNotNull() & F.col("cuentaOrigen").isNotNull())
           .groupBy("cuentaOrigen", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
           .agg(F.sum("importe").alias("_s"), F.count(F.lit(1)).alias("_c")))
    holders = (units.filter(F.col("cuentaOrigen").isNotNull())
               .groupBy("cuentaOrigen", "idConsorcio").agg(F.count(F.lit(1)).alias("_n")))
    return (pay.join(holders, "cuentaOrigen")
            .groupBy("idConsorcio", "anio", "mes")
            .agg(F.sum(F.col("_s") * F.col("_n")).alias("ingresos"),
                 F.sum(F.col("_c") * F.col("_n")).alias("pagos")))


def financial_statement(periods: DataFrame, headers: DataFrame, payments: DataFrame, units: DataFrame) -> DataFrame:
    """Income, expenses and opening and closing balances of every building and period.

    Income counts every dated payment of an account held by a unit of the building
    (applied or not) in the period's month; income of months without a period is
    dropped. The closing balance is the running income minus expenses.
    """
    totals = period_totals(periods, headers)
    income = income_by_account_holders(payments, units)
    df = totals.join(income, PERIOD, "left").select(
        *PERIOD,
        F.coalesce("ingresos", F.lit(0)).cast("decimal(28,3)").alias("ing"),
        (F.col("totalOrdinario") + F.col("totalExtraordinario")).cast("decimal(28,3)").alias("egr"))
    w = Window.partitionBy("idConsorcio").orderBy("anio", "mes")
    df = df.withColumn("cierre", F.sum(F.col("ing") - F.col("egr")).over(w))
    df = df.withColumn("anterior", F.lag("cierre", 1, 0).over(w))
    money = "decimal(24,2)"
    return df.select(
        *PERIOD,
        F.round("anterior", 2).cast(money).alias("saldoAnterior"),
        F.round("ing", 2).cast(money).alias("ingresosEnTermino"),
        F.lit(0).cast(money).alias("ingresosAdeudados"),
        F.round("egr", 2).cast(money).alias("egresos"),
        F.round("cierre", 2).cast(money).alias("saldoCierre"))


def income_reconciliation(periods: DataFrame, payments: DataFrame, units: DataFrame, bills: DataFrame) -> DataFrame:
    """Why a period's income in the statement differs from what its bills collected.

    The statement counts a payment once for every unit of the building with its account, a bill
    counts it once. Each count falls into `aplicado` (one for a payment applied to a bill of this
    building), `repetido` (its further ones), `otroEdificio` (applied to another building's bill)
    or `sinAplicar` (applied to none); they add up to `ingresos`. `bills` gives the keys of all bills.

    All payments of an account in a month go to one unit, so they are summed before they meet
    units and bills.
    """
    pay = (payments.filter(F.col("fecha").isNotNull() & F.col("cuentaOrigen").isNotNull())
           .groupBy("cuentaOrigen", F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(F.sum("importe").alias("s")))
    applied = (pay.join(account_owner_unit(units), "cuentaOrigen").join(bills.select(*BILL_KEY), BILL_KEY, "left_semi")
               .select("cuentaOrigen", "anio", "mes", F.col("idConsorcio").alias("cobrador")))
    holders = (units.filter(F.col("cuentaOrigen").isNotNull())
               .groupBy("cuentaOrigen", "idConsorcio").agg(F.count(F.lit(1)).alias("n")))
    counted = pay.join(applied, ["cuentaOrigen", "anio", "mes"], "left").join(holders, "cuentaOrigen")
    here = F.col("cobrador") == F.col("idConsorcio")
    parts = {"aplicado": F.when(here, F.col("s")), "repetido": F.when(here, F.col("s") * (F.col("n") - 1)),
             "otroEdificio": F.when(~here, F.col("s") * F.col("n")),
             "sinAplicar": F.when(F.col("cobrador").isNull(), F.col("s") * F.col("n"))}
    sums = counted.groupBy(*PERIOD).agg(*[F.sum(part).alias(name) for name, part in parts.items()])
    money = "decimal(24,3)"
    found = periods.select(*PERIOD).distinct().join(sums, PERIOD, "left").select(
        *PERIOD, *[F.coalesce(name, F.lit(0)).cast(money).alias(name) for name in parts])
    return found.select(*PERIOD, sum((F.col(name) for name in parts), F.lit(0)).cast(money).alias("ingresos"), *parts)
