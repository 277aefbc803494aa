"""Monthly billing: prorating, carried balances, late interest, bills and payment links.

For unit `u` and month `m`, with `prev` the unit's bill of the calendar month
before and `paid` the payments applied to `prev`:

    saldoAnterior  = prev.totalAPagar
    pagoRecibido   = round2(paid)
    base           = prev.totalAPagar - paid           (three decimals, unrounded)
    deuda          = round2(base)                        (negative is a credit)
    interesPorMora = 0 without prev or when base <= 0,
                     round2(base * 0.05) when the issue date is after prev's second due date,
                     round2(base * 0.02) when it is after prev's first due date, else 0
    totalAPagar    = expensasOrdinarias + expensasExtraordinarias + deuda + interesPorMora

A payment dated in month `m` is applied to its unit's bill of month `m` and first
shows as `pagoRecibido` on the bill of `m + 1`. Interest compounds because it is
part of the next month's base; payment dates never affect it.

Two execution paths share `bill_amounts`: the single-month operators below (one
billing run on stored state) and `bill_history`, which bills a run of months for
all units in a single plan by folding each unit's months in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.functions import index_month, index_year, period_index, round2
from prorrata.operators.loads import PLACEHOLDER_ACCOUNT

HIGH_RATE = "0.05"   # after the previous bill's second due date
LOW_RATE = "0.02"    # after the previous bill's first due date only

UNIT = ["idConsorcio", "numeroUnidadFuncional"]
PERIOD = ["idConsorcio", "anio", "mes"]
BILL_KEY = ["idConsorcio", "numeroUnidadFuncional", "anio", "mes"]
MONEY = "decimal(24,2)"  # the credit of an account that pays for many units passes ten digits
BILL_COLUMNS = ["idConsorcio", "numeroUnidadFuncional", "anio", "mes", "fechaEmision", "fechaPrimerVenc",
                "fechaSegundoVenc", "saldoAnterior", "pagoRecibido", "deuda", "interesPorMora",
                "expensasOrdinarias", "expensasExtraordinarias", "totalAPagar"]
LINK_COLUMNS = ["idPago", "idConsorcio", "numeroUnidadFuncional", "anio", "mes", "importe"]


def late_interest_amount(has_prev: Column, base: Column, issue: Column, prev_first: Column,
                         prev_second: Column) -> Column:
    """Interest on a positive carried base, by the tier the issue date falls in."""
    return (F.when(~has_prev | (base <= 0), F.lit(0))
            .when(prev_second.isNotNull() & (issue > prev_second), round2(base * F.lit(HIGH_RATE).cast("decimal(3,2)")))
            .when(issue > prev_first, round2(base * F.lit(LOW_RATE).cast("decimal(3,2)")))
            .otherwise(F.lit(0))).cast(MONEY)


def bill_amounts(has_prev: Column, prev_total: Column, prev_first: Column, prev_second: Column,
                 paid: Column, issue: Column, ordinary: Column, extraordinary: Column) -> dict[str, Column]:
    """The recurrence of one bill from its previous bill, as Column expressions."""
    saldo = F.when(has_prev, prev_total).otherwise(F.lit(0)).cast(MONEY)
    paid = F.when(has_prev, F.coalesce(paid, F.lit(0))).otherwise(F.lit(0)).cast("decimal(24,3)")
    base = (saldo - paid).cast("decimal(24,3)")
    return {"saldoAnterior": saldo, "pagoRecibido": round2(paid).cast(MONEY), "base": base,
            **amounts_due(has_prev, base, prev_first, prev_second, issue, ordinary, extraordinary)}


def amounts_due(has_prev: Column, base: Column, prev_first: Column, prev_second: Column, issue: Column,
                ordinary: Column, extraordinary: Column) -> dict[str, Column]:
    """What a bill adds to the base that it carries over."""
    deuda = round2(base).cast(MONEY)
    interest = late_interest_amount(has_prev, base, issue, prev_first, prev_second)
    total = (ordinary + extraordinary + deuda + interest).cast(MONEY)
    return {"deuda": deuda, "interesPorMora": interest, "totalAPagar": total}


def once(value: Column, use) -> Column:
    """`use(value)` with the value computed once, inside a fold, where Spark repeats an expression at each mention."""
    return F.transform(F.array(value), use)[0]


# ---------------------------------------------------------------- shared inputs

def active_units(units: DataFrame) -> DataFrame:
    return units.filter(F.col("fechaBaja").isNull())


def account_owner_unit(units: DataFrame) -> DataFrame:
    """Receiving unit of each account: the active holder with the lowest (building, unit)."""
    return (active_units(units)
            .filter(F.col("cuentaOrigen").isNotNull() & (F.col("cuentaOrigen") != PLACEHOLDER_ACCOUNT))
            .groupBy("cuentaOrigen")
            .agg(F.min(F.struct(*UNIT)).alias("u"))
            .select("cuentaOrigen", F.col("u.idConsorcio").alias("idConsorcio"),
                    F.col("u.numeroUnidadFuncional").alias("numeroUnidadFuncional")))


def period_totals(periods: DataFrame, headers: DataFrame) -> DataFrame:
    """Ordinary and extraordinary totals of every period; 0 for a period without a header."""
    sums = headers.groupBy(*PERIOD).agg(F.sum("subTotalOrdinarios").alias("_o"),
                                        F.sum("subTotalExtraOrd").alias("_e"))
    return (periods.select(*PERIOD).distinct().join(sums, PERIOD, "left")
            .select(*PERIOD, F.coalesce("_o", F.lit(0)).cast("decimal(22,2)").alias("totalOrdinario"),
                    F.coalesce("_e", F.lit(0)).cast("decimal(22,2)").alias("totalExtraordinario")))


def share_of(total: Column, coefficient: Column) -> Column:
    """A unit's share of a building's total, rounded to cents."""
    # Multiplying by a hundredth is exact, and faster than a decimal division.
    return round2(total * coefficient * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY)


def prorate_expenses(units: DataFrame, periods: DataFrame, headers: DataFrame) -> DataFrame:
    """Each active unit's share of its building's period totals, by coefficient.

    Remainders are not redistributed; parking and storage annexes are not charged.
    """
    totals = period_totals(periods, headers)
    return (active_units(units).select(*UNIT, "coeficiente").join(totals, "idConsorcio")
            .select(*UNIT, "anio", "mes",
                    share_of(F.col("totalOrdinario"), F.col("coeficiente")).alias("expensasOrdinarias"),
                    share_of(F.col("totalExtraordinario"), F.col("coeficiente")).alias("expensasExtraordinarias")))


# ---------------------------------------------------------------- one billing run

def carry_balances(units: DataFrame, periods: DataFrame, bills: DataFrame, links: DataFrame,
                   anio: int, mes: int) -> DataFrame:
    """Previous balance, payments received and debt of each active unit for (anio, mes)."""
    k = anio * 12 + mes - 1
    targets = (active_units(units).select(*UNIT)
               .join(periods.filter((F.col("anio") == anio) & (F.col("mes") == mes)).select("idConsorcio").distinct(),
                     "idConsorcio"))
    prev = bills.filter(period_index("anio", "mes") == k - 1).select(
        *UNIT, F.col("totalAPagar").alias("_tot"), F.col("fechaPrimerVenc").alias("_v1"),
        F.col("fechaSegundoVenc").alias("_v2"), F.lit(True).alias("tienePrevio"))
    paid = (links.filter(period_index("anio", "mes") == k - 1)
            .groupBy(*UNIT).agg(F.sum("importe").alias("_paid")))
    df = targets.join(prev, UNIT, "left").join(paid, UNIT, "left").withColumn(
        "tienePrevio", F.coalesce("tienePrevio", F.lit(False)))
    a = bill_amounts(F.col("tienePrevio"), F.col("_tot"), F.col("_v1"), F.col("_v2"), F.col("_paid"),
                     F.lit(None).cast("date"), F.lit(0), F.lit(0))
    return df.select(*UNIT, a["saldoAnterior"].alias("saldoAnterior"), a["pagoRecibido"].alias("pagoRecibido"),
                     a["deuda"].alias("deuda"), a["base"].alias("base"), "tienePrevio",
                     F.col("_v1").alias("prevPrimerVenc"), F.col("_v2").alias("prevSegundoVenc"))


def late_interest(balances: DataFrame, issue_date) -> DataFrame:
    """Interest of each row of `carry_balances` for a new bill issued on `issue_date`."""
    issue = F.lit(issue_date).cast("date")
    return balances.select(*UNIT, late_interest_amount(
        F.col("tienePrevio"), F.col("base"), issue, F.col("prevPrimerVenc"), F.col("prevSegundoVenc"))
        .alias("interesPorMora"))


def generate_bills(units: DataFrame, periods: DataFrame, headers: DataFrame, bills: DataFrame,
                   links: DataFrame, anio: int, mes: int, issue, first_due, second_due=None,
                   buildings: list[int] | None = None) -> DataFrame:
    """New bills of (anio, mes) for every building that has the period and no bills for it."""
    balances = carry_balances(units, periods, bills, links, anio, mes)
    billed = (bills.filter((F.col("anio") == anio) & (F.col("mes") == mes)).select("idConsorcio").distinct())
    balances = balances.join(billed, "idConsorcio", "left_anti")
    if buildings is not None:
        balances = balances.filter(F.col("idConsorcio").isin(list(buildings)))
    month_periods = periods.filter((F.col("anio") == anio) & (F.col("mes") == mes))
    shares = prorate_expenses(units, month_periods, headers)
    interest = late_interest(balances, issue)
    df = balances.join(interest, UNIT).join(shares, UNIT)
    total = (F.col("expensasOrdinarias") + F.col("expensasExtraordinarias") + F.col("deuda")
             + F.col("interesPorMora")).cast(MONEY)
    return df.select(*UNIT, F.lit(anio).cast("int").alias("anio"), F.lit(mes).cast("int").alias("mes"),
                     F.lit(issue).cast("date").alias("fechaEmision"), F.lit(first_due).cast("date").alias("fechaPrimerVenc"),
                     F.lit(second_due).cast("date").alias("fechaSegundoVenc"),
                     "saldoAnterior", "pagoRecibido", "deuda", "interesPorMora", "expensasOrdinarias",
                     "expensasExtraordinarias", total.alias("totalAPagar"))


def buildings_without_period(buildings: DataFrame, periods: DataFrame, anio: int, mes: int) -> DataFrame:
    """Active buildings that cannot be billed for (anio, mes) because the period is missing."""
    have = periods.filter((F.col("anio") == anio) & (F.col("mes") == mes)).select("idConsorcio")
    return buildings.filter(F.col("fechaBaja").isNull()).select("idConsorcio").join(have, "idConsorcio", "left_anti")


def flag_known_payments(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Mark unapplied payments whose account belongs to an active unit.

    Adds `marcadoAhora`; a second run marks nothing new.
    """
    accounts = account_owner_unit(units).select("cuentaOrigen", F.lit(True).alias("_known"))
    df = payments.join(accounts, "cuentaOrigen", "left")
    mark = ~F.col("estaAsociado") & F.col("idDetalleExpensa").isNull() & F.coalesce("_known", F.lit(False))
    return (df.withColumn("marcadoAhora", mark)
            .withColumn("estaAsociado", F.col("estaAsociado") | F.col("marcadoAhora")).drop("_known"))


def bill_id(idc, unit, anio, mes) -> Column:
    """Stable bill id derived from the bill's natural key."""
    return F.xxhash64(F.col(idc), F.col(unit), F.col(anio), F.col(mes))


def apply_payments(payments: DataFrame, units: DataFrame, bills: DataFrame, links: DataFrame) -> DataFrame:
    """Links of marked payments to their unit's bill of the payment's calendar month.

    Returns all links, earlier ones included (columns `LINK_COLUMNS` plus the
    payment date `fecha`). A payment
    whose bill does not exist yet stays unapplied.
    """
    owner = account_owner_unit(units)
    todo = (payments.filter(F.col("estaAsociado") & F.col("fecha").isNotNull())
            .join(links.select("idPago"), "idPago", "left_anti")
            .join(owner, "cuentaOrigen")
            .select("idPago", *UNIT, F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "importe",
                    "fecha"))
    new = todo.join(bills.select(*BILL_KEY), BILL_KEY, "left_semi")
    return links.select(*LINK_COLUMNS, "fecha").unionByName(new.select(*LINK_COLUMNS, "fecha"))


def with_links(payments: DataFrame, links: DataFrame) -> DataFrame:
    """Payment table with `idDetalleExpensa` set from the links."""
    ids = links.select("idPago", bill_id("idConsorcio", "numeroUnidadFuncional", "anio", "mes").alias("_bill"))
    return (payments.join(ids, "idPago", "left")
            .withColumn("idDetalleExpensa", F.coalesce("idDetalleExpensa", "_bill")).drop("_bill"))


# ---------------------------------------------------------------- many months in one plan

def payments_by_unit_month(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Sum of marked, dated payments per receiving unit and calendar month.

    Amounts are summed per (account, month) first, so a trust account paying for
    thousands of units is reduced on the map side before it meets the unit table.
    """
    per_account = (payments.filter(F.col("fecha").isNotNull() & F.col("cuentaOrigen").isNotNull())
                   .groupBy("cuentaOrigen", period_index(F.year("fecha"), F.month("fecha")).alias("k"))
                   .agg(F.sum("importe").alias("paid")))
    return (per_account.join(account_owner_unit(units), "cuentaOrigen")
            .groupBy(*UNIT, "k").agg(F.sum("paid").cast("decimal(24,3)").alias("paid")))


def bill_history(units: DataFrame, periods: DataFrame, headers: DataFrame, payments: DataFrame,
                 schedule: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Bills of every month of `schedule` for all active units, each month built on the last.

    Each building's months (at most one per schedule row) are gathered into one sorted
    array, which meets the building's units, so that only units and their payments are
    shuffled and never a row for each bill. A unit's months are folded with `aggregate`,
    carrying the previous bill's total and due dates; a month without a bill breaks the chain. `seeds` optionally holds the
    last stored bill per unit (BILL_COLUMNS) to continue an earlier run.
    """
    months = schedule.select("anio", "mes", "fechaEmision", "fechaPrimerVenc", "fechaSegundoVenc")
    dates = ["anio", "mes", "fechaEmision", "fechaPrimerVenc", "fechaSegundoVenc"]
    totals = (period_totals(periods, headers).join(F.broadcast(months), ["anio", "mes"])
              .groupBy("idConsorcio").agg(F.array_sort(F.collect_list(F.struct(
                  period_index("anio", "mes").alias("k"), *dates, "totalOrdinario", "totalExtraordinario"))).alias("totals")))
    paid = payments_by_unit_month(payments, units).groupBy(*UNIT).agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("k") + 1).alias("k"), "paid"))).alias("paid_prev"))

    def charged(x):
        return F.struct(
            x["k"].alias("k"), *[x[c].alias(c) for c in dates],
            share_of(x["totalOrdinario"], F.col("coeficiente")).alias("expensasOrdinarias"),
            share_of(x["totalExtraordinario"], F.col("coeficiente")).alias("expensasExtraordinarias"),
            F.coalesce(F.try_element_at("paid_prev", x["k"]), F.lit(0)).cast("decimal(24,3)").alias("paid_prev"))

    # The arrays are far larger in memory than packed in a shuffle, so they are not sent to every executor.
    per_unit = (active_units(units).select(*UNIT, "coeficiente").join(paid, UNIT, "left")
                .join(totals.hint("merge"), "idConsorcio").select(*UNIT, F.transform("totals", charged).alias("months")))
    if seeds is not None:
        seed = seeds.select(*UNIT, F.struct(
            period_index("anio", "mes").alias("k"), F.col("totalAPagar").cast(MONEY).alias("tot"),
            F.col("fechaPrimerVenc").alias("v1"), F.col("fechaSegundoVenc").alias("v2")).alias("seed"))
        per_unit = per_unit.join(seed, UNIT, "left")
    else:
        per_unit = per_unit.withColumn("seed", F.lit(None).cast(
            f"struct<k:int,tot:{MONEY},v1:date,v2:date>"))

    amounts = ("saldoAnterior", "pagoRecibido", "deuda", "interesPorMora", "expensasOrdinarias",
               "expensasExtraordinarias", "totalAPagar")
    out_type = ("array<struct<anio:int,mes:int,fechaEmision:date,fechaPrimerVenc:date,fechaSegundoVenc:date,"
                + ",".join(f"{a}:{MONEY}" for a in amounts) + ">>")
    init = F.struct(
        F.coalesce(F.col("seed.k"), F.lit(-10)).cast("int").alias("k"),
        F.coalesce(F.col("seed.tot"), F.lit(0)).cast(MONEY).alias("tot"),
        F.col("seed.v1").cast("date").alias("v1"), F.col("seed.v2").cast("date").alias("v2"),
        F.array().cast(out_type).alias("out"))

    def step(acc, x):
        has_prev, charges = acc["k"] == x["k"] - 1, (x["expensasOrdinarias"], x["expensasExtraordinarias"])
        a = bill_amounts(has_prev, acc["tot"], acc["v1"], acc["v2"], x["paid_prev"], x["fechaEmision"], *charges)

        def bill(base):
            due = amounts_due(has_prev, base, acc["v1"], acc["v2"], x["fechaEmision"], *charges)
            return F.struct(
                *[x[c].alias(c) for c in dates],
                a["saldoAnterior"].alias("saldoAnterior"), a["pagoRecibido"].alias("pagoRecibido"),
                due["deuda"].alias("deuda"), due["interesPorMora"].alias("interesPorMora"),
                x["expensasOrdinarias"].alias("expensasOrdinarias"),
                x["expensasExtraordinarias"].alias("expensasExtraordinarias"),
                due["totalAPagar"].alias("totalAPagar"))

        return once(once(a["base"], bill), lambda b: F.struct(
            x["k"].alias("k"), b["totalAPagar"].alias("tot"), x["fechaPrimerVenc"].alias("v1"),
            x["fechaSegundoVenc"].alias("v2"), F.concat(acc["out"], F.array(b)).alias("out")))

    folded = per_unit.select(*UNIT, F.aggregate("months", init, step, lambda acc: acc["out"]).alias("bills"))
    return folded.select(*UNIT, F.inline("bills")).select(*BILL_COLUMNS)


def bill_keys(units: DataFrame, periods: DataFrame, schedule: DataFrame) -> DataFrame:
    """Keys of the bills that billing the months of `schedule` issues: every active
    unit of every building with a period in those months. Known without computing
    the amounts, so payment links need not wait for the fold."""
    return active_units(units).select(*UNIT).join(billed_periods(periods, schedule), "idConsorcio").select(*BILL_KEY)


def billed_periods(periods: DataFrame, schedule: DataFrame) -> DataFrame:
    """Buildings and months for which billing the months of `schedule` issues bills, one to each active unit."""
    return periods.select(*PERIOD).distinct().join(F.broadcast(schedule.select("anio", "mes")), ["anio", "mes"], "left_semi")


def links_for_bills(payments: DataFrame, units: DataFrame, bills: DataFrame, key: list[str] = BILL_KEY) -> DataFrame:
    """Payment links that repeated monthly runs produce: every marked, dated payment
    whose receiving unit has a bill for the payment's month (`LINK_COLUMNS` plus `fecha`).

    A receiving unit is active, so it has that bill if its building is among the
    `billed_periods`: these, with `PERIOD` as the key, can stand for the far more numerous bills.
    """
    owner = account_owner_unit(units)
    return (payments.filter(F.col("fecha").isNotNull())
            .join(owner, "cuentaOrigen")
            .select("idPago", *UNIT, F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "importe",
                    "fecha")
            .join(bills.select(*key), key, "left_semi").select(*BILL_KEY, "idPago", "importe", "fecha"))


def month_indices_to_pairs(k: Column) -> tuple[Column, Column]:
    return index_year(k), index_month(k)
