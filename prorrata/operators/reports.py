"""Management reports: weekly cash flow, collections by door, charges by period,
top months, top debtors, payment intervals and period labels.

Every report covers all buildings at once unless a building is given. Optional
parameters that are None leave their filter out of the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prorrata.functions import MONTHS_ES, clean, month_name, period_label, to_usd, week_of_year
from prorrata.operators.billing import BILL_KEY, UNIT

DOORS = ["A", "B", "C", "D", "E"]
CHARGE_TYPES = [("1_ExpensasOrdinarias", "expensasOrdinarias"),
                ("2_ExpensasExtraordinarias", "expensasExtraordinarias"),
                ("3_InteresPorMora", "interesPorMora")]


class ReportError(ValueError):
    """A report argument error, with the numeric code of the billing routines."""

    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def _with_rate(df: DataFrame, rate) -> DataFrame:
    """Attach the selling rate, one number, to every row as a literal."""
    return df.withColumn("tipoCambioVenta", F.lit(rate).cast("decimal(18,2)"))


def _month_arg(name: str) -> int:
    """Month number of a Spanish month name in any case; ReportError(-10) otherwise."""
    key = (name or "").strip().lower()
    if key not in MONTHS_ES:
        raise ReportError(-10, f"unknown month name {name!r}")
    return MONTHS_ES.index(key) + 1


# ---------------------------------------------------------------- weekly cash flow

def weekly_cash_flow(bills: DataFrame, links: DataFrame, start=dt.date(2023, 1, 1), end=dt.date(2025, 12, 31),
                     building: int | None = None) -> DataFrame:
    """Applied payments per building and Sunday-based week, split into ordinary and
    extraordinary parts in proportion to the bill's components.

    The parts need not add up to the payment when the bill carries debt or credit;
    when the bill's total is <= 0 the whole payment counts as ordinary. Sums are
    exact and rounded to cents only at the end.
    """
    pay = links.filter(F.col("fecha").between(F.lit(start), F.lit(end)))
    if building is not None:
        pay = pay.filter(F.col("idConsorcio") == building)
    # Amounts of 15 digits leave a quotient 12 decimals; wider ones would cut it to six.
    amounts = [F.col(c).cast("decimal(15,2)").alias(c) for c in ("expensasOrdinarias", "expensasExtraordinarias", "totalAPagar")]
    df = pay.join(bills.select(*BILL_KEY, *amounts), BILL_KEY)
    paid = F.col("importe").cast("decimal(13,3)")
    positive = F.col("totalAPagar") > 0
    ordinary = F.when(positive, paid * F.col("expensasOrdinarias") / F.col("totalAPagar")).otherwise(paid)
    extra = F.when(positive, paid * F.col("expensasExtraordinarias") / F.col("totalAPagar")).otherwise(F.lit(0))
    weekly = (df.groupBy("idConsorcio", F.year("fecha").alias("Anio"), week_of_year("fecha").alias("Semana"))
              .agg(F.sum(ordinary.cast("decimal(38,12)")).alias("o"), F.sum(extra.cast("decimal(38,12)")).alias("e")))
    weekly = weekly.withColumn("t", F.col("o") + F.col("e"))
    w_all = Window.partitionBy("idConsorcio")
    w_run = Window.partitionBy("idConsorcio").orderBy("Anio", "Semana").rowsBetween(Window.unboundedPreceding, 0)
    money = "decimal(18,2)"
    return weekly.select(
        "idConsorcio", F.col("Anio").cast("int"), "Semana",
        F.round("o", 2).cast(money).alias("RecaudadoOrdinario"),
        F.round("e", 2).cast(money).alias("RecaudadoExtraordinario"),
        F.round("t", 2).cast(money).alias("TotalSemanal"),
        F.round(F.avg("t").over(w_all), 2).cast(money).alias("PromedioPeriodo"),
        F.round(F.sum("t").over(w_run), 2).cast(money).alias("AcumuladoProgresivo"))


# ---------------------------------------------------------------- collections by door

def collections_by_door(payments: DataFrame, units: DataFrame, rate, anio: int | None = None,
                        piso: str | None = None) -> DataFrame:
    """Monthly payments per building and door A-E, zero-filled, in pesos and dollars.

    `rate` is the selling rate as a number (see `prorrata.sources.api.rate_value`).

    A payment counts for every unit of the building holding its account. Sums are
    taken per (account, month) and holders counted per (account, building, door)
    before they meet. Doors outside A-E are left out.
    """
    pay = payments.filter(F.col("fecha").isNotNull() & F.col("cuentaOrigen").isNotNull())
    if anio is not None:
        pay = pay.filter(F.col("fecha").between(F.lit(dt.date(anio, 1, 1)), F.lit(dt.date(anio, 12, 31))))
    per_account = (pay.groupBy("cuentaOrigen", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
                   .agg(F.sum("importe").alias("_s")))
    holders = units.withColumn("departamento", F.upper(clean("departamento"))).filter(
        F.col("departamento").isin(DOORS) & F.col("cuentaOrigen").isNotNull())
    if piso is not None:
        holders = holders.filter(clean("piso") == piso.strip())
    holders = holders.groupBy("cuentaOrigen", "idConsorcio", "departamento").agg(F.count(F.lit(1)).alias("_n"))
    sums = (per_account.join(holders, "cuentaOrigen")
            .groupBy("idConsorcio", "anio", "mes", "departamento")
            .agg(F.sum(F.col("_s") * F.col("_n")).alias("montoARS")))
    months = sums.select("idConsorcio", "anio", "mes").distinct().withColumn(
        "departamento", F.explode(F.array(*[F.lit(d) for d in DOORS])))
    filled = months.join(sums, ["idConsorcio", "anio", "mes", "departamento"], "left").withColumn(
        "montoARS", F.coalesce("montoARS", F.lit(0)).cast("decimal(24,3)"))
    return _with_rate(filled, rate).select(
        "idConsorcio", F.col("anio").cast("int"), F.col("mes").cast("int"), "departamento", "montoARS",
        to_usd("montoARS", "tipoCambioVenta").alias("montoUSD"), "tipoCambioVenta")


def collections_by_door_xml(by_door: DataFrame) -> DataFrame:
    """One `ReportePagos` XML document per building and year.

    Each `Mes` (attribute `nombre`) holds the rate and a `Departamento` per door
    (attribute `nombre`) with its `Monto` in ARS and USD.
    """
    doors = (by_door.groupBy("idConsorcio", "anio", "mes", "tipoCambioVenta")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("departamento").alias("_nombre"),
                 F.struct(F.col("montoARS").alias("ARS"), F.col("montoUSD").alias("USD")).alias("Monto"))))
                 .alias("Departamento")))
    months = doors.groupBy("idConsorcio", "anio").agg(F.array_sort(F.collect_list(F.struct(
        F.col("mes").alias("_orden"), month_name("mes").alias("_nombre"),
        F.col("tipoCambioVenta").alias("TipoCambioVenta"),
        F.struct("Departamento").alias("Departamentos")))).alias("Mes"))
    months = months.withColumn("Mes", F.transform("Mes", lambda m: m.dropFields("_orden")))
    return months.select("idConsorcio", "anio",
                         F.to_xml(F.struct("Mes"), {"rowTag": "ReportePagos"}).alias("xml"))


# ---------------------------------------------------------------- charges by period

def _periods_in_range(periods: DataFrame, anio: int, first: str, last: str, building: int | None) -> DataFrame:
    m1, m2 = _month_arg(first), _month_arg(last)
    p = periods.filter((F.col("anio") == anio) & F.col("mes").between(m1, m2)).select("idConsorcio", "anio", "mes").distinct()
    if building is not None:
        p = p.filter(F.col("idConsorcio") == building)
    return p


def charges_by_period_long(bills: DataFrame, periods: DataFrame, anio: int, first: str = "enero",
                           last: str = "diciembre", building: int | None = None) -> DataFrame:
    """Billed ordinary, extraordinary and interest amounts per building and period.

    These are billed amounts, not collections. A period without bills has NULL
    amounts. Raises `ReportError(-10)` on an unknown month name and
    `ReportError(-11)` when no building has a period in the range.
    """
    p = _periods_in_range(periods, anio, first, last, building)
    if p.isEmpty():
        raise ReportError(-11, "no period in the requested range")
    sums = bills.groupBy("idConsorcio", "anio", "mes").agg(
        *[F.sum(c).alias(c) for _, c in CHARGE_TYPES])
    df = p.join(sums, ["idConsorcio", "anio", "mes"], "left")
    long = df.select("idConsorcio", "anio", "mes", F.explode(F.array(*[
        F.struct(F.lit(t).alias("TipoIngreso"), F.col(c).alias("monto")) for t, c in CHARGE_TYPES])).alias("x"))
    return long.select("idConsorcio", F.col("anio").cast("int"), F.col("mes").cast("int"),
                       period_label("anio", "mes").alias("Periodo"), "x.TipoIngreso",
                       F.col("x.monto").cast("decimal(24,2)").alias("monto"))


def charges_by_period(bills: DataFrame, periods: DataFrame, anio: int, first: str = "enero",
                      last: str = "diciembre", building: int | None = None) -> DataFrame:
    """Cross-tab of `charges_by_period_long`: one row per building and charge type and
    one column per period label found in the range, in calendar order."""
    long = charges_by_period_long(bills, periods, anio, first, last, building)
    m1, m2 = _month_arg(first), _month_arg(last)
    present = [r["mes"] for r in _periods_in_range(periods, anio, first, last, building)
               .select("mes").distinct().orderBy("mes").collect()]
    labels = [f"{anio}-{MONTHS_ES[m - 1]}" for m in present if m1 <= m <= m2]
    return (long.groupBy("idConsorcio", "TipoIngreso").pivot("Periodo", labels).agg(F.sum("monto"))
            .orderBy("idConsorcio", "TipoIngreso"))


def period_labels(periods: DataFrame, anio: int, first: int = 1, last: int = 12) -> DataFrame:
    """Per building, the ordered list of its period labels of `anio` in [first, last]."""
    p = periods.filter((F.col("anio") == anio) & F.col("mes").between(first, last)).select(
        "idConsorcio", "anio", "mes").distinct()
    return p.groupBy("idConsorcio", "anio").agg(
        F.count(F.lit(1)).cast("int").alias("cantidad"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("mes", period_label("anio", "mes").alias("l")))),
                                 lambda x: x["l"]), ", ").alias("etiquetas")
    ).select("idConsorcio", F.col("anio").cast("int"), "cantidad", "etiquetas")


# ---------------------------------------------------------------- top months

def top_months(statement: DataFrame, rate, start=dt.date(2023, 1, 1), end=dt.date(2025, 12, 31),
               k: int = 5) -> DataFrame:
    """Per building, the `k` periods with the highest expenses and with the highest income."""
    if end < start:
        raise ReportError(-1, "end date before start date")
    first_day = F.make_date("anio", "mes", F.lit(1))
    s = statement.filter(first_day.between(F.lit(start), F.lit(end)))
    lists = s.select("idConsorcio", "anio", "mes", F.explode(F.array(
        F.struct(F.lit("Gasto").alias("lista"), F.col("egresos").alias("monto")),
        F.struct(F.lit("Ingreso").alias("lista"), F.col("ingresosEnTermino").alias("monto")))).alias("x")).select(
        "idConsorcio", "anio", "mes", "x.lista", "x.monto")
    w = Window.partitionBy("idConsorcio", "lista").orderBy(F.col("monto").desc(), "anio", "mes")
    ranked = lists.withColumn("posicion", F.row_number().over(w)).filter(F.col("posicion") <= k)
    return _with_rate(ranked, rate).select(
        "idConsorcio", "lista", F.col("posicion").cast("int"), F.col("anio").cast("int"), F.col("mes").cast("int"),
        F.col("monto").cast("decimal(24,2)").alias("montoARS"),
        to_usd("monto", "tipoCambioVenta").alias("montoUSD"), "tipoCambioVenta")


def top_months_xml(top: DataFrame) -> DataFrame:
    """One `Resultados` XML economic report per building, with the rate and the
    top income and expense months, each as `Mes[@anio, @nombre]` and `Monto{ARS, USD}`."""
    item = F.struct(F.col("posicion").alias("_pos"),
                    F.struct(F.col("anio").alias("_anio"), month_name("mes").alias("_nombre")).alias("Mes"),
                    F.struct(F.col("montoARS").alias("ARS"), F.col("montoUSD").alias("USD")).alias("Monto"))
    g = top.groupBy("idConsorcio", "tipoCambioVenta").agg(
        F.array_sort(F.collect_list(F.when(F.col("lista") == "Ingreso", item))).alias("ing"),
        F.array_sort(F.collect_list(F.when(F.col("lista") == "Gasto", item))).alias("gas"))

    def strip(c: str):
        return F.transform(c, lambda x: x.dropFields("_pos"))

    report = F.struct(F.struct(
        F.col("tipoCambioVenta").alias("TipoCambioVenta"),
        F.struct(strip("ing").alias("Ingreso")).alias("Top5Ingresos"),
        F.struct(strip("gas").alias("Gasto")).alias("Top5Gastos")).alias("ReporteEconomico"))
    return g.select("idConsorcio", F.to_xml(report, {"rowTag": "Resultados"}).alias("xml"))


# ---------------------------------------------------------------- top debtors

def _owner_debt(bills: DataFrame, links: DataFrame, units: DataFrame, building: int | None,
                piso: str | None) -> DataFrame:
    debt = bills.filter(F.col("deuda") > 0)
    if building is not None:
        debt = debt.filter(F.col("idConsorcio") == building)
    if piso is not None:
        floors = units.filter(clean("piso") == piso.strip()).select(*UNIT)
        debt = debt.join(floors, UNIT, "left_semi")
    per_unit = debt.groupBy(*UNIT).agg(F.sum("deuda").alias("d"))
    owners = links.filter(F.col("rol") == "propietario").select(*UNIT, "dni")
    return per_unit.join(owners, UNIT)


def top_debtors(bills: DataFrame, people: DataFrame, links: DataFrame, units: DataFrame,
                building: int | None = None, piso: str | None = None, k: int = 3) -> DataFrame:
    """The `k` owners with the largest sum of positive debt over their units' bills.

    Debt is a running balance, so an unpaid amount counts again every month it
    stays unpaid. Ties go to the lower DNI.
    """
    per_owner = _owner_debt(bills, links, units, building, piso).groupBy("dni").agg(F.sum("d").alias("Deuda_Total"))
    top = per_owner.orderBy(F.col("Deuda_Total").desc(), "dni").limit(k)
    w = Window.orderBy(F.col("Deuda_Total").desc(), "dni")
    return top.join(people, "dni").select(
        F.row_number().over(w).cast("int").alias("posicion"), "nombre", "apellido", "dni", "email", "telefono",
        F.col("Deuda_Total").cast("decimal(24,2)").alias("Deuda_Total"))


def top_debtors_per_building(bills: DataFrame, people: DataFrame, links: DataFrame, units: DataFrame,
                             k: int = 3) -> DataFrame:
    """`top_debtors` for every building at once, ranking people separately per building."""
    per = (_owner_debt(bills, links, units, None, None).groupBy("idConsorcio", "dni")
           .agg(F.sum("d").alias("Deuda_Total")))
    w = Window.partitionBy("idConsorcio").orderBy(F.col("Deuda_Total").desc(), "dni")
    top = per.withColumn("posicion", F.row_number().over(w)).filter(F.col("posicion") <= k)
    return top.join(people, "dni").select(
        "idConsorcio", F.col("posicion").cast("int"), "nombre", "apellido", "dni", "email", "telefono",
        F.col("Deuda_Total").cast("decimal(24,2)").alias("Deuda_Total"))


# ---------------------------------------------------------------- payment intervals

#: Payments of one unit and day that one row stands for until the rows are spread over tasks.
INTERVAL_PIECE = 10_000


def payment_intervals(charges: DataFrame, links: DataFrame, units: DataFrame, buildings: DataFrame,
                      building: int | None = None, start=None, end=None) -> DataFrame:
    """Days between each unit's consecutive payments on bills with ordinary charges.

    `charges` has `expensasOrdinarias` per bill key: bills, or the prorated expenses.
    Payments are counted per (unit, day) first; only the list of payment days of a
    unit is ordered, so a unit that receives a large share of all payments (a
    trust account) never sorts its payments in one task. A day with n payments
    gives one row against the previous payment day and n - 1 rows of 0 days.
    """
    pay = links
    if building is not None:
        pay = pay.filter(F.col("idConsorcio") == building)
    if start is not None:
        pay = pay.filter(F.col("fecha") >= F.lit(start))
    if end is not None:
        pay = pay.filter(F.col("fecha") <= F.lit(end))
    days = (pay.groupBy(*BILL_KEY, "fecha").agg(F.count(F.lit(1)).alias("n"))
            .join(charges.filter(F.col("expensasOrdinarias") > 0).select(*BILL_KEY), BILL_KEY, "left_semi"))
    w = Window.partitionBy(*UNIT).orderBy("fecha")
    days = days.withColumn("anterior", F.lag("fecha").over(w))
    pieces = days.select(*UNIT, "fecha", "n", "anterior", F.explode(
        F.sequence(F.lit(1).cast("long"), F.col("n"), F.lit(INTERVAL_PIECE).cast("long"))).alias("i"))
    last = F.least("n", F.col("i") + (INTERVAL_PIECE - 1))
    rows = pieces.repartition(*UNIT, "fecha", "i").select(
        *UNIT, "fecha", "anterior", F.explode(F.sequence("i", last)).alias("i"))
    rows = rows.withColumn("FechaPagoAnterior", F.when(F.col("i") == 1, F.col("anterior")).otherwise(F.col("fecha")))
    info = units.select(*UNIT, "piso", "departamento").join(
        buildings.select("idConsorcio", F.col("nombre").alias("Consorcio")), "idConsorcio", "left")
    return rows.join(info, UNIT, "left").select(
        "idConsorcio", "Consorcio", "numeroUnidadFuncional", "piso", "departamento", "FechaPagoAnterior",
        F.col("fecha").alias("FechaPagoSiguiente"),
        F.datediff("fecha", "FechaPagoAnterior").alias("DiasEntrePagos"))


# ---------------------------------------------------------------- XML files

def write_xml_files(documents: DataFrame, path: str, by: list[str]) -> None:
    """Write each row's `xml` as a document of its own, in folders named after the columns `by`.

    Buildings are dealt out over tasks and written in parallel. The documents carry a header
    line and can be read back by any XML reader, Spark's included.
    """
    header = F.lit('<?xml version="1.0" encoding="UTF-8"?>\n')
    (documents.select(*by, F.concat(header, "xml").alias("xml")).repartition(*by)
     .write.mode("overwrite").partitionBy(*by).text(path))
