"""Follow-up of bills and payments: notices to send, amounts that were probably misread,
bills issued before a bank file arrived, and units that an unmatched account may belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prorrata.functions import clean, period_index, utc_date
from prorrata.operators.billing import BILL_KEY, PERIOD, UNIT, active_units, bill_history, payments_by_unit_month
from prorrata.operators.loads import accounts_of_units
from prorrata.session import store


# ---------------------------------------------------------------- notices

def billing_notices(bills: DataFrame, buildings: DataFrame, units: DataFrame, lines: DataFrame, extra_lines: DataFrame,
                    people: DataFrame, links: DataFrame) -> DataFrame:
    """Every bill with the expense lines behind it (`gastos`) and the people to send it to (`destinatarios`).

    Ordinary lines come before extraordinary ones, each by invoice number; tenants before
    owners. A bill without lines or people keeps an empty list.
    """
    expense = "struct<clase:string,tipoGasto:string,nomEmpresa:string,nroFactura:int,importe:decimal(12,2)>"
    person = "struct<rol:string,nombre:string,apellido:string,email:string>"

    def of_class(df: DataFrame, name: str, place: int) -> DataFrame:
        return df.select(*PERIOD, F.struct(F.lit(place).alias("lugar"), "nroFactura", F.struct(
            F.lit(name).alias("clase"), "tipoGasto", "nomEmpresa", "nroFactura", "importe").cast(expense).alias("g")).alias("x"))

    spent = of_class(lines, "ordinario", 0).unionByName(of_class(extra_lines, "extraordinario", 1)).groupBy(*PERIOD).agg(
        F.transform(F.array_sort(F.collect_list("x")), lambda x: x["g"]).alias("gastos"))
    reached = (links.join(people.select("dni", "nombre", "apellido", "email"), "dni").groupBy(*UNIT)
               .agg(F.array_sort(F.collect_list(F.struct("rol", "nombre", "apellido", "email").cast(person)))
                    .alias("destinatarios")))
    info = units.select(*UNIT, "piso", "departamento").join(
        buildings.select("idConsorcio", F.col("nombre").alias("consorcio")), "idConsorcio", "left").join(reached, UNIT, "left")
    return bills.join(info, UNIT, "left").join(spent, PERIOD, "left").select(
        *BILL_KEY, "consorcio", "piso", "departamento", "fechaPrimerVenc", "fechaSegundoVenc", "deuda", "interesPorMora",
        "totalAPagar", F.coalesce("gastos", F.array().cast(f"array<{expense}>")).alias("gastos"),
        F.coalesce("destinatarios", F.array().cast(f"array<{person}>")).alias("destinatarios"))


# ---------------------------------------------------------------- misread amounts

#: Low bits of an amount in thousandths that are left out of its first, coarse bucket.
LOW_BITS = 22


def exact_medians(amounts: DataFrame) -> DataFrame:
    """Exact median `importe` of every `grupo`, as `mediana`; the mean of the middle two for an even count.

    Equal amounts are counted first. The bucket that holds the middle is then found from
    counts per coarse bucket, and only its amounts are put in order, so that the rows one
    task has to sort stay within a fixed number however many payments a group has.
    """
    counts = (amounts.select("grupo", (F.col("importe") * 1000).cast("bigint").alias("v"))
              .groupBy("grupo", F.shiftright("v", LOW_BITS).alias("bucket"), "v").agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("grupo").orderBy("bucket")
    buckets = (counts.groupBy("grupo", "bucket").agg(F.sum("n").alias("n"))
               .withColumn("total", F.sum("n").over(Window.partitionBy("grupo")))
               .withColumn("before", F.sum("n").over(upto) - F.col("n"))
               .withColumn("low", F.floor((F.col("total") + 1) / 2)).withColumn("high", F.floor(F.col("total") / 2) + 1))

    def holds(rank: str) -> Column:
        return ((F.col("before") < F.col(rank)) & (F.col(rank) <= F.col("before") + F.col("n"))).cast("int")

    middle = buckets.where(holds("low") + holds("high") > 0).select("grupo", "bucket", "low", "high", F.col("before").alias("b"))
    inside = Window.partitionBy("grupo", "bucket").orderBy("v")
    ranked = (counts.join(middle, ["grupo", "bucket"])
              .withColumn("before", F.col("b") + F.sum("n").over(inside) - F.col("n")))
    return ranked.groupBy("grupo").agg(
        (F.sum(F.col("v") * (holds("low") + holds("high"))).cast("decimal(20,0)") / 2000).cast("decimal(24,4)").alias("mediana"))


def misread_amounts(typed_payments: DataFrame, expense_amounts: DataFrame, factor: int = 20) -> DataFrame:
    """Loaded amounts at least `factor` times above or below the median of their kind.

    A payment is compared with all payments of its account, an expense line with all lines
    of its building and category. Payments without an account are not judged.
    """
    paid = typed_payments.filter(F.col("motivo").isNull() & F.col("cuentaOrigen").isNotNull()).select(
        F.lit("raw_pagos").alias("tabla"), "fila", F.lit("valor").alias("campo"), F.col("valor").alias("texto"), "importe",
        F.col("cuentaOrigen").alias("grupo"))
    spent = expense_amounts.select(
        F.lit("raw_expensas").alias("tabla"), "fila", F.col("categoria").alias("campo"), "texto",
        F.col("importe").cast("decimal(13,3)").alias("importe"), F.concat_ws("|", "idConsorcio", "categoria").alias("grupo"))
    high = F.col("importe") >= F.col("mediana") * factor
    low = F.col("importe") * factor <= F.col("mediana")
    # The parsed amounts are read for the medians and again to be compared with them.
    stored = [store(df, "amounts") for df in (paid, spent)]
    found = [df.join(exact_medians(df), "grupo").where((F.col("mediana") > 0) & (high | low)) for df in stored]
    return found[0].unionByName(found[1]).select("tabla", "fila", "campo", "texto", "importe", "mediana",
                                                 F.when(high, "alto").otherwise("bajo").alias("sentido"))


# ---------------------------------------------------------------- bills issued before a file arrived

def bills_as_issued(bills: DataFrame, units: DataFrame, periods: DataFrame, headers: DataFrame, payments: DataFrame,
                    schedule: DataFrame) -> DataFrame:
    """Each bill as it was issued, next to the bill with all payments known.

    The months are billed again, with a payment counting only if its bank file had arrived
    by the day on which the following month's bills were issued. `noAcreditado` sums the
    payments applied to a bill that came too late for the unit's next one.
    """
    next_issue = F.broadcast(schedule.select((period_index("anio", "mes") - 1).alias("_k"), F.col("fechaEmision").alias("_issue")))
    dated = payments.withColumn("_k", period_index(F.year("fecha"), F.month("fecha"))).join(next_issue, "_k")
    in_time = utc_date("lote") <= F.col("_issue")
    issued = bill_history(units, periods, headers, dated.filter(in_time), schedule)
    late = payments_by_unit_month(dated.filter(~in_time), units)
    following = F.lead("k").over(Window.partitionBy(*UNIT).orderBy("k"))
    full = (bills.select(*BILL_KEY, F.col("totalAPagar").alias("totalCompleto"), period_index("anio", "mes").alias("k"))
            .withColumn("seguida", F.coalesce(following == F.col("k") + 1, F.lit(False))).join(late, UNIT + ["k"], "left"))
    missed = F.when(F.col("seguida"), F.col("paid"))
    return issued.select(*BILL_KEY, F.col("totalAPagar").alias("totalEmitido")).join(full, BILL_KEY).select(
        *BILL_KEY, "totalEmitido", "totalCompleto",
        (F.col("totalEmitido") - F.col("totalCompleto")).cast("decimal(24,2)").alias("diferencia"),
        F.coalesce(missed, F.lit(0)).cast("decimal(24,3)").alias("noAcreditado"))


# ---------------------------------------------------------------- accounts that are nearly a unit's

def _with_a_character_less(text: Column) -> Column:
    """The text itself and every text that leaves out one of its characters."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def _shortened(accounts: DataFrame, name: str) -> DataFrame:
    """Hashes of an account with up to two characters left out. Accounts within two edits share one.

    The accounts are spread out first, as they are few bytes and would grow 250-fold in a single task.
    """
    tasks = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = _with_a_character_less(F.col(name))
    twice = F.array_distinct(F.flatten(F.transform(once, _with_a_character_less)))
    return accounts.select(name).repartition(tasks, name).select(name, F.explode(F.transform(twice, lambda t: F.xxhash64(t))).alias("key"))


def account_match_suggestions(unmatched: DataFrame, raw_accounts: DataFrame, units: DataFrame,
                              buildings: DataFrame) -> DataFrame:
    """Active units with a listed account within two edits of an account that no unit has.

    `unmatched` has the payer accounts with their number and sum of payments. Accounts meet
    on what is left of them without one or two characters, so only near ones are compared.
    Each account has about 250 such remainders, which the planner's size estimates leave out,
    so that join has to be told to shuffle both sides instead of sending one to every executor.
    """
    payers = unmatched.filter(F.col("cuentaOrigen") != "").select("cuentaOrigen", "pagos", "total")
    listed = (accounts_of_units(raw_accounts, active_units(units), buildings).filter(F.col("cuenta_t") != "")
              .select(*UNIT, F.col("cuenta_t").alias("cuentaListada")).distinct())
    pairs = (_shortened(payers, "cuentaOrigen").hint("merge")
             .join(_shortened(listed.select("cuentaListada").distinct(), "cuentaListada"), "key")
             .select("cuentaOrigen", "cuentaListada").distinct()
             .withColumn("distancia", F.levenshtein("cuentaOrigen", "cuentaListada")).filter(F.col("distancia") <= 2))
    nearest = (pairs.join(listed, "cuentaListada").groupBy("cuentaOrigen", *UNIT)
               .agg(F.min(F.struct("distancia", "cuentaListada")).alias("m")))
    return nearest.join(payers, "cuentaOrigen").select("cuentaOrigen", *UNIT, "m.distancia", "m.cuentaListada", "pagos", "total")
