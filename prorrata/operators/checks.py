"""Data-quality checks over the loaded tables: constraints, coefficients, duplicate,
unmatched and shared payments, and units that cannot be billed or followed up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prorrata.functions import clean, is_digits
from prorrata.operators.billing import UNIT, account_owner_unit, active_units
from prorrata.operators.loads import PLACEHOLDER_ACCOUNT

# The six rules checked on the loaded tables, in report order: (tabla, regla).
CONSTRAINT_RULES = [
    ("persona", "dni_no_nulo"), ("persona", "dni_unico"), ("persona", "cuenta_no_nula"),
    ("persona", "cuenta_numerica"), ("unidad_funcional", "cuenta_numerica"), ("pago", "cuenta_numerica"),
]


def _not_digits(c):
    return ~is_digits(c)


def constraint_violations(people: DataFrame, units: DataFrame, payments: DataFrame) -> DataFrame:
    """Violating-row counts of the not-null, unique-DNI and numeric-account rules (six rows)."""
    dup_dni = (people.filter(F.col("dni").isNotNull()).groupBy("dni").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
               .select(F.lit("persona").alias("tabla"), F.lit("dni_unico").alias("regla"), "v"))

    def counts(df, table, rules):
        return df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).alias(r) for r, cond in rules]).select(
            F.explode(F.array(*[F.struct(F.lit(table).alias("tabla"), F.lit(r).alias("regla"),
                                         F.coalesce(F.col(r), F.lit(0)).alias("v")) for r, _ in rules])).alias("x")
        ).select("x.*")

    per = counts(people, "persona", [
        ("dni_no_nulo", F.col("dni").isNull()),
        ("cuenta_no_nula", F.col("cuentaOrigen").isNull()),
        ("cuenta_numerica", F.col("cuentaOrigen").isNotNull() & _not_digits("cuentaOrigen"))])
    uni = counts(units, "unidad_funcional", [("cuenta_numerica", _not_digits("cuentaOrigen"))])
    pay = counts(payments, "pago", [("cuenta_numerica", F.col("cuentaOrigen").isNotNull() & _not_digits("cuentaOrigen"))])
    allv = per.unionByName(dup_dni).unionByName(uni).unionByName(pay)
    order = F.create_map(*[x for i, (t, r) in enumerate(CONSTRAINT_RULES)
                           for x in (F.lit(f"{t}.{r}"), F.lit(i))])
    return allv.select("tabla", "regla", F.col("v").cast("bigint").alias("cantidad")).orderBy(
        order[F.concat_ws(".", "tabla", "regla")])


def coefficient_totals(units: DataFrame) -> DataFrame:
    """Per building: active units, the sum of their coefficients and its gap to 100."""
    return (active_units(units).groupBy("idConsorcio")
            .agg(F.count(F.lit(1)).alias("unidades"), F.sum("coeficiente").alias("s"))
            .select("idConsorcio", "unidades", F.col("s").cast("decimal(12,2)").alias("suma"),
                    (F.col("s") - F.lit(100)).cast("decimal(12,2)").alias("diferencia")))


def duplicate_payments(raw_payments: DataFrame) -> DataFrame:
    """Payment ids sent on two or more rows, with how many distinct versions they have."""
    df = raw_payments.withColumn("id_t", clean("id_pago")).filter(is_digits("id_t", 1, 18))
    version = F.struct(clean("fecha").alias("f"), clean("cuenta").alias("c"),
                       F.regexp_replace("valor", r"\s", "").alias("v"))
    return (df.groupBy(F.col("id_t").cast("bigint").alias("idPago"))
            .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct(version).alias("versiones"),
                 F.min("lote").alias("primerLote"), F.max("lote").alias("ultimoLote"))
            .filter(F.col("filas") >= 2)
            .withColumn("iguales", F.col("versiones") == 1))


def unmatched_payments(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Loaded payments whose account belongs to no active unit, summarised per account."""
    known = active_units(units).select(F.col("cuentaOrigen").alias("_c")).filter(
        F.col("_c").isNotNull()).distinct()
    # Summed per account first: the join then sees one row for an account with many payments.
    per_account = payments.groupBy(clean("cuentaOrigen").alias("cuentaOrigen")).agg(
        F.count(F.lit(1)).alias("pagos"), F.sum("importe").cast("decimal(24,3)").alias("total"),
        F.min("fecha").alias("primeraFecha"), F.max("fecha").alias("ultimaFecha"))
    return per_account.join(known, per_account["cuentaOrigen"] == known["_c"], "left_anti")


def shared_accounts(units: DataFrame) -> DataFrame:
    """Accounts held by two or more units and the active unit that receives their payments."""
    held = (units.filter(F.col("cuentaOrigen").isNotNull() & (F.col("cuentaOrigen") != PLACEHOLDER_ACCOUNT))
            .groupBy("cuentaOrigen")
            .agg(F.count(F.lit(1)).alias("unidades"), F.count_distinct("idConsorcio").alias("edificios"))
            .filter(F.col("unidades") >= 2))
    owner = account_owner_unit(units).select(
        "cuentaOrigen", F.col("idConsorcio").alias("idConsorcioDestino"),
        F.col("numeroUnidadFuncional").alias("numeroUnidadDestino"))
    return held.join(owner, "cuentaOrigen", "left")


def unlinked_units(units: DataFrame, links: DataFrame) -> DataFrame:
    """Active units with the placeholder account or without an owner link."""
    roles = links.groupBy(*UNIT).agg(
        F.max(F.col("rol") == "propietario").alias("_own"), F.max(F.col("rol") == "inquilino").alias("_ten"))
    df = active_units(units).join(roles, UNIT, "left").select(
        *UNIT, "piso", "departamento",
        (F.col("cuentaOrigen") == PLACEHOLDER_ACCOUNT).alias("sinCuenta"),
        (~F.coalesce("_own", F.lit(False))).alias("sinPropietario"),
        F.coalesce("_ten", F.lit(False)).alias("tieneInquilino"))
    return df.filter(F.col("sinCuenta") | F.col("sinPropietario"))
