"""Loaders: turn raw sheet rows, delimited lines and JSON records into typed tables.

Each loader returns the accepted rows in the target layout and a rejects table
(`tabla, fila, campo, motivo`) so that no input row disappears silently. Where a
key appears more than once, the row with the lowest `fila` (source order) wins and
the later rows are rejected as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prorrata.functions import (
    clean, is_digits, month_number, name_key, normalize_email, parse_coefficient,
    parse_date_dmy, parse_money_auto, parse_money_es, parse_positive_int, split_company_left,
    split_company_right, title_case,
)
from prorrata.operators.relational import (
    assign_sequence, building_lookup, first_by, reason_chain, rejects,
)

# Expense categories of a monthly record, in invoice order:
# (field of the record, tipoGasto, subTipoGasto).
EXPENSE_CATEGORIES = [
    ("bancarios", "bancario", ""),
    ("limpieza", "limpieza", ""),
    ("administracion", "administracion", ""),
    ("seguros", "seguros", ""),
    ("gastos_generales", "generales", ""),
    ("servicios_publicos_agua", "servicios publicos", "agua"),
    ("servicios_publicos_luz", "servicios publicos", "luz"),
]

PLACEHOLDER_ACCOUNT = "0"


def _with_building(df: DataFrame, buildings: DataFrame, name_col: str = "nombre_consorcio") -> DataFrame:
    """Attach idConsorcio by case- and blank-insensitive building name (NULL when unknown)."""
    lookup = building_lookup(buildings)
    return (df.withColumn("_name_key", name_key(name_col))
            .join(lookup, "_name_key", "left").drop("_name_key"))


# ---------------------------------------------------------------- buildings

def load_buildings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Buildings sheet to the building table.

    A row is valid when its label reads `Consorcio N` (any case, N > 0), its name
    and address are not empty and its unit count and area are integers > 0.
    """
    label = clean("consorcio")
    number = F.regexp_extract(label, r"^(?i)consorcio[ \t]+([0-9]+)$", 1)
    df = raw.select(
        "fila",
        F.when(number != "", number.try_cast("bigint")).alias("idConsorcio"),
        clean("nombre_consorcio").alias("nombre"),
        clean("domicilio").alias("direccion"),
        parse_positive_int("cant_unidades").alias("cantidadUnidadesFuncionales"),
        parse_positive_int("m2_totales").alias("metrosCuadradosTotales"),
    )
    df = df.withColumn("motivo", reason_chain([
        (~(F.col("idConsorcio") > 0), "etiqueta sin numero de consorcio"),
        (F.col("nombre") == "", "nombre vacio"),
        (F.col("direccion") == "", "domicilio vacio"),
        (F.col("cantidadUnidadesFuncionales").isNull(), "cantidad de unidades no es un entero positivo"),
        (F.col("metrosCuadradosTotales").isNull(), "metros cuadrados no es un entero positivo"),
    ]))
    valid = df.filter(F.col("motivo").isNull())
    ranked = valid.withColumn("_first", first_by(valid, ["idConsorcio"]))
    dupes = ranked.filter(~F.col("_first")).withColumn("motivo", F.lit("consorcio repetido"))
    table = ranked.filter("_first").select(
        "idConsorcio", "nombre", "direccion", "cantidadUnidadesFuncionales", "metrosCuadradosTotales",
        F.lit(None).cast("date").alias("fechaBaja"))
    rej = rejects(df, "raw_consorcios").unionByName(rejects(dupes, "raw_consorcios"))
    return table, rej


# ---------------------------------------------------------------- units

def _typed_units(raw: DataFrame, buildings: DataFrame) -> DataFrame:
    df = _with_building(raw, buildings).select(
        "*",
        parse_positive_int("numero_uf").alias("numeroUnidadFuncional"),
        clean("piso").alias("piso_t"),
        clean("departamento").alias("departamento_t"),
        parse_coefficient("coeficiente").alias("coef"),
        parse_positive_int("m2_uf").alias("m2"),
    )
    df = df.withColumn("motivo", reason_chain([
        (F.col("idConsorcio").isNull(), "consorcio desconocido"),
        (F.col("numeroUnidadFuncional").isNull(), "numero de unidad no es un entero positivo"),
        (F.col("coef").isNull(), "coeficiente invalido"),
        (F.col("m2").isNull(), "metros cuadrados no es un entero positivo"),
    ]))
    valid = df.filter(F.col("motivo").isNull())
    ranked = valid.withColumn("_first", first_by(valid, ["idConsorcio", "numeroUnidadFuncional"]))
    return df, ranked


def load_units(raw: DataFrame, buildings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Units file to the unit table; the account is the placeholder '0' until assigned."""
    df, ranked = _typed_units(raw, buildings)
    table = ranked.filter("_first").select(
        "idConsorcio", "numeroUnidadFuncional",
        F.col("piso_t").alias("piso"), F.col("departamento_t").alias("departamento"),
        F.col("coef").alias("coeficiente"), F.col("m2").alias("metrosCuadrados"),
        F.lit(PLACEHOLDER_ACCOUNT).alias("cuentaOrigen"), F.lit(None).cast("date").alias("fechaBaja"))
    dupes = ranked.filter(~F.col("_first")).withColumn("motivo", F.lit("unidad repetida"))
    rej = rejects(df, "raw_uf").unionByName(rejects(dupes, "raw_uf"))
    return table, rej


def unit_annexes(raw: DataFrame, buildings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parking and storage rows of the accepted unit rows, and field rejects for
    flagged annexes whose area is not an integer."""
    _, ranked = _typed_units(raw, buildings)
    winners = ranked.filter("_first")
    kinds = F.explode(F.array(
        F.struct(F.lit("cochera").alias("tipo"), F.col("cochera").alias("flag"),
                 F.col("m2_cochera").alias("area"), F.lit("m2_cochera").alias("campo")),
        F.struct(F.lit("baulera").alias("tipo"), F.col("bauleras").alias("flag"),
                 F.col("m2_baulera").alias("area"), F.lit("m2_baulera").alias("campo")),
    )).alias("a")
    flagged = (winners.select("fila", "idConsorcio", "numeroUnidadFuncional", "coef", kinds)
               .filter(F.upper(clean("a.flag")) == "SI")
               .withColumn("area_t", clean("a.area")))
    is_int = F.coalesce(F.col("area_t").rlike("^[0-9]+$"), F.lit(False))
    annexes = flagged.filter(is_int).select(
        "idConsorcio", "numeroUnidadFuncional", F.col("a.tipo").alias("tipo"),
        F.col("area_t").try_cast("int").alias("metrosCuadrados"), F.col("coef").alias("coeficiente"),
    ).filter(F.col("metrosCuadrados") > 0)
    bad = flagged.filter(~is_int).withColumn(
        "motivo", F.concat(F.lit("superficie de "), F.col("a.tipo"), F.lit(" no es un entero")))
    return annexes, rejects(bad, "raw_uf", field=F.col("a.campo"))


# ---------------------------------------------------------------- accounts

def accounts_of_units(raw: DataFrame, units: DataFrame, buildings: DataFrame) -> DataFrame:
    """The accounts file's rows next to the units they name, by building name, floor and door."""
    listed = _with_building(raw, buildings).select(
        "idConsorcio", clean("piso").alias("piso"), clean("departamento").alias("departamento"),
        clean("cuenta").alias("cuenta_t"))
    return (units.select("idConsorcio", "numeroUnidadFuncional", "piso", "departamento")
            .join(listed, ["idConsorcio", "piso", "departamento"]))


def assign_unit_accounts(raw: DataFrame, units: DataFrame, buildings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set each unit's bank account from the accounts file, matched by building name,
    floor and door. Several matches: the greatest account wins. Only an all-digit
    current account that differs is replaced."""
    df = raw.withColumn("cuenta_t", clean("cuenta")).withColumn(
        "motivo", F.when(~is_digits("cuenta_t", 22, 22), F.lit("cuenta no tiene 22 digitos")))
    winners = (accounts_of_units(df.filter(F.col("motivo").isNull()), units, buildings)
               .groupBy("idConsorcio", "numeroUnidadFuncional").agg(F.max("cuenta_t").alias("_winner")))
    joined = units.join(winners, ["idConsorcio", "numeroUnidadFuncional"], "left")
    change = (F.col("_winner").isNotNull() & is_digits("cuentaOrigen")
              & (F.col("_winner") != F.col("cuentaOrigen")))
    table = (joined.withColumn("cambiada", change)
             .withColumn("cuentaOrigen", F.when(change, F.col("_winner")).otherwise(F.col("cuentaOrigen")))
             .drop("_winner"))
    return table, rejects(df, "raw_uf_cuentas")


# ---------------------------------------------------------------- people

def _typed_people(raw: DataFrame) -> DataFrame:
    return raw.withColumn("dni_t", clean("dni")).withColumn(
        "motivo", F.when(~is_digits("dni_t", 1, 9), F.lit("dni invalido")))


def load_people(raw: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """People file to the person table: repaired names and e-mails, one person per DNI.

    DNIs already in `existing` are skipped; the result holds only new people.
    `idPersona`, the source row of the winning line, is the person's surrogate key.
    """
    df = _typed_people(raw)
    valid = df.filter(F.col("motivo").isNull()).withColumn("dni_n", F.col("dni_t").cast("bigint"))
    winners = valid.withColumn("_first", first_by(valid, ["dni_n"])).filter("_first").select(
        F.col("fila").alias("idPersona"),
        F.col("dni_n").alias("dni"),
        title_case("nombre").alias("nombre"),
        title_case("apellido").alias("apellido"),
        normalize_email("email").alias("email"),
        clean("telefono").alias("telefono"),
        clean("cuenta").alias("cuentaOrigen"),
    )
    if existing is not None:
        winners = winners.join(existing.select("dni"), "dni", "left_anti")
    return winners, rejects(df, "raw_personas")


def link_people_to_units(raw: DataFrame, people: DataFrame, units: DataFrame,
                         existing: DataFrame | None = None) -> DataFrame:
    """Owner and tenant links through the unit's bank account.

    The lowest-`fila` raw row per (account, role) is chosen before joining units, so a
    trust account shared by thousands of units never pairs every row with every unit.
    """
    df = _typed_people(raw).filter(F.col("motivo").isNull())
    rows = df.select(
        "fila", F.col("dni_t").cast("bigint").alias("dni"), clean("cuenta").alias("cuenta_t"),
        F.when(clean("inquilino") == "1", F.lit("inquilino")).otherwise(F.lit("propietario")).alias("rol"),
    ).filter(F.col("cuenta_t").isNotNull() & (F.col("cuenta_t") != PLACEHOLDER_ACCOUNT))
    chosen = (rows.groupBy("cuenta_t", "rol")
              .agg(F.min(F.struct("fila", "dni")).alias("w"))
              .select("cuenta_t", "rol", F.col("w.dni").alias("dni")))
    chosen = chosen.join(people.select("dni").distinct(), "dni", "left_semi")
    links = (units.filter(F.col("cuentaOrigen") != PLACEHOLDER_ACCOUNT)
             .select("idConsorcio", "numeroUnidadFuncional", F.col("cuentaOrigen").alias("cuenta_t"))
             .join(chosen, "cuenta_t")
             .select("idConsorcio", "numeroUnidadFuncional", "rol", "dni"))
    if existing is not None:
        links = links.join(existing.select("idConsorcio", "numeroUnidadFuncional", "rol"),
                           ["idConsorcio", "numeroUnidadFuncional", "rol"], "left_anti")
    return links


# ---------------------------------------------------------------- payments

def typed_payments(raw: DataFrame) -> DataFrame:
    """Raw payment lines with parsed fields, a reject reason and the winning flag."""
    df = raw.select(
        "fila", "lote", "valor",
        clean("id_pago").alias("id_t"),
        parse_money_es("valor").alias("importe"),
        parse_date_dmy("fecha").alias("fecha_d"),
        clean("cuenta").alias("cuentaOrigen"),
    ).withColumn("motivo", reason_chain([
        (~is_digits("id_t", 1, 18), "id de pago invalido"),
        (F.col("importe").isNull(), "importe invalido"),
    ])).withColumn("idPago", F.when(F.col("motivo").isNull(), F.col("id_t").cast("bigint")))
    # Refused lines have no id; each gets a key of its own, or they would all meet in one task.
    df = df.withColumn("_key", F.coalesce("idPago", -F.col("fila") - 1))
    df = df.withColumn("_first", first_by(df, ["_key"]))
    return df.withColumn(
        "motivo", F.when(F.col("motivo").isNull() & ~F.col("_first"), F.lit("pago repetido"))
        .otherwise(F.col("motivo"))).drop("_first", "_key")


def load_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bank payment lines to the payment table, one payment per id."""
    return sort_out_payments(typed_payments(raw))


def sort_out_payments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The payment table and the rejects from the lines of `typed_payments`."""
    table = df.filter(F.col("motivo").isNull()).select(
        "idPago", F.col("fecha_d").alias("fecha"), "cuentaOrigen", "importe",
        F.lit(False).alias("estaAsociado"), F.lit(None).cast("bigint").alias("idDetalleExpensa"), "lote")
    return table, rejects(df, "raw_pagos")


# ---------------------------------------------------------------- expenses

def _used_expense_records(raw: DataFrame, buildings: DataFrame) -> DataFrame:
    active = buildings.filter(F.col("fechaBaja").isNull())
    df = _with_building(raw, active).withColumn("mes_n", month_number("mes")).withColumn(
        "motivo", reason_chain([
            (F.col("idConsorcio").isNull(), "consorcio desconocido"),
            (F.col("mes_n").isNull(), "mes invalido"),
        ]))
    valid = df.filter(F.col("motivo").isNull())
    valid = valid.withColumn("_first", first_by(valid, ["idConsorcio", "anio", "mes_n"]))
    dupes = valid.filter(~F.col("_first")).withColumn("motivo", F.lit("periodo repetido"))
    return df, valid.filter("_first"), dupes


def load_expenses(raw: DataFrame, buildings: DataFrame) -> dict[str, DataFrame]:
    """Monthly expense records to periods, expense headers and ordinary lines.

    Returns a dict with `periods` (idConsorcio, anio, mes), `headers` (plus
    subTotalOrdinarios and subTotalExtraOrd), `lines`, `rejects`, and `amounts`, the
    source row and text behind each line.
    """
    df, used, dupes = _used_expense_records(raw, buildings)
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("orden"), F.lit(field).alias("categoria"), F.lit(t).alias("tipoGasto"),
                 F.lit(s).alias("subTipoGasto"), F.col(field).alias("texto"))
        for i, (field, t, s) in enumerate(EXPENSE_CATEGORIES)])).alias("c")
    fields = used.select("fila", "idConsorcio", "anio", F.col("mes_n").alias("mes"), stack).select(
        "fila", "idConsorcio", "anio", "mes", "c.*").withColumn("importe", parse_money_auto("texto"))
    bad_fields = fields.filter(F.col("importe").isNull()).withColumn("motivo", F.lit("importe ilegible"))
    spent = fields.filter(F.col("importe") > 0)
    lines = assign_sequence(spent, ["fila", "orden"], 1, "nroFactura").select(
        "idConsorcio", F.col("anio").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes"),
        "categoria", "tipoGasto", "subTipoGasto", F.lit("-").alias("nomEmpresa"), "nroFactura", "importe")
    periods = used.select("idConsorcio", F.col("anio").cast("int").alias("anio"),
                          F.col("mes_n").cast("int").alias("mes"))
    # Totals need no invoice numbers, so they do not wait for the numbering.
    sums = spent.groupBy("idConsorcio", F.col("anio").cast("int").alias("anio"), F.col("mes").cast("int").alias("mes")).agg(
        F.sum("importe").alias("_s"))
    headers = (periods.join(sums, ["idConsorcio", "anio", "mes"], "left")
               .select("idConsorcio", "anio", "mes",
                       F.coalesce("_s", F.lit(0)).cast("decimal(12,2)").alias("subTotalOrdinarios"),
                       F.lit(0).cast("decimal(12,2)").alias("subTotalExtraOrd")))
    rej = (rejects(df, "raw_expensas").unionByName(rejects(dupes, "raw_expensas"))
           .unionByName(rejects(bad_fields, "raw_expensas", field=F.col("categoria"))))
    amounts = spent.select("fila", "idConsorcio", "categoria", "texto", "importe")
    return {"periods": periods, "headers": headers, "lines": lines, "rejects": rej, "amounts": amounts}


# ---------------------------------------------------------------- suppliers

def load_suppliers(raw: DataFrame, buildings: DataFrame) -> DataFrame:
    """Suppliers sheet range to the supplier table; repeated rows are kept."""
    df = raw.select("fila", clean("tipo_gasto").alias("tipoGasto"), clean("nom_empresa").alias("nomEmpresa"),
                    clean("descripcion").alias("descripcion"), "nombre_consorcio")
    df = df.filter((F.col("tipoGasto") != "") & (clean("nombre_consorcio") != ""))
    return (_with_building(df, buildings).filter(F.col("idConsorcio").isNotNull())
            .select("fila", "idConsorcio", "tipoGasto", "nomEmpresa", "descripcion"))


# ---------------------------------------------------------------- extraordinary works

def post_extraordinary_expenses(raw: DataFrame, buildings: DataFrame, periods: DataFrame,
                                headers: DataFrame, base_invoice: int = 6000,
                                posted: DataFrame | None = None) -> dict[str, DataFrame]:
    """Extraordinary works as numbered instalment lines on existing periods.

    Returns `lines` (the newly posted items), `headers` (extraordinary subtotals
    increased by the new lines) and `rejects`.
    """
    text_cols = ["nombre_consorcio", "mes", "tipo_gasto", "nom_empresa", "descripcion",
                 "nro_cuota", "total_cuotas", "importe"]
    df = _with_building(raw, buildings).select(
        "*", month_number("mes").alias("mes_n"), parse_money_auto("importe").alias("monto"),
        parse_positive_int("nro_cuota").alias("n"), parse_positive_int("total_cuotas").alias("m"))
    df = df.join(periods.select("idConsorcio", "anio", F.col("mes").alias("mes_n"), F.lit(True).alias("_p")),
                 ["idConsorcio", "anio", "mes_n"], "left")
    df = df.withColumn("motivo", reason_chain([
        (F.col("_p").isNull(), "periodo inexistente"),
        (~(F.col("monto") > 0), "importe invalido"),
        (F.col("n").isNull() | F.col("m").isNull() | (F.col("n") > F.col("m")), "cuota invalida"),
    ]))
    valid = df.filter(F.col("motivo").isNull())
    valid = valid.withColumn("_first", first_by(valid, [clean(c) for c in text_cols] + ["anio"]))
    dupes = valid.filter(~F.col("_first")).withColumn("motivo", F.lit("item repetido"))
    items = valid.filter("_first")
    if posted is not None:
        items = items.join(posted.select("fila"), "fila", "left_anti")
    lines = assign_sequence(items, ["fila"], base_invoice + 1, "nroFactura").select(
        "fila", "idConsorcio", F.col("anio").cast("int").alias("anio"), F.col("mes_n").cast("int").alias("mes"),
        clean("tipo_gasto").alias("tipoGasto"), clean("nom_empresa").alias("nomEmpresa"),
        clean("descripcion").alias("descripcion"), F.col("n").alias("nroCuota"),
        F.col("m").alias("totalCuotas"), F.col("monto").alias("importe"), "nroFactura")
    added = lines.groupBy("idConsorcio", "anio", "mes").agg(F.sum("importe").alias("_add"))
    new_headers = (headers.join(added, ["idConsorcio", "anio", "mes"], "left")
                   .withColumn("subTotalExtraOrd",
                               (F.col("subTotalExtraOrd") + F.coalesce("_add", F.lit(0))).cast("decimal(12,2)"))
                   .drop("_add"))
    rej = rejects(df, "raw_extraordinarios").unionByName(rejects(dupes, "raw_extraordinarios"))
    return {"lines": lines, "headers": new_headers, "rejects": rej}


def open_empty_periods(buildings: DataFrame, periods: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Periods to add so that every active building has one for each (anio, mes) in `months`.

    The month list is a parameter of bounded size, expanded per building with an
    array literal, so no join is needed to form the candidates.
    """
    wanted = F.explode(F.array(*[F.struct(F.lit(a).cast("int").alias("anio"), F.lit(m).cast("int").alias("mes"))
                                 for a, m in months])).alias("p")
    candidates = (buildings.filter(F.col("fechaBaja").isNull())
                  .select("idConsorcio", wanted).select("idConsorcio", "p.anio", "p.mes"))
    return candidates.join(periods.select("idConsorcio", "anio", "mes"), ["idConsorcio", "anio", "mes"], "left_anti")


# Default subtype for a supplier name without a ` - ` detail, by line type.
DEFAULT_SUBTYPES = {"administracion": "Honorarios", "limpieza": "Servicio General", "generales": "Varios"}


def enrich_expense_lines(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Fill each ordinary line's company and subtype from the building's supplier.

    Candidates are the building's suppliers whose upper-cased type contains the
    line's type. A candidate naming the line's subtype wins, then the lowest company
    name, then the lowest `fila`. The choice is made once per building and kind of
    expense. One row per input line.
    """
    key = ["idConsorcio", "anio", "mes", "categoria"]
    sup = suppliers.select("idConsorcio", F.col("fila").alias("s_fila"), F.col("tipoGasto").alias("s_tipo"),
                           F.col("nomEmpresa").alias("s_empresa"), F.col("descripcion").alias("s_desc"))
    kind = ["idConsorcio", "tipoGasto", "subTipoGasto"]
    cand = lines.select(*kind).distinct().join(sup, "idConsorcio").filter(
        F.upper("s_tipo").contains(F.upper("tipoGasto")))
    sub = F.lower(F.col("subTipoGasto"))
    names_sub = (sub != "") & (F.coalesce(F.lower("s_empresa").contains(sub), F.lit(False))
                               | F.coalesce(F.lower("s_desc").contains(sub), F.lit(False)))
    winner = cand.groupBy(*kind).agg(F.min(F.struct(
        F.when(names_sub, 0).otherwise(1).alias("r0"), F.col("s_empresa").isNull().alias("r1"),
        F.col("s_empresa").alias("r2"), F.col("s_fila").alias("r3"))).alias("w"))
    company = F.col("w.r2")
    has_sep = F.coalesce(company.contains(" - "), F.lit(False))
    default_sub = F.coalesce(
        F.create_map(*[x for k, v in DEFAULT_SUBTYPES.items() for x in (F.lit(k), F.lit(v))])[F.col("tipoGasto")],
        F.col("subTipoGasto"))
    new_company = F.substring(split_company_left(company), 1, 40)
    new_sub = F.when(has_sep, split_company_right(company)).otherwise(default_sub)
    out = lines.join(winner, kind, "left")
    matched = F.col("w").isNotNull() & company.isNotNull()
    return out.select(
        *key[:3], "categoria", "tipoGasto",
        F.when(matched, new_sub).otherwise(F.col("subTipoGasto")).alias("subTipoGasto"),
        F.when(matched, new_company).otherwise(F.col("nomEmpresa")).alias("nomEmpresa"),
        "nroFactura", "importe")
