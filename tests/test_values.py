"""Hand-computed values of loads, checks and reports, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from prorrata.operators import checks as C
from prorrata.operators import loads as L
from prorrata.operators import reports as R
from prorrata.sources.api import parse_fx_quotes

ACCOUNTS = "idConsorcio bigint, departamento string, piso string, cuentaOrigen string"


@pytest.fixture(scope="module")
def buildings(spark):
    return spark.createDataFrame([(1, "Torre Sur"), (2, "Plaza")], "idConsorcio bigint, nombre string")


def test_collections_by_door(spark):
    units = spark.createDataFrame([(1, "a ", "1", "X"), (1, "A", "2", "X"), (1, "B", "1", "Y"), (1, "F", "1", "Y"), (2, "E", "1", "X")], ACCOUNTS)
    payments = spark.createDataFrame([("X", dt.date(2025, 3, 1), Decimal("100.005")), ("Y", dt.date(2025, 3, 9), Decimal(50)),
                                      ("X", None, Decimal(9)), ("Z", dt.date(2025, 3, 9), Decimal(9))],
                                     "cuentaOrigen string, fecha date, importe decimal(13,3)")
    found = {(r.idConsorcio, r.departamento): (str(r.montoARS), str(r.montoUSD))
             for r in R.collections_by_door(payments, units, Decimal(1000)).collect()}
    zero = ("0.000", "0.00")
    assert found == {(b, d): zero for b in (1, 2) for d in "ABCDE"} | {
        (1, "A"): ("200.010", "0.20"), (1, "B"): ("50.000", "0.05"), (2, "E"): ("100.005", "0.10")}


def test_unit_annexes(spark, buildings):
    columns = ("fila", "nombre_consorcio", "numero_uf", "piso", "departamento", "coeficiente", "m2_uf", "bauleras", "cochera", "m2_baulera",
               "m2_cochera")
    rows = [(1, "torre sur", "1", "PB", "A", "1,5", "40", "SI", "si ", "4", "12\r"), (2, "Plaza", "7", "1", "B", "2", "40", "SI", "NO", "4,5", "9"),
            (3, "Plaza", "8", "1", "C", "2", "40", None, "", "4", "9"), (4, "Otra", "1", "1", "A", "2", "40", "SI", "SI", "4", "9")]
    annexes, refused = L.unit_annexes(spark.createDataFrame(rows, "fila bigint, " + ", ".join(f"{c} string" for c in columns[1:])), buildings)
    assert sorted((r.idConsorcio, r.tipo, r.metrosCuadrados, str(r.coeficiente)) for r in annexes.collect()) == [
        (1, "baulera", 4, "1.50"), (1, "cochera", 12, "1.50")]
    assert [(r.fila, r.campo) for r in refused.collect()] == [(2, "m2_baulera")]


def test_suppliers_and_enriched_lines(spark, buildings):
    rows = [(1, "GASTOS DE LIMPIEZA ", "Zeta", "mensual", "torre sur"), (2, "SERVICIOS PUBLICOS", "Edesur - Luz", None, "Torre Sur"),
            (3, "SERVICIOS PUBLICOS", "Aysa", "agua", "Torre Sur"), (4, None, "x", "x", "Plaza"), (5, "SEGUROS", "x", "x", None),
            (6, "SEGUROS", "x", "x", "Otra")]
    suppliers = L.load_suppliers(spark.createDataFrame(
        rows, "fila bigint, tipo_gasto string, nom_empresa string, descripcion string, nombre_consorcio string"), buildings)
    assert sorted(r.fila for r in suppliers.collect()) == [1, 2, 3]
    kinds = [("limpieza", ""), ("servicios publicos", "luz"), ("servicios publicos", "agua"), ("seguros", "")]
    lines = spark.createDataFrame([(1, 2025, 1, f"c{i}", kind, sub, "-", i, Decimal(1)) for i, (kind, sub) in enumerate(kinds)],
                                  "idConsorcio bigint, anio int, mes int, categoria string, tipoGasto string, subTipoGasto string, "
                                  "nomEmpresa string, nroFactura int, importe decimal(12,2)")
    found = {r.nroFactura: (r.nomEmpresa, r.subTipoGasto) for r in L.enrich_expense_lines(lines, suppliers).collect()}
    assert found == {0: ("Zeta", "Servicio General"), 1: ("Edesur", "Luz"), 2: ("Aysa", "agua"), 3: ("-", "")}


def test_exchange_rates(spark):
    day = dt.datetime(2025, 1, 1, 12)
    answers = ['{"casa":"blue","compra":1,"venta":1234.565}', "<html>error</html>", None, '{"venta":null}', '{"venta":"x"}']
    quotes = parse_fx_quotes(spark.createDataFrame([(i, day, a) for i, a in enumerate(answers)], "fila bigint, consultado timestamp, respuesta string"))
    assert {r.fila: (str(r.venta), r.valida) for r in quotes.collect()} == {0: ("1234.57", True)} | {i: ("0.00", False) for i in range(1, 5)}


def test_constraint_violations(spark):
    people = spark.createDataFrame([(1, "12"), (1, "x"), (None, None), (2, "3")], "dni bigint, cuentaOrigen string")
    units = spark.createDataFrame([("0",), ("a",), (None,)], "cuentaOrigen string")
    payments = spark.createDataFrame([("1 2",), (None,)], "cuentaOrigen string")
    found = {(r.tabla, r.regla): r.cantidad for r in C.constraint_violations(people, units, payments).collect()}
    assert found == {("persona", "dni_no_nulo"): 1, ("persona", "cuenta_no_nula"): 1, ("persona", "cuenta_numerica"): 1,
                     ("persona", "dni_unico"): 2, ("unidad_funcional", "cuenta_numerica"): 2, ("pago", "cuenta_numerica"): 1}
