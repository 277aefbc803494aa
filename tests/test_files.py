"""Received text and JSON files: what is written is read back, and loads from files equal loads from tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from prorrata.operators import loads as L
from prorrata.plans import jobs
from prorrata.plans.file_import import import_files
from prorrata.sources import files
from prorrata.sources.raw import read_raw

PAYMENTS = "fila bigint, lote timestamp, id_pago string, fecha string, cuenta string, valor string"
DAY = dt.datetime(2025, 3, 4, 12, 30)


def test_payment_keeps_its_decimal_comma(spark, tmp_path):
    rows = [(1, DAY, "7", "5/4/2025", "22", "$ 1.234,56"), (2, DAY, "8", None, "ñandú €", "a,b,c\r"), (3, None, "", "x", None, None)]
    left_out = files.write_delimited(spark.createDataFrame(rows, PAYMENTS), str(tmp_path / "f"), files.TEXT_LAYOUTS["raw_pagos"])
    found = files.read_delimited(spark, str(tmp_path / "f"), files.TEXT_LAYOUTS["raw_pagos"])
    assert left_out.isEmpty()
    assert sorted(map(tuple, found.collect())) == [*rows[:2], (3, None, None, "x", None, None)]
    written = b"".join(p.read_bytes() for p in (tmp_path / "f").glob("part-*"))
    assert "ñandú €".encode("cp1252") in written and written.count(b"fila,lote") == 1


def test_rows_that_a_line_cannot_hold(spark, tmp_path):
    rows = [(1, DAY, "7,5", "", "", ""), (2, DAY, "7\n", "", "", ""), (3, DAY, "漢", "", "", ""), (4, DAY, "", "", "", "1\r\r"),
            (5, DAY, "\x81", "", "", ""), (6, DAY, "Łódź", "", "", ""), (7, DAY, "fits", "", "", "too")]
    left_out = files.write_delimited(spark.createDataFrame(rows, PAYMENTS), str(tmp_path / "f"), files.TEXT_LAYOUTS["raw_pagos"])
    reasons = {r.fila: r.motivo.split()[0] for r in left_out.collect()}
    assert reasons == {1: "separador", 2: "salto", 3: "caracter", 4: "salto", 5: "caracter", 6: "caracter"}
    assert [r.fila for r in files.read_delimited(spark, str(tmp_path / "f"), files.TEXT_LAYOUTS["raw_pagos"]).collect()] == [7]


def test_several_files_with_a_header_each(spark, tmp_path):
    for n in (1, 2):
        (tmp_path / f"{n}.txt").write_bytes(f"fila|cuenta|nombre_consorcio|nro_uf|piso|departamento\r\n{n}|5|Torre Ñ|1|PB\r\n".encode("cp1252"))
    found = files.read_delimited(spark, str(tmp_path), files.TEXT_LAYOUTS["raw_uf_cuentas"]).orderBy("fila").collect()
    assert [(r.fila, r.nombre_consorcio, r.piso, r.departamento) for r in found] == [(n, "Torre Ñ", "PB\r", None) for n in (1, 2)]


def test_expense_files_are_arrays_with_the_original_names(spark, data_dir, tmp_path):
    raw = read_raw(spark, f"{data_dir}/odd", "raw_expensas")
    files.write_expense_records(raw, str(tmp_path / "f"))
    arrays = {int(p.parent.name[5:]): json.loads(p.read_text()) for p in (tmp_path / "f").glob("anio=*/part-*")}
    assert {y: len(a) for y, a in arrays.items()} == {r.anio: r["count"] for r in raw.groupBy("anio").count().collect()}
    assert {k for a in arrays.values() for x in a for k in x} == set(files.EXPENSE_FIELDS.values())
    found, empty = files.read_expense_records(spark, str(tmp_path / "f")), F.lit("")
    expected = raw.select(*[F.nullif(c, empty).alias(c) if t == "string" else c for c, t in raw.dtypes]).select(found.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


@pytest.mark.parametrize("blocked", [False, True])
def test_loads_from_files_equal_loads_from_tables(spark, data_dir, tmp_path, blocked):
    folder, buildings = f"{data_dir}/odd", jobs.load_buildings(spark, f"{data_dir}/odd").persist()
    raw = {name: read_raw(spark, folder, name) for name in [*files.TEXT_LAYOUTS, "raw_expensas"]}
    if blocked:  # made-up separators in every ninth row, which text files cannot hold
        for name, column in (("raw_uf", "piso"), ("raw_uf_cuentas", "piso"), ("raw_personas", "apellido"), ("raw_pagos", "cuenta")):
            sign = files.TEXT_LAYOUTS[name].separator
            raw[name] = raw[name].withColumn(column, F.when(F.col("fila") % 9 == 0, F.lit(f"1{sign}2")).otherwise(F.col(column)))
    omitted = None
    for name, layout in files.TEXT_LAYOUTS.items():
        rest = files.write_delimited(raw[name], f"{tmp_path}/in/{name}", layout).select(F.lit(name).alias("tabla"), "*")
        omitted = rest if omitted is None else omitted.union(rest)
    files.write_expense_records(raw["raw_expensas"], f"{tmp_path}/in/raw_expensas")
    found = {r.tabla: r for r in import_files(spark, f"{tmp_path}/in", buildings, f"{tmp_path}/out", omitted).collect()}

    def as_read(name):
        rows = raw[name].where("fila % 9 != 0") if blocked and name != "raw_expensas" else raw[name]
        return rows.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in rows.dtypes])

    units = L.load_units(as_read("raw_uf"), buildings)[0]
    tables = {"unidad_funcional": units, "persona": L.load_people(as_read("raw_personas"))[0],
              "cuenta_asignada": L.assign_unit_accounts(as_read("raw_uf_cuentas"), units, buildings)[0],
              "pago": L.load_payments(as_read("raw_pagos"))[0], "gasto_ordinario": L.load_expenses(as_read("raw_expensas"), buildings)["lines"]}
    for name, expected in tables.items():
        written = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty(), name
    for name, rows in raw.items():
        assert found[name].filas + found[name].omitidas == rows.count()
        assert (found[name].omitidas > 0) == (blocked and name != "raw_expensas")
    assert found["raw_pagos"].control == tables["pago"].agg(F.sum("importe")).first()[0]
    refused = spark.read.parquet(f"{tmp_path}/out/rechazos")
    assert refused.where("motivo like 'separador%'").count() == sum(r.omitidas for r in found.values())


def test_received_files_are_read_once(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    for name, layout in files.TEXT_LAYOUTS.items():
        files.write_delimited(read_raw(spark, folder, name), f"{tmp_path}/in/{name}", layout)
    files.write_expense_records(read_raw(spark, folder, "raw_expensas"), f"{tmp_path}/in/raw_expensas")
    counts = import_files(spark, f"{tmp_path}/in", jobs.load_buildings(spark, folder), f"{tmp_path}/out")
    assert not any("/in/raw_pagos" in f or "/in/raw_expensas" in f for f in counts.inputFiles())
