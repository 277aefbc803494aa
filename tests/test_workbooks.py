"""Workbooks that the tests write, and one in the form that spreadsheet programs give them."""

from io import BytesIO
from zipfile import ZipFile

import pytest

from prorrata.plans.workbook_import import BUILDING_HEADERS, import_workbooks
from prorrata.sources.workbooks import read_sheet, read_sheet_range, sheet_cells, workbook_bytes

HEADER = dict(enumerate(BUILDING_HEADERS.values(), 1))


def test_texts_come_back_as_they_were():
    cells = {1: {1: " two  blanks ", 3: "<a & \"b\">"}, 7: {28: "a\r\nb\tc", 2: "_x0041_", 5: "", 6: None}}
    found = sheet_cells(workbook_bytes({"Otra": {}, "Ñ & <1>": cells}), "Ñ & <1>")
    assert found == {1: cells[1], 7: {28: "a\r\nb\tc", 2: "_x0041_", 5: ""}}
    with pytest.raises(KeyError):
        sheet_cells(workbook_bytes({"Otra": {}}), "Consorcios")


def test_shared_and_formatted_texts():
    parts = {
        "xl/workbook.xml": '<workbook xmlns="m" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           '<sheets><sheet name="S" sheetId="4" r:id="x9"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="p"><Relationship Id="x9" Target="/xl/worksheets/one.xml"/></Relationships>',
        "xl/sharedStrings.xml": '<sst xmlns="m"><si><t>Torre</t></si><si><r><t>Torre </t></r><r><t>Sur</t></r><rPh><t>no</t></rPh></si></sst>',
        "xl/worksheets/one.xml": '<worksheet xmlns="m"><sheetData><row r="3"><c r="B3" t="s"><v>1</v></c><c t="s"><v>0</v></c>'
                                 '<c r="AA3"><v>12.5</v></c></row><row><c><v>7</v></c><c r="C4"/></row></sheetData></worksheet>',
    }
    book = BytesIO()
    with ZipFile(book, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    assert sheet_cells(book.getvalue(), "S") == {3: {2: "Torre Sur", 3: "Torre", 27: "12.5"}, 4: {1: "7", 3: None}}


@pytest.fixture()
def folder(tmp_path):
    """Two workbooks of made-up buildings; the second repeats one and has its columns in another order."""
    first = {1: HEADER, 2: {1: "Consorcio 1", 2: "Torre Sur", 3: "Calle 1", 4: "10", 5: "900"},
             3: {1: "Consorcio 2", 2: "Torre Norte", 4: "5", 5: "300"}, 5: {1: "Consorcio 3", 2: "Plaza", 3: "Calle 3", 4: "8", 5: "70"}}
    turned = {1: {c: HEADER[6 - c] for c in range(1, 6)}, 2: {5: "Consorcio 1", 4: "Otra", 3: "Calle 9", 2: "1", 1: "1"},
              3: {5: "Consorcio 2", 4: "Torre Norte", 3: "Calle 2", 2: "5", 1: "300"}}
    suppliers = {2: {2: "above the range"}, 3: {2: "SEGUROS", 3: "Zeta", 5: "torre sur "}, 4: {2: "LIMPIEZA", 4: "mensual", 5: "Torre Sur"},
                 5: {3: "sin tipo", 5: "Plaza"}, 31: {2: "below", 5: "Plaza"}}
    more = {30: {2: "SEGUROS", 3: "Zeta", 5: "Torre Sur"}}
    for name, (sheet, range_) in {"a.xlsx": (first, suppliers), "b.xlsx": (turned, more)}.items():
        (tmp_path / name).write_bytes(workbook_bytes({"Consorcios": sheet, "Proveedores": range_}))
    (tmp_path / "notes.txt").write_text("not a workbook")
    return tmp_path


def test_missing_cells_leave_nulls_in_their_columns(spark, folder):
    rows = read_sheet_range(spark, str(folder), "Proveedores", "B3:E30", ["a", "b", "c", "d"]).orderBy("libro", "fila").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, "SEGUROS", "Zeta", None, "torre sur "), (4, "LIMPIEZA", None, "mensual", "Torre Sur"),
                                            (5, None, "sin tipo", None, "Plaza"), (30, "SEGUROS", "Zeta", None, "Torre Sur")]
    sheet = read_sheet(spark, str(folder), "Consorcios", {"nombre": "Nombre del consorcio", "nada": "No such header"})
    assert sorted((r.fila, r.nombre, r.nada) for r in sheet.collect())[:2] == [(2, "Otra", None), (2, "Torre Sur", None)]


def test_import(spark, folder, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("out"))
    found = {r.idConsorcio: r for r in import_workbooks(spark, str(folder), target).collect()}
    assert {i: r.nombre for i, r in found.items()} == {1: "Torre Sur", 2: "Torre Norte", 3: "Plaza"}
    assert [tuple(p) for p in found[1].proveedores] == [("SEGUROS", "Zeta", None), ("LIMPIEZA", None, "mensual"), ("SEGUROS", "Zeta", None)]
    assert found[2].proveedores == found[3].proveedores == [] and found[2].direccion == "Calle 2"
    refused = spark.read.parquet(f"{target}/rechazos").collect()
    assert sorted((r.libro[-6:], r.fila, r.motivo) for r in refused) == [("a.xlsx", 3, "domicilio vacio"), ("b.xlsx", 2, "consorcio repetido")]
