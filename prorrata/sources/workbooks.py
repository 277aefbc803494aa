"""Spreadsheet workbooks (.xlsx), read by the executors, many at a time.

A workbook is a zip archive of XML parts. Its cells are sparse: a missing cell is null, and
each is placed by its reference. Texts may stand in the cell or in the workbook's shared list.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from io import BytesIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Cells = dict[int, dict[int, str | None]]
#: A character that XML cannot hold is written as _xHHHH_.
_CODED = re.compile("_x([0-9A-Fa-f]{4})_")
_RELATION = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _position(reference: str) -> tuple[int, int]:
    """Row and column, from 1, of a reference like `B3`."""
    letters, digits = re.fullmatch(r"\$?([A-Z]+)\$?([0-9]+)", reference).groups()
    column = 0
    for letter in letters:
        column = 26 * column + ord(letter) - ord("A") + 1
    return int(digits), column


def _text(element: ElementTree.Element | None) -> str | None:
    """The text of a string element, whose parts may be formatted each in its own way."""
    if element is None:
        return None
    parts = [t.text or "" for t in [*element.findall("{*}t"), *element.findall("{*}r/{*}t")]]
    return _CODED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def sheet_cells(workbook: bytes, sheet: str) -> Cells:
    """Texts of a sheet's cells by row and column, from 1. Numbers come as they are stored. No such sheet: KeyError."""
    with ZipFile(BytesIO(workbook)) as archive:
        listed = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")
        sheets = {s.get("name"): s.get(f"{{{_RELATION}}}id") for s in listed}
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
        target = targets[sheets[sheet]]
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared = [_text(s) for s in ElementTree.fromstring(archive.read("xl/sharedStrings.xml")).findall("{*}si")]
        root = ElementTree.fromstring(archive.read(target.lstrip("/") if target.startswith("/") else f"xl/{target}"))
    found: Cells = {}
    row = 0
    for line in root.findall("{*}sheetData/{*}row"):
        row, column = int(line.get("r", row + 1)), 0
        for cell in line.findall("{*}c"):
            column = _position(cell.get("r"))[1] if cell.get("r") else column + 1
            kind, value = cell.get("t"), cell.findtext("{*}v")
            if kind == "s" and value is not None:
                value = shared[int(value)]
            elif kind == "inlineStr":
                value = _text(cell.find("{*}is"))
            found.setdefault(row, {})[column] = value
    return found


def _read(spark: SparkSession, path: str, columns: list[str], rows_of: Callable[[bytes], Iterator[tuple]]) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    schema = ", ".join(["libro string", "fila bigint", *[f"`{c}` string" for c in columns]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = [(name.as_py(), *row) for row in rows_of(content.as_py())]
                kinds = [pa.string(), pa.int64(), *[pa.string()] * len(columns)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                                 ["libro", "fila", *columns])

    return files.mapInArrow(read, schema)


def read_sheet(spark: SparkSession, path: str, sheet: str, columns: dict[str, str]) -> DataFrame:
    """Read a sheet with a header in its first row from every workbook below `path`.

    `columns` gives the header of each wanted column; they may stand in any order, and a missing
    one is null. Returns `libro` (the file), `fila` (the row in the sheet) and the columns as text.
    Rows without any cell are left out.
    """
    def rows(workbook: bytes) -> Iterator[tuple]:
        cells = sheet_cells(workbook, sheet)
        places = {(name or "").strip(): column for column, name in cells.pop(1, {}).items()}
        for row, found in sorted(cells.items()):
            yield row, *[found.get(places.get(header)) for header in columns.values()]

    return _read(spark, path, list(columns), rows)


def read_sheet_range(spark: SparkSession, path: str, sheet: str, cells: str, columns: list[str]) -> DataFrame:
    """Read a range of cells such as `B3:E30`, which has no header, from every workbook below `path`.

    Returns `libro`, `fila` (the row in the sheet) and one text column for each of the range's;
    missing cells are null. Rows without any cell in the sheet are left out.
    """
    (top, left), (bottom, right) = map(_position, cells.split(":"))
    if right - left + 1 != len(columns):
        raise ValueError(f"{cells} has {right - left + 1} columns, not {len(columns)}")

    def rows(workbook: bytes) -> Iterator[tuple]:
        for row, found in sorted(sheet_cells(workbook, sheet).items()):
            if top <= row <= bottom:
                yield row, *[found.get(column) for column in range(left, right + 1)]

    return _read(spark, path, columns, rows)


def workbook_bytes(sheets: dict[str, Cells]) -> bytes:
    """A workbook with the given cells as texts; null cells are left out."""
    def letters(column: int) -> str:
        return (letters((column - 1) // 26) if column > 26 else "") + chr(ord("A") + (column - 1) % 26)

    def cell(row: int, column: int, text: str) -> str:
        coded = re.sub("_(?=x[0-9A-Fa-f]{4}_)", "_x005F_", text)
        shown = escape(re.sub("[\x00-\x08\x0b-\x1f￾￿]", lambda m: f"_x{ord(m[0]):04X}_", coded))
        return f'<c r="{letters(column)}{row}" t="inlineStr"><is><t xml:space="preserve">{shown}</t></is></c>'

    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    package = 'xmlns="http://schemas.openxmlformats.org/package/2006/'
    kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    names = range(1, len(sheets) + 1)
    parts = {
        "[Content_Types].xml": f'<Types {package}content-types">'
                               '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                               f'<Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>'
                               + "".join(f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{kind}.worksheet+xml"/>' for n in names)
                               + "</Types>",
        "_rels/.rels": f'<Relationships {package}relationships"><Relationship Id="r1" Type="{_RELATION}/officeDocument" '
                       'Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{_RELATION}"><sheets>'
                           + "".join(f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>' for n, name in enumerate(sheets, 1))
                           + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships {package}relationships">'
                                      + "".join(f'<Relationship Id="r{n}" Type="{_RELATION}/worksheet" Target="worksheets/sheet{n}.xml"/>'
                                                for n in names) + "</Relationships>",
    }
    for n, cells in enumerate(sheets.values(), 1):
        rows = "".join(f'<row r="{row}">' + "".join(cell(row, c, t) for c, t in sorted(found.items()) if t is not None) + "</row>"
                       for row, found in sorted(cells.items()))
        parts[f"xl/worksheets/sheet{n}.xml"] = f"<worksheet {main}><sheetData>{rows}</sheetData></worksheet>"
    out = BytesIO()
    with ZipFile(out, "w", ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n' + content)
    return out.getvalue()


def in_workbook_order(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """Replace `fila` by a number that follows the order of workbooks and, within each, of rows.

    `numbers` gives each `libro` its `position`. A sheet has at most 2^20 rows.
    """
    return rows.join(numbers, "libro").withColumn("fila", F.shiftleft("position", 20) + F.col("fila")).drop("position")
