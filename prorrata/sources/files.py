"""The text and JSON files that the back office receives, read into raw tables and written from them.

Text files have one header line and no quotes. Their last field takes the rest of the line, so
that a payment's decimal comma stays part of its amount. Monthly expenses come as one JSON
array per year, with the field names of the accounting program.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of Windows-1252 in place of the control characters 0x80 to 0x9F, which it shares with no other set.
_ANSI = [(chr(b), bytes([b]).decode("cp1252")) for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")]
_CONTROLS, _LETTERS = map("".join, zip(*_ANSI))

#: Fields of an expense record in the files, by column of the raw table.
EXPENSE_FIELDS = {
    "fila": "fila", "nombre_consorcio": "Nombre del consorcio", "mes": "Mes", "bancarios": "BANCARIOS", "limpieza": "LIMPIEZA",
    "administracion": "ADMINISTRACION", "seguros": "SEGUROS", "gastos_generales": "GASTOS GENERALES",
    "servicios_publicos_agua": "SERVICIOS PUBLICOS-Agua", "servicios_publicos_luz": "SERVICIOS PUBLICOS-Luz",
}
#: Columns that are not text.
TYPES = {"fila": "bigint", "lote": "timestamp", "anio": "int"}


@dataclass(frozen=True)
class TextLayout:
    """A text file's fields in order, what stands between them, and whether it is in Windows-1252 or UTF-8."""

    columns: tuple[str, ...]
    separator: str
    ansi: bool = True

    @property
    def header(self) -> str:
        return self.separator.join(self.columns)


TEXT_LAYOUTS = {
    "raw_uf": TextLayout(("fila", "nombre_consorcio", "numero_uf", "piso", "departamento", "coeficiente", "m2_uf", "bauleras", "cochera",
                          "m2_baulera", "m2_cochera"), "\t", ansi=False),
    "raw_uf_cuentas": TextLayout(("fila", "cuenta", "nombre_consorcio", "nro_uf", "piso", "departamento"), "|"),
    "raw_personas": TextLayout(("fila", "nombre", "apellido", "dni", "email", "telefono", "cuenta", "inquilino"), ";"),
    "raw_pagos": TextLayout(("fila", "lote", "id_pago", "fecha", "cuenta", "valor"), ","),
}


def _filled(column: str) -> Column:
    """A field's value, null if it is empty."""
    return F.nullif(F.col(column), F.lit("")).cast(TYPES.get(column, "string")).alias(column)


def read_delimited(spark: SparkSession, path: str, layout: TextLayout) -> DataFrame:
    """Read text files of one layout. Missing fields at the end of a line are null, as are empty ones."""
    line = F.col("value")
    if layout.ansi:
        # ISO-8859-1 gives every byte a character; those that Windows-1252 has otherwise are exchanged.
        line = F.translate(F.decode(line.cast("binary"), "ISO-8859-1"), _CONTROLS, _LETTERS)
    lines = spark.read.option("lineSep", "\n").text(path).select(line.alias("line"))
    fields = F.split("line", re.escape(layout.separator), len(layout.columns))
    named = [F.get(fields, F.lit(i)).alias(c) for i, c in enumerate(layout.columns)]
    return (lines.where(~F.rtrim("line", F.lit("\r")).isin("", layout.header)).select(*named)
            .select(*[_filled(c) for c in layout.columns]))


def read_expense_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the yearly arrays below `path`, which lie in folders `anio=<year>`. Tasks read whole files."""
    fields = ", ".join(f"`{name}` {TYPES.get(c, 'string')}" for c, name in EXPENSE_FIELDS.items())
    records = spark.read.schema(f"{fields}, anio int").option("multiLine", True).json(path)
    return records.select(*[F.col(f"`{name}`").alias(c) for c, name in EXPENSE_FIELDS.items()], "anio").select(
        *[_filled(c) if c not in TYPES else F.col(c) for c in [*EXPENSE_FIELDS, "anio"]])


def unwritable(layout: TextLayout) -> Column:
    """Why a row does not fit into a line of the layout; null if it does."""
    *inner, last = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in layout.columns]
    shown = F.concat(*inner, F.regexp_replace(last, r"\r\z", ""))
    checks = F.when(F.concat(*inner).contains(layout.separator), "separador dentro de un campo").when(
        shown.rlike("[\r\n]"), "salto de linea dentro de un campo")
    if layout.ansi:
        known = "".join(map(re.escape, _LETTERS))
        checks = checks.when(~shown.rlike(rf"^[\x00-\x7F -ÿ{known}]*$"), "caracter fuera de la codificacion")
    return checks


def write_delimited(rows: DataFrame, path: str, layout: TextLayout) -> DataFrame:
    """Write rows as text files with one header line; return those that do not fit, as `fila` and `motivo`."""
    judged = rows.withColumn("motivo", unwritable(layout))
    line = F.concat_ws(layout.separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in layout.columns])
    lines = rows.sparkSession.createDataFrame([(layout.header,)], "line string").union(judged.where("motivo is null").select(line))
    if layout.ansi:
        # The text writer copies the bytes as they are.
        lines = lines.select(F.encode(F.translate("line", _LETTERS, _CONTROLS), "ISO-8859-1").cast("string"))
    lines.write.option("lineSep", "\n").text(path)
    return judged.where("motivo is not null").select("fila", "motivo")


def write_expense_records(rows: DataFrame, path: str) -> None:
    """Write one JSON array per year, in order of `fila`, to folders `anio=<year>`."""
    record = F.to_json(F.struct(*[F.col(c).alias(name) for c, name in EXPENSE_FIELDS.items()]))
    years = rows.groupBy("anio").agg(F.min("fila").alias("first"))
    items = rows.join(F.broadcast(years), "anio").select(
        "anio", F.lit(0).alias("end"), "fila", F.concat(F.when(F.col("fila") == F.col("first"), "[").otherwise(","), record).alias("line"))
    ends = years.select("anio", F.lit(1), F.col("first"), F.lit("]"))
    (items.union(ends).repartition("anio").sortWithinPartitions("anio", "end", "fila").select("anio", "line")
     .write.partitionBy("anio").text(path))
