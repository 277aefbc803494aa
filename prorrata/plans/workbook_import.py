"""Loading of buildings and their suppliers from the workbooks that offices send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.operators import loads as L
from prorrata.operators.ordering import number_in_groups
from prorrata.sources.workbooks import in_workbook_order, read_sheet, read_sheet_range

BUILDINGS_SHEET, SUPPLIERS_SHEET, SUPPLIERS_RANGE = "Consorcios", "Proveedores", "B3:E30"
BUILDING_HEADERS = {"consorcio": "Consorcio", "nombre_consorcio": "Nombre del consorcio", "domicilio": "Domicilio",
                    "cant_unidades": "Cant unidades funcionales", "m2_totales": "m2 totales"}
SUPPLIER_COLUMNS = ["tipo_gasto", "nom_empresa", "descripcion", "nombre_consorcio"]


def import_workbooks(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load all workbooks below `path`; write buildings, suppliers and refused building rows below `target`.

    Workbooks count in order of their names, so of repeated buildings the first one in the first
    workbook is kept. Writes `consorcio`, `proveedor` and `rechazos` (`libro`, `fila` in its sheet,
    `motivo`). Returns the buildings, each with its `proveedores` in order.
    """
    sheet = read_sheet(spark, path, BUILDINGS_SHEET, BUILDING_HEADERS)
    cells = read_sheet_range(spark, path, SUPPLIERS_SHEET, SUPPLIERS_RANGE, SUPPLIER_COLUMNS)
    # Files are listed without being opened.
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select(F.col("path").alias("libro"))
    numbers = number_in_groups(names, [], ["libro"], "workbooks").select("libro", "position")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    loaded, refused = L.load_buildings(in_workbook_order(sheet, numbers))
    buildings = written(loaded, "consorcio")
    suppliers = written(L.load_suppliers(in_workbook_order(cells, numbers), buildings), "proveedor")
    row = F.col("fila").bitwiseAND(F.lit((1 << 20) - 1))
    written(refused.join(numbers, F.shiftright("fila", 20) == F.col("position")).select("libro", row.alias("fila"), "motivo"), "rechazos")
    lists = suppliers.groupBy("idConsorcio").agg(F.array_sort(F.collect_list(
        F.struct("fila", F.struct("tipoGasto", "nomEmpresa", "descripcion").alias("proveedor"))))["proveedor"].alias("proveedores"))
    none = F.array().cast(lists.schema["proveedores"].dataType)
    return buildings.join(lists, "idConsorcio", "left").select(
        "idConsorcio", "nombre", "direccion", "cantidadUnidadesFuncionales", "metrosCuadradosTotales",
        F.coalesce("proveedores", none).alias("proveedores"))
