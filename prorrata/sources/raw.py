"""Raw input tables as the loaders receive them, one Parquet data set per input.

Every text field is kept as text; the loaders in `prorrata.operators.loads` trim,
parse and validate it. `fila` is the row's position in its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_consorcios", "raw_uf", "raw_uf_cuentas", "raw_personas", "raw_pagos",
              "raw_expensas", "raw_proveedores", "raw_extraordinarios", "cotizaciones", "feriados")


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table from `raw_dir/name.parquet`."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
