"""Loading of the received text and JSON files: units, accounts, people, payments and expenses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.operators import loads as L
from prorrata.session import store
from prorrata.sources.files import TEXT_LAYOUTS, read_delimited, read_expense_records


def import_files(spark: SparkSession, folder: str, buildings: DataFrame, target: str, left_out: DataFrame | None = None) -> DataFrame:
    """Load the files below `folder` and write the tables and every refused row below `target`.

    `folder` holds one folder of files for each kind, named as in `TEXT_LAYOUTS`, and
    `raw_expensas`. `left_out` lists rows that never reached the files (`tabla`, `fila`, `motivo`).
    Writes `unidad_funcional`, `cuenta_asignada`, `persona`, `pago`, `gasto_ordinario` and
    `rechazos`. Returns one row per kind of file: `filas` read, `omitidas`, `aceptadas`, and as a
    `control` the sum of the coefficients or amounts that were accepted.
    """
    raw = {name: read_delimited(spark, f"{folder}/{name}", layout) for name, layout in TEXT_LAYOUTS.items()}
    # Each array is read whole by one task, so once only; what follows is spread over tasks by row.
    raw["raw_expensas"] = store(read_expense_records(spark, f"{folder}/raw_expensas").repartition("fila"), "expense-records")
    units, refused_units = L.load_units(raw["raw_uf"], buildings)
    people, refused_people = L.load_people(raw["raw_personas"])
    # Payments, refused lines and the number of lines all come from the lines parsed once.
    lines = store(L.typed_payments(raw["raw_pagos"]), "payment-lines")
    raw["raw_pagos"] = lines
    payments, refused_payments = L.sort_out_payments(lines)
    expenses = L.load_expenses(raw["raw_expensas"], buildings)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    units = written(units, "unidad_funcional")
    accounts, refused_accounts = L.assign_unit_accounts(raw["raw_uf_cuentas"], units, buildings)
    loaded = {
        "raw_uf": (units, "coeficiente"),
        "raw_uf_cuentas": (written(accounts, "cuenta_asignada").where("cambiada"), None),
        "raw_personas": (written(people, "persona"), None),
        "raw_pagos": (written(payments, "pago"), "importe"),
        "raw_expensas": (written(expenses["lines"], "gasto_ordinario"), "importe"),
    }
    omitted = store(left_out, "left-out") if left_out is not None else spark.createDataFrame(
        [], "tabla string, fila bigint, motivo string")
    refused = [refused_units, refused_accounts, refused_people, refused_payments, expenses["rejects"],
               omitted.select("tabla", "fila", F.lit(None).cast("string").alias("campo"), "motivo")]
    written(reduce(DataFrame.unionByName, refused), "rechazos")

    def counts(name: str) -> DataFrame:
        rows, amount = loaded[name]
        total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        return rows.agg(F.count("*").alias("aceptadas"), total.cast("decimal(24,3)").alias("control")).select(F.lit(name).alias("tabla"), "*")

    accepted = reduce(DataFrame.unionByName, [counts(name) for name in loaded])
    read = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("tabla")) for name, rows in raw.items()])
    return (accepted.join(read.groupBy("tabla").agg(F.count("*").alias("filas")), "tabla", "left")
            .join(omitted.groupBy("tabla").agg(F.count("*").alias("omitidas")), "tabla", "left")
            .select("tabla", F.coalesce("filas", F.lit(0)).alias("filas"), F.coalesce("omitidas", F.lit(0)).alias("omitidas"),
                    "aceptadas", "control"))
