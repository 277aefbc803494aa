"""The full run: load every raw input, bill every month with holidays, rebuild the statement.

Every table is written below one warehouse folder on shared storage. Loaded
tables are rebuilt from the raw inputs and overwritten whole; bills go through the
resumable month store, so a second run over the same input finds every month
committed and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prorrata.operators import billing as B
from prorrata.operators.calendar import month_range
from prorrata.operators.statement import STATEMENT_COLUMNS, financial_statement
from prorrata.plans.billing_store import bill_months_resumable, read_bills, read_links
from prorrata.plans.ledger import DEFAULT_DUE_DAYS, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, load_ledger
from prorrata.session import shared_dir


#: Written tables and what the ledger calls them, each after those that it is built from.
LOADED = {"consorcio": "buildings", "unidad_funcional": "units", "cochera_baulera": "annexes", "persona": "people",
          "persona_unidad_funcional": "links", "proveedor": "suppliers", "expensa": "periods", "gasto": "headers",
          "gasto_ordinario": "lines", "gasto_extra_ordinario": "extra_lines", "pago_cargado": "payments", "rechazos": "rejects"}


def default_warehouse(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/prorrata/warehouse"


def files_to_statement(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                       first=DEFAULT_FIRST_MONTH, last=DEFAULT_LAST_MONTH, due_days=DEFAULT_DUE_DAYS) -> DataFrame:
    """Run the whole routine over `raw_dir` and return the statement as written."""
    wh = warehouse or default_warehouse(spark)
    led = load_ledger(spark, raw_dir, empty_period_months=month_range(first, last))

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{wh}/{name}")

    # Payments and rejects both come from the parsed payment lines; expense lines are numbered once.
    led.write_once("payment_lines", "raw_lines")

    # Each table is built from the written ones before it instead of loading those again.
    for name, table in LOADED.items():
        getattr(led, table).write.mode("overwrite").parquet(f"{wh}/{name}")
        led.use_written(table, read(name))
    bill_months_resumable(spark, led, f"{wh}/facturacion", first, last, due_days)
    links = read_links(spark, f"{wh}/facturacion")
    # Marking skips payments that have a bill, so it comes before the links are set.
    marked = B.flag_known_payments(led.payments, led.units).drop("marcadoAhora")
    B.with_links(marked, links).write.mode("overwrite").parquet(f"{wh}/pago")
    statement = financial_statement(led.periods, led.headers, led.payments, led.units)
    statement.write.mode("overwrite").parquet(f"{wh}/estado_financiero")
    return read("estado_financiero").select(*STATEMENT_COLUMNS)


def written_bills(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_bills(spark, f"{warehouse}/facturacion")
