"""Follow-up queries against plain Python over small invented rows, and their laws over the dirty tables."""

import datetime as dt
import re
from decimal import Decimal as D
from statistics import median

import pytest
from pyspark.sql import functions as F

from prorrata.operators import followup as N
from prorrata.plans import jobs

BILL = ["idConsorcio", "numeroUnidadFuncional", "anio", "mes"]


def test_exact_medians(spark):
    # Amounts made up for the test: odd and even counts, ties, negatives, and values many buckets apart.
    groups = {"a": ["1.000", "2.000", "9000000.001"], "b": ["-5.500", "7.000"], "c": ["3.001"], "d": ["4.000"] * 5 + ["9999999999.999"] * 5,
              "e": [f"{(i * 7919) % 100003}.{i % 1000:03d}" for i in range(500)]}
    rows = [(g, D(v)) for g, values in groups.items() for v in values]
    got = {r.grupo: r.mediana for r in N.exact_medians(spark.createDataFrame(rows, "grupo string, importe decimal(13,3)")).collect()}
    assert got == {g: median(map(D, values)) for g, values in groups.items()}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_accounts_match_all_pairs(spark):
    # Accounts made up for the test.
    listed = ["1234567890", "1234567809", "99", "5550001112", "7"]
    payers = ["1234567890", "12345678", "2134567890", "123456789012", "9", "5551112", "00", "", "77777"]
    units = spark.createDataFrame([(1, i, "1", "ABCDE"[i - 1], "0", None) for i in range(1, 6)],
                                  "idConsorcio bigint, numeroUnidadFuncional int, piso string, departamento string, "
                                  "cuentaOrigen string, fechaBaja date")
    buildings = spark.createDataFrame([(1, "Torre")], "idConsorcio bigint, nombre string")
    raw = spark.createDataFrame([(i, a, " torre", str(i), "1", "ABCDE"[i - 1]) for i, a in enumerate(listed, 1)] * 2,
                                "fila bigint, cuenta string, nombre_consorcio string, nro_uf string, piso string, departamento string")
    unmatched = spark.createDataFrame([(p, 1, D("2.000")) for p in payers] + [(None, 3, D(1))],
                                      "cuentaOrigen string, pagos bigint, total decimal(24,3)")
    found = N.account_match_suggestions(unmatched, raw, units, buildings)
    got = {(r.cuentaOrigen, r.numeroUnidadFuncional, r.distancia, r.cuentaListada) for r in found.collect()}
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert re.search(r"SortMergeJoin \[key#", plan)  # What is left of the accounts never goes through the driver.
    assert got == {(p, i, edits(p, a), a) for p in payers if p for i, a in enumerate(listed, 1) if edits(p, a) <= 2}


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_notices_keep_every_bill_and_explain_its_shares(spark, odd, tmp_path_factory):
    notices = jobs.billing_notices(spark, odd, str(tmp_path_factory.mktemp("notices")))
    bills, units = jobs.billing_history(spark, odd), jobs.load_units(spark, odd)
    assert notices.select(*BILL).exceptAll(bills.select(*BILL)).isEmpty() and notices.count() == bills.count()
    total = F.aggregate(F.filter("gastos", lambda g: g["clase"] == "ordinario"), F.lit(0).cast("decimal(24,2)"),
                        lambda a, g: (a + g["importe"]).cast("decimal(24,2)"))
    share = notices.select(*BILL, total.alias("t")).join(units, BILL[:2]).join(bills, BILL).select(
        F.round(F.col("t") * F.col("coeficiente") / 100, 2).alias("a"), F.col("expensasOrdinarias").alias("b"))
    assert share.filter("not (a <=> b)").isEmpty()


def test_bills_as_issued_differ_only_by_late_files(spark, odd):
    led, b = jobs._billing(spark, odd)
    early = led.payments.withColumn("lote", F.lit(dt.datetime(2020, 1, 1)))
    same = N.bills_as_issued(b.bills, led.units, led.periods, led.headers, early, b.schedule)
    assert same.filter("diferencia != 0 or noAcreditado != 0").isEmpty()
    late = jobs.bills_as_issued(spark, odd)
    assert late.filter("diferencia > 0").count() > 0 and late.filter("diferencia < 0").isEmpty()


def test_misread_amounts_stand_out(spark, odd):
    found = jobs.misread_amounts(spark, odd).collect()
    assert {r.sentido for r in found} >= {"alto"} and {r.tabla for r in found} <= {"raw_pagos", "raw_expensas"}
    assert all(r.importe >= 20 * r.mediana if r.sentido == "alto" else r.importe * 20 <= r.mediana for r in found)


def test_amounts_are_parsed_once_for_medians_and_comparison(spark, data_dir):
    assert not any("raw_pagos" in f for f in jobs.misread_amounts(spark, f"{data_dir}/odd").inputFiles())


def test_forecast_reads_expense_lines_that_are_numbered_once(spark, data_dir):
    assert any("/raw_lines-" in f for f in jobs.expense_forecast(spark, f"{data_dir}/odd").inputFiles())
