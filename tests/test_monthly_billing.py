"""The monthly billing job: what it writes, its errors, and amounts beyond ten digits."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prorrata.operators import billing as B
from prorrata.plans import jobs


def test_monthly_job_writes_bills_flags_and_links(spark, data_dir, tmp_path):
    bills = jobs.monthly_billing(spark, f"{data_dir}/sf0.001", 2023, "Marzo", target=str(tmp_path))
    assert bills.count() > 0 and {r.fechaPrimerVenc for r in bills.collect()} == {dt.date(2023, 3, 10)}
    paid = spark.read.parquet(f"{tmp_path}/pago")
    links = spark.read.parquet(f"{tmp_path}/pago_factura")
    applied = paid.filter("idDetalleExpensa is not null")
    assert applied.count() == links.count() > 0 and applied.filter("not estaAsociado").count() == 0
    assert spark.read.parquet(f"{tmp_path}/resumen").first()[0] > 0
    with pytest.raises(ValueError, match="-10"):
        jobs.monthly_billing(spark, f"{data_dir}/sf0.001", 2023, "march", target=str(tmp_path))
    with pytest.raises(ValueError, match="-11"):
        jobs.monthly_billing(spark, f"{data_dir}/sf0.001", 2023, "marzo", buildings=[-1], target=str(tmp_path))


def test_bills_carry_credits_beyond_ten_digits(spark):
    dates = [F.lit(dt.date(2025, 1, d)) for d in (5, 10, 25)]
    amounts = B.bill_amounts(F.lit(True), F.lit("-99999999999.99").cast("decimal(24,2)"), dates[1], dates[2],
                             F.lit("10000000000.010").cast("decimal(24,3)"), dates[0], F.lit(1).cast("decimal(24,2)"),
                             F.lit(0).cast("decimal(24,2)"))
    assert str(spark.range(1).select(amounts["deuda"]).first()[0]) == "-110000000000.00"
    assert str(spark.range(1).select(amounts["totalAPagar"]).first()[0]) == "-109999999999.00"


def test_carried_balances_keep_amounts_beyond_ten_digits(spark):
    # A made-up credit as it builds up on the unit that receives the payments of a trust.
    day = dt.date(2025, 1, 10)
    units = spark.createDataFrame([(1, 1, None)], "idConsorcio bigint, numeroUnidadFuncional int, fechaBaja date")
    periods = spark.createDataFrame([(1, 2025, 2)], "idConsorcio bigint, anio int, mes int")
    bills = spark.createDataFrame([(1, 1, 2025, 1, Decimal("-999999999999.99"), day, day)], "idConsorcio bigint, "
                                  "numeroUnidadFuncional int, anio int, mes int, totalAPagar decimal(24,2), fechaPrimerVenc date, fechaSegundoVenc date")
    links = spark.createDataFrame([(1, 1, 2025, 1, Decimal("0.015"))], "idConsorcio bigint, numeroUnidadFuncional int, anio int, "
                                  "mes int, importe decimal(13,3)")
    row = B.carry_balances(units, periods, bills, links, 2025, 2).first()
    assert (row.base, row.deuda) == (Decimal("-1000000000000.005"), Decimal("-1000000000000.01"))


@pytest.mark.parametrize("query", ["carry_balances", "generate_bills", "late_interest", "monthly_billing_with_holidays"])
def test_single_month_queries_keep_wide_amounts(spark, data_dir, query):
    types = [t for _, t in getattr(jobs, query)(spark, f"{data_dir}/sf0.001").dtypes if t.startswith("decimal")]
    assert types and set(types) <= {"decimal(24,2)", "decimal(24,3)"}
