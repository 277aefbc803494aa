"""Plan checks: no Cartesian products or nested-loop joins, no Python UDFs, and
filters and column pruning reach the Parquet scans."""

import pytest

from prorrata.plans.ledger import load_ledger
from prorrata.plans import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
QUERIES = ["billing_history", "financial_statement", "weekly_cash_flow", "collections_by_door", "top_months",
           "top_debtors_per_building", "payment_intervals", "approx_heavy_accounts", "approx_distinct_payers",
           "import_rejects", "usd_monthly_collections", "unit_account_history", "late_payments",
           "batch_reconciliation", "charges_by_period_long", "enrich_expense_lines"]


def _plan(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_or_python(spark, data_dir, name):
    plan = _plan(spark, getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in plan]


def test_payment_scan_is_pruned(spark, data_dir):
    df = jobs.approx_heavy_accounts(spark, f"{data_dir}/sf0.001")
    plan = _plan(spark, df)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "id_pago" in line]
    assert scan and all("fecha" not in line for line in scan)


def test_payments_and_rejects_come_from_lines_parsed_once(spark, data_dir):
    led = load_ledger(spark, f"{data_dir}/odd")
    led.write_once("payment_lines")
    assert not any("raw_pagos" in f for f in [*led.payments.inputFiles(), *led.rejects.inputFiles()])
