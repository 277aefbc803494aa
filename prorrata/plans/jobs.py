"""Jobs over a folder of raw inputs: each takes (spark, raw_dir) and returns a DataFrame.

They run the loaders from empty tables, then the step they are named after, with
the routine's default parameters: months January 2023 to December 2025, due days
10 and 25, reports over all buildings. Single-month billing steps bill December
2025 on top of the history through November 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.functions.dates import MONTHS_ES
from prorrata.operators import analytics as A
from prorrata.operators import billing as B
from prorrata.operators import checks as C
from prorrata.operators import followup as N
from prorrata.operators import loads as L
from prorrata.operators import models as M
from prorrata.operators import reports as R
from prorrata.operators import sketches as S
from prorrata.operators.calendar import billing_schedule as _schedule
from prorrata.operators.calendar import business_calendar as _calendar
from prorrata.operators.calendar import month_range
from prorrata.operators.statement import financial_statement as _statement
from prorrata.operators.statement import income_reconciliation as _reconciliation
from prorrata.plans import corrections as X
from prorrata.plans import protection as P
from prorrata.plans import shared_payments as H
from prorrata.plans.ledger import (
    BILLED_TABLES, DEFAULT_DUE_DAYS, DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, Billing, Ledger, bill_schedule, bill_span,
    load_ledger,
)
from prorrata.sources.api import parse_fx_quotes as _fx
from prorrata.sources.api import parse_holidays as _holidays
from prorrata.sources.api import rate_value, rates_at_month_end
from prorrata.session import new_run_dir
from prorrata.sources.raw import read_raw

TARGET_MONTH = DEFAULT_LAST_MONTH
REPORT_YEAR = 2025
SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2025, 12, 31)
PASSPHRASE_CONF = "spark.prorrata.secret.passphrase"


def _raw(spark, raw_dir, name):
    return read_raw(spark, raw_dir, name)


# ---------------------------------------------------------------- loads

def load_buildings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.load_buildings(_raw(spark, raw_dir, "raw_consorcios"))[0]


def load_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    buildings = load_buildings(spark, raw_dir)
    return L.load_units(_raw(spark, raw_dir, "raw_uf"), buildings)[0]


def unit_annexes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.unit_annexes(_raw(spark, raw_dir, "raw_uf"), load_buildings(spark, raw_dir))[0]


def assign_unit_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    buildings = load_buildings(spark, raw_dir)
    units = L.load_units(_raw(spark, raw_dir, "raw_uf"), buildings)[0]
    table, _ = L.assign_unit_accounts(_raw(spark, raw_dir, "raw_uf_cuentas"), units, buildings)
    return table.select("idConsorcio", "numeroUnidadFuncional", "cuentaOrigen", "cambiada")


def load_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    people, _ = L.load_people(_raw(spark, raw_dir, "raw_personas"))
    return people.select("dni", "nombre", "apellido", "email", "telefono", "cuentaOrigen")


def link_people_to_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_ledger(spark, raw_dir).links


def load_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.load_payments(_raw(spark, raw_dir, "raw_pagos"))[0]


def load_expenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.load_expenses(_raw(spark, raw_dir, "raw_expensas"), load_buildings(spark, raw_dir))["lines"]


def load_suppliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.load_suppliers(_raw(spark, raw_dir, "raw_proveedores"), load_buildings(spark, raw_dir))


def enrich_expense_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_ledger(spark, raw_dir).lines


def post_extraordinary_expenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_ledger(spark, raw_dir).extra_lines


def open_empty_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return L.open_empty_periods(led.buildings, led.periods, [TARGET_MONTH])


def import_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_ledger(spark, raw_dir).rejects


# ---------------------------------------------------------------- stored service responses, calendar

def parse_fx_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fx(_raw(spark, raw_dir, "cotizaciones"))


def parse_holidays(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _holidays(_raw(spark, raw_dir, "feriados"))


def business_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _calendar(spark, parse_holidays(spark, raw_dir))


def billing_schedule(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _schedule(spark, parse_holidays(spark, raw_dir), month_range(DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH),
                     *DEFAULT_DUE_DAYS)


# ---------------------------------------------------------------- billing

def _previous_month(y: int, m: int) -> tuple[int, int]:
    return (y - 1, 12) if m == 1 else (y, m - 1)


def _state_before_target(spark, raw_dir):
    """Ledger, bills and links through the month before TARGET_MONTH, and the target's dates."""
    led = load_ledger(spark, raw_dir)
    prior = bill_span(spark, led, DEFAULT_FIRST_MONTH, _previous_month(*TARGET_MONTH))
    row = (_schedule(spark, led.holidays, [TARGET_MONTH], *DEFAULT_DUE_DAYS).first())
    return led, prior, (row["fechaEmision"], row["fechaPrimerVenc"], row["fechaSegundoVenc"])


def flag_known_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return B.flag_known_payments(led.payments, led.units).select("idPago", "estaAsociado", "marcadoAhora")


def apply_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return bill_span(spark, led).links.select(*B.LINK_COLUMNS)


def _opened_ledger(spark, raw_dir) -> Ledger:
    """The ledger in which every active building has a period for each month of the span, as in the full run."""
    return load_ledger(spark, raw_dir, empty_period_months=month_range(DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH))


def prorate_expenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = _opened_ledger(spark, raw_dir)
    shares = B.prorate_expenses(led.units, led.periods, led.headers)
    return shares.select(*B.UNIT, "anio", "mes", *[F.col(c).cast("decimal(12,2)").alias(c)
                                                   for c in ("expensasOrdinarias", "expensasExtraordinarias")])


def carry_balances(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, prior, _ = _state_before_target(spark, raw_dir)
    return B.carry_balances(led.units, led.periods, prior.bills, prior.links, *TARGET_MONTH).select(
        "idConsorcio", "numeroUnidadFuncional", "saldoAnterior", "pagoRecibido", "deuda", "base", "tienePrevio")


def late_interest(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, prior, (issue, _, _) = _state_before_target(spark, raw_dir)
    balances = B.carry_balances(led.units, led.periods, prior.bills, prior.links, *TARGET_MONTH)
    return B.late_interest(balances, issue)


def generate_bills(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, prior, dates = _state_before_target(spark, raw_dir)
    return B.generate_bills(led.units, led.periods, led.headers, prior.bills, prior.links, *TARGET_MONTH, *dates)


def run_monthly_billing(led: Ledger, prior: Billing, anio: int, mes: str, dates: tuple, target: str,
                        buildings: list[int] | None = None) -> DataFrame:
    """Bill one month, mark known payments, apply them to bills, and write all of it below `target`.

    `mes` is a Spanish month name; an unknown one is error -10. Buildings without the period
    are skipped, and error -11 is raised when none has it. Writes the tables `factura`, `pago`,
    `pago_factura`, `consorcio_omitido` (the skipped buildings) and `resumen` (the number of
    payments marked). Returns all bills of the month.
    """
    name = mes.strip().lower()
    if name not in MONTHS_ES:
        raise ValueError(f"error -10: {mes!r} is not a month")
    month = MONTHS_ES.index(name) + 1
    spark = led.payments.sparkSession
    skipped = B.buildings_without_period(led.buildings, led.periods, anio, month)
    asked = led.buildings.filter(F.col("fechaBaja").isNull()).select("idConsorcio")
    if buildings is not None:
        asked, skipped = (df.filter(F.col("idConsorcio").isin(buildings)) for df in (asked, skipped))
    if asked.join(skipped, "idConsorcio", "left_anti").isEmpty():
        raise ValueError(f"error -11: no building has the period {anio}-{name}")

    new = B.generate_bills(led.units, led.periods, led.headers, prior.bills, prior.links, anio, month, *dates,
                           buildings=buildings)
    # Marking skips payments that have a bill, so it comes before earlier links are set.
    flagged = B.flag_known_payments(led.payments, led.units)

    def write(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{target}/{table}")
        return spark.read.parquet(f"{target}/{table}")

    bills = write(prior.bills.unionByName(new), "factura")
    flagged = write(flagged, "pago_marcado")
    links = write(B.apply_payments(flagged, led.units, bills, prior.links),
                  "pago_factura")
    write(B.with_links(flagged.drop("marcadoAhora"), links), "pago")
    write(skipped, "consorcio_omitido")
    marked = flagged.filter("marcadoAhora").join(prior.links.select("idPago"), "idPago", "left_anti")
    write(marked.agg(F.count("*").alias("pagosMarcados")), "resumen")
    return bills.filter((F.col("anio") == anio) & (F.col("mes") == month))


def monthly_billing(spark: SparkSession, raw_dir: str, anio: int = TARGET_MONTH[0], mes: str = MONTHS_ES[TARGET_MONTH[1] - 1],
                    days: tuple[int, int, int] = (5, 10, 25), buildings: list[int] | None = None,
                    target: str | None = None) -> DataFrame:
    """Bill one month with the same issue and due days in every month, on top of the months before it."""
    led = load_ledger(spark, raw_dir)
    month = MONTHS_ES.index(mes.strip().lower()) + 1 if mes.strip().lower() in MONTHS_ES else 1
    earlier = [(y, m, *(dt.date(y, m, d) for d in days))
               for y, m in month_range(DEFAULT_FIRST_MONTH, _previous_month(anio, month))]
    schedule = spark.createDataFrame(earlier, "anio int, mes int, fechaEmision date, fechaPrimerVenc date, fechaSegundoVenc date")
    return run_monthly_billing(led, bill_schedule(led, schedule), anio, mes, tuple(dt.date(anio, month, d) for d in days),
                               target or new_run_dir(spark, "monthly-billing"), buildings)


def monthly_billing_with_holidays(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """As `monthly_billing`, with issue and due dates moved to business days."""
    led, prior, dates = _state_before_target(spark, raw_dir)
    return run_monthly_billing(led, prior, TARGET_MONTH[0], MONTHS_ES[TARGET_MONTH[1] - 1], dates,
                               target or new_run_dir(spark, "monthly-billing"))


def billing_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bill_span(spark, load_ledger(spark, raw_dir)).bills


def financial_statement(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = _opened_ledger(spark, raw_dir)
    return _statement(led.periods, led.headers, led.payments, led.units)


def income_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every period of the statement, with its income split by what became of the payments."""
    led, b = _billing(spark, raw_dir)
    keys = B.bill_keys(led.units, led.periods, b.schedule)
    return _reconciliation(_opened_ledger(spark, raw_dir).periods, led.payments, led.units, keys)


# ---------------------------------------------------------------- reports

def _billing(spark, raw_dir):
    led = load_ledger(spark, raw_dir)
    return led, bill_span(spark, led)


def weekly_cash_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, b = _billing(spark, raw_dir)
    return R.weekly_cash_flow(b.bills, b.links, SPAN_START, SPAN_END)


def collections_by_door(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return R.collections_by_door(led.payments, led.units, rate_value(led.quotes))


def _with_files(documents: DataFrame, target: str | None, by: list[str]) -> DataFrame:
    """XML documents, also written as files below `target` if it is given."""
    if target:
        R.write_xml_files(documents, target, by)
    return documents


def collections_by_door_xml(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    return _with_files(R.collections_by_door_xml(collections_by_door(spark, raw_dir)), target, ["idConsorcio", "anio"])


def charges_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return R.charges_by_period(b.bills, led.periods, REPORT_YEAR)


def charges_by_period_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return R.charges_by_period_long(b.bills, led.periods, REPORT_YEAR)


def top_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = _opened_ledger(spark, raw_dir)
    st = _statement(led.periods, led.headers, led.payments, led.units)
    return R.top_months(st, rate_value(led.quotes), SPAN_START, SPAN_END).drop("tipoCambioVenta")


def top_months_xml(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    led = _opened_ledger(spark, raw_dir)
    st = _statement(led.periods, led.headers, led.payments, led.units)
    return _with_files(R.top_months_xml(R.top_months(st, rate_value(led.quotes), SPAN_START, SPAN_END)), target, ["idConsorcio"])


def top_debtors(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return R.top_debtors(b.bills, led.people, led.links, led.units)


def top_debtors_per_building(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return R.top_debtors_per_building(b.bills, led.people, led.links, led.units)


def payment_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    charges = B.prorate_expenses(led.units, led.periods, led.headers)
    return R.payment_intervals(charges, b.links, led.units, led.buildings)


def period_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.period_labels(load_ledger(spark, raw_dir).periods, REPORT_YEAR)


# ---------------------------------------------------------------- checks and analyses

def constraint_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return C.constraint_violations(led.people, led.units, led.payments)


def coefficient_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.coefficient_totals(load_units(spark, raw_dir))


def duplicate_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.duplicate_payments(_raw(spark, raw_dir, "raw_pagos"))


def unmatched_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return C.unmatched_payments(led.payments, led.units)


def shared_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.shared_accounts(load_ledger(spark, raw_dir).units)


def unlinked_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return C.unlinked_units(led.units, led.links)


def unit_account_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return A.unit_account_history(b.bills, A.applied_per_bill(led.payments, led.units))


def building_month_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, b = _billing(spark, raw_dir)
    return A.building_month_summary(b.bills, b.links)


def collection_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, b = _billing(spark, raw_dir)
    return A.collection_rate(b.bills, b.links, b.schedule)


def debt_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return A.debt_aging(b.bills, keys=B.bill_keys(led.units, led.periods, b.schedule))


def arrears_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, b = _billing(spark, raw_dir)
    return A.arrears_streaks(b.bills)


def expense_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return A.expense_by_category(led.lines, led.extra_lines)


def supplier_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return A.supplier_spend(led.lines, led.extra_lines)


def late_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, b = _billing(spark, raw_dir)
    return A.late_payments(b.schedule, b.links)


def usd_monthly_collections(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return A.usd_monthly_collections(b.links, rates_at_month_end(led.quotes, b.schedule))


def batch_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    typed = L.typed_payments(_raw(spark, raw_dir, "raw_pagos"))
    return A.batch_reconciliation(typed, led.units)


def approx_distinct_payers(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return S.approx_distinct_payers(led.payments, led.units)


def payment_amount_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    _, b = _billing(spark, raw_dir)
    return S.payment_amount_quantiles(b.links)


def approx_heavy_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.approx_heavy_accounts(load_payments(spark, raw_dir))


def delinquency_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return M.delinquency_risk(b.bills, b.links, led.units, led.links)


def expense_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    led.write_once("raw_lines")
    return M.expense_forecast(led.lines, led.extra_lines)


# ---------------------------------------------------------------- follow-up

def billing_notices(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Write the notice of every bill below `target` and return the notices as written."""
    led, b = _billing(spark, raw_dir)
    led.write_once("raw_lines")
    notices = N.billing_notices(b.bills, led.buildings, led.units, led.lines, led.extra_lines, led.people, led.links)
    path = f"{target or new_run_dir(spark, 'notices')}/aviso"
    notices.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def misread_amounts(spark: SparkSession, raw_dir: str, factor: int = 20) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return N.misread_amounts(L.typed_payments(led.raw("raw_pagos")), led.expense_amounts, factor)


def bills_as_issued(spark: SparkSession, raw_dir: str) -> DataFrame:
    led, b = _billing(spark, raw_dir)
    return N.bills_as_issued(b.bills, led.units, led.periods, led.headers, led.payments, b.schedule)


def rebill_corrected_payments(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Correct the payments below `target` by what the bank sent again, and return the bills that change."""
    return X.rebill_corrected_payments(load_ledger(spark, raw_dir), target or new_run_dir(spark, "corrections"))


def split_shared_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every bill as it comes out if the payments of an account count for all units that it pays for."""
    led = load_ledger(spark, raw_dir)
    led.write_once(*BILLED_TABLES)
    schedule = _schedule(spark, led.holidays, month_range(DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH), *DEFAULT_DUE_DAYS)
    return H.split_shared_payments(led.units, led.periods, led.headers, led.payments, schedule)


def account_match_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    led = load_ledger(spark, raw_dir)
    return N.account_match_suggestions(C.unmatched_payments(led.payments, led.units), led.raw("raw_uf_cuentas"), led.units,
                                       led.buildings)


# ---------------------------------------------------------------- column protection

def _passphrase(spark: SparkSession, passphrase: str | None) -> str:
    value = passphrase or spark.conf.get(PASSPHRASE_CONF, None)
    if not value:
        raise ValueError(f"pass the passphrase or set {PASSPHRASE_CONF}")
    return value


def personal_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    led = load_ledger(spark, raw_dir)
    return {"persona": led.people, "unidad_funcional": led.units, "pago": led.payments}


def encrypt_personal_data(spark: SparkSession, raw_dir: str, passphrase: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Load the personal tables and write them encrypted below `store`; returns the written ciphertexts."""
    return P.long_form(P.protect_tables(spark, personal_tables(spark, raw_dir), store or new_run_dir(spark, "protected"),
                                        _passphrase(spark, passphrase)))


def decrypt_personal_data(spark: SparkSession, store: str, passphrase: str | None = None) -> DataFrame:
    """Rewrite the encrypted tables of `store` with clear columns; returns the clear values as text."""
    return P.long_form(P.unprotect_tables(spark, store, _passphrase(spark, passphrase)), "string")


def rotate_encryption_key(spark: SparkSession, store: str, new_passphrase: str, old_passphrase: str | None = None) -> DataFrame:
    """Rewrite the encrypted tables of `store` under a new passphrase; returns the new ciphertexts."""
    return P.long_form(P.change_passphrase(spark, store, _passphrase(spark, old_passphrase), new_passphrase))
