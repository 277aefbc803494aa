"""Loaders over the small tables with dirty rows: every raw row is accepted or
rejected exactly once, and repeated runs change nothing."""

import pytest
from pyspark.sql import functions as F

from prorrata.operators import loads as L
from prorrata.plans.ledger import load_ledger


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return load_ledger(spark, f"{data_dir}/odd")


def _whole_row_rejects(led, table):
    return led.rejects.filter((F.col("tabla") == table) & F.col("campo").isNull())


@pytest.mark.parametrize("table, accepted", [
    ("raw_consorcios", "buildings"), ("raw_uf", "_units0"), ("raw_pagos", "payments"),
    ("raw_expensas", "periods"), ("raw_extraordinarios", "extra_lines")])
def test_every_row_accepted_or_rejected_once(odd, table, accepted):
    acc = getattr(odd, accepted)
    acc = acc[0] if isinstance(acc, tuple) else acc
    rej = _whole_row_rejects(odd, table)
    raw = odd.raw(table)
    assert rej.count() == rej.select("fila").distinct().count()
    assert rej.join(raw, "fila", "left_anti").count() == 0
    assert acc.count() + rej.count() == raw.count()


def test_people_rejects_only_bad_dni(odd):
    rej = _whole_row_rejects(odd, "raw_personas")
    assert {r.motivo for r in rej.collect()} <= {"dni invalido"}
    assert odd.people.count() == odd.people.select("dni").distinct().count()


def test_field_rejects_name_their_field(odd):
    fields = odd.rejects.filter(F.col("campo").isNotNull())
    assert fields.filter(~F.col("tabla").isin("raw_uf", "raw_expensas")).count() == 0


def test_second_account_assignment_changes_nothing(odd):
    units, _ = L.assign_unit_accounts(odd.raw("raw_uf_cuentas"), odd._units0[0], odd.buildings)
    again, _ = L.assign_unit_accounts(odd.raw("raw_uf_cuentas"), units.drop("cambiada"), odd.buildings)
    assert again.filter("cambiada").count() == 0
    assert units.count() == odd._units0[0].count()


def test_people_already_stored_are_skipped(odd):
    again, _ = L.load_people(odd.raw("raw_personas"), existing=odd.people)
    assert again.count() == 0


def test_links_one_per_unit_and_role(odd):
    links = odd.links
    assert links.count() == links.select("idConsorcio", "numeroUnidadFuncional", "rol").distinct().count()
    assert links.join(odd.units.filter(F.col("cuentaOrigen") == "0"),
                      ["idConsorcio", "numeroUnidadFuncional"], "left_semi").count() == 0


def test_invoice_numbers_follow_source_order(odd):
    rows = odd.raw_lines.orderBy("nroFactura").collect()
    assert [r.nroFactura for r in rows] == list(range(1, len(rows) + 1))


def test_empty_periods_second_run_adds_nothing(odd):
    opened = L.open_empty_periods(odd.buildings, odd.periods, [(2025, 12), (2026, 1)])
    again = L.open_empty_periods(odd.buildings, odd.periods.unionByName(opened), [(2025, 12), (2026, 1)])
    assert again.count() == 0
