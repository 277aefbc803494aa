"""The loaded ledger: every table the loaders produce from one folder of raw inputs.

All tables are lazy DataFrames, planned on first use; Spark prunes whatever a job
does not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.operators import billing as B
from prorrata.operators import loads as L
from prorrata.operators.calendar import billing_schedule, month_range
from prorrata.session import store
from prorrata.sources.api import parse_fx_quotes, parse_holidays
from prorrata.sources.raw import read_raw

DEFAULT_FIRST_MONTH = (2023, 1)
DEFAULT_LAST_MONTH = (2025, 12)
DEFAULT_DUE_DAYS = (10, 25)
DEFAULT_BASE_INVOICE = 6000
#: Tables that both bills and payment links are made from.
BILLED_TABLES = ("units", "periods", "headers", "payments")


class Ledger:
    """Every table the loaders produce from one folder of raw inputs, built on first use.

    Tables are lazy DataFrames, each planned only when a job asks for it, so a job
    that needs four tables does not analyse the other loaders. Assigning an
    attribute replaces the table (for example with a written copy).
    `empty_period_months` optionally opens an empty period for each active building
    and listed month that has none, after the extraordinary items are posted.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, base_invoice: int = DEFAULT_BASE_INVOICE,
                 empty_period_months: list[tuple[int, int]] | None = None):
        self.spark, self.raw_dir = spark, raw_dir
        self.base_invoice, self.empty_period_months = base_invoice, empty_period_months
        self._raw: dict[str, DataFrame] = {}
        self._written: set[str] = set()

    def raw(self, name: str) -> DataFrame:
        """A raw table, read once per ledger so its files are listed once."""
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.raw_dir, name)
        return self._raw[name]

    def use_written(self, table: str, written: DataFrame) -> None:
        """Read a table from its written copy from now on."""
        setattr(self, table, written)
        self._written.add(table)

    def write_once(self, *tables: str) -> None:
        """Write tables that a job reads several times, so that they are loaded only once.

        Tables that have a written copy already keep it.
        """
        for table in tables:
            if table not in self._written:
                self.use_written(table, store(getattr(self, table), table))

    @cached_property
    def _buildings(self):
        return L.load_buildings(self.raw("raw_consorcios"))

    @cached_property
    def buildings(self) -> DataFrame:
        return self._buildings[0]

    @cached_property
    def _units0(self):
        return L.load_units(self.raw("raw_uf"), self.buildings)

    @cached_property
    def _annexes(self):
        return L.unit_annexes(self.raw("raw_uf"), self.buildings)

    @cached_property
    def annexes(self) -> DataFrame:
        return self._annexes[0]

    @cached_property
    def _accounts(self):
        return L.assign_unit_accounts(self.raw("raw_uf_cuentas"), self._units0[0], self.buildings)

    @cached_property
    def units(self) -> DataFrame:
        return self._accounts[0].drop("cambiada")

    @cached_property
    def _people(self):
        return L.load_people(self.raw("raw_personas"))

    @cached_property
    def people(self) -> DataFrame:
        return self._people[0]

    @cached_property
    def links(self) -> DataFrame:
        return L.link_people_to_units(self.raw("raw_personas"), self.people, self.units)

    @cached_property
    def payment_lines(self) -> DataFrame:
        return L.typed_payments(self.raw("raw_pagos"))

    @cached_property
    def _payments(self):
        return L.sort_out_payments(self.payment_lines)

    @cached_property
    def payments(self) -> DataFrame:
        return self._payments[0]

    @cached_property
    def _expenses(self):
        return L.load_expenses(self.raw("raw_expensas"), self.buildings)

    @cached_property
    def suppliers(self) -> DataFrame:
        return L.load_suppliers(self.raw("raw_proveedores"), self.buildings)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self._expenses["lines"]

    @cached_property
    def expense_amounts(self) -> DataFrame:
        return self._expenses["amounts"]

    @cached_property
    def lines(self) -> DataFrame:
        return L.enrich_expense_lines(self.raw_lines, self.suppliers)

    @cached_property
    def _extra(self):
        return L.post_extraordinary_expenses(self.raw("raw_extraordinarios"), self.buildings,
                                             self._expenses["periods"], self._expenses["headers"],
                                             self.base_invoice)

    @cached_property
    def extra_lines(self) -> DataFrame:
        return self._extra["lines"]

    @cached_property
    def _opened(self):
        return L.open_empty_periods(self.buildings, self._expenses["periods"], self.empty_period_months)

    @cached_property
    def holidays(self) -> DataFrame:
        return parse_holidays(self.raw("feriados"))

    @cached_property
    def quotes(self) -> DataFrame:
        return parse_fx_quotes(self.raw("cotizaciones"))

    @cached_property
    def periods(self) -> DataFrame:
        periods = self._expenses["periods"]
        if self.empty_period_months:
            periods = periods.unionByName(self._opened)
        return periods

    @cached_property
    def headers(self) -> DataFrame:
        headers = self._extra["headers"]
        if self.empty_period_months:
            zero = F.lit(0).cast("decimal(12,2)")
            headers = headers.unionByName(self._opened.select(*B.PERIOD, zero.alias("subTotalOrdinarios"),
                                                              zero.alias("subTotalExtraOrd")))
        return headers

    @cached_property
    def rejects(self) -> DataFrame:
        parts = [self._buildings[1], self._units0[1], self._annexes[1], self._accounts[1], self._people[1],
                 self._payments[1], self._expenses["rejects"], self._extra["rejects"]]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def load_ledger(spark: SparkSession, raw_dir: str, base_invoice: int = DEFAULT_BASE_INVOICE,
                empty_period_months: list[tuple[int, int]] | None = None) -> Ledger:
    """The loaded ledger over `raw_dir`, as if every loader ran from empty tables."""
    return Ledger(spark, raw_dir, base_invoice, empty_period_months)


@dataclass
class Billing:
    schedule: DataFrame
    bills: DataFrame
    links: DataFrame


def bill_span(spark: SparkSession, ledger: Ledger, first=DEFAULT_FIRST_MONTH, last=DEFAULT_LAST_MONTH,
              due_days=DEFAULT_DUE_DAYS) -> Billing:
    """Bills and payment links of consecutive months billed in order with holiday-adjusted dates.

    Equals running the monthly billing job once per month from no bills; computed
    for all months in one plan.
    """
    return bill_schedule(ledger, billing_schedule(spark, ledger.holidays, month_range(first, last), *due_days))


def bill_schedule(ledger: Ledger, schedule: DataFrame) -> Billing:
    """Bills and payment links of the months and dates in `schedule`, starting with no bills."""
    bills = B.bill_history(ledger.units, ledger.periods, ledger.headers, ledger.payments, schedule)
    links = B.links_for_bills(ledger.payments, ledger.units, B.billed_periods(ledger.periods, schedule), B.PERIOD)
    return Billing(schedule=schedule, bills=bills, links=links)
