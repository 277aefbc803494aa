"""Dates and billing periods: day-first parsing, Spanish month names, week numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prorrata.functions.text import clean, _col

# Spanish month names, January to December, as the inputs and reports spell them.
MONTHS_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
             "agosto", "septiembre", "octubre", "noviembre", "diciembre"]


def month_number(c) -> Column:
    """Month number 1-12 of a Spanish month name in any case, else NULL."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS_ES) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(clean(c)))


def month_name(c) -> Column:
    """Lower-case Spanish name of a month number, else NULL."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTHS_ES]), _col(c).cast("int"))


def period_index(anio, mes) -> Column:
    """Months since year 0: consecutive months differ by one, across year ends."""
    return _col(anio).cast("int") * 12 + _col(mes).cast("int") - 1


def index_year(k) -> Column:
    return F.floor(_col(k) / 12).cast("int")


def index_month(k) -> Column:
    return (F.pmod(_col(k), F.lit(12)) + 1).cast("int")


def period_label(anio, mes) -> Column:
    """`2025-abril`: year, hyphen, lower-case month name."""
    return F.concat_ws("-", _col(anio).cast("string"), month_name(mes))


def parse_date_dmy(c) -> Column:
    """Day/month/four-digit-year date; anything else, or an impossible day, is NULL."""
    s = clean(c)
    return F.when(s.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, "d/M/yyyy"))


def utc_date(c) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def week_of_year(d) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")
